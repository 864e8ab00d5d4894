"""Structured Streaming versions of the jobs. Each ``start_*`` function returns a running ``StreamingQuery``.

Predictions can arrive days late and must still be counted, so no watermarks are used and Spark's state store
would grow without bound. State is instead kept in date-partitioned warehouse tables, and each micro-batch rewrites
only the affected partitions. Spark replays an unfinished micro-batch after a restart, so every batch handler here
is idempotent.
"""
