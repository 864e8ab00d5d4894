"""Batch jobs. Each reads DataFrames, applies operators and writes its results to a ``Warehouse``.

Scheduling is left to the caller. A failed job raises an exception and is safe to rerun.
"""
