"""Helpers for starting streaming queries that are checkpointed in their target warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopclock.functions.times import POLL_SECONDS
from stopclock.sources.warehouse import Warehouse

POLL_INTERVAL = f"{POLL_SECONDS // 60} minutes"

# Pass as the poll interval to process all available data and then stop (the availableNow trigger).
UNTIL_CAUGHT_UP = None


def create_poll_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that discover their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    poll_interval: str | None,
    handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch and its batch ID.

    The query resumes from the warehouse's checkpoint for ``stream_name``, if there is one.
    """
    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    checkpoint = warehouse.root / f"progress/streams/{stream_name}"
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint.path
    ).trigger(**trigger)
    return writer.foreachBatch(handler).start()


def batch_load_id(stream_name: str, batch_id: int) -> str:
    """Return a deterministic load ID for a micro-batch, so that a replayed batch is stored only once."""
    return f"{stream_name}-{batch_id:08d}"
