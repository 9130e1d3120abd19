"""Helpers for reading a log stream and processing all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loglake.schema import DELIVERED_LOG_SCHEMA
from loglake.sources.scans import limit_listing_parallelism
from loglake.sources.storage import FILE_OPTIONS, Folder

# Split a backlog into micro-batches of this size so that a failure replays only one of them.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def stream_logs(
    spark: SparkSession, location: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream delivered log rows from the Parquet files in a directory and its subdirectories."""
    return (
        spark.readStream.schema(DELIVERED_LOG_SCHEMA)
        .options(
            **FILE_OPTIONS,
            recursiveFileLookup=True,
            maxBytesPerTrigger=max_bytes_per_batch
        )
        .parquet(Folder(location).read_path())
    )


def drain(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all new data since the last run with ``handle_batch``, raising on failure.

    After a failure, the next run replays the failed batch with the same batch ID.
    """
    writer = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with limit_listing_parallelism(stream.sparkSession):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
