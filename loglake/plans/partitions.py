"""Read and describe the partitions of the processed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.status import SERVER_ERRORS
from loglake.lake import Lake
from loglake.plans.batch import read_processed
from loglake.sources.tables import FILE_COLUMN


def read_status_partitions(
    spark: SparkSession, lake: Lake, statuses: tuple[int, int] = SERVER_ERRORS
) -> DataFrame:
    """Read the rows in an inclusive range of status codes, pruning all other partitions."""
    return read_processed(spark, lake).where(F.col("status_code").between(*statuses))


def describe_partitions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return row, error and user counts and the time range for each processed table partition."""
    partition_dir = F.substring_index(F.substring_index(FILE_COLUMN, "/", -2), "/", 1)
    return (
        lake.processed.read_with_files(spark)
        .groupBy(partition_dir.alias("folder"), "status_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_error").alias("error_rows"),
            F.count_distinct("user_id").alias("users"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
