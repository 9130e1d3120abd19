"""Apply the row and key operators to an exported lake; see :mod:`loglake.sources.datasets`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loglake.functions.csv_text import is_well_formed
from loglake.functions.keys import is_batch_input
from loglake.operators import cleaning, dedupe, naming, salvage
from loglake.schema import LOG_COLUMNS
from loglake.sources.datasets import read_dataset, read_landing, read_logs

# The upload time is unknown during planning; a fixed timestamp keeps plans comparable.
PLANNING_STAMP = datetime(2024, 2, 1, 3, 4, 5)


def normalize_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows with the action lowercased."""
    return cleaning.normalize_action(read_logs(spark, data_dir).select(*LOG_COLUMNS))


def flag_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows with a flag for failed requests."""
    return cleaning.flag_errors(read_logs(spark, data_dir).select(*LOG_COLUMNS))


def drop_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows that have a user id."""
    return cleaning.drop_anonymous(read_logs(spark, data_dir).select(*LOG_COLUMNS))


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows after applying all three cleaning rules."""
    return cleaning.clean_logs(read_logs(spark, data_dir).select(*LOG_COLUMNS))


def preview_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty earliest cleaned rows."""
    return cleaning.preview_logs(read_logs(spark, data_dir))


def dedupe_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each log id."""
    return dedupe.dedupe_logs(read_logs(spark, data_dir))


def salvage_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that can be recovered from malformed lines in the batch input."""
    lines_df = (
        read_landing(spark, data_dir).where(is_batch_input("object_key")).data_lines()
    )
    malformed_df = lines_df.where(~is_well_formed("line")).withColumnRenamed(
        "line", "raw_line"
    )
    return salvage.salvage_malformed_rows(malformed_df)


def landing_key(
    spark: SparkSession, data_dir: str, stamp: datetime = PLANNING_STAMP
) -> DataFrame:
    """Return the planned landing key for each source file, and report key collisions."""
    sources_df = read_dataset(spark, data_dir, "source_files").select("source_path")
    return naming.plan_landing_keys(sources_df, stamp)


def archive_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive key of every pending or previously listed object."""
    listed_df = read_dataset(spark, data_dir, "landing_listings").select("object_key")
    pending_df = read_dataset(spark, data_dir, "landing_objects").select("object_key")
    return naming.plan_archive_keys(listed_df.union(pending_df))
