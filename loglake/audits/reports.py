"""Audit reports for an exported lake; see :mod:`loglake.sources.datasets`."""

from pyspark.sql import DataFrame, SparkSession

from loglake.audits import feeds, files, headers, listings, rows
from loglake.functions.keys import ARCHIVE_PREFIX, is_batch_input, is_csv_in
from loglake.sources.datasets import (
    read_archive,
    read_landing,
    read_listings,
    read_logs,
    read_polls,
)


def validate_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's header against the log schema."""
    landing_files = read_landing(spark, data_dir).where(is_csv_in("object_key"))
    return headers.validate_csv_headers(landing_files)


def scan_logs_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch job's input, mapping columns by header name."""
    batch_input = read_landing(spark, data_dir).where(is_batch_input("object_key"))
    return headers.scan_logs_by_header(batch_input)


def file_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the batch job would keep and drop per file."""
    batch_input = read_landing(spark, data_dir).where(is_batch_input("object_key"))
    return files.file_row_accounting(batch_input)


def unread_landing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing objects that the batch job will never read."""
    return files.unread_landing_objects(read_landing(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files across the landing zone and the archive."""
    return files.duplicate_deliveries(
        read_landing(spark, data_dir), read_archive(spark, data_dir)
    )


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each archived file was loaded exactly once."""
    archived = read_archive(spark, data_dir).where(
        is_csv_in("object_key", ARCHIVE_PREFIX)
    )
    return files.reconcile_archive(archived, read_logs(spark, data_dir))


def swapped_column_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded files whose user and action columns are swapped."""
    return files.swapped_column_files(read_logs(spark, data_dir))


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of loaded files that share records."""
    return files.overlapping_file_groups(read_logs(spark, data_dir))


def conflicting_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate log ids and classify how their rows differ."""
    return rows.conflicting_log_ids(read_logs(spark, data_dir))


def profile_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, placeholders and distinct values per column and landing date."""
    return rows.profile_log_columns(read_logs(spark, data_dir))


def action_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw spellings of each normalized action."""
    return rows.action_spelling_variants(read_logs(spark, data_dir))


def poll_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much input each past run found."""
    return listings.poll_new_files(
        read_polls(spark, data_dir), read_listings(spark, data_dir)
    )


def failed_run_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed runs and the backlog each streak caused."""
    return listings.failed_run_streaks(
        read_polls(spark, data_dir), read_listings(spark, data_dir)
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the landing zone listings of consecutive runs."""
    return listings.listing_changes(
        read_polls(spark, data_dir), read_listings(spark, data_dir)
    )


def files_left_after_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that successful runs failed to archive."""
    polls = read_polls(spark, data_dir)
    return listings.files_left_after_success(polls, read_listings(spark, data_dir))


def feed_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually long gaps between a feed's deliveries."""
    return feeds.feed_delivery_gaps(read_listings(spark, data_dir))


def arrival_lag_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each feed's rows take to reach the lake."""
    return feeds.arrival_lag_by_feed(read_logs(spark, data_dir))
