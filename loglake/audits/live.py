"""File audits on a live lake, for use before or between runs."""

from pyspark.sql import DataFrame, SparkSession

from loglake.audits import files, headers
from loglake.functions.keys import is_batch_input, is_csv_in
from loglake.lake import SUPERSEDED_PREFIX, TABLE_PREFIX, Lake
from loglake.sources.manifests import list_files
from loglake.sources.objects import Objects, StoredObjects
from loglake.sources.storage import WORK_PREFIX


def validate_csv_headers(spark: SparkSession, lake: Lake) -> DataFrame:
    """Validate each pending CSV file's header against the log schema."""
    pending = _list_landing_objects(spark, lake).where(
        is_csv_in("object_key", lake.landing)
    )
    return headers.validate_csv_headers(pending)


def scan_logs_by_header(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the batch job's input files by column name."""
    return headers.scan_logs_by_header(_list_batch_input_objects(spark, lake))


def file_row_accounting(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count the rows that the batch job would keep and drop in each file."""
    return files.file_row_accounting(_list_batch_input_objects(spark, lake))


def unread_landing_objects(spark: SparkSession, lake: Lake) -> DataFrame:
    """List files outside the archive and the tables that the batch job will never read."""
    managed_prefixes = (lake.archive, SUPERSEDED_PREFIX, TABLE_PREFIX, WORK_PREFIX)
    unmanaged = StoredObjects(
        lake.root, "", list_files(spark, lake.root, skip=managed_prefixes)
    )
    return files.unread_landing_objects(unmanaged, lake.landing)


def duplicate_deliveries(spark: SparkSession, lake: Lake) -> DataFrame:
    """Find duplicate files across the landing zone and the archive."""
    archived = StoredObjects.below(spark, lake.root, lake.archive)
    return files.duplicate_deliveries(_list_landing_objects(spark, lake), archived)


def _list_landing_objects(spark: SparkSession, lake: Lake) -> Objects:
    return StoredObjects.below(spark, lake.root, lake.landing)


def _list_batch_input_objects(spark: SparkSession, lake: Lake) -> Objects:
    return _list_landing_objects(spark, lake).where(
        is_batch_input("object_key", lake.landing)
    )
