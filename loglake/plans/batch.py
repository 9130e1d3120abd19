"""Batch pipeline: each run overwrites the processed table with the logs in the landing zone.

To keep history across runs, use :mod:`loglake.streaming.ingest` instead.
"""

import logging
import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.keys import is_batch_input
from loglake.lake import Lake
from loglake.operators.cleaning import PREVIEW_ROWS
from loglake.plans.archiving import inspect_archived, move_to_archive
from loglake.plans.landing import land_files
from loglake.plans.loading import (
    IncrementalLoader,
    count_rows_per_delivery,
    overwrite_from_files,
    with_rows_written,
)
from loglake.schema import CLEAN_COLUMNS, DELIVERY_COLUMNS
from loglake.session import frees_scratch, is_empty
from loglake.sources.csv_logs import (
    NoInputFilesError,
    list_batch_input,
    list_zone,
    read_batch_input,
    read_manifest_logs,
)
from loglake.sources.storage import WORK_PREFIX
from loglake.sources.tables import Change, in_one_pass

logger = logging.getLogger(__name__)

# Journal entry holding the name of a run's table change until all its files are archived.
_OPEN_RUN_KEY = f"{WORK_PREFIX}journal/open_run"


class FlowResult(NamedTuple):
    """The upload report, per-file report and processed table from :func:`land_process_archive`."""

    uploads: DataFrame
    files: DataFrame
    table: DataFrame


def read_processed(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the five log columns and ``is_error`` from the processed table."""
    return lake.processed.read(spark).select(*CLEAN_COLUMNS)


def write_partitioned(cleaned_df: DataFrame, lake: Lake) -> None:
    """Overwrite the entire processed table. A failed write leaves the existing table intact.

    If the rows have ``source_key`` and ``landed_at``, their files are recorded as loaded. A missing
    ``landed_at`` column defaults to the current time, so rows without a timestamp can still expire.
    """
    table = lake.processed
    has_lineage = set(DELIVERY_COLUMNS) <= set(cleaned_df.columns)
    if "landed_at" not in cleaned_df.columns:
        cleaned_df = cleaned_df.withColumn("landed_at", F.current_timestamp())
    with Change(cleaned_df.sparkSession, table) as change:
        change.overwrite(table, cleaned_df)
        if has_lineage:
            change.overwrite(
                lake.loads, count_rows_per_delivery(change.staged(table)), in_one_pass
            )
        else:
            change.clear(lake.loads)


def process_logs(
    spark: SparkSession, lake: Lake, preview_rows: int = PREVIEW_ROWS, **options: str
) -> DataFrame:
    """Load cleaned landing zone logs into the processed table, show a preview and return the table.

    The landing files are recorded as loaded but left unchanged. See ``scan_logs_csv`` for
    ``options`` and possible errors.
    """
    _overwrite_from_zone(spark, lake, options)
    processed_df = read_processed(spark, lake)
    if preview_rows:
        processed_df.show(preview_rows)
    return processed_df


@frees_scratch
def _overwrite_from_zone(
    spark: SparkSession, lake: Lake, options: dict[str, str]
) -> None:
    files_df = list_batch_input(spark, lake)
    if is_empty(files_df):
        raise NoInputFilesError(lake.root.uri(lake.landing))
    logs_df = read_batch_input(lake, files_df, **options)
    with Change(spark, lake.processed) as change:
        overwrite_from_files(change, lake, logs_df, files_df)


def orchestrate_landing_run(spark: SparkSession, lake: Lake) -> DataFrame:
    """List, process and archive the landing zone's files; return one row per listed file.

    An empty listing is a no-op. If the write fails, the error propagates and no file is moved.
    Files that arrive mid-run are left for the next run. Nested and hidden files are archived
    without being read, as reported by ``was_read``. If the previous run was interrupted while
    archiving, it is resumed instead: its rows are kept and newly arrived files are appended.
    """
    was_read = is_batch_input("object_key", lake.landing)
    files_df = list_zone(spark, lake, lake.landing).withColumn("was_read", was_read)
    if not is_empty(files_df):
        if not _resume_open_run(files_df.where("was_read"), lake):
            _start_run(files_df.where("was_read"), lake)
        move_to_archive(files_df, lake)
        lake.root.write_note(_OPEN_RUN_KEY, b"")
    row_counts_df = with_rows_written(files_df, lake).fillna(0, "rows_written")
    report_df = inspect_archived(
        row_counts_df.select("object_key", "was_read", "rows_written"), lake
    )
    return report_df.select(
        "object_key", "archive_key", "was_read", "rows_written", "sha256"
    )


def _start_run(files: DataFrame, lake: Lake) -> None:
    if is_empty(files):
        raise NoInputFilesError(lake.root.uri(lake.landing))
    change_name = f"run-{uuid.uuid4().hex}"
    with Change(files.sparkSession, lake.processed, change_name) as change:
        overwrite_from_files(change, lake, read_manifest_logs(lake, files), files)
        lake.root.write_note(_OPEN_RUN_KEY, change_name.encode())


@frees_scratch
def _resume_open_run(files: DataFrame, lake: Lake) -> bool:
    """Append new files to a run that committed but did not finish archiving; return True if so."""
    change_name = lake.root.read_note(_OPEN_RUN_KEY)
    if not change_name:
        return False
    with Change(files.sparkSession, lake.processed, change_name.decode()) as change:
        if not change.already_applied:
            return False
    loader = IncrementalLoader(files, lake)
    if is_empty(loader.files.dropna(subset="rows_written")) and not is_empty(files):
        return False
    loader.append_rest()
    return True


def land_process_archive(
    spark: SparkSession, source_pattern: str, lake: Lake, stamp: datetime | None = None
) -> FlowResult:
    """Run the full pipeline: land source files, load the processed table and archive the files."""
    uploads_df = land_files(spark, source_pattern, lake, stamp)
    if rejected_count := uploads_df.where(F.col("status") != "landed").count():
        logger.warning(
            "%d file(s) did not land; the upload report says why.", rejected_count
        )
    files_df = orchestrate_landing_run(spark, lake)
    return FlowResult(uploads_df, files_df, read_processed(spark, lake))
