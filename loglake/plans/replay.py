"""Replay and backfill the processed table from archived source files, without modifying them."""

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.csv_text import parse_lines
from loglake.functions.keys import original_landing_key
from loglake.functions.times import as_utc, timestamp_literal
from loglake.lake import Lake
from loglake.operators.cleaning import clean_logs
from loglake.plans.batch import read_processed
from loglake.plans.loading import count_rows_per_delivery, with_delivery_columns
from loglake.schema import CLEAN_COLUMNS, DELIVERY_COLUMNS
from loglake.session import frees_scratch, is_empty, materialize
from loglake.sources.csv_logs import (
    NoInputFilesError,
    list_visible_files,
    read_manifest_logs,
    read_zone,
)
from loglake.sources.scans import select_source_keys
from loglake.sources.small_files import fetch_data_lines, estimate_fetch_tasks
from loglake.sources.tables import Change

logger = logging.getLogger(__name__)


def replay_archive(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rebuild the whole table from the archive, restoring rows dropped by overwrite runs.

    Returns the table, with each row's original landing key as ``source_key``. To prevent accidental
    data loss, raises :class:`NoInputFilesError` if the archive has no rows but the table does.
    Logs a warning if any :func:`unrestorable_deliveries` will be lost.
    """
    rows = _read_archived_rows(spark, lake)
    with Change(spark, lake.processed) as change:
        if not is_empty(lake.processed.read(spark)) and is_empty(rows):
            raise NoInputFilesError(lake.root.uri(lake.archive))
        _warn_unrestorable_deliveries(spark, lake)
        change.overwrite(lake.processed, rows)
        change.overwrite(
            lake.loads, count_rows_per_delivery(change.staged(lake.processed))
        )
    return lake.processed.read(spark).select(*CLEAN_COLUMNS, "source_key")


def backfill_event_days(
    spark: SparkSession, lake: Lake, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Replace rows with an event time in ``[start, end)`` from the archive and return the table.

    A file of any age can contain rows in the range, so the whole archive is scanned. Only table
    files with rows in the range are rewritten. Rows with a null timestamp are retained.
    Logs a warning if the archive is missing or there are :func:`unrestorable_deliveries`.
    """
    if as_utc(start) >= as_utc(end):
        raise ValueError(f"The range from {start} to {end} is empty.")
    in_range = (F.col("timestamp") >= timestamp_literal(start)) & (
        F.col("timestamp") < timestamp_literal(end)
    )
    _backfill(spark, lake, in_range)
    return read_processed(spark, lake)


@frees_scratch
def _backfill(spark: SparkSession, lake: Lake, in_range: Column) -> None:
    with Change(spark, lake.processed) as change:
        _warn_unrestorable_deliveries(spark, lake)
        rows = materialize(_read_archived_rows(spark, lake).where(in_range))
        change.replace_where(lake.processed, in_range, rows)


def reload_archived_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Reload the given archived files, replacing their existing rows, and return the table.

    ``files`` lists archive keys in ``object_key``, such as those flagged by ``reconcile_archive``.
    Hidden and missing files are skipped. So are keys loaded with multiple arrival times, because
    the archive only has the latest of those deliveries.
    """
    spark, table = files.sparkSession, lake.processed
    original_key = original_landing_key("object_key", lake.landing, lake.archive)
    with Change(spark, table) as change:
        if not is_empty(table.read(spark).where(F.col("source_key").isNull())):
            raise ValueError(
                "The table does not say which file each row is from; replay it first."
            )
        loads = lake.loads.read(spark).groupBy("source_key")
        loads = loads.agg(
            F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
        )
        files_to_reload = materialize(
            with_delivery_columns(list_visible_files(spark, lake, lake.archive))
            .join(files, "object_key", "left_semi")
            .withColumn("source_key", original_key)
            .join(loads, "source_key", "left")
            .where(F.col("first").eqNullSafe(F.col("last")))
            .withColumn("landed_at", F.coalesce("last", "landed_at"))
            .withColumn("delivery", F.struct(*DELIVERY_COLUMNS))
        )
        rows = clean_logs(read_manifest_logs(lake, files_to_reload, "delivery"))
        rows = materialize(rows.select(*CLEAN_COLUMNS, "delivery.*"))
        change.replace_keys(table, files_to_reload.select("source_key"), rows)
        change.replace_keys(
            lake.loads,
            files_to_reload.select("source_key"),
            count_rows_per_delivery(rows, files_to_reload),
        )
    return table.read(spark).select(*CLEAN_COLUMNS, "source_key")


def unrestorable_deliveries(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the loaded deliveries whose rows cannot be restored from the archive.

    ``reason`` is ``not_archived``, or ``name_reused`` if a later delivery reused the key.
    """
    original_key = original_landing_key("object_key", lake.landing, lake.archive)
    archived_keys = list_visible_files(spark, lake, lake.archive).select(
        original_key.alias("source_key")
    )
    loads = lake.loads.read(spark)
    restorable = loads.groupBy("source_key").agg(F.max("landed_at").alias("last"))
    restorable = restorable.join(archived_keys, "source_key", "left_semi")
    reason = F.when(F.col("last").isNull(), "not_archived").otherwise("name_reused")
    return (
        loads.join(restorable, "source_key", "left")
        .where(
            (F.col("rows_written") > 0) & ~F.col("landed_at").eqNullSafe(F.col("last"))
        )
        .select(*DELIVERY_COLUMNS, "rows_written", reason.alias("reason"))
    )


@frees_scratch
def _warn_unrestorable_deliveries(spark: SparkSession, lake: Lake) -> None:
    if not lake.root.exists(lake.archive):
        logger.warning("There is no archive at %s.", lake.root.uri(lake.archive))
    if lake.root.exists(lake.loads.key):
        aggregates = [F.count("*"), F.sum("rows_written"), F.min("source_key")]
        missing_stats = unrestorable_deliveries(spark, lake).select(*aggregates).first()
        if missing_stats[0]:
            logger.warning(
                "The archive lacks %d loaded file(s) with %d row(s), such as %s.",
                *missing_stats,
            )


def _read_archived_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    files = list_visible_files(spark, lake, lake.archive)
    if num_tasks := estimate_fetch_tasks(files):
        lines = fetch_data_lines(
            lake.root, select_source_keys(files, "size_bytes"), num_tasks
        )
        rows = parse_lines(lines).drop("size_bytes")
    else:
        rows = read_zone(spark, lake, lake.archive, nested=True)
    original_key = original_landing_key("source_key", lake.landing, lake.archive)
    return clean_logs(rows).withColumn("source_key", original_key)
