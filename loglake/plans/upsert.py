"""Upsert landing files into the processed table, keyed on ``log_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.lake import Lake
from loglake.operators.bloom import bloom_filter_join
from loglake.operators.cleaning import clean_logs
from loglake.operators.dedupe import latest_per_id, precedence_struct
from loglake.operators.skew import lookup_join
from loglake.plans.loading import count_rows_per_delivery
from loglake.schema import CLEAN_COLUMNS, DELIVERY_COLUMNS, PROCESSED_SCHEMA
from loglake.session import frees_scratch, materialize
from loglake.sources.csv_logs import list_batch_input, read_batch_input
from loglake.sources.tables import FILE_COLUMN, Change, Table


def rows_without_id_table(lake: Lake) -> Table:
    """Return the table of rows that cannot be merged because their ``log_id`` is null."""
    return lake.table(
        "logs_without_id", PROCESSED_SCHEMA, journal=lake.processed.journal
    )


def upsert_logs(spark: SparkSession, lake: Lake) -> DataFrame:
    """Upsert the batch input files into the table and return it with a ``change_kind`` column.

    The landing files are marked as loaded but are not moved. Merging them again is a no-op.
    """
    files = list_batch_input(spark, lake)
    changes = merge_logs(read_batch_input(lake, files), lake)
    processed = lake.processed.read(spark).select(*CLEAN_COLUMNS, "landed_at")
    # An upserted row is the only row with its log_id, and its arrival time matches an input file's.
    arrival_times = files.select(F.col("last_modified").alias("landed_at")).distinct()
    candidate_rows = lookup_join(processed, arrival_times, ["landed_at"], "left_semi")
    other_rows = lookup_join(processed, arrival_times, ["landed_at"], "left_anti")
    labeled_rows = candidate_rows.join(changes, "log_id", "left").unionByName(
        other_rows, allowMissingColumns=True
    )
    return labeled_rows.select(*processed.columns, "change_kind").fillna(
        "unchanged", "change_kind"
    )


@frees_scratch
def merge_logs(logs: DataFrame, lake: Lake) -> DataFrame:
    """Upsert rows by ``log_id``, keeping the row from the latest delivery.

    A single table scan finds the matching rows and their files, and only files with a superseded
    row are rewritten. Returns ``log_id`` and ``change_kind`` for each upserted row: ``inserted``,
    ``updated``, or ``unchanged`` if the same values were redelivered.
    """
    spark, table = logs.sparkSession, lake.processed
    cleaned = materialize(clean_logs(logs))
    with Change(spark, table) as change:
        source_rows = latest_per_id(cleaned, "source_key", few_repeats=True)
        target_rows = table.read_with_files(spark)
        matched_rows = materialize(
            bloom_filter_join(
                target_rows, source_rows.select("log_id"), "log_id", "left_semi"
            )
        )
        upserts = materialize(_select_upserts(source_rows, matched_rows))
        superseded_ids = upserts.where(F.col("change_kind") != "inserted").select(
            "log_id"
        )
        affected_files = (
            matched_rows.select("log_id", FILE_COLUMN)
            .distinct()
            .join(superseded_ids, "log_id", "left_semi")
        )
        change.rewrite_files(
            table,
            affected_files.select(FILE_COLUMN).distinct(),
            lambda existing_rows: bloom_filter_join(
                existing_rows, superseded_ids, "log_id", "left_anti"
            ),
            upserts,
            regroup=False,
        )

        rows_without_id = cleaned.where(F.col("log_id").isNull())
        deliveries = rows_without_id.select(*DELIVERY_COLUMNS).distinct()
        change.replace_keys(rows_without_id_table(lake), deliveries, rows_without_id)

        loads = count_rows_per_delivery(cleaned).join(
            lake.loads.read(spark), DELIVERY_COLUMNS, "left_anti"
        )
        change.append(lake.loads, loads)
    return upserts.select("log_id", "change_kind")


def _select_upserts(source_rows: DataFrame, matched_rows: DataFrame) -> DataFrame:
    matched_rows = materialize(
        latest_per_id(matched_rows).select("log_id", precedence_struct().alias("rival"))
    )
    incoming = precedence_struct()
    existing = F.col("rival")
    change_kind = (
        F.when(existing.isNull(), "inserted")
        .when(
            incoming.dropFields("landed_at").eqNullSafe(
                existing.dropFields("landed_at")
            ),
            "unchanged",
        )
        .otherwise("updated")
    )
    return (
        bloom_filter_join(source_rows, matched_rows, "log_id", "left")
        .where(existing.isNull() | (incoming > existing))
        .select(*PROCESSED_SCHEMA.names, change_kind.alias("change_kind"))
    )
