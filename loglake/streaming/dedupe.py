"""Streaming deduplication with no limit on how late a duplicate can arrive.

``dropDuplicates`` would need to keep every record in the state store indefinitely. Instead, seen
records are stored in a state table partitioned by event day. A duplicate has the same event day as
its original, so each batch reads only the partitions for the days it contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from loglake.functions.times import utc_date
from loglake.lake import Lake
from loglake.operators.cleaning import clean_logs, flag_errors
from loglake.operators.joins import filter_by_keys
from loglake.schema import CLEAN_COLUMNS, LOG_COLUMNS, LOG_SCHEMA, PROCESSED_SCHEMA
from loglake.session import frees_scratch, materialize
from loglake.sources.tables import Change, Table
from loglake.streaming.runner import drain


def distinct_logs_table(lake: Lake) -> Table:
    """Return the table of cleaned, deduplicated records, partitioned by status code."""
    schema = StructType([PROCESSED_SCHEMA[name] for name in CLEAN_COLUMNS])
    return lake.table("distinct_logs", schema, "status_code", "timestamp")


def stream_dedupe_logs(logs: DataFrame, lake: Lake) -> DataFrame:
    """Append previously unseen records from a log stream and return the table.

    Rows are duplicates if all five log columns match after cleaning, using null-safe equality.
    """
    table = distinct_logs_table(lake)
    state_table = dedupe_state_table(lake, table, LOG_COLUMNS)

    @frees_scratch
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        with Change(batch.sparkSession, table) as change:
            change.append(
                table, flag_errors(dedupe_against_state(batch, state_table, change))
            )

    drain(
        clean_logs(logs).select(*LOG_COLUMNS),
        lake.checkpoint(table.journal),
        append_batch,
    )
    return table.read(logs.sparkSession)


def dedupe_state_table(lake: Lake, target: Table, columns: list[str]) -> Table:
    """Return the deduplication state table for ``target``, keyed by the given log columns."""
    schema = StructType([LOG_SCHEMA[name] for name in columns]).add(
        "event_day", DateType()
    )
    return lake.table(
        f"{target.journal}_seen", schema, "event_day", journal=target.journal
    )


def dedupe_against_state(
    records: DataFrame, state_table: Table, change: Change
) -> DataFrame:
    """Return the distinct records not in ``state_table``, appending them as part of ``change``.

    A batch replayed after a failure therefore produces no duplicates.
    """
    records = records.distinct().withColumn("event_day", utc_date("timestamp"))
    if state_table.root.exists(state_table.key):
        records = materialize(records)
        seen_records = state_table.read(records.sparkSession).where(
            _day_partition_filter(records)
        )
        # Semi-join first to avoid shuffling the state table when the batch is small.
        duplicates = filter_by_keys(seen_records, records, "left_semi")
        records = filter_by_keys(records, duplicates, "left_anti")
    change.append(state_table, records)
    return change.staged(state_table).drop("event_day")


def _day_partition_filter(records: DataFrame) -> Column:
    """Build a filter on the records' days. Spark runs the subquery first to prune partitions."""
    day = F.struct("event_day")
    return F.array_contains(records.select(F.collect_set(day)).scalar(), day)
