"""Load rows into the processed table and record their source files in the loads table.

Both tables are written in one transaction, so a failed job never leaves a file partially loaded.
A delivery is identified by its key, its exact arrival time and, if recorded, its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.lake import Lake
from loglake.operators.cleaning import clean_logs
from loglake.schema import DELIVERY_COLUMNS
from loglake.session import is_empty, materialize
from loglake.sources.csv_logs import filter_by_manifest, read_manifest_logs
from loglake.sources.tables import (
    Change,
    ConcurrentModificationError,
    Layout,
    as_partitioned,
    in_one_pass,
    in_ranges,
)

# At this mean input file size, each task has enough rows to avoid writing small output files.
LARGE_FILE_BYTES = 16 << 20


def with_delivery_columns(files: DataFrame) -> DataFrame:
    """Add ``source_key`` and ``landed_at``, the key columns of the loads table, to a manifest."""
    return files.withColumns(
        {"source_key": F.col("object_key"), "landed_at": F.col("last_modified")}
    )


def with_rows_written(
    files: DataFrame, lake: Lake, ask_table: bool = False
) -> DataFrame:
    """Add each file's ``rows_written`` to a manifest, or null if the file has not been loaded.

    If ``ask_table`` is set or the loads table is missing, also count rows in the processed table.
    """
    spark = files.sparkSession
    files = with_delivery_columns(files)
    has_loads_table = lake.root.exists(lake.loads.key)
    if not (
        has_loads_table
        or lake.processed.version()
        or lake.root.exists(lake.processed.key)
    ):
        return files.withColumn("rows_written", F.lit(None).cast("long"))

    loads = lake.loads.read(spark)
    if ask_table or not has_loads_table:
        processed_counts = count_rows_per_delivery(lake.processed.read(spark))
        loads = loads.unionByName(
            processed_counts.join(loads, DELIVERY_COLUMNS, "left_anti")
        )
    # The loads table grows over time. This filter lets the scan skip most of that history.
    min_landed_micros = files.select(F.min(F.unix_micros("landed_at"))).first()[0] or 0
    loads = loads.where(
        F.col("landed_at") >= F.timestamp_micros(F.lit(min_landed_micros))
    )
    loads = loads.toDF("known_key", "known_time", "known_size", "rows_written")
    join_condition = [
        F.col("source_key") == F.col("known_key"),
        F.col("landed_at") == F.col("known_time"),
        F.coalesce(F.col("size_bytes") == F.col("known_size"), F.lit(True)),
    ]
    return files.join(loads, join_condition, "left").select(
        *files.columns, "rows_written"
    )


def count_rows_per_delivery(
    written_rows: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Count the rows written per delivery.

    Deliveries in ``expected`` are included even if they have no rows, with their size if available.
    """
    null_size = F.lit(None).cast("long").alias("size_bytes")
    counts = written_rows.select(*DELIVERY_COLUMNS, null_size, F.lit(1).alias("rows"))
    if expected is not None:
        size = "size_bytes" if "size_bytes" in expected.columns else null_size
        counts = counts.union(expected.select(*DELIVERY_COLUMNS, size, F.lit(0)))
    return counts.groupBy(*DELIVERY_COLUMNS).agg(
        F.max("size_bytes").alias("size_bytes"), F.sum("rows").alias("rows_written")
    )


def overwrite_from_files(
    change: Change, lake: Lake, logs: DataFrame, files: DataFrame
) -> None:
    """Overwrite the processed table and the loads table from the files in a manifest."""
    change.overwrite(lake.processed, clean_logs(logs), _choose_layout(files))
    # Count rows in the staged Parquet files to avoid parsing the input twice.
    loads = count_rows_per_delivery(
        change.staged(lake.processed), with_delivery_columns(files)
    )
    change.overwrite(lake.loads, loads, in_one_pass)


def _choose_layout(files: DataFrame) -> Layout:
    """Choose a write layout: no shuffle for large input files, repartitioning for small ones."""
    mean_bytes = files.select(F.avg("size_bytes")).first()[0] or 0
    return as_partitioned if mean_bytes >= LARGE_FILE_BYTES else in_one_pass


def import_external_logs(logs: DataFrame, lake: Lake) -> None:
    """Clean and append externally loaded rows, and mark their source files as loaded."""
    spark = logs.sparkSession
    with Change(spark, lake.processed) as change:
        change.append(lake.processed, clean_logs(logs), in_ranges)
        change.append(
            lake.loads,
            count_rows_per_delivery(change.staged(lake.processed), expected=logs),
        )
        if not is_empty(
            lake.loads.read(spark).join(change.staged(lake.loads), DELIVERY_COLUMNS)
        ):
            raise ConcurrentModificationError(
                "Another job has already loaded some of these files."
            )


class IncrementalLoader:
    """Appends each file in a manifest exactly once, with a single read of the loads table.

    ``files`` is the manifest with the current ``rows_written``, which is null for pending files.
    """

    def __init__(self, files: DataFrame, lake: Lake):
        self._lake = lake
        self._version = lake.processed.version()
        self.files = with_rows_written(files, lake)
        if lake.root.exists(lake.processed.key):
            self.files = materialize(self.files)

    def append_from(self, logs: DataFrame) -> None:
        """Append the rows that belong to pending files. ``logs`` must not contain partial files."""
        self.append(filter_by_manifest(logs, self.waiting()))

    def append_rest(self) -> None:
        """Read and append all pending files, skipping the write if no rows remain after cleaning."""
        logs = read_manifest_logs(
            self._lake, self.waiting().where(F.col("size_bytes") > 0)
        )
        if not is_empty(clean_logs(logs)):
            self.append(logs)

    def waiting(self) -> DataFrame:
        """Return the files in the manifest that have not been loaded yet."""
        return self.files.where(F.col("rows_written").isNull())

    def append(self, logs: DataFrame) -> None:
        """Append rows from complete, pending files. Arrival times must match the manifest."""
        table = self._lake.processed
        with Change(logs.sparkSession, table) as change:
            if change.version != self._version:
                raise ConcurrentModificationError(
                    "Another job may have already loaded some of these files."
                )
            change.append(table, clean_logs(logs), _choose_layout(self.waiting()))
            counts = (
                change.staged(table)
                .groupBy("source_key")
                .agg(F.count("*").alias("added"))
            )
            files_with_counts = materialize(
                self.files.join(counts, "source_key", "left")
            )
            loads = files_with_counts.dropna(subset="added").withColumn(
                "rows_written", F.col("added")
            )
            change.append(self._lake.loads, loads)
        self._version = change.version
        rows_written = F.coalesce("rows_written", "added")
        self.files = files_with_counts.withColumn("rows_written", rows_written).select(
            *self.files.columns
        )
