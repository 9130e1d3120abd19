"""Table maintenance: compaction and retention."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.keys import is_hidden
from loglake.functions.times import timestamp_literal
from loglake.lake import SUPERSEDED_PREFIX, Lake
from loglake.operators.joins import join_null_safe
from loglake.operators.ordering import with_prefix_sums
from loglake.session import frees_scratch, materialize
from loglake.sources.manifests import list_files
from loglake.sources.tables import (
    FILE_COLUMN,
    RETIRED_PREFIX,
    STAGING_PREFIX,
    Change,
    Table,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Compaction skips files that are at least this fraction of the target size.
_MIN_FILE_SIZE_RATIO = 0.75


def compact_processed_table(
    spark: SparkSession, lake: Lake, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the processed table and the loads table, which gains a file on every run.

    Returns row statistics and file counts before and after compaction, per status code.
    """
    files_before = compact_table(spark, lake.processed, target_bytes)
    if lake.root.exists(lake.loads.key):
        compact_table(spark, lake.loads, target_bytes)

    report = (
        lake.processed.read(spark)
        .groupBy("status_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("log_id").alias("log_ids"),
        )
    )
    status = F.regexp_extract(FILE_COLUMN, r"/status_code=(-?[0-9]+)/", 1).try_cast(
        "int"
    )
    files_after = _list_data_files(spark, lake.processed)
    for name, files in {
        "files_before": files_before,
        "files_after": files_after,
    }.items():
        counts = files.groupBy(status.alias("status_code")).agg(
            F.count("*").alias(name)
        )
        report = join_null_safe(report, counts, ["status_code"])
    return report


@frees_scratch
def compact_table(
    spark: SparkSession, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition's small files into files of roughly the target size.

    Files are bin-packed in write order to keep rows clustered by time. Large files are not read.
    Returns the file listing from before compaction.
    """
    with Change(spark, table) as change:
        files = _list_data_files(spark, table)
        binned_files = materialize(_bin_pack_files(files, target_bytes))
        if num_bins := binned_files.select("task").distinct().count():
            rows = table.read_files(binned_files, "task").drop(FILE_COLUMN)
            change.replace_files(
                table, binned_files, rows.repartitionById(num_bins, "task")
            )
    return files


def _list_data_files(spark: SparkSession, table: Table) -> DataFrame:
    prefix = table.key + "/"
    files = list_files(spark, table.root, prefix).withColumnRenamed(
        "object_key", FILE_COLUMN
    )
    folder = F.regexp_extract(FILE_COLUMN, "(.*)/", 1)
    return files.where(~is_hidden(FILE_COLUMN, prefix)).withColumn("folder", folder)


def _bin_pack_files(files: DataFrame, target_bytes: int) -> DataFrame:
    """Bin-pack small files and assign one compaction ``task`` per bin, skipping single-file bins."""
    small_files = files.where(F.col("size_bytes") < target_bytes * _MIN_FILE_SIZE_RATIO)
    prefix_sums = {"bytes_before": F.col("size_bytes")}
    binned_files = with_prefix_sums(
        small_files, ["folder"], ["last_modified", FILE_COLUMN], prefix_sums
    )
    binned_files = materialize(
        binned_files.withColumn("bin", F.floor(F.col("bytes_before") / target_bytes))
    )
    multi_file_bins = (
        binned_files.groupBy("folder", "bin").count().where(F.col("count") > 1)
    )
    tasks = with_prefix_sums(multi_file_bins, [], ["folder", "bin"], {"task": F.lit(1)})
    return binned_files.join(tasks, ["folder", "bin"]).select(
        FILE_COLUMN, F.col("task").cast("int")
    )


def expire_old_logs(
    spark: SparkSession, lake: Lake, cutoff: date | datetime
) -> DataFrame:
    """Delete rows older than ``cutoff``, falling back to arrival time if the timestamp is null.

    Only files with expired rows are rewritten. Returns the deleted and retained row counts and the
    oldest retained time for each status code present before the deletion.
    """
    table = lake.processed
    cutoff_ts = timestamp_literal(cutoff)
    timestamp = F.col("timestamp")
    # Avoid coalesce so that predicate pushdown can skip files using Parquet statistics.
    is_expired = (timestamp < cutoff_ts) | (
        timestamp.isNull() & (F.col("landed_at") < cutoff_ts)
    )
    with Change(spark, table) as change:
        expired_by_status = table.read(spark).where(is_expired).groupBy("status_code")
        deleted_counts = materialize(
            expired_by_status.agg(F.count("*").alias("rows_deleted"))
        )
        change.replace_where(table, is_expired, None)

    retained_stats = (
        table.read(spark)
        .groupBy("status_code")
        .agg(
            F.count("*").alias("rows_kept"),
            F.min(F.coalesce("timestamp", "landed_at")).alias("oldest_kept"),
        )
    )
    report = join_null_safe(deleted_counts, retained_stats, ["status_code"], "full")
    return report.fillna(0, ["rows_deleted", "rows_kept"])


def reclaimable_space(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the count and total size of retired, staged and superseded files per ``folder``.

    No job deletes these files. Expired and replaced rows use storage and remain readable until
    their retired files are removed. Removal is safe when no job is running or awaiting a retry.
    """
    report, *other_reports = [
        list_files(spark, lake.root, folder).select(
            F.lit(folder).alias("folder"),
            F.count("*").alias("files"),
            F.zeroifnull(F.sum("size_bytes")).alias("size_bytes"),
        )
        for folder in (RETIRED_PREFIX, STAGING_PREFIX, SUPERSEDED_PREFIX)
    ]
    for folder_report in other_reports:
        report = report.union(folder_report)
    return report
