"""Incremental ingestion: append each arriving file's rows exactly once, then archive the file."""

from pyspark.sql import DataFrame, SparkSession

from loglake.lake import Lake
from loglake.plans.archiving import move_to_archive, with_archive_key
from loglake.plans.loading import IncrementalLoader
from loglake.session import frees_scratch, is_empty, empty_dataframe, sql_settings
from loglake.sources.csv_logs import (
    list_visible_files,
    stream_landing,
    stream_manifest_logs,
)
from loglake.sources.small_files import estimate_fetch_tasks
from loglake.sources.tables import recover_pending_change
from loglake.streaming.runner import MAX_BYTES_PER_BATCH, drain

# Spark's file stream source looks up and tracks every file in a single thread. Above this many
# small files, stream from a manifest instead.
MAX_TRACKED_FILES = 5_000


@frees_scratch
def ingest_new_files(
    spark: SparkSession, lake: Lake, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Load and archive the visible CSV files in the landing zone, returning one row per file.

    Failures propagate, and the next run resumes from persisted state alone. Only files that were
    present before reading began are archived, so no file is ever archived unread.
    """
    recover_pending_change(spark, lake.processed)
    landing_files = list_visible_files(spark, lake, lake.landing)
    if is_empty(landing_files):
        return empty_dataframe(
            spark, "object_key string, archive_key string, rows_written bigint"
        )

    loader = IncrementalLoader(landing_files, lake)
    num_tasks = estimate_fetch_tasks(landing_files)
    if not num_tasks or landing_files.count() <= MAX_TRACKED_FILES:
        logs = stream_landing(spark, lake, max_bytes_per_batch, num_tasks)
        # Cap the partition count: by default Spark starts a task for every few files, however small.
        with sql_settings(
            spark, {"spark.sql.files.maxPartitionNum": num_tasks} if num_tasks else {}
        ):
            drain(
                logs,
                lake.checkpoint("ingest"),
                lambda batch, _: loader.append_from(batch),
            )
    elif not is_empty(loader.waiting()):
        stream_name = "ingest_listed"
        logs = stream_manifest_logs(
            lake, loader.waiting(), stream_name, max_bytes_per_batch, num_tasks
        )
        drain(logs, lake.checkpoint(stream_name), lambda batch, _: loader.append(batch))
    # The file source tracks files by name and ignores those much older than the newest. Load what
    # it misses: reused names, very late files, and files it saw before they were listed.
    loader.append_rest()
    move_to_archive(landing_files, lake)
    report = with_archive_key(loader.files, lake)
    return report.select("object_key", "archive_key", "rows_written").fillna(0)
