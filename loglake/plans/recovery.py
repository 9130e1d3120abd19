"""Recover a lake after a failed run and audit the state of its files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.lake import Lake
from loglake.plans.archiving import (
    compare_with_archive,
    inspect_archived,
    move_to_archive,
)
from loglake.plans.loading import IncrementalLoader, with_rows_written
from loglake.session import frees_scratch, materialize
from loglake.sources.csv_logs import list_visible_files
from loglake.sources.manifests import map_files
from loglake.sources.tables import recover_pending_change


def plan_recovery(spark: SparkSession, lake: Lake) -> DataFrame:
    """Determine the recovery action for each landing file without modifying the lake.

    ``remedy`` is the first that applies: ``conflict`` (its archive key has different content and
    needs manual resolution), ``load`` (its rows are not in the table), ``delete`` (it is already
    archived and only the original needs removing) or ``archive``.
    """
    files = materialize(
        compare_with_archive(list_visible_files(spark, lake, lake.landing), lake)
    )
    recovery_action = (
        F.when(F.col("archive_holds") == "other", "conflict")
        .when(F.col("rows_written").isNull(), "load")
        .when(F.col("archive_holds") == "same", "delete")
        .otherwise("archive")
    )
    return with_rows_written(files, lake, ask_table=True).select(
        "object_key", "size_bytes", "last_modified", recovery_action.alias("remedy")
    )


@frees_scratch
def recover_lake_state(spark: SparkSession, lake: Lake) -> DataFrame:
    """Apply the plan from :func:`plan_recovery`: load missing files, then finish archiving.

    Conflicting files stay in the landing zone. The operation is idempotent.
    """
    root, recovery_action = lake.root, F.col("remedy")
    recover_pending_change(spark, lake.processed)
    plan = materialize(plan_recovery(spark, lake))
    loader = IncrementalLoader(plan.where(recovery_action == "load"), lake)
    loader.append_rest()
    move_to_archive(plan.where(recovery_action != "conflict"), lake)

    files = loader.files.unionByName(
        plan.where(recovery_action != "load"), allowMissingColumns=True
    )
    report = files.select(
        "object_key", "remedy", F.zeroifnull("rows_written").alias("rows_added")
    )

    def check_in_landing(file: dict) -> dict:
        return {"in_landing": root.exists(file["object_key"])}

    return materialize(map_files(report, root, check_in_landing, "in_landing boolean"))


def trace_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Return the processed row counts and archive checksum for each landing key in a manifest.

    Counts come directly from the processed table, so they can be used to verify the loads table.
    """
    row_counts = (
        lake.processed.read(files.sparkSession)
        .groupBy(F.col("source_key").alias("object_key"))
        .agg(
            F.count("*").alias("rows_in_table"),
            F.count_if("is_error").alias("error_rows"),
        )
    )
    files_with_counts = (
        files.select("object_key").join(row_counts, "object_key", "left").fillna(0)
    )
    return inspect_archived(files_with_counts, lake).select(
        *files_with_counts.columns, "in_landing", "sha256"
    )
