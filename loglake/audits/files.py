"""File-level audits: row counts, unread files, duplicate deliveries and archive reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.keys import (
    ARCHIVE_PREFIX,
    LANDING_PREFIX,
    archive_key,
    original_landing_key,
    is_hidden,
    is_nested,
)
from loglake.functions.status import is_error
from loglake.operators.components import connected_components
from loglake.operators.joins import join_key_aggregates
from loglake.operators.skew import lookup_join, with_group_aggregates
from loglake.schema import LOG_COLUMNS
from loglake.session import materialize
from loglake.sources.objects import Objects


def file_row_accounting(objects: Objects) -> DataFrame:
    """Count the rows read, dropped and kept per file, plus errors and nulls in the kept rows."""
    is_valid = F.col("user_id").isNotNull()
    counts = (
        objects.rows()
        .groupBy(F.col("source_key").alias("object_key"))
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(~is_valid).alias("rows_dropped"),
            F.count_if(is_valid).alias("rows_kept"),
            F.count_if(is_valid & is_error()).alias("error_rows"),
            F.count_if(is_valid & F.isnull("log_id")).alias("null_log_ids"),
            F.count_if(is_valid & F.isnull("timestamp")).alias("null_timestamps"),
            F.count_if(is_valid & F.isnull("status_code")).alias("null_statuses"),
        )
    )
    return (
        objects.listing()
        .select("object_key")
        .join(counts, "object_key", "left")
        .fillna(0)
    )


def unread_landing_objects(
    objects: Objects, landing: str = LANDING_PREFIX
) -> DataFrame:
    """List objects the batch job never reads, with the reason and whether a run archives them."""
    key = F.col("object_key")
    reason = (
        F.when(~key.startswith(landing), "other_prefix")
        .when(~key.endswith(".csv"), "other_extension")
        .when(is_nested(key, landing), "nested")
        .when(is_hidden(key, landing), "hidden")
    )
    unread = objects.listing().where(reason.isNotNull())
    archived_unread = reason.isin("nested", "hidden").alias("archived_unread")
    return unread.select(key, reason.alias("reason"), archived_unread, "size_bytes")


def duplicate_deliveries(landing: Objects, archive: Objects) -> DataFrame:
    """Find non-empty files with identical content across the landing zone and the archive.

    The oldest file is the original, with ties broken by lowest key, then archive before landing.
    Only digests are shuffled, never file contents.
    """
    pending = landing.digests().withColumn("zone", F.lit("landing"))
    archived = archive.digests().withColumn("zone", F.lit("archive"))
    files = materialize(pending.union(archived).where(F.col("size_bytes") > 0))
    sort_key = F.struct("last_modified", "object_key", "zone")
    aggregates = {"copies": F.count("*"), "original": F.min(sort_key)}
    duplicates = with_group_aggregates(files, ["sha256"], aggregates).where(
        F.col("copies") > 1
    )
    return duplicates.select(
        "zone",
        "object_key",
        "sha256",
        "size_bytes",
        "copies",
        F.col("original.object_key").alias("original_key"),
        (sort_key == F.col("original")).alias("is_original"),
    )


def reconcile_archive(
    archived: Objects,
    logs: DataFrame,
    landing: str = LANDING_PREFIX,
    archive: str = ARCHIVE_PREFIX,
) -> DataFrame:
    """Compare each archived file's rows, as a multiset, with the raw rows loaded from it.

    ``verdict`` is ``ok``, ``unread`` (nothing loaded), ``partial`` (missing rows), ``surplus``
    (extra rows, e.g. after a duplicate load) or ``different`` (both missing and extra rows).
    """
    keys = archived.listing().select("object_key")
    source_keys = keys.select(
        original_landing_key("object_key", landing, archive).alias("source_key")
    )
    expected = archived.rows().select(
        F.col("source_key").alias("object_key"),
        *LOG_COLUMNS,
        F.lit(True).alias("in_file")
    )
    loaded = lookup_join(logs, source_keys, ["source_key"], "left_semi").select(
        archive_key("source_key", landing, archive), *LOG_COLUMNS, F.lit(False)
    )
    count_diff = F.col("file_rows") - F.col("loaded_rows")
    counts = (
        expected.union(loaded)
        .groupBy("object_key", *LOG_COLUMNS)
        .agg(
            F.count_if("in_file").alias("file_rows"),
            F.count_if(~F.col("in_file")).alias("loaded_rows"),
        )
        .groupBy("object_key")
        .agg(
            F.sum("file_rows").alias("file_rows"),
            F.sum("loaded_rows").alias("loaded_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
        )
    )
    no_missing_rows = F.col("missing_rows") == 0
    no_surplus_rows = F.col("surplus_rows") == 0
    verdict = (
        F.when(no_missing_rows & no_surplus_rows, "ok")
        .when(F.col("loaded_rows") == 0, "unread")
        .when(no_surplus_rows, "partial")
        .when(no_missing_rows, "surplus")
        .otherwise("different")
    )
    return (
        keys.join(counts, "object_key", "left").fillna(0).withColumn("verdict", verdict)
    )


def swapped_column_files(logs: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find files that were loaded with the ``user_id`` and ``action`` columns swapped.

    A row counts as swapped if its user ID appears in the logs more often as an action. Unlike
    header validation, this also works when the source file is gone or has a misleading header.
    """
    word = F.lower("user_id").alias("word")
    file_counts = materialize(logs.groupBy("source_key", word).count())
    user_counts = file_counts.groupBy("word").agg(F.sum("count").alias("as_user"))
    action_counts = logs.groupBy(F.lower("action").alias("word")).agg(
        F.count("*").alias("as_action")
    )
    actions = user_counts.join(action_counts, "word").where(
        F.col("as_action") > F.col("as_user")
    )
    swapped_count = F.sum(F.when(F.col("as_action").isNotNull(), F.col("count")))
    return (
        join_key_aggregates(file_counts, actions, ["word"], "left")
        .groupBy("source_key")
        .agg(F.sum("count").alias("row_count"), swapped_count.alias("swapped_rows"))
        .where(F.col("swapped_rows") > min_share * F.col("row_count"))
    )


def overlapping_file_groups(logs: DataFrame) -> DataFrame:
    """Group loaded files that share a log ID and timestamp, directly or transitively.

    Each group can be reloaded or deduplicated independently. Its key is its lowest ``source_key``.
    """
    record_keys = ["log_id", "timestamp"]
    occurrences = logs.select(*record_keys, "source_key").dropna()
    # Linking each file to the record's lowest source key gives the same components as all pairs.
    edges = with_group_aggregates(
        occurrences, record_keys, {"least": F.min("source_key")}
    )
    roots = connected_components(edges.select("source_key", "least")).toDF(
        "source_key", "root"
    )

    files = logs.groupBy("source_key").count().join(roots, "source_key", "left")
    files = materialize(files.withColumn("group_key", F.coalesce("root", "source_key")))
    sizes = {"group_files": F.count("*"), "group_rows": F.sum("count")}
    return with_group_aggregates(files, ["group_key"], sizes).select(
        "source_key", "group_key", *sizes
    )
