"""Audits of past runs, based on recorded listings of the landing zone.

Runs are ordered by ``polled_at``, then ``poll_id``. Listings with no matching run are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions.keys import LANDING_PREFIX, is_csv_in
from loglake.functions.times import seconds_between
from loglake.operators.ordering import with_previous_value


def poll_new_files(
    polls: DataFrame, listings: DataFrame, landing: str = LANDING_PREFIX
) -> DataFrame:
    """Report whether each run had pending CSV files, how many, and the longest wait time."""
    is_landing_csv = is_csv_in("object_key", landing)
    listing_stats = listings.groupBy("poll_id").agg(
        F.count_if(is_landing_csv).alias("csv_files"),
        F.sum(F.when(is_landing_csv, F.col("size_bytes"))).alias("csv_bytes"),
        F.count_if(~is_landing_csv).alias("other_objects"),
        F.min(F.when(is_landing_csv, F.col("last_modified"))).alias("oldest"),
    )
    count_cols = ["csv_files", "csv_bytes", "other_objects"]
    return (
        polls.join(listing_stats, "poll_id", "left")
        .fillna(0, count_cols)
        .select(
            "poll_id",
            "polled_at",
            (F.col("csv_files") > 0).alias("has_work"),
            *count_cols,
            seconds_between("oldest", "polled_at").alias("longest_wait_seconds"),
        )
    )


def failed_run_streaks(
    polls: DataFrame, listings: DataFrame, landing: str = LANDING_PREFIX
) -> DataFrame:
    """Find streaks of consecutive failed or killed runs and the peak backlog during each.

    ``recovered_at`` is the time of the next successful run, or null if the streak is ongoing.
    """
    order_cols = ["polled_at", "poll_id"]
    succeeded = F.col("exit_code").eqNullSafe(0)
    # The previous success is the grouping key for a streak and the successful run that ends it.
    runs = with_previous_value(
        polls, [], [*order_cols, "exit_code"], F.when(succeeded, F.col("poll_id"))
    )
    backlog = poll_new_files(polls, listings, landing).drop("polled_at")

    def when_failed(column: str) -> Column:
        return F.when(~succeeded, F.col(column))

    return (
        runs.join(backlog, "poll_id")
        .groupBy("previous")
        .agg(
            F.min_by("poll_id", F.struct(*order_cols)).alias("first_poll_id"),
            F.min("polled_at").alias("first_failed_at"),
            F.max(F.when(succeeded, F.col("polled_at"))).alias("recovered_at"),
            F.count_if(~succeeded).alias("failed_runs"),
            F.count_if(F.isnull("exit_code")).alias("killed_runs"),
            F.max(when_failed("csv_files")).alias("peak_files"),
            F.max(when_failed("csv_bytes")).alias("peak_bytes"),
        )
        .where(F.col("failed_runs") > 0)
        .drop("previous")
    )


def listing_changes(polls: DataFrame, listings: DataFrame) -> DataFrame:
    """List objects ``added``, ``removed``, ``rewritten`` or ``touched`` since the previous run."""
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when((old.etag != new.etag) | (old.size_bytes != new.size_bytes), "rewritten")
        .when(old.last_modified != new.last_modified, "touched")
    )
    changes = _join_previous_listing(_with_previous_run(polls), listings).select(
        "poll_id",
        "object_key",
        change_kind.alias("change_kind"),
        old.size_bytes.alias("old_size"),
        new.size_bytes.alias("new_size"),
    )
    return changes.dropna(subset="change_kind")


def files_left_after_success(
    polls: DataFrame, listings: DataFrame, landing: str = LANDING_PREFIX
) -> DataFrame:
    """Find CSV files that a successful run listed and the next run found unchanged.

    These files should have been archived and are at risk of being loaded again.
    """
    old, new = F.col("old"), F.col("new")
    runs_after_success = _with_previous_run(polls).where(
        F.col("previous.exit_code") == 0
    )
    return (
        _join_previous_listing(
            runs_after_success, listings.where(is_csv_in("object_key", landing))
        )
        .where((old.etag == new.etag) & (old.last_modified == new.last_modified))
        .groupBy("object_key")
        .agg(
            F.count("*").alias("times_left"),
            F.min("old_polled_at").alias("first_left_at"),
            F.max("old_polled_at").alias("last_left_at"),
            F.sum(old.size_bytes).alias("bytes_reread"),
        )
    )


def _with_previous_run(polls: DataFrame) -> DataFrame:
    run_cols = ["polled_at", "poll_id", "exit_code"]
    return with_previous_value(polls, [], run_cols, F.struct(*run_cols))


def _join_previous_listing(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Full outer join each run's listing (``new``) to the previous one (``old``) by object key."""
    version = F.struct("size_bytes", "last_modified", "etag")
    new = listings.join(runs, "poll_id", "left_semi")
    new = new.select("poll_id", "object_key", version.alias("new"))
    old = (
        listings.withColumnRenamed("poll_id", "listed_by")
        .join(runs, F.col("listed_by") == F.col("previous.poll_id"))
        .select(
            "poll_id",
            "object_key",
            version.alias("old"),
            F.col("previous.polled_at").alias("old_polled_at"),
        )
    )
    return old.join(new, ["poll_id", "object_key"], "full")
