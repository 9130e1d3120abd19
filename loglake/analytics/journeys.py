"""Sessionization, transitions and funnels. A hot user's rows are never sorted in a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.times import MICROS_PER_SECOND, MINUTE, micros_between, utc_date
from loglake.operators.cleaning import clean_timestamped_logs
from loglake.operators.ordering import (
    gap_time_bucket,
    with_previous_value,
    with_run_start,
)
from loglake.operators.skew import (
    find_hot_keys,
    salted_join,
    split_hot_keys,
    with_group_aggregates,
)
from loglake.session import materialize

SESSION_GAP_SECONDS = 30 * MINUTE


def user_sessions(logs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize each user's requests by inactivity gap and flag sessions ending in an error."""
    keys = ["user_id"]
    regular_rows, hot_rows = split_hot_keys(clean_timestamped_logs(logs), keys)
    sessions = _aggregate_sessions(
        with_run_start(
            _aggregate_activity_spans(regular_rows, gap_seconds), keys, gap_seconds
        )
    )
    if hot_rows is None:
        return sessions

    # Actions can be high-cardinality free text, so sessionize hot users by time slot only.
    spans = materialize(_aggregate_activity_spans(hot_rows, gap_seconds))
    slots = spans.groupBy("user_id", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    session_starts = with_run_start(slots, keys, gap_seconds).select(
        "user_id", "slot", "run_start"
    )
    return sessions.union(
        _aggregate_sessions(spans.join(session_starts, ["user_id", "slot"]))
    )


def _aggregate_activity_spans(requests: DataFrame, gap_seconds: int) -> DataFrame:
    return requests.groupBy(
        "user_id", gap_time_bucket("timestamp", gap_seconds), "action"
    ).agg(
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.count("*").alias("requests"),
        F.count_if("is_error").alias("errors"),
        F.max(F.when(F.col("is_error"), F.col("timestamp"))).alias("last_error_at"),
    )


def _aggregate_sessions(spans: DataFrame) -> DataFrame:
    return spans.groupBy("user_id", F.col("run_start").alias("session_start")).agg(
        F.max("last_at").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.count_distinct("action").alias("actions"),
        F.max("last_error_at").eqNullSafe(F.max("last_at")).alias("ended_in_error"),
    )


def action_transitions(
    logs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count action transitions within sessions, split by whether the preceding request failed.

    Duplicate deliveries of a request are counted once.
    """
    order_cols = ["timestamp", "log_id", "action", "is_error"]
    from_cols = ["from_action", "from_error"]
    requests = clean_timestamped_logs(logs).where(F.col("action").isNotNull())
    gap_micros = micros_between("previous.timestamp", "timestamp")
    counts = materialize(
        with_previous_value(
            requests,
            ["user_id"],
            order_cols,
            F.struct("timestamp", "action", "is_error"),
        )
        .where(gap_micros <= gap_seconds * MICROS_PER_SECOND)
        .groupBy(
            F.col("previous.action").alias("from_action"),
            F.col("previous.is_error").alias("from_error"),
            F.col("action").alias("to_action"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    with_total = with_group_aggregates(
        counts, from_cols, {"total": F.sum("transitions")}
    )
    return with_total.select(
        *counts.columns, (F.col("transitions") / F.col("total")).alias("share")
    )


def action_funnel(
    logs: DataFrame, stages: Sequence[str] = ("login", "add_to_cart", "buy")
) -> DataFrame:
    """Count the users per day who complete each funnel stage in order, without an error.

    ``stages`` are lower-case actions. Greedily matching the earliest event after the previous stage
    never rules out a later stage, so only one timestamp per user and day needs to be tracked.
    """
    if not stages:
        raise ValueError("A funnel needs at least one stage.")
    keys = ["event_day", "user_id"]
    successes = clean_timestamped_logs(logs).where(~F.col("is_error"))
    successes = successes.withColumn("event_day", utc_date("timestamp"))

    stage_completions: list[DataFrame] = []
    for action in stages:
        events = successes.where(F.col("action") == action).select(*keys, "timestamp")
        if stage_completions:
            hot_keys = find_hot_keys(events, keys)
            events = salted_join(events, stage_completions[-1], keys, "inner", hot_keys)
            events = events.where(F.col("timestamp") > F.col("reached_at"))
        earliest = events.groupBy(*keys).agg(F.min("timestamp").alias("reached_at"))
        stage_completions.append(materialize(earliest))

    numbered_stages = [
        completions.select("event_day", F.lit(stage_no).alias("stage_no"))
        for stage_no, completions in enumerate(stage_completions, start=1)
    ]
    stage_counts = [
        F.count_if(F.col("stage_no") == index + 1) for index in range(len(stages))
    ]
    grouped_by_day = reduce(DataFrame.union, numbered_stages).groupBy("event_day")
    return (
        grouped_by_day.agg(F.array(*stage_counts).alias("funnel"))
        .select("*", F.posexplode("funnel").alias("index", "users"))
        .select(
            "event_day",
            (F.col("index") + 1).alias("stage_no"),
            F.lit(list(stages))[F.col("index")].alias("action"),
            "users",
            (F.col("users") / F.col("funnel")[0]).alias("conversion"),
        )
    )
