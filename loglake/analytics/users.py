"""User activity and retention metrics. All counts are exact.

Rows are pre-aggregated to one per user and day, week or action, so hot users do not cause skew
when the data is later grouped by user only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.times import utc_date
from loglake.operators.aggregates import most_frequent
from loglake.operators.cleaning import clean_logs, clean_timestamped_logs


def user_activity_summary(logs: DataFrame) -> DataFrame:
    """Return each user's request count, error rate, active period and action with most errors."""
    cleaned = clean_logs(logs)
    error_count = F.sum("errors")
    request_count = F.sum("requests")
    action_stats = (
        cleaned.groupBy("user_id", "action")
        .agg(F.count("*").alias("requests"), F.count_if("is_error").alias("errors"))
        .groupBy("user_id")
        .agg(
            request_count.alias("requests"),
            error_count.alias("errors"),
            (error_count / request_count).alias("error_rate"),
            F.count("action").alias("actions"),
            most_frequent(F.col("action"), F.col("errors")).alias("worst_action"),
        )
    )
    date_stats = cleaned.groupBy("user_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct(utc_date("timestamp")).alias("active_days"),
    )
    return action_stats.join(date_stats, "user_id").select(
        "user_id",
        "requests",
        "errors",
        "error_rate",
        "first_seen",
        "last_seen",
        "active_days",
        "actions",
        "worst_action",
    )


def active_users(logs: DataFrame) -> DataFrame:
    """Count daily active, rolling seven-day active and new users for each day with requests.

    An active day keeps a user in the rolling count until their next active day, up to seven days.
    These intervals never overlap, so they can be summed without double counting.
    """
    day = F.col("day")
    user_days = (
        clean_timestamped_logs(logs)
        .select("user_id", utc_date("timestamp").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy(day)
    intervals = user_days.select(
        day,
        F.least(F.datediff(F.lead(day).over(user_window), day), F.lit(7)).alias("days"),
        F.lag(day).over(user_window).isNull().alias("is_first"),
    )
    is_active_day = F.col("offset") == 0
    user_count = F.col("count")
    return (
        intervals.groupBy("day", "days", "is_first")
        .count()
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add(day, "offset").alias("event_day"))
        .agg(
            F.sum(F.when(is_active_day, user_count)).alias("daily_users"),
            F.sum(user_count).alias("seven_day_users"),
            F.sum(
                F.when(is_active_day & F.col("is_first"), user_count).otherwise(0)
            ).alias("new_users"),
        )
        .where(F.col("daily_users") > 0)
    )


def weekly_retention(logs: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts based on first active week. Weeks start on Monday."""
    week = F.trunc(utc_date("timestamp"), "week").alias("week")
    user_weeks = clean_timestamped_logs(logs).select("user_id", week).distinct()
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("active_users"))
        # Every user is active in their first week, so the maximum count is the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )
