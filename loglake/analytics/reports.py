"""Analytics reports on an exported lake; see :mod:`loglake.sources.datasets`."""

from pyspark.sql import DataFrame, SparkSession

from loglake.analytics import errors, journeys, sketches, users
from loglake.lake import Lake
from loglake.session import new_scratch_folder
from loglake.sources.datasets import read_logs


def hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and error rate by hour and action."""
    return errors.hourly_error_rate(read_logs(spark, data_dir))


def status_action_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request and user counts by action and status, with subtotals."""
    return errors.status_action_rollup(read_logs(spark, data_dir))


def top_failing_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top five actions by error count."""
    return errors.top_failing_actions(read_logs(spark, data_dir))


def server_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages and the number of users affected by each."""
    return errors.server_error_incidents(read_logs(spark, data_dir))


def error_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spikes in each action's hourly error rate relative to the preceding week."""
    return errors.error_rate_anomalies(read_logs(spark, data_dir))


def error_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from each failed request to the next success."""
    return errors.error_recovery_times(read_logs(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's activity, error rate and action with the most errors."""
    return users.user_activity_summary(read_logs(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily active, rolling seven-day active and new user counts."""
    return users.active_users(read_logs(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user retention by weekly cohort."""
    return users.weekly_retention(read_logs(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's sessions, split at inactivity gaps longer than 30 minutes."""
    return journeys.user_sessions(read_logs(spark, data_dir))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transition frequencies between consecutive user actions."""
    return journeys.action_transitions(read_logs(spark, data_dir))


def action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily conversion funnel from login to cart to purchase."""
    return journeys.action_funnel(read_logs(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate users per day, week and month, storing daily sketches in ``lake`` or scratch."""
    lake = lake or Lake(new_scratch_folder(spark).uri())
    daily_sketches = sketches.store_user_sketches(read_logs(spark, data_dir), lake)
    return sketches.approx_active_users(daily_sketches)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 arrival lag by landing date."""
    return sketches.approx_lag_quantiles(read_logs(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users account for at least 1% of all requests or errors."""
    return sketches.approx_heavy_users(read_logs(spark, data_dir))
