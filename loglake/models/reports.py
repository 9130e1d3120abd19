"""Entry points that run the models on an exported lake; see :mod:`loglake.sources.datasets`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loglake.functions.keys import is_batch_input, is_csv_in
from loglake.models import (
    column_roles,
    request_errors,
    unusual_days,
    user_clusters,
    volume_forecast,
)
from loglake.sources.datasets import read_landing, read_logs

# By default, models train on data before this date and predict from this date onward.
DEFAULT_CUTOFF = date(2024, 1, 8)


def predict_request_errors(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the error probability of each request at or after the cutoff."""
    return request_errors.predict_request_errors(read_logs(spark, data_dir), cutoff)


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly log volume for the week starting at the cutoff."""
    return volume_forecast.forecast_hourly_volume(read_logs(spark, data_dir), cutoff)


def cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four clusters by their action distribution."""
    return user_clusters.cluster_users(read_logs(spark, data_dir))


def unusual_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all user-days by their deviation from the user's baseline."""
    return unusual_days.unusual_user_days(read_logs(spark, data_dir))


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column mapping of pending files with a missing or changed header."""
    profiles = column_roles.learn_column_profiles(read_logs(spark, data_dir))
    pending_files = read_landing(spark, data_dir).where(is_csv_in("object_key"))
    return column_roles.infer_column_roles(pending_files, profiles)


def scan_logs_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch job's input, inferring renamed and unnamed columns from their values."""
    profiles = column_roles.learn_column_profiles(read_logs(spark, data_dir))
    batch_input = read_landing(spark, data_dir).where(is_batch_input("object_key"))
    return column_roles.scan_logs_by_content(batch_input, profiles)
