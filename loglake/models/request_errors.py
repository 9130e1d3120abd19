"""Predict the probability that a request fails, using only data available before it.

Errors depend on the action and the user, and they cluster during retries and outages. The model is
a logistic regression with one feature group for each of these causes.
"""

from dataclasses import dataclass
from datetime import date, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.status import is_server_error
from loglake.functions.times import (
    DAY,
    MINUTE,
    timestamp_literal,
    seconds_between,
    time_slot,
)
from loglake.operators.cleaning import clean_timestamped_logs
from loglake.operators.ordering import with_previous_value
from loglake.operators.skew import lookup_join, split_hot_keys
from loglake.session import frees_scratch, materialize

# Pseudo-counts, in requests, for smoothing each rate towards its prior.
_ACTION_PRIOR_REQUESTS = 30
_USER_PRIOR_REQUESTS = 40
_OUTAGE_PRIOR_REQUESTS = 2
_OUTAGE_MINUTES = {"outage_now": 3, "outage_lately": 20}
_RETRY_SECONDS = 5 * MINUTE
# L2 regularization strength, expressed as an equivalent number of requests.
_WEIGHT_PRIOR_REQUESTS = 1.0
_MAX_NEWTON_STEPS = 50
# Convergence threshold on a step's expected log-likelihood gain per request.
_TOLERANCE = 1e-6

_FEATURES = ["action_odds", "user_odds", "after_error", "retry", *_OUTAGE_MINUTES]


@dataclass(frozen=True)
class ErrorModel:
    """Logistic regression intercept and feature weights."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


@frees_scratch
def predict_request_errors(logs: DataFrame, cutoff: date | datetime) -> DataFrame:
    """Train on requests before ``cutoff`` and predict ``error_probability`` for the rest."""
    requests = clean_timestamped_logs(logs).where(F.col("status_code").isNotNull())
    is_train = F.col("timestamp") < timestamp_literal(cutoff)
    features_df = materialize(with_features(requests, is_train))
    model = fit(features_df.where(is_train))
    probability = model.probability().alias("error_probability")
    test_df = features_df.where(~is_train)
    return test_df.select(
        "log_id", "timestamp", "user_id", "action", "is_error", probability
    )


def fit(features_df: DataFrame) -> ErrorModel:
    """Fit the model to the output of :func:`with_features` using Newton's method.

    Each iteration aggregates the gradient and Hessian in a single pass over the data.
    """
    inputs = [F.lit(1.0), *map(F.col, _FEATURES)]
    row_idx, col_idx = np.triu_indices(len(inputs))
    prob = F.col("chance")
    l2_penalty = _WEIGHT_PRIOR_REQUESTS * np.eye(len(inputs))
    gradient_terms = [
        (prob - F.col("is_error").cast("double")) * value for value in inputs
    ]
    hessian_terms = [
        prob * (1 - prob) * inputs[i] * inputs[j] for i, j in zip(row_idx, col_idx)
    ]
    sums = [
        F.zeroifnull(F.sum(term))
        for term in [F.lit(1.0), *gradient_terms, *hessian_terms]
    ]

    def build_model(weights: np.ndarray) -> ErrorModel:
        return ErrorModel(float(weights[0]), dict(zip(_FEATURES, weights[1:].tolist())))

    weights = np.zeros(len(inputs))
    for _ in range(_MAX_NEWTON_STEPS):
        scored_df = features_df.withColumn("chance", build_model(weights).probability())
        request_count, *totals = scored_df.select(*sums).first()
        gradient = totals[: len(inputs)] + l2_penalty @ weights
        hessian = np.zeros_like(l2_penalty)
        hessian[row_idx, col_idx] = hessian[col_idx, row_idx] = totals[len(inputs) :]
        step = np.linalg.solve(hessian + l2_penalty, gradient)
        weights -= step
        if step @ gradient <= _TOLERANCE * request_count:
            return build_model(weights)
    raise RuntimeError(f"The fit did not settle in {_MAX_NEWTON_STEPS} steps.")


def with_features(requests: DataFrame, is_train: Column) -> DataFrame:
    """Add features computed from earlier rows only, except for rates fitted on ``is_train`` rows.

    The input is read once, and rows of users that are not hot keys are shuffled once.
    """
    columns = ["log_id", "timestamp", "user_id", "action", "is_error"]
    requests = materialize(requests.select(*columns, "status_code")).withColumns(
        {
            "action_id": F.xxhash64("action"),
            "day": time_slot("timestamp", DAY),
            "minute": time_slot("timestamp", MINUTE),
        }
    )
    train_df = requests.where(is_train)
    base_rate = train_df.select(
        (F.count_if("is_error") + 0.5) / (F.count("*") + 1)
    ).first()[0]

    non_hot_df, hot_df = split_hot_keys(requests, ["user_id"])
    features_df = _with_windowed_user_features(non_hot_df, base_rate)
    if hot_df is not None:
        features_df = features_df.unionByName(
            _with_hot_user_features(hot_df, base_rate)
        )
    for rates in (
        _compute_action_odds(train_df, base_rate),
        _compute_outage_features(requests),
    ):
        features_df = lookup_join(
            features_df, materialize(rates), rates.columns[:1], "left"
        )
    failed_action = F.col("failed_action_id")
    features_df = features_df.withColumns(
        {
            "after_error": failed_action.isNotNull().cast("double"),
            "retry": (failed_action == F.col("action_id")).cast("double"),
        }
    )
    return features_df.fillna(0.0, _FEATURES).select(*columns, *_FEATURES)


def _compute_action_odds(train_df: DataFrame, base_rate: float) -> DataFrame:
    """Compute each action's smoothed log odds ratio of failure against the base rate."""
    log_odds = _smoothed_log_odds_ratio(
        F.count_if("is_error"), F.count("*"), base_rate, _ACTION_PRIOR_REQUESTS
    )
    return train_df.groupBy("action_id").agg(log_odds.alias("action_odds"))


def _with_windowed_user_features(requests: DataFrame, base_rate: float) -> DataFrame:
    """Add ``user_odds`` and ``failed_action_id`` in one pass, using windows partitioned by user."""
    by_user = Window.partitionBy("user_id")
    frame = (Window.unboundedPreceding, -1)
    history_window = by_user.orderBy("day").rangeBetween(*frame)
    errors = F.count_if("is_error").over(history_window)
    total = F.count("*").over(history_window)
    event = F.struct(
        "timestamp", F.when(F.col("is_error"), F.col("action_id")).alias("failed")
    )
    previous = F.max(event).over(
        by_user.orderBy(F.unix_micros("timestamp")).rangeBetween(*frame)
    )
    is_recent = seconds_between(previous["timestamp"], "timestamp") <= _RETRY_SECONDS
    return requests.withColumns(
        {
            "user_odds": _smoothed_log_odds_ratio(
                errors, total, base_rate, _USER_PRIOR_REQUESTS
            ),
            "failed_action_id": F.when(is_recent, previous["failed"]),
        }
    )


def _with_hot_user_features(requests: DataFrame, base_rate: float) -> DataFrame:
    """Add the user features via joins for hot users with too many requests to sort in one task."""
    user_odds = materialize(_compute_user_odds(requests, base_rate))
    failures = materialize(_recent_failures(requests))
    requests = lookup_join(requests, user_odds, ["user_id", "day"], "left")
    return lookup_join(requests, failures, ["user_id", "timestamp"], "left")


def _compute_user_odds(requests: DataFrame, base_rate: float) -> DataFrame:
    """Compute the smoothed log odds ratio of failure per user and day, from earlier days only."""
    daily_counts = requests.groupBy("user_id", "day").agg(
        F.count("*").alias("requests"), F.count_if("is_error").alias("errors")
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    history_window = by_day.rowsBetween(Window.unboundedPreceding, -1)
    errors = F.sum("errors").over(history_window)
    total = F.sum("requests").over(history_window)
    log_odds = _smoothed_log_odds_ratio(errors, total, base_rate, _USER_PRIOR_REQUESTS)
    return daily_counts.select("user_id", "day", log_odds.alias("user_odds"))


def _compute_outage_features(requests: DataFrame) -> DataFrame:
    """Compute per-minute server error rates across all users over the preceding minutes."""
    minute_counts = requests.groupBy("minute").agg(
        F.count("*").alias("requests"), F.count_if(is_server_error()).alias("errors")
    )
    lags = F.explode(F.sequence(F.lit(1), F.lit(max(_OUTAGE_MINUTES.values()))))

    def trailing_error_rate(minutes: int) -> Column:
        in_window = F.col("age") <= minutes
        total = F.sum(F.when(in_window, F.col("requests"))) + _OUTAGE_PRIOR_REQUESTS
        return F.sum(F.when(in_window, F.col("errors"))) / total

    return (
        minute_counts.withColumn("age", lags)
        .groupBy((F.col("minute") + F.col("age")).alias("minute"))
        .agg(
            *[
                trailing_error_rate(span).alias(name)
                for name, span in _OUTAGE_MINUTES.items()
            ]
        )
    )


def _recent_failures(requests: DataFrame) -> DataFrame:
    """Return the failed action for each user and timestamp that closely follows a failure."""
    failed_action = F.max(F.when(F.col("is_error"), F.col("action_id"))).alias(
        "failed_action_id"
    )
    event = F.struct("timestamp", "failed_action_id")
    return (
        with_previous_value(
            requests, ["user_id"], ["timestamp"], event, merged=[failed_action]
        )
        .where(seconds_between("previous.timestamp", "timestamp") <= _RETRY_SECONDS)
        .select("user_id", "timestamp", "previous.failed_action_id")
        .where(F.col("failed_action_id").isNotNull())
    )


def _smoothed_log_odds_ratio(
    errors: Column, requests: Column, prior: float, prior_requests: int
) -> Column:
    errors = F.coalesce(errors, F.lit(0))
    requests = F.coalesce(requests, F.lit(0))
    rate = (errors + prior * prior_requests) / (requests + prior_requests)
    return _log_odds(rate) - _log_odds(F.lit(prior))


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
