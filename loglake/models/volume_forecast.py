"""Forecast next week's hourly log volume for capacity planning and missing data detection.

The forecast is a weekly level multiplied by an hour-of-week seasonal profile. Spark aggregates the
logs, so the fit uses one count per hour regardless of input size. The full history is used, with
exponentially decaying weights.
"""

from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.times import HOUR, as_utc, timestamp_literal, seconds_between
from loglake.session import materialize

WEEK_HOURS = 168
# Fraction of the weekly trend that is extrapolated.
_TREND_DAMPING = 0.8
_HALF_LIFE_WEEKS = 8
# Ridge penalty, in squared weeks, that shrinks the trend slope towards zero.
_TREND_PRIOR = 0.5
_FITTING_PASSES = 20


def forecast_hourly_volume(logs: DataFrame, start: date | datetime) -> DataFrame:
    """Forecast the 168 hours from ``start`` using all earlier history.

    Each hour also includes its actual count, where ``logs`` cover it, and the prior week's count.
    """
    start = as_utc(start)
    hour = F.col("hour")
    counts = materialize(
        logs.where(F.col("timestamp") < timestamp_literal(start + timedelta(weeks=1)))
        .groupBy(
            F.floor(
                seconds_between(timestamp_literal(start), "timestamp") / HOUR
            ).alias("hour")
        )
        .count()
    )
    history = counts.where(hour < 0).toArrow()
    forecast = F.lit(
        forecast_next_week(
            history["hour"].to_numpy(), history["count"].to_numpy()
        ).tolist()
    )

    hours = logs.sparkSession.range(1).select(
        F.posexplode(forecast).alias("hour", "forecast_rows")
    )
    actual = counts.toDF("hour", "actual_rows")
    last_week = counts.select(hour + WEEK_HOURS, "count").toDF("hour", "last_week_rows")
    hour_start = F.timestamp_seconds(
        F.unix_seconds(timestamp_literal(start)) + hour * HOUR
    )
    return (
        hours.join(actual, "hour", "left")
        .join(last_week, "hour", "left")
        .fillna(0)
        .select(
            hour_start.alias("hour_start"),
            "actual_rows",
            "last_week_rows",
            "forecast_rows",
        )
    )


def forecast_next_week(hours: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Forecast hours 0 to 167 from counts at negative offsets, treating empty weeks as missing."""
    if not counts.any():
        return np.zeros(WEEK_HOURS)
    week_numbers, week_idx = np.unique(
        hours[counts > 0] // WEEK_HOURS, return_inverse=True
    )
    counts_by_week = np.zeros((len(week_numbers), WEEK_HOURS))
    counts_by_week[week_idx, hours[counts > 0] % WEEK_HOURS] = counts[counts > 0]
    decay = 0.5 ** ((week_numbers[-1] - week_numbers) / _HALF_LIFE_WEEKS)[:, None]
    weights = decay * _logging_started_mask(decay * counts_by_week)

    profile = np.full(WEEK_HOURS, 1 / WEEK_HOURS)
    for _ in range(_FITTING_PASSES):
        coverage = weights @ profile
        levels = _safe_divide((weights * counts_by_week).sum(axis=1), coverage)
        profile = _fit_weekly_profile(counts_by_week, weights, levels)
    return _forecast_next_level(week_numbers, levels, coverage) * profile


def _logging_started_mask(counts_by_week: np.ndarray) -> np.ndarray:
    """Return 1 once cumulative volume reaches half a typical day; near 0 for sparse days before."""
    daily_counts = counts_by_week.reshape(-1, 24).sum(axis=1)
    cumulative = np.cumsum(daily_counts) / np.average(
        daily_counts, weights=np.sqrt(daily_counts)
    )
    return np.repeat(np.minimum(2 * cumulative, 1) ** 4, 24).reshape(
        counts_by_week.shape
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )


def _forecast_next_level(
    week_numbers: np.ndarray, levels: np.ndarray, weights: np.ndarray
) -> float:
    mean_week = np.average(week_numbers, weights=weights)
    mean_level = np.average(levels, weights=weights)
    offsets = week_numbers - mean_week
    slope = (
        weights
        @ (offsets * (levels - mean_level))
        / (weights @ offsets**2 + _TREND_PRIOR)
    )
    return max(mean_level + _TREND_DAMPING * slope * (offsets[-1] + 1), 0)


def _fit_weekly_profile(
    counts_by_week: np.ndarray, weights: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Estimate each hour's share of weekly volume.

    The product of day-of-week and hour-of-day shares is smooth but misses interactions, such as a
    job that runs on Monday nights. Empirical hourly shares capture those but are noisy. They are
    shrunk towards the product, and get weight only to the extent that the difference exceeds
    week-to-week noise and there are enough weeks to compare. Unobserved weekdays are imputed with
    the average day.
    """
    weight_sums = weights.sum(axis=0)
    exposure = levels @ weights
    empirical = _safe_divide((weights * counts_by_week).sum(axis=0), exposure)
    coverage = np.minimum(weight_sums, 1).reshape(7, 24)
    average_day = np.average(empirical.reshape(7, 24), axis=0, weights=coverage)
    imputed = coverage * empirical.reshape(7, 24) + (1 - coverage) * average_day
    smoothed = (
        np.outer(imputed.sum(axis=1), imputed.sum(axis=0)).ravel() / imputed.sum()
    )

    dof = weight_sums - _safe_divide((weights**2).sum(axis=0), weight_sums)
    variance = (
        weights * (counts_by_week - np.outer(levels, empirical)) ** 2
    ).sum() / max(dof.sum(), 1)
    noise_var = variance * (weights**2).sum(axis=0).mean() / np.mean(exposure**2)
    mse = np.mean((imputed.ravel() - smoothed) ** 2)
    empirical_weight = (1 - noise_var / mse if mse > noise_var else 0) * np.minimum(
        dof, 1
    )
    profile = smoothed + empirical_weight * (imputed.ravel() - smoothed)
    return profile / profile.sum()
