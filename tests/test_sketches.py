"""Test that sketch estimates stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from loglake.analytics import reports, sketches
from tests.support import (
    timestamp_at,
    row_multiset,
    rows_by_key,
    make_log,
    make_logs_df,
    read_logs_pandas,
    to_tuples,
)


def test_distinct_users_per_period(spark, export):
    users_by_period = defaultdict(list)
    for row in (
        read_logs_pandas(export).dropna(subset=["user_id", "timestamp"]).itertuples()
    ):
        day = row.timestamp.date()
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in period_starts.items():
            users_by_period[period].append(row.user_id)
    exact = {
        (*period, len(user_ids)): len(set(user_ids))
        for period, user_ids in users_by_period.items()
    }
    estimated = {
        row[:3]: row[3] for row in to_tuples(reports.approx_active_users(spark, export))
    }
    assert estimated.keys() == exact.keys()
    for period, count in exact.items():
        assert abs(estimated[period] - count) <= max(0.03 * count, 1)


def test_daily_sketches_merge_into_weekly_estimate(spark, lake):
    def make_daily_logs(day_offset, *users):
        return make_logs_df(
            spark,
            [
                make_log(timestamp=timestamp_at(days=day_offset), user_id=user)
                for user in users
            ],
        )

    sketches.store_user_sketches(make_daily_logs(0, "", "ann"), lake)
    sketches.store_user_sketches(make_daily_logs(1, "ann"), lake)
    sketches_df = sketches.store_user_sketches(make_daily_logs(1, "ann", "bob"), lake)
    weekly_df = sketches.approx_active_users(sketches_df).where("period_kind = 'week'")
    assert to_tuples(weekly_df) == [("week", date(2024, 1, 1), 4, 3)]


def test_sketch_size_is_bounded_at_high_cardinality(spark, lake):
    logs_df = make_logs_df(spark, [make_log()]).withColumn(
        "user_id", F.expr("explode(sequence(1, 300000))")
    )
    sketches_df = sketches.store_user_sketches(logs_df, lake)
    assert max(map(len, row_multiset(sketches_df, "users"))) < 17_000
    for estimate in row_multiset(
        sketches.approx_active_users(sketches_df), "users_estimate"
    ):
        assert abs(estimate - 300_000) < 9000


def test_lag_quantiles_are_observed_values_within_rank_error(spark, export):
    lags_by_day = defaultdict(list)
    for row in read_logs_pandas(export).dropna(subset="timestamp").itertuples():
        lags_by_day[row.landed_at.date()].append(
            (row.landed_at - row.timestamp) // timedelta(seconds=1)
        )
    actual = to_tuples(reports.approx_lag_quantiles(spark, export))
    assert sorted(row[0] for row in actual) == sorted(lags_by_day)
    for day, count, *estimates in actual:
        lags = sorted(lags_by_day[day])
        assert count == len(lags) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates):
            assert estimate in lags
            assert bisect_right(lags, estimate) >= (quantile - 0.005) * count
            assert bisect_left(lags, estimate) <= (quantile + 0.005) * count


def assert_heavy_users(report_df, measure: str, exact_counts: Counter) -> None:
    total = exact_counts.total()
    measure_df = report_df.where(F.col("measure") == measure)
    actual = rows_by_key(measure_df, "user_id", "rows_estimate", "total_rows")
    assert {
        user for user, count in exact_counts.items() if count >= 0.01 * total
    } <= actual.keys()
    for user, (estimate, total_rows) in actual.items():
        assert total_rows == total and exact_counts[user] >= 0.008 * total
        assert abs(estimate - exact_counts[user]) <= 0.001 * total


def test_heavy_users(spark, export):
    report_df = reports.approx_heavy_users(spark, export)
    logs_pdf = read_logs_pandas(export).dropna(subset="user_id")
    assert_heavy_users(report_df, "requests", Counter(logs_pdf.user_id))
    assert_heavy_users(
        report_df, "errors", Counter(logs_pdf.user_id[logs_pdf.is_error])
    )


def test_heavy_users_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    user_id = (
        F.when(bucket < 333, "a third")
        .when(bucket < 343, "just in")
        .when(bucket < 350, "just out")
        .otherwise(F.col("id").cast("string"))
    )
    logs_df = spark.range(400_000, numPartitions=300).select(
        user_id, F.lit("view"), F.lit(500)
    )
    logs_df = logs_df.toDF("user_id", "action", "status_code")
    assert_heavy_users(
        sketches.approx_heavy_users(logs_df), "errors", row_multiset(logs_df, "user_id")
    )
