"""Evaluate the models on held-out data and synthetic test cases."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loglake.functions.times import as_utc, timestamp_literal
from loglake.models import column_roles, reports
from loglake.models.reports import DEFAULT_CUTOFF
from loglake.models.request_errors import predict_request_errors
from loglake.models.unusual_days import unusual_user_days
from loglake.models.user_clusters import cluster_users
from loglake.models.volume_forecast import forecast_hourly_volume, forecast_next_week
from loglake.schema import LOG_COLUMNS
from loglake.sources.datasets import read_logs
from loglake.sources.objects import ExportedObjects
from tests.support import (
    HEADER,
    timestamp_at,
    row_multiset,
    make_df,
    rows_by_key,
    make_log,
    make_logs_df,
    read_logs_pandas,
    to_tuples,
)


def labelled_requests(data_dir):
    return read_logs_pandas(data_dir).dropna(
        subset=["user_id", "timestamp", "status_code"]
    )


@pytest.fixture
def sample_logs(spark, data_root):
    return read_logs(spark, f"{data_root}/sf0.01")


def test_every_held_out_request_gets_a_probability(spark, export):
    scored_df = reports.predict_request_errors(spark, export)
    requests_pdf = labelled_requests(export)
    test_pdf = requests_pdf[requests_pdf.timestamp >= as_utc(DEFAULT_CUTOFF)][
        scored_df.columns[:-1]
    ]
    assert row_multiset(scored_df.drop("error_probability")) == Counter(
        test_pdf.itertuples(index=False)
    )
    assert all(
        0 <= probability <= 1
        for probability in row_multiset(scored_df, "error_probability")
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_error_predictions_beat_per_action_error_rate_baseline(spark, data_root, scale):
    requests_pdf = labelled_requests(data_root / scale)
    train_pdf = requests_pdf[requests_pdf.timestamp < as_utc(DEFAULT_CUTOFF)]
    scored_pdf = (
        reports.predict_request_errors(spark, f"{data_root}/{scale}")
        .toArrow()
        .to_pandas()
    )
    baseline = scored_pdf.action.map(
        train_pdf.groupby("action").is_error.mean()
    ).fillna(train_pdf.is_error.mean())

    def brier_score(predicted):
        return ((predicted - scored_pdf.is_error) ** 2).mean()

    assert brier_score(scored_pdf.error_probability) < 0.95 * brier_score(baseline)


def test_rare_action_keeps_its_error_rate_and_input_is_scanned_once(spark):
    rare_rows = [
        make_log(action="rare", status_code=500, user_id=str(i)) for i in range(3)
    ]
    test_rows = [
        make_log(action=action, timestamp=timestamp_at(days=9))
        for action in ("rare", "unseen")
    ]
    row_id = F.col("number")
    common_df = make_logs_df(spark, [make_log()]).withColumn(
        "number", F.expr("explode(sequence(1, 40000))")
    )
    is_error = F.when(row_id % 2 == 0, row_id % 10 == 0).otherwise(row_id % 50 == 1)
    overrides = {
        "action": (row_id % 2).cast("string"),
        "status_code": 200 + 300 * is_error.cast("int"),
    }
    logs_df = (
        common_df.withColumns(overrides)
        .drop("number")
        .union(make_logs_df(spark, rare_rows + test_rows))
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    scored_df = predict_request_errors(
        logs_df.mapInArrow(count_rows, logs_df.schema), DEFAULT_CUTOFF
    )
    probabilities = rows_by_key(scored_df, "action", "error_probability")
    assert probabilities["rare"] > 1.3 * probabilities["unseen"]
    assert rows_read.value == 40_005


def test_predictions_use_only_strictly_earlier_rows(spark, sample_logs):
    prediction_ts = timestamp_literal(timestamp_at(days=9, hours=12))
    request_df = make_logs_df(spark, [make_log(user_id="svc-sync")])
    prior_ts = timestamp_literal(timestamp_at(days=9, hours=12, microseconds=-1))
    failure_df = request_df.withColumns(
        {"timestamp": prior_ts, "status_code": F.lit(500)}
    )
    logs_df = sample_logs.union(failure_df).union(
        request_df.withColumn("timestamp", prediction_ts)
    )
    status = F.col("status_code")
    perturbed_status = F.when(
        (F.col("timestamp") >= prediction_ts) & status.isNotNull(), 503
    ).otherwise(status)

    def predict_probabilities(df):
        scored_df = predict_request_errors(df, DEFAULT_CUTOFF).where(
            F.col("timestamp") <= prediction_ts
        )
        scored_df = scored_df.where(~F.col("log_id").eqNullSafe("neighbour"))
        return sorted(row_multiset(scored_df, "error_probability").elements())

    concurrent_df = request_df.withColumns(
        {"timestamp": prediction_ts, "log_id": F.lit("neighbour")}
    )
    concurrent_df = concurrent_df.withColumn(
        "action", F.explode(F.lit(list("abcdefgh")))
    )
    actual = predict_probabilities(
        logs_df.union(concurrent_df).withColumn("status_code", perturbed_status)
    )
    assert actual == pytest.approx(predict_probabilities(logs_df), abs=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, data_root, scale
):
    logs_df = read_logs(spark, f"{data_root}/{scale}")
    forecast_df = forecast_hourly_volume(logs_df, DEFAULT_CUTOFF)
    _, actual, last_week, predicted = map(np.array, zip(*to_tuples(forecast_df)))
    assert np.mean((predicted - actual) ** 2) < 0.9 * np.mean((last_week - actual) ** 2)

    train_df = logs_df.where(F.col("timestamp") < timestamp_literal(DEFAULT_CUTOFF))
    train_only_forecast_df = forecast_hourly_volume(train_df, DEFAULT_CUTOFF)
    assert row_multiset(
        train_only_forecast_df, "hour_start", "forecast_rows"
    ) == row_multiset(forecast_df, "hour_start", "forecast_rows")


def test_forecast_covers_every_hour_with_exact_counts(spark, export):
    counts = Counter(read_logs_pandas(export).timestamp.dt.floor("h"))
    forecast_df = reports.forecast_hourly_volume(spark, export)
    hours = [timestamp_at(days=7, hours=hour) for hour in range(168)]
    assert rows_by_key(forecast_df, "hour_start", "actual_rows", "last_week_rows") == {
        hour: (counts.get(hour, 0), counts.get(hour - timedelta(weeks=1), 0))
        for hour in hours
    }
    assert all(
        0 <= volume < float("inf")
        for volume in row_multiset(forecast_df, "forecast_rows")
    )


def test_forecast_preserves_weekly_spike_and_ignores_early_outliers():
    weekly_pattern = np.full(168, 100.0)
    weekly_pattern[3] = 5000
    history = np.concatenate([[1], np.zeros(2 * 168 - 1), np.tile(weekly_pattern, 4)])
    assert forecast_from(history) == pytest.approx(weekly_pattern)


def forecast_from(history):
    return forecast_next_week(np.arange(-len(history), 0), np.asarray(history))


def test_forecast_learns_from_old_weeks_partial_weeks_and_trend():
    for hours in (12 * 168, 168 + 3 * 24):
        history = np.full(hours, 100.0)
        assert forecast_from(history) == pytest.approx(100)
        history[5] = 900
        assert forecast_from(history)[(5 - hours) % 168] > 102
    assert forecast_from(np.full(48, 100.0)) == pytest.approx(100)
    assert 400 < forecast_from(np.repeat([20.0, 100, 200, 300, 400], 168)).mean() < 500


def test_clusters_are_a_converged_kmeans_solution(spark, export):
    logs_pdf = read_logs_pandas(export).dropna(subset=["user_id", "action"])
    counts = logs_pdf.groupby(["user_id", "action"]).size().unstack(fill_value=0)
    top_actions = sorted(counts, key=lambda action: (-counts[action].sum(), action))[
        :10
    ]
    totals = counts.sum(axis=1)
    clusters_pdf = (
        reports.cluster_users(spark, export).toArrow().to_pandas().set_index("user_id")
    )
    assert clusters_pdf.requests.to_dict() == totals[totals >= 10].to_dict()
    if clusters_pdf.empty:
        return

    features = counts[top_actions].div(totals, axis=0).loc[clusters_pdf.index]
    centroids = features.groupby(clusters_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)
    assert clusters_pdf.distance.values == pytest.approx(
        distances[range(len(clusters_pdf)), clusters_pdf.cluster_id]
    )
    assert np.mean(clusters_pdf.distance <= distances.min(axis=1) + 1e-9) >= 0.99


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_each_distinct_user_profile_gets_a_cluster_even_if_rare(spark, kinds):
    user_actions = ["view"] * 300 + ["buy", "login", "sync"][: kinds - 1]
    rows = [
        make_log(user_id=str(i), action=action) for i, action in enumerate(user_actions)
    ]
    clusters_df = cluster_users(make_logs_df(spark, rows * 10))
    assert sorted(row_multiset(clusters_df, "cluster_id").values()) == [1] * (
        kinds - 1
    ) + [300]
    assert set(row_multiset(clusters_df, "distance")) == {0}


def test_empty_cluster_raises_after_max_restarts(spark, monkeypatch):
    monkeypatch.setattr("loglake.models.user_clusters._MAX_RESTARTS", 2)
    monkeypatch.setattr("pyspark.ml.clustering.KMeansSummary.clusterSizes", [2, 0])
    rows = [make_log(user_id=action, action=action) for action in ("view", "buy")]
    with pytest.raises(RuntimeError, match="2 starts left one of 2 clusters empty"):
        cluster_users(make_logs_df(spark, rows * 10))


def test_injected_anomalies_rank_as_most_unusual_days(spark):
    rng = random.Random(0)
    anomalies = {
        "flood": ("volume", {"count": 400}),
        "silent": ("volume", {"count": 0}),
        "night owl": ("hours", {"hours": (0, 4)}),
        "scraper": ("actions", {"actions": ["export"]}),
        "broken": ("errors", {"failing": 0.9}),
    }

    def generate_daily_logs(
        user,
        day,
        count=None,
        hours=(9, 17),
        actions=("view", "buy", None),
        failing=0.05,
    ):
        for _ in range(rng.randint(15, 30) if count is None else count):
            event_time = timestamp_at(days=day, hours=rng.uniform(*hours))
            status = 500 if rng.random() < failing else 200
            yield make_log(
                user_id=user,
                timestamp=event_time,
                action=rng.choice(actions),
                status_code=status,
            )

    rows = [
        make_log(user_id="user 0", timestamp=timestamp_at(days=-19_000)),
        make_log(timestamp=None),
    ]
    for day in range(20):
        for user in [*anomalies, *(f"user {number}" for number in range(30))]:
            overrides = anomalies[user][1] if day == 9 and user in anomalies else {}
            rows += generate_daily_logs(user, day, **overrides)
        rows += generate_daily_logs(
            "nightly export", day, count=200, hours=(0, 4), actions=["export"]
        )

    top_anomalies_df = unusual_user_days(make_logs_df(spark, rows)).where(
        F.col("position") <= len(anomalies)
    )
    assert rows_by_key(top_anomalies_df, "user_id", "event_day", "reason") == {
        user: (timestamp_at(days=9).date(), reason)
        for user, (reason, _) in anomalies.items()
    }

    outage_date = timestamp_at(days=15).date()
    rows = [
        row
        for row in rows
        if not row["timestamp"] or row["timestamp"].date() != outage_date
    ]
    rows += [
        *generate_daily_logs("user 1", 15, count=1),
        *generate_daily_logs("newcomer", 4, count=900, actions=["probe"]),
    ]
    user_days_df = unusual_user_days(make_logs_df(spark, rows))
    (new_user_row,) = user_days_df.where("user_id = 'newcomer'").collect()
    assert new_user_row.short_history and new_user_row.score > 4
    outage_rows = user_days_df.where(F.col("event_day") == outage_date).collect()
    assert len(outage_rows) == 36
    assert all(
        row.quiet_date and row.reason == "volume" and row.score > 3
        for row in outage_rows
    )


def test_every_user_day_is_ranked_by_a_finite_score(spark, export):
    user_days_df = reports.unusual_user_days(spark, export)
    requests_pdf = read_logs_pandas(export).dropna(subset=["user_id", "timestamp"])
    active_days = row_multiset(
        user_days_df.where("requests > 0"), "user_id", "event_day", "requests"
    )
    expected_counts = Counter(zip(requests_pdf.user_id, requests_pdf.timestamp.dt.date))
    assert active_days == {
        (*user_day, count): 1 for user_day, count in expected_counts.items()
    }
    scores = rows_by_key(user_days_df, "position", "score")
    ranked_scores = [scores[position] for position in range(1, len(scores) + 1)]
    assert (
        ranked_scores == sorted(ranked_scores, reverse=True)
        and np.isfinite(ranked_scores).all()
    )


def test_roles_are_inferred_for_unseen_files_with_shuffled_columns(
    spark, data_root, sample_logs
):
    contents = pd.read_parquet(data_root / "sf0.01/landing_objects.parquet").content
    rng, files, expected_roles = random.Random(0), [], {}
    for file_id, content in enumerate(contents[contents.str.startswith(HEADER + "\n")]):
        complete_lines = [line for line in content.splitlines() if line.count(",") == 4]
        rows = [[*line.split(","), "eu-west"] for line in complete_lines]
        column_order = rng.sample(range(6), k=rng.choice([4, 5, 6]))
        lines = [",".join(row[index] for index in column_order) for row in rows[1:]]
        if lines:
            header = rng.choice([[], [",".join("abcdef"[: len(column_order)])]])
            files.append((str(file_id), timestamp_at(), "\n".join(header + lines)))
            roles = [[*LOG_COLUMNS, None][index] for index in column_order]
            expected_roles |= {
                (str(file_id), position): role
                for position, role in enumerate(roles, start=1)
            }

    objects_df = make_df(
        spark, files, "object_key string, last_modified timestamp, content string"
    )
    profiles = column_roles.learn_column_profiles(sample_logs)
    inferred_df = column_roles.infer_column_roles(ExportedObjects(objects_df), profiles)
    actual_roles = {
        row[:2]: row[2]
        for row in row_multiset(inferred_df, "object_key", "position", "role")
    }
    assert actual_roles.keys() == expected_roles.keys()
    assert (
        np.mean(
            [actual_roles[column] == role for column, role in expected_roles.items()]
        )
        > 0.98
    )


def test_scan_returns_same_rows_for_any_column_layout(spark, sample_logs):
    rows = [
        (
            f"{7919**number % 16**16:016x}",
            timestamp_at(minutes=number),
            f"u{number:08}",
            "view",
            200 + number,
        )
        for number in range(5, 25)
    ]
    rows[3] = (None, None, "svc-sync", "a, b", None)

    def render_csv(header, column_order):
        def format_field(value):
            return "" if value is None else f'"{value}"'

        lines = [
            ",".join(format_field(row[index]) for index in column_order) for row in rows
        ]
        return "\n".join([header, *lines])

    files = {
        "usual": render_csv(HEADER, range(5)),
        "reordered": render_csv(
            "action,log_id,timestamp,user_id,status_code", [3, 0, 1, 2, 4]
        ),
        "partly renamed": render_csv(
            "log_id,http_status,user_id,action,event_time", [0, 4, 2, 3, 1]
        ),
        "all renamed": render_csv("code,what,who,when,id", [4, 3, 2, 1, 0]),
        "headerless": render_csv("", [1, 0, 3, 2, 4]),
    }
    objects = ExportedObjects(
        make_df(spark, files.items(), "object_key string, content string")
    )
    profiles = column_roles.learn_column_profiles(sample_logs)
    scanned_df = column_roles.scan_logs_by_content(objects, profiles)
    assert row_multiset(scanned_df) == Counter(
        (*row, name) for row in rows for name in files
    )


def test_roles_are_unique_within_each_file(spark, export):
    assigned_df = reports.infer_column_roles(spark, export).dropna(subset="role")
    assert set(row_multiset(assigned_df, "object_key", "role").values()) <= {1}
