"""Test each analysis on small edge-case inputs against hand-computed results."""

from datetime import date

import pytest

from loglake.analytics import errors, journeys, users
from tests.support import (
    assert_rows,
    timestamp_at,
    row_multiset,
    make_log,
    make_logs_df,
)

MONDAY = date(2024, 1, 1)


def test_hourly_error_rate(spark):
    rows = [
        make_log(status_code=status) for status in (399, 400, 499, 500, 599, 600, None)
    ]
    rows += [
        make_log(
            action="VIEW",
            user_id="Ann",
            status_code=404,
            timestamp=timestamp_at(seconds=3599.999),
        )
    ]
    rows += [
        make_log(action=None, timestamp=timestamp_at(hours=1)),
        make_log(user_id=None),
        make_log(timestamp=None),
    ]
    assert_rows(
        errors.hourly_error_rate(make_logs_df(spark, rows)),
        (timestamp_at(), "view", 8, 6, 2, 1, 0.75, 2),
        (timestamp_at(hours=1), None, 1, 0, 0, 0, 0.0, 0),
    )


def test_status_action_rollup_distinguishes_nulls_from_subtotals(spark):
    rows = [
        make_log(action="Buy", status_code=400, user_id=user)
        for user in ("a", "a", "b", None)
    ]
    rows += [make_log(action=None, status_code=None, user_id="a")]
    assert_rows(
        errors.status_action_rollup(make_logs_df(spark, rows)),
        ("action_status", "buy", 400, 3, 3, 2, 0.75),
        ("action", "buy", None, 3, 3, 2, 0.75),
        ("status", None, 400, 3, 3, 2, 0.75),
        *[
            (level, None, None, 1, 0, 1, 0.25)
            for level in ("action_status", "action", "status")
        ],
        ("total", None, None, 4, 3, 2, 1.0),
    )


def test_top_failing_actions_break_ties_by_code_point_and_lowest_status(spark):
    rows = [make_log(action="z", status_code=status) for status in (503, 404, None)]
    rows += [
        make_log(action=action, status_code=400)
        for action in ("é", "e", "d", "c", "b", "A", None)
    ]
    assert_rows(
        errors.top_failing_actions(make_logs_df(spark, [*rows, make_log(action="0")])),
        (MONDAY, 1, "z", 2, 3, 404, 0.25),
        *[
            (MONDAY, rank, action, 1, 1, 400, 0.125)
            for rank, action in enumerate("abcd", 2)
        ],
    )


def test_incidents_require_at_least_20_percent_errors_and_can_span_midnight(spark):
    def make_window_logs(window_index, n_errors, n_non_errors):
        timestamp = timestamp_at(minutes=15 * window_index)
        error_log = make_log(
            timestamp=timestamp, status_code=599, user_id=str(window_index)
        )
        return [error_log] * n_errors + [
            make_log(timestamp=timestamp, status_code=600)
        ] * n_non_errors

    rows = (
        make_window_logs(-1, 3, 12)
        + make_window_logs(0, 3, 0)
        + make_window_logs(1, 3, 13)
        + make_window_logs(2, 3, 0)
    )
    rows += make_window_logs(4, 4, 0) + make_window_logs(5, 2, 0)
    assert_rows(
        errors.server_error_incidents(make_logs_df(spark, rows)),
        (timestamp_at(minutes=-15), timestamp_at(minutes=15), 18, 6, 2),
        (timestamp_at(minutes=30), timestamp_at(minutes=45), 3, 3, 1),
        (timestamp_at(minutes=60), timestamp_at(minutes=75), 4, 4, 1),
    )


def test_anomaly_requires_24_baseline_hours_in_last_168_and_five_requests(spark):
    def make_history(action, spike_hour, n_requests, first_status=500):
        baseline = [
            make_log(action=action, timestamp=timestamp_at(hours=hour))
            for hour in range(1, 24)
        ]
        spike = [
            make_log(
                action=action, timestamp=timestamp_at(hours=spike_hour), status_code=500
            )
        ] * n_requests
        return [make_log(action=action, status_code=first_status), *baseline, *spike]

    rows = (
        make_history("found", 168, 5)
        + make_history("too late", 169, 5)
        + make_history("too few", 168, 4)
    )
    rows += make_history("flat", 168, 5, first_status=200)
    (anomaly,) = row_multiset(errors.error_rate_anomalies(make_logs_df(spark, rows)))
    assert anomaly[:3] == ("found", timestamp_at(hours=168), 5)
    assert anomaly[3:] == pytest.approx((1, 1 / 24, (23 / 24) / (1 / 24) ** 0.5))


def test_recovery_is_strictly_after_error_and_at_most_one_hour_later(spark):
    success_times = {
        "in time": timestamp_at(hours=1),
        "late": timestamp_at(hours=1, microseconds=1),
        "at once": timestamp_at(),
    }
    rows = [
        make_log(action=action, timestamp=timestamp)
        for action, timestamp in success_times.items()
    ]
    rows += [
        make_log(action=action, status_code=code)
        for action in success_times
        for code in (400, 503)
    ]
    rows += [
        make_log(action="late", timestamp=timestamp_at(seconds=1), status_code=None)
    ]
    assert_rows(
        errors.error_recovery_times(make_logs_df(spark, rows)),
        ("ann", "in time", timestamp_at(), 503, timestamp_at(hours=1), 3600.0),
        ("ann", "late", timestamp_at(), 503, None, None),
        ("ann", "at once", timestamp_at(), 503, None, None),
    )


def test_gap_of_exactly_30_minutes_does_not_split_session(spark):
    after_timeout = timestamp_at(minutes=60, microseconds=1)
    rows = [
        make_log(status_code=500),
        make_log(timestamp=timestamp_at(minutes=30), action="VIEW"),
    ]
    rows += [
        make_log(timestamp=after_timeout, action=None),
        make_log(timestamp=after_timeout, action=None, status_code=400),
    ]
    assert_rows(
        journeys.user_sessions(make_logs_df(spark, rows)),
        ("ann", timestamp_at(), timestamp_at(minutes=30), 2, 1, 1, False),
        ("ann", after_timeout, after_timeout, 2, 1, 0, True),
    )


def test_transitions_break_ties_by_log_id_and_deduplicate_events(spark):
    rows = [
        make_log(log_id=None, action="z"),
        make_log(action="a"),
        make_log(action="A"),
    ]
    rows += [
        make_log(action="a", status_code=500),
        make_log(action="a", timestamp=timestamp_at(minutes=30)),
    ]
    rows += [make_log(action="b", timestamp=timestamp_at(minutes=31))]
    rows += [make_log(action="c", timestamp=timestamp_at(minutes=61, microseconds=1))]
    assert_rows(
        journeys.action_transitions(make_logs_df(spark, rows)),
        ("z", False, "a", 1, 1.0),
        ("a", False, "a", 1, 0.5),
        ("a", True, "a", 1, 1.0),
        ("a", False, "b", 1, 0.5),
    )


def test_funnel_requires_strictly_increasing_timestamps_on_same_day(spark):
    minutes_by_user = {
        "buyer": (1, 2, 3),
        "tied": (1, 1, 3),
        "overnight": (1, 2, 1440),
        "back": (3, 2, 1),
    }
    rows = [
        make_log(
            user_id=user,
            action=action,
            timestamp=timestamp_at(minutes=minute),
            status_code=None,
        )
        for user, step_minutes in minutes_by_user.items()
        for action, minute in zip(("LOGIN", "add_to_cart", "buy"), step_minutes)
    ]
    rows += [
        make_log(
            user_id="tied",
            action="add_to_cart",
            timestamp=timestamp_at(minutes=2),
            status_code=400,
        )
    ]
    assert_rows(
        journeys.action_funnel(make_logs_df(spark, rows * 2)),
        (MONDAY, 1, "login", 4, 1.0),
        (MONDAY, 2, "add_to_cart", 2, 0.5),
        (MONDAY, 3, "buy", 1, 0.25),
    )


def test_user_activity_summary(spark):
    rows = [make_log(action=action, status_code=400) for action in ("é", "Z")]
    rows += [
        make_log(action="z", timestamp=timestamp_at(microseconds=-1)),
        make_log(action="a", status_code=None),
    ]
    rows += [
        make_log(user_id="ann ", action=None, timestamp=None, status_code=500),
        make_log(user_id=None),
    ]
    assert_rows(
        users.user_activity_summary(make_logs_df(spark, rows)),
        ("ann", 4, 2, 0.5, timestamp_at(microseconds=-1), timestamp_at(), 2, 3, "z"),
        ("ann ", 1, 1, 1.0, None, None, 0, 0, None),
    )


def test_active_users_window_covers_current_and_previous_six_days(spark):
    visits = [("a", 0), ("a", 0), ("b", 6), ("c", 7), ("a", 13)]
    rows = [
        make_log(user_id=user, timestamp=timestamp_at(days=day)) for user, day in visits
    ]
    assert_rows(
        users.active_users(make_logs_df(spark, rows)),
        (MONDAY, 1, 1, 1),
        (date(2024, 1, 7), 1, 2, 1),
        (date(2024, 1, 8), 1, 2, 1),
        (date(2024, 1, 14), 1, 2, 0),
    )


def test_retention_weeks_start_on_monday_across_year_boundary(spark):
    visits = [
        ("a", timestamp_at(microseconds=-1)),
        ("b", timestamp_at(days=-7)),
        ("a", timestamp_at(days=7)),
        ("c", timestamp_at()),
    ]
    rows = [make_log(user_id=user, timestamp=timestamp) for user, timestamp in visits]
    assert_rows(
        users.weekly_retention(make_logs_df(spark, rows)),
        (date(2023, 12, 25), 0, 2, 2, 1.0),
        (date(2023, 12, 25), 2, 1, 2, 0.5),
        (MONDAY, 0, 1, 1, 1.0),
    )
