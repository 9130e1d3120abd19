"""Test that streaming jobs match pure-Python references regardless of row order or batching."""

import random
from collections import Counter, defaultdict, namedtuple
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loglake.schema import DELIVERED_LOG_SCHEMA
from loglake.session import sql_settings
from loglake.sources import tables
from loglake.streaming.dedupe import stream_dedupe_logs
from loglake.streaming.error_windows import stream_error_windows, unwindowed_rows_table
from loglake.streaming.failed_logins import stream_failed_logins
from loglake.streaming.runner import stream_logs
from loglake.streaming.user_state import stream_user_state, user_state_table
from tests.awkward import generate_edge_case_logs
from tests.support import (
    timestamp_at,
    row_multiset,
    make_log,
    make_logs_df,
    write_files,
    stop,
)

Request = namedtuple("Request", DELIVERED_LOG_SCHEMA.names)
FIVE_MINUTES = timedelta(minutes=5)


def clean_requests(rows) -> list[Request]:
    return [
        request._replace(action=request.action and request.action.lower())
        for request in map(Request._make, rows)
        if request.user_id is not None
    ]


def is_failed_request(request: Request) -> bool:
    return (request.status_code or 0) >= 400


def expected_windows(requests):
    windows = defaultdict(list)
    for request in requests:
        event_time = request.timestamp
        if event_time and timedelta(0) <= request.landed_at - event_time <= timedelta(
            days=1
        ):
            latest_start = event_time - (event_time - timestamp_at()) % FIVE_MINUTES
            for start in (latest_start, latest_start - FIVE_MINUTES):
                windows[start].append(is_failed_request(request))
    for start, error_flags in windows.items():
        yield start, start + 2 * FIVE_MINUTES, len(error_flags), sum(error_flags), sum(
            error_flags
        ) / len(error_flags)


def expected_records(requests):
    return {(*request[:5], is_failed_request(request)) for request in requests}


def expected_users(requests):
    def recency_key(request):
        values = (
            request.timestamp,
            request.landed_at,
            request.status_code,
            request.action,
        )
        return [(value is not None, value) for value in values]

    for user in {request.user_id for request in requests if request.timestamp}:
        user_requests = [
            request
            for request in requests
            if request.user_id == user and request.timestamp
        ]
        latest = max(user_requests, key=recency_key)
        error_times = [
            request.timestamp for request in user_requests if is_failed_request(request)
        ]
        latest_state = (
            latest.timestamp,
            latest.action,
            latest.status_code,
            max(error_times, default=None),
        )
        yield user, len(user_requests), len(error_times), *latest_state


def expected_alerts(requests):
    failed_logins = {
        (request.user_id, request.timestamp, request.log_id)
        for request in requests
        if request.timestamp
        and request.action == "login"
        and request.status_code in (401, 403)
    }
    bursts = []
    for user, event_time in sorted(login[:2] for login in failed_logins):
        if (
            not bursts
            or bursts[-1][0] != user
            or event_time - bursts[-1][1][-1] > FIVE_MINUTES
        ):
            bursts.append((user, []))
        bursts[-1][1].append(event_time)
    return [
        (user, times[0], times[-1], len(times))
        for user, times in bursts
        if len(times) >= 5
    ]


def append_to_inbox(spark, lake, rows) -> None:
    make_logs_df(spark, rows).coalesce(1).write.mode("append").parquet(
        lake.root.uri("inbox")
    )


def run_streaming_job(spark, lake, job):
    return job(stream_logs(spark, lake.root.uri("inbox"), max_bytes_per_batch=1), lake)


@pytest.mark.parametrize(
    ("job", "by_hand"),
    [
        (stream_error_windows, expected_windows),
        (stream_dedupe_logs, expected_records),
        (stream_user_state, expected_users),
        (stream_failed_logins, expected_alerts),
    ],
)
def test_output_is_independent_of_order_batching_and_crashes(
    spark, lake, monkeypatch, job, by_hand
):
    rng = random.Random(3)
    rows = generate_edge_case_logs(rng, 12_000)
    rng.shuffle(rows)
    append_to_inbox(spark, lake, rows[:4000])
    run_streaming_job(spark, lake, job)

    append_to_inbox(spark, lake, rows[4000:9000])
    append_to_inbox(spark, lake, rows[9000:])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "_move_folder", stop)
        run_streaming_job(spark, lake, job)

    expected = Counter(by_hand(clean_requests(rows)))
    assert expected
    assert row_multiset(run_streaming_job(spark, lake, job)) == expected
    assert row_multiset(run_streaming_job(spark, lake, job)) == expected


def test_late_failed_login_merges_two_bursts(spark, lake):
    def ingest_and_get_alerts(*minutes):
        failed_login = {"action": "Login", "status_code": 401}
        append_to_inbox(
            spark,
            lake,
            [
                make_log(timestamp=timestamp_at(minutes=minute), **failed_login)
                for minute in minutes
            ],
        )
        return set(
            row_multiset(
                run_streaming_job(spark, lake, stream_failed_logins),
                "burst_start",
                "refusals",
            )
        )

    assert ingest_and_get_alerts(-2, -1, 9, 10, 11, 12, 13) == {
        (timestamp_at(minutes=9), 5)
    }
    assert ingest_and_get_alerts(13, 200) == {(timestamp_at(minutes=9), 5)}
    assert ingest_and_get_alerts(4) == {(timestamp_at(minutes=-2), 8)}


def test_late_future_and_null_timestamp_rows_are_quarantined(spark, lake):
    arrival_times = {
        "last chance": timestamp_at(days=1),
        "late": timestamp_at(days=1, seconds=1),
        "future": timestamp_at(seconds=-1),
    }
    rows = [
        make_log(log_id=log_id, landed_at=landed_at)
        for log_id, landed_at in arrival_times.items()
    ]
    append_to_inbox(
        spark,
        lake,
        [*rows, make_log(log_id="untimed", timestamp=None), make_log(user_id=None)],
    )
    assert row_multiset(
        run_streaming_job(spark, lake, stream_error_windows), "requests"
    ) == {1: 2}
    assert set(row_multiset(unwindowed_rows_table(lake).read(spark), "log_id")) == {
        "late",
        "future",
        "untimed",
    }


@pytest.mark.parametrize(
    ("job", "rows"), [(stream_dedupe_logs, 11), (stream_failed_logins, 2)]
)
def test_stream_tolerates_extreme_timestamps(spark, lake, job, rows):
    failed_logins = [
        make_log(log_id=str(number), action="login", status_code=401)
        for number in range(5)
    ]
    append_to_inbox(spark, lake, failed_logins[:1])
    run_streaming_job(spark, lake, job)
    extreme_timestamps = F.explode(
        F.array(*[F.lit(year).cast("timestamp") for year in ("86400", "-0300")])
    )
    for _ in range(2):
        outliers_df = (
            make_logs_df(spark, failed_logins)
            .withColumn("timestamp", extreme_timestamps)
            .coalesce(1)
        )
        with sql_settings(
            spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
        ):
            outliers_df.write.mode("append").parquet(lake.root.uri("inbox"))
    assert run_streaming_job(spark, lake, job).count() == rows


def test_dedupe_reads_only_state_partitions_for_batch_event_days(spark, lake):
    append_to_inbox(spark, lake, [make_log(), make_log(timestamp=None)])
    run_streaming_job(spark, lake, stream_dedupe_logs)
    corrupt_file_key = "processed/distinct_logs_seen/event_day=2020-02-02/trap.parquet"
    write_files(lake.root.path, {corrupt_file_key: "not Parquet"})
    append_to_inbox(
        spark,
        lake,
        [
            make_log(),
            make_log(timestamp=None),
            make_log(timestamp=timestamp_at(days=-9000)),
        ],
    )
    assert run_streaming_job(spark, lake, stream_dedupe_logs).count() == 3


def test_checkpoint_reset_does_not_skip_batches(spark, lake):
    append_to_inbox(spark, lake, [make_log()])
    run_streaming_job(spark, lake, stream_error_windows)
    for folder in ("inbox", "_work/streams"):
        lake.root.move(folder, f"earlier/{folder}")
    append_to_inbox(spark, lake, [make_log()])
    assert row_multiset(
        run_streaming_job(spark, lake, stream_error_windows), "requests"
    ) == {2: 2}


def test_batch_does_not_rewrite_state_files_of_inactive_users(spark, lake):
    def list_state_files():
        return set(
            row_multiset(
                user_state_table(lake).read_with_files(spark), tables.FILE_COLUMN
            )
        )

    users = [f"user {7919 * number % 800}" for number in range(800)]
    append_to_inbox(
        spark,
        lake,
        [
            make_log(user_id=u, timestamp=timestamp_at(hours=n))
            for n, u in enumerate(users)
        ],
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_streaming_job(spark, lake, stream_user_state)
    files_before = list_state_files()
    append_to_inbox(
        spark,
        lake,
        [
            make_log(user_id=user, timestamp=timestamp_at(days=99))
            for user in users[-50:]
        ],
    )
    assert row_multiset(
        run_streaming_job(spark, lake, stream_user_state), "requests"
    ) == {1: 750, 2: 50}
    assert len(files_before) == 8 and len(files_before - list_state_files()) == 1
