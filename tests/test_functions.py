import os.path
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglake.functions import csv_text, keys, times
from tests.support import timestamp_at, make_df, rows_by_key, to_tuples

STAMP = datetime(2024, 2, 1, 3, 4, 5)


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return rows_by_key(
        df.withColumn("result", column_fn(F.col("text"))), "text", "result"
    )


def test_landing_key_inserts_timestamp_before_last_extension(spark):
    expected = {
        "data/app.csv": "raw/logs/app_20240201_030405.csv",
        "data/app.v2.csv": "raw/logs/app.v2_20240201_030405.csv",
        "data.d/plain": "raw/logs/plain_20240201_030405",
        "data/.hidden": "raw/logs/.hidden_20240201_030405",
    }
    assert (
        apply_to_texts(spark, lambda path: keys.landing_key(path, STAMP), expected)
        == expected
    )


@settings(max_examples=10, deadline=None, database=None)
@given(paths=st.sets(st.text("a./ é\n😀", max_size=8), min_size=20))
def test_landing_key_splits_filenames_like_os_path(spark, paths):
    def build_expected_key(path):
        return "raw/logs/{}_20240201_030405{}".format(
            *os.path.splitext(os.path.basename(path))
        )

    actual = apply_to_texts(spark, lambda path: keys.landing_key(path, STAMP), paths)
    assert actual == {path: build_expected_key(path) for path in paths}


def test_archive_key_replaces_only_first_prefix(spark):
    expected = {
        "raw/logs/a.csv": "archive/logs/a.csv",
        "raw/logs/raw/logs/a.csv": "archive/logs/raw/logs/a.csv",
        "é/raw/logs/a b%20.csv": "é/archive/logs/a b%20.csv",
        "RAW/logs/a.csv": "RAW/logs/a.csv",
    }
    assert apply_to_texts(spark, keys.archive_key, expected) == expected


def test_input_file_filters_for_each_job_type(spark):
    def evaluate_filters(key):
        return F.array(
            keys.is_csv_in(key), keys.is_visible_csv(key), keys.is_batch_input(key)
        )

    expected = {
        "raw/logs/a_b.c.csv": [True, True, True],
        "raw/logs/sub/a.csv": [True, True, False],
        "raw/logs/_sub/a.csv": [True, False, False],
        "raw/logs/.csv": [True, False, False],
        "raw/logs/a.CSV": [False, False, False],
        "raw/logs_old/a.csv": [False, False, False],
    }
    assert apply_to_texts(spark, evaluate_filters, expected) == expected


def test_parses_feed_name_and_timestamp_from_filename(spark):
    names = ["x/a_b.c_20240101_000001.csv", "a_20240230_000000.csv", "plain.csv"]
    assert [apply_to_texts(spark, keys.feed_name, names)[name] for name in names] == [
        "a_b.c",
        "a",
        "plain.csv",
    ]
    assert apply_to_texts(spark, keys.key_stamp, names) == dict(
        zip(names, [timestamp_at(seconds=1), None, None])
    )


def test_split_fields_preserves_commas_only_when_field_starts_with_quote(spark):
    expected = {
        'a,"b,c",,""': ["a", '"b,c"', "", '""'],
        '"say ""hi, you""",x': ['"say ""hi, you"""', "x"],
        ' "a,b",': [' "a', 'b"', ""],
        f'"{"x," * 20_000}"': [f'"{"x," * 20_000}"'],
    }
    assert apply_to_texts(spark, csv_text.split_fields, expected) == expected


def test_time_arithmetic_floors_pre_epoch_timestamps(spark):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    before_epoch = times.timestamp_literal(epoch - timedelta(microseconds=1))
    result_df = spark.range(1).select(
        times.utc_date(before_epoch),
        times.slot_start(before_epoch, times.HOUR),
        times.seconds_between(times.timestamp_literal(epoch), before_epoch),
        times.seconds_between(before_epoch, times.timestamp_literal(epoch)),
    )
    assert to_tuples(result_df) == [
        (date(1969, 12, 31), epoch - timedelta(hours=1), -1, 0)
    ]


@pytest.mark.parametrize(
    "moment",
    [
        date(2024, 1, 1),
        datetime(2024, 1, 1),
        datetime.fromisoformat("2024-01-01T02:00+02:00"),
    ],
)
def test_dates_and_naive_datetimes_default_to_utc(spark, moment):
    assert to_tuples(spark.range(1).select(times.timestamp_literal(moment))) == [
        (timestamp_at(),)
    ]
