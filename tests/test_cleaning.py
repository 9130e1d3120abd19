from loglake.operators.cleaning import clean_logs, flag_errors, preview_logs
from loglake.operators.dedupe import dedupe_logs
from loglake.operators.salvage import salvage_malformed_rows
from tests.support import (
    timestamp_at,
    row_multiset,
    get_final_plan,
    make_df,
    rows_by_key,
    make_log,
    make_logs_df,
)


def test_errors_start_at_400_and_null_status_is_not_an_error(spark):
    expected = {None: False, -1: False, 399: False, 400: True, 999: True}
    logs_df = make_logs_df(spark, [make_log(status_code=status) for status in expected])
    assert rows_by_key(flag_errors(logs_df), "status_code", "is_error") == expected
    assert row_multiset(flag_errors(logs_df, threshold=500), "is_error")[True] == 1


def test_cleaning_drops_only_null_user_ids(spark):
    logs_df = make_logs_df(
        spark, [make_log(user_id=user) for user in [None, "", " ", "NULL", "NULL"]]
    )
    assert row_multiset(clean_logs(logs_df), "user_id") == {"": 1, " ": 1, "NULL": 2}


def test_actions_are_lowercased_by_unicode_rules_and_not_trimmed(spark):
    actions = ["LOGIN", " View ", "AÇÃO", "ΟΔΟΣ", "İ", "検索"]
    cleaned_df = clean_logs(
        make_logs_df(spark, [make_log(action=action) for action in [*actions, None]])
    )
    assert set(row_multiset(cleaned_df, "action")) == {None, *map(str.lower, actions)}
    assert row_multiset(clean_logs(cleaned_df)) == row_multiset(cleaned_df)


def test_cleaning_runs_in_one_stage_with_predicate_pushdown(spark, data_root):
    plan = get_final_plan(
        clean_logs(spark.read.parquet(f"{data_root}/sf0.001/app_logs.parquet"))
    )
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_preview_sorts_nulls_last_and_preserves_duplicates(spark):
    rows = [
        make_log(log_id="untimed", timestamp=None),
        make_log(log_id=None),
        *[make_log(log_id="b")] * 2,
    ]
    rows += [
        make_log(log_id="anonymous", user_id=None),
        make_log(log_id="early", timestamp=timestamp_at(days=-9999)),
    ]
    logs_df = make_logs_df(spark, rows)
    expected_order = ["early", "b", "b", None, "untimed"]
    assert rows_by_key(preview_logs(logs_df), "position", "log_id") == dict(
        enumerate(expected_order, start=1)
    )
    assert preview_logs(logs_df, rows=2).count() == 2


def test_deduplication_keeps_entire_latest_record_per_id(spark):
    rows = [
        make_log(status_code=500, action="first"),
        make_log(
            status_code=None, action="null is least", landed_at=timestamp_at(days=1)
        ),
        make_log(status_code=200, action="Corrected", landed_at=timestamp_at(days=1)),
        make_log(log_id=None),
        make_log(log_id=None),
    ]
    assert row_multiset(
        dedupe_logs(make_logs_df(spark, rows)), "log_id", "action", "is_error", "copies"
    ) == {
        ("id", "corrected", False, 3): 1,
        (None, "view", False, 1): 2,
    }


def test_salvage_repairs_only_unambiguous_rows(spark):
    # Synthetic malformed lines, covering both recoverable and unrecoverable cases.
    expected = {
        "a,02/01/2024 00:00:00,ann,view,200": (
            timestamp_at(days=1),
            "view",
            200,
            "timestamp",
        ),
        "b,1704067200,ann,view, 404.0": (
            timestamp_at(),
            "view",
            404,
            "timestamp,status_code",
        ),
        "c,2024-01-01,ann,get a, b,201": (
            timestamp_at(),
            "get a, b",
            201,
            "action,status_code",
        ),
    }
    unrecoverable = [
        "d,31/02/2024 00:00:00,ann,view,OK",
        "e,2024-01-01,ann,view,200,404",
        "f,,,200",
    ]
    lines_df = make_df(
        spark, [(line,) for line in [*expected, *unrecoverable]], "raw_line string"
    )
    columns = ["timestamp", "action", "status_code", "repairs"]
    assert (
        rows_by_key(salvage_malformed_rows(lines_df), "raw_line", *columns) == expected
    )
