"""Test that jobs on large tables shuffle few rows and bound the work per task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglake.audits import rows as row_audits
from loglake.operators import joins
from loglake.operators.cleaning import clean_logs
from loglake.operators.dedupe import latest_per_id
from loglake.plans.batch import write_partitioned
from loglake.plans.upsert import upsert_logs
from loglake.session import materialize
from loglake.sources import tables
from tests.support import (
    timestamp_at,
    row_multiset,
    make_csv,
    rows_by_key,
    make_log,
    make_logs_df,
    write_files,
)


@pytest.fixture(params=["broadcast", "too large to broadcast"])
def either_join(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


def test_prefiltering_duplicate_ids_matches_default_deduplication(spark, either_join):
    log_ids = [None, None, "once", "twice", "twice", *["hot"] * 50]
    rows = [
        make_log(log_id=log_id, landed_at=timestamp_at(hours=i % 7))
        for i, log_id in enumerate(log_ids)
    ]
    cleaned_df = clean_logs(make_logs_df(spark, rows))
    deduplicated_df = latest_per_id(cleaned_df, "source_key", few_repeats=True)
    assert row_multiset(deduplicated_df) == row_multiset(
        latest_per_id(cleaned_df, "source_key")
    )


def test_upsert_shuffles_only_inserted_and_updated_rows(
    spark, lake, monkeypatch, either_join
):
    existing_ids = [str(i) for i in range(500)]
    write_partitioned(
        clean_logs(
            make_logs_df(spark, [make_log(log_id=log_id) for log_id in existing_ids])
        ),
        lake,
    )
    write_files(
        lake.root.path,
        {"raw/logs/a.csv": make_csv("7", "new", status=500)},
        timestamp_at(days=1),
    )
    shuffled_ids = Counter()

    def spy_in_ranges(table, df, original_in_ranges=tables.in_ranges):
        shuffled_ids.update(row_multiset(df, "log_id"))
        return original_in_ranges(table, df)

    monkeypatch.setattr(tables, "in_ranges", spy_in_ranges)
    assert rows_by_key(
        upsert_logs(spark, lake), "log_id", "status_code", "change_kind"
    ) == {
        **dict.fromkeys(existing_ids, (200, "unchanged")),
        "7": (500, "updated"),
        "new": (500, "inserted"),
    }
    assert shuffled_ids == {"7": 1, "new": 1}


def test_profiling_task_count_scales_with_row_count(spark, monkeypatch):
    sc = spark.sparkContext
    n_tasks = sc.defaultParallelism + 20
    ids_df = spark.range(n_tasks * 100).select(
        F.col("id").cast("string").alias("log_id")
    )
    logs_df = materialize(
        ids_df.crossJoin(make_logs_df(spark, [make_log()]).drop("log_id"))
    )
    monkeypatch.setattr(row_audits, "PROFILED_ROWS_PER_TASK", 100)

    sc.setLocalProperty("spark.jobGroup.id", "profile")
    try:
        distinct_counts = rows_by_key(
            row_audits.profile_log_columns(logs_df), "column_name", "distinct_count"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert distinct_counts.pop("log_id") == n_tasks * 100 and set(
        distinct_counts.values()
    ) == {1}
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("profile"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) == n_tasks
