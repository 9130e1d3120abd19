"""Check that skew-aware operators match naive implementations and distribute hot keys."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from loglake.analytics.errors import top_failing_actions
from loglake.operators import joins
from loglake.operators.aggregates import lower_median
from loglake.operators.components import connected_components
from loglake.operators.joins import join_key_aggregates
from loglake.operators.ordering import with_previous_value, with_prefix_sums
from loglake.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    split_hot_keys,
    with_group_aggregates,
)
from loglake.session import sql_settings
from tests.support import (
    row_multiset,
    get_final_plan,
    make_df,
    rows_by_key,
    make_log,
    make_logs_df,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Lower Spark's size thresholds so small inputs get the same query plans as large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "24",
    }
    with sql_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have a null key and a third have key 0."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id") % 1000 + 1)
    return spark.range(60_000, numPartitions=12).withColumn("key", key)


def test_split_detects_hot_keys_and_preserves_all_rows(skewed):
    regular_df, hot_df = split_hot_keys(skewed, ["key"])
    assert set(row_multiset(hot_df, "key")) == {0, None}
    assert row_multiset(regular_df.union(hot_df)) == row_multiset(skewed)
    assert split_hot_keys(skewed, ["id"])[1] is None


def test_group_aggregates_are_exact_and_distribute_hot_keys(skewed):
    result_df = with_group_aggregates(skewed, ["key"], {"size": F.count("*")})
    assert rows_by_key(
        result_df.select("key", "size").distinct(), "key", "size"
    ) == row_multiset(skewed, "key")
    partition_counts = row_multiset(
        result_df.withColumn("task", F.spark_partition_id()), "task", "size"
    )
    assert partition_counts.total() == 60_000 and max(partition_counts.values()) < 5000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_duplicate_rows(skewed, how):
    keys_df = skewed.select("key")
    counts_df = keys_df.groupBy("key").count().where("key < 900")
    joined_df = salted_join(
        keys_df, counts_df, ["key"], how, find_hot_keys(keys_df, ["key"])
    )
    assert row_multiset(joined_df) == row_multiset(keys_df.join(counts_df, "key", how))
    assert (
        max(
            row_multiset(
                joined_df.withColumn("task", F.spark_partition_id()), "task"
            ).values()
        )
        < 12_000
    )


def test_join_key_aggregates_uses_skew_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" in get_final_plan(
        join_key_aggregates(skewed, counts_df, ["key"])
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("share_with_value", [1.0, 0.002])
def test_previous_value_crosses_partition_boundaries(spark, keys, share_with_value):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([0, 1, rng.randrange(500)]),
            position,
            rng.random() < share_with_value,
        )
        for position in range(9000)
    ]
    expected, last_by_group = {}, {}
    for key, position, has_value in rows:
        group = key if keys else None
        expected[position] = last_by_group.get(group)
        if has_value:
            last_by_group[group] = position

    rows_with_duplicates = rng.sample(rows + rows[:500], k=9500)
    df = make_df(spark, rows_with_duplicates, "key int, place int, marked boolean")
    value = F.when(F.col("marked"), F.col("place"))
    aggregates = [F.max("marked").alias("marked")]
    result_df = with_previous_value(df, keys, ["place"], value, aggregates)
    assert rows_by_key(result_df, "place", "previous") == expected


def test_lower_median_is_exact_across_buckets(spark):
    rng = random.Random(0)
    groups = {
        size: [
            rng.choice([0, 65_535, 65_536, rng.randint(-(10**6), 10**10)])
            for _ in range(size)
        ]
        for size in [*range(1, 30), 5000]
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = (
        make_df(spark, rows, "key int, value bigint").groupBy("key", "value").count()
    )
    medians = rows_by_key(
        lower_median(histogram_df, ["key"], "value", "median"), "key", "median"
    )
    assert medians == {
        key: statistics.median_low(values) for key, values in groups.items()
    }


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(10_000), k=1400)
    shuffled_chain = nodes[:200]
    sorted_chain = sorted(nodes[200:400])
    star = nodes[400:-3]
    cycle = nodes[-3:]
    edges = [
        *zip(shuffled_chain, shuffled_chain[1:]),
        *zip(sorted_chain, sorted_chain[1:]),
        *zip(cycle, cycle[1:] + cycle),
    ]
    edges += [(max(star), node) for node in star] + [(-1, -1)]

    roots_df = connected_components(make_df(spark, edges * 2, "one int, other int"))
    assert rows_by_key(roots_df, "node", "root") == {
        node: min(component)
        for component in (shuffled_chain, sorted_chain, star, cycle)
        for node in sorted(component)[1:]
    }


def test_top_failing_actions_applies_limit_before_shuffle(spark):
    logs_df = make_logs_df(
        spark, [make_log(action=str(i), status_code=500) for i in range(50)]
    )
    assert "row_number(), 5, Partial" in get_final_plan(top_failing_actions(logs_df))


@pytest.mark.parametrize("fits", [True, False])
def test_lookup_join_broadcasts_only_within_size_limit(skewed, monkeypatch, fits):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10**6 if fits else 10**3)
    counts_df = skewed.groupBy("key").count()
    joined_df = lookup_join(skewed, counts_df, ["key"])
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == fits
    assert row_multiset(joined_df) == row_multiset(skewed.join(counts_df, "key"))


def test_prefix_sums_are_exact_and_distribute_hot_keys(skewed):
    expected, running_totals = {}, {}
    for row_id, key in sorted(row_multiset(skewed), reverse=True):
        expected[row_id] = running_totals.get(key, 0)
        running_totals[key] = expected[row_id] + row_id
    result_df = with_prefix_sums(
        skewed, ["key"], [F.desc("id")], {"before": F.col("id")}
    )
    assert rows_by_key(result_df, "id", "before") == expected
    partition_counts = row_multiset(
        result_df.where("before >= 0").withColumn("task", F.spark_partition_id()),
        "task",
    )
    assert max(partition_counts.values()) < 12_000
