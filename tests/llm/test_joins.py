"""Tests for join correctness and hot-key skew handling with broadcasting disabled."""

from pyspark.sql import functions as F

from loglake.llm import screening
from loglake.llm.columns import left_join_as_struct
from loglake.session import sql_settings
from tests.support import row_multiset, make_df, rows_by_key


def test_join_spreads_hot_null_key_across_partitions(spark, nothing_is_small):
    df = spark.range(3000, numPartitions=30).select(
        "id",
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("key"),
        F.create_map(F.lit("id"), "id").alias("salt"),
        F.lit("mine").alias("row.name"),
    )
    lookup_df = make_df(
        spark, [(None, "hot"), (3, "rare"), (1, "unused")], "key long, note string"
    )
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = left_join_as_struct(df, F.col("key"), lookup_df, "finding")
        notes = rows_by_key(joined_df.select("id", "finding.note"), "id", "note")
        partition_sizes = row_multiset(
            joined_df.withColumn("task", F.spark_partition_id()), "task"
        )
    assert joined_df.columns == [*df.columns, "finding"]
    assert notes == {**{n: "hot" if n % 3 else None for n in range(3000)}, 3: "rare"}
    assert max(partition_sizes.values()) < 1200


def test_filters_unmatched_rows_before_shuffle(spark, nothing_is_small, monkeypatch):
    df = spark.range(5000).selectExpr("id AS hash", "least(id, 4900) AS n")
    lookup_df = make_df(
        spark, [(7, "rare"), (4900, "hot"), (None, "none")], "n long, note string"
    )
    shuffled_counts = []
    original_spread_join = screening.spread_join

    def spread_join_spy(candidates_df, *args):
        shuffled_counts.append(candidates_df.count())
        return original_spread_join(candidates_df, *args)

    monkeypatch.setattr(screening, "spread_join", spread_join_spy)
    assert row_multiset(
        screening.join_sparse_matches(df, lookup_df, "n")
    ) == row_multiset(df.join(lookup_df, "n"))
    assert shuffled_counts == [101]
