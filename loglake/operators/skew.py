"""Handle data skew in keyed operations, where a few keys hold a large share of all rows.

Most keys are small, and a single shuffle is the cheapest plan for them. Only hot keys need to be
spread across tasks. A key is hot if it holds at least half the rows of an average task. Hot keys
are detected by sampling, which affects how rows are processed but never which rows are kept.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.operators.joins import fits_broadcast, join_null_safe
from loglake.session import materialize, get_shuffle_partitions

MAX_HOT_KEYS = 20_000

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 3


class HotKeys(NamedTuple):
    """A predicate matching rows with hot keys, and the number of tasks the hottest key needs."""

    is_hot: Column
    tasks: int


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect up to ``MAX_HOT_KEYS`` hot keys, or return ``None`` if there are none."""
    max_keys = min(2 * get_shuffle_partitions(rows.sparkSession), MAX_HOT_KEYS)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"

    sample_df = rows.sample(_SAMPLE_FRACTION, seed=0).select(
        F.expr(key_hash).alias("key")
    )
    key_counts_df = sample_df.groupBy("key").count()
    threshold = F.greatest(
        key_counts_df.select(F.sum("count")).scalar() / max_keys,
        F.lit(_MIN_SAMPLED_ROWS),
    )
    # Filtering first leaves at most max_keys keys in total, rather than per task.
    hot_keys_df = key_counts_df.select(
        "key", (F.col("count") / threshold).alias("load")
    ).where(F.col("load") >= 1)
    load_by_key = dict(hot_keys_df.orderBy(F.desc("load")).take(max_keys))
    if not load_by_key:
        return None
    is_hot = F.expr(f"{key_hash} IN ({', '.join(f'{key}L' for key in load_by_key)})")
    return HotKeys(is_hot, tasks=math.ceil(2 * max(load_by_key.values())))


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular rows, repartitioned by key, and hot-key rows (``None`` if absent)."""
    hot = find_hot_keys(rows, keys)
    if hot is None:
        return rows.repartition(*keys), None
    return rows.where(~hot.is_hot).repartition(*keys), rows.where(hot.is_hot)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregates to each row, as a skew-resistant window aggregation.

    Hot keys are aggregated separately and the results broadcast, so their rows are not shuffled.
    """
    regular_df, hot_df = split_hot_keys(rows, keys)
    window = Window.partitionBy(*keys)
    result_df = regular_df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    if hot_df is None:
        return result_df
    hot_aggregates_df = hot_df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    # Safe to broadcast: at most MAX_HOT_KEYS rows.
    return result_df.unionByName(
        join_null_safe(hot_df, F.broadcast(hot_aggregates_df), keys)
    )


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    on: Sequence[str],
    how: str,
    hot: HotKeys | None,
) -> DataFrame:
    """Join to a table with few rows per key, salting ``hot`` keys to spread them across tasks.

    ``hot`` comes from :func:`find_hot_keys` on the same join keys, whose types must match on both
    sides. Only hot keys are replicated in ``per_key``. ``how`` must be an inner or left join type.
    """
    if hot is None:
        return rows.join(per_key, list(on), how)
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # The partition id spreads exact duplicates across salts and is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), hot.tasks)
    max_salt = F.when(hot.is_hot, hot.tasks - 1).otherwise(0)
    rows = rows.withColumn("salt", F.when(hot.is_hot, salt).otherwise(0))
    replicated_df = materialize(
        per_key.withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt)))
    )
    return rows.join(replicated_df, [*on, "salt"], how).drop("salt")


def spread_join(
    rows: DataFrame, per_key: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys in a separate pass over ``rows``, then apply :func:`salted_join`."""
    return salted_join(rows, per_key, on, how, find_hot_keys(rows, on))


def lookup_join(
    rows: DataFrame, per_key: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table: broadcast it if it fits, otherwise salt hot keys."""
    if fits_broadcast(per_key):
        return rows.join(F.broadcast(per_key), list(on), how)
    return spread_join(rows, per_key, on, how)
