"""Helpers for joins to aggregates, size-checked broadcasts and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a materialized DataFrame's size is within ``MAX_BROADCAST_BYTES``."""
    variable_width_columns = [
        F.col(name) for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    variable_width_columns += [
        F.to_json(name) for name, dtype in rows.dtypes if dtype.endswith(">")
    ]
    fixed_bytes = F.lit(16 + 8 * len(rows.columns))
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(column)) for column in variable_width_columns),
        fixed_bytes,
    )
    return (rows.select(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if it fits. Larger ones use a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def join_key_aggregates(
    rows: DataFrame, aggregates_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-key aggregates in a way that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed partition only when both sides read directly from a
    shuffle. An aggregate sits above its shuffle in the plan, hence the rebalance hint. No sampling
    pass is needed, which suits file manifests. For log rows, see :mod:`loglake.operators.skew`.
    """
    return rows.join(aggregates_df.hint("rebalance"), list(on), how)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``rows`` on all columns of ``keys_df``, using null-safe equality."""
    return _join_on_null_safe_keys(rows, keys_df, keys_df.columns, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or outer-join on the named columns, using null-safe equality."""
    joined_df = _join_on_null_safe_keys(left, right, on, how)
    coalesced_keys = {name: F.coalesce(name, f"_right_{name}") for name in on}
    return joined_df.withColumns(coalesced_keys).drop(
        *[f"_right_{name}" for name in on]
    )


def _join_on_null_safe_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    right = right.withColumnsRenamed({name: f"_right_{name}" for name in on})
    return left.join(
        right, [F.col(name).eqNullSafe(F.col(f"_right_{name}")) for name in on], how
    )
