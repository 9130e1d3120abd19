"""Column expressions shared by several operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.operators.skew import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace; return an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    The optimizer may inline a plain column into a lambda, which then recomputes it per element.
    """
    return F.transform(F.array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, which is empty if ``count`` is not positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty_array)


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / float(1 << 52)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def left_join_as_struct(
    df: DataFrame, key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Add the struct ``name``: the ``lookup`` row whose first column matches ``key``, or null.

    ``lookup`` must be materialized and have one row per join key, which may be null. If its
    measured size is small, the wide ``df`` is not shuffled. Otherwise it is, with hot keys salted.
    """
    # Wrapping in structs makes the join null-safe and avoids column name collisions.
    left = df.select(
        F.struct(key.alias("value")).alias("key"), F.struct("*").alias("row")
    )
    right_key = F.struct(F.col(lookup.columns[0]).alias("value")).alias("key")
    joined = lookup_join(
        left, lookup.select(right_key, F.struct("*").alias("found")), ["key"], "left"
    )
    return joined.select("row.*", F.col("found").alias(name))
