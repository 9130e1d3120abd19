"""Deduplicate redelivered and corrected log rows by log id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.operators.bloom import bloom_filter_join
from loglake.operators.cleaning import clean_logs, flag_errors
from loglake.schema import CLEAN_COLUMNS
from loglake.session import materialize

# For each log id, keep the row that sorts highest on these columns. Nulls sort lowest.
PRECEDENCE_COLUMNS = ["landed_at", "timestamp", "status_code", "user_id", "action"]

_HASH_COLUMN = "log_id_hash"


def precedence_struct(*extra_columns: str) -> Column:
    """Build a struct that sorts rows by precedence, with ``extra_columns`` appended."""
    return F.struct(*PRECEDENCE_COLUMNS, *extra_columns)


def latest_per_id(
    cleaned_df: DataFrame, *extra_columns: str, few_repeats: bool = False
) -> DataFrame:
    """Return the latest row for each non-null log id, with the id's row count in ``copies``.

    Partial aggregation deduplicates within each task before the shuffle, so a placeholder id
    shared by many rows does not cause skew.

    ``few_repeats`` gives the same result for materialized input and shuffles far less if most ids
    are unique: an initial job counts id hashes, and only rows with a duplicate hash are shuffled.
    """
    with_id_df = cleaned_df.where(F.col("log_id").isNotNull())
    if not few_repeats:
        return _aggregate_latest(with_id_df, *extra_columns)
    hashed_df = with_id_df.select(
        "log_id",
        *PRECEDENCE_COLUMNS,
        *extra_columns,
        F.xxhash64("log_id").alias(_HASH_COLUMN)
    )
    duplicate_hashes_df = materialize(
        hashed_df.groupBy(_HASH_COLUMN).count().where(F.col("count") > 1)
    )
    counted_df = bloom_filter_join(
        hashed_df,
        duplicate_hashes_df.toDF(_HASH_COLUMN, "copies"),
        _HASH_COLUMN,
        "left",
    ).drop(_HASH_COLUMN)
    latest_df = materialize(
        _aggregate_latest(counted_df.dropna(subset="copies"), *extra_columns)
    )
    unique_df = counted_df.where(F.col("copies").isNull()).fillna(1, "copies")
    return latest_df.unionByName(flag_errors(unique_df))


def _aggregate_latest(df: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        df.groupBy("log_id")
        .agg(
            F.max(precedence_struct(*extra_columns)).alias("winner"),
            F.count("*").alias("copies"),
        )
        .select("log_id", "winner.*", "copies")
        .transform(flag_errors)
    )


def dedupe_logs(logs_df: DataFrame) -> DataFrame:
    """Clean delivered logs and keep the latest delivery of each log id.

    Rows with a null id cannot be deduplicated, so all of them are kept.
    """
    columns = [*CLEAN_COLUMNS, "landed_at", "copies"]
    cleaned_df = clean_logs(logs_df)
    null_id_df = cleaned_df.where(F.col("log_id").isNull()).withColumn(
        "copies", F.lit(1).cast("long")
    )
    return latest_per_id(cleaned_df).select(*columns).union(null_id_df.select(*columns))
