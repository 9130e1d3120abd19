"""Keeping the rows whose 64-bit ``hash`` is in a set that may be too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.operators.bloom import BLOCK_BITS, split_by_bloom_filter
from loglake.operators.joins import fits_broadcast
from loglake.operators.skew import spread_join
from loglake.session import materialize


def keep_known_hashes(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to the materialized ``known`` set on ``hash``. Nulls never match.

    A small set is broadcast. A large one uses a shuffle join with hot keys salted, after a Bloom
    filter has dropped most non-matching rows. The result is exact in both cases.
    """
    if fits_broadcast(known):
        return rows.join(F.broadcast(known), "hash", "left_semi")
    return spread_join(
        materialize(apply_bloom_filter(rows, known)), known, ["hash"], "left_semi"
    )


def join_sparse_matches(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join ``rows`` to a materialized lookup table, shuffling very few unmatched rows."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key)
    key_hash = F.xxhash64(key).alias("hash")
    hashed = rows.select(key_hash, F.struct("*").alias("row"))
    candidates = materialize(
        apply_bloom_filter(hashed, lookup.select(key_hash)).select("row.*")
    )
    return spread_join(candidates, lookup, [key])


def apply_bloom_filter(
    rows: DataFrame, known: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return ``rows`` with a ``known`` hash, plus a few false positives, without shuffling them."""
    return split_by_bloom_filter(rows, known, block_bits)[0]
