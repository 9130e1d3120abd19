"""Selective joins that use a Bloom filter to avoid shuffling unmatched rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.operators.joins import fits_broadcast
from loglake.operators.skew import spread_join
from loglake.session import materialize

# At most 65,536 blocks of 64 words of 64 bits: 32 MB, regardless of the number of hashes.
BLOCK_BITS = 16
_WORDS_PER_BLOCK = 64
_BITS_PER_HASH = 4


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Run an exact inner or left (outer, semi, anti) join, shuffling few unmatched rows."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    key_hash = F.xxhash64(key).alias("hash")
    hashed_df = df.select(key_hash, F.struct("*").alias("row"))
    candidates_df, unmatched_df = split_by_bloom_filter(
        hashed_df, lookup_df.select(key_hash)
    )
    joined_df = spread_join(
        materialize(candidates_df.select("row.*")), lookup_df, [key], how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df.select("row.*"), allowMissingColumns=True)


def split_by_bloom_filter(
    df: DataFrame, known_hashes: DataFrame, block_bits: int = BLOCK_BITS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by whether its ``hash`` may be in ``known_hashes``, without shuffling it.

    Each hash sets a few bits of a single word, as in Putze et al., "Cache-, Hash- and
    Space-Efficient Bloom Filters" (2007). At the default size, the false positive rate is about
    0.15% for 10 million hashes and 9% for 50 million.
    """
    block_idx = F.shiftrightunsigned("hash", 64 - block_bits)
    word_idx = _hash_bit_index(_BITS_PER_HASH)
    one = F.lit(1).cast("long")
    bits = [
        F.call_function("shiftleft", one, _hash_bit_index(n))
        for n in range(_BITS_PER_HASH)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    word_indices = F.sequence(F.lit(0), F.lit(_WORDS_PER_BLOCK - 1))
    words = F.transform(
        word_indices, lambda n: F.zeroifnull(F.try_element_at("used", n))
    )
    blocks = materialize(
        known_hashes.groupBy(block_idx.alias("block"), word_idx.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .dropna()
        .groupBy("block")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("used"))
        .select("block", words.alias("words"))
    )
    may_match = (block_idx == blocks["block"]) & (
        blocks["words"][word_idx].bitwiseAND(mask) == mask
    )
    blocks = F.broadcast(blocks)
    return df.join(blocks, may_match, "left_semi"), df.join(
        blocks, may_match, "left_anti"
    )


def _hash_bit_index(chunk_idx: int) -> Column:
    return F.shiftrightunsigned("hash", 6 * chunk_idx).bitwiseAND(63).cast("int")
