from pyspark.sql import functions as F

from loglake.llm.screening import keep_known_hashes, apply_bloom_filter
from tests.support import row_multiset, get_final_plan, make_df


def test_bloom_filter_keeps_known_hashes_with_few_false_positives_and_no_shuffle(spark):
    df = spark.range(110_000).select("id", F.xxhash64("id").alias("hash"))
    # Match the load factor of the default filter at 10 million hashes.
    filtered_df = apply_bloom_filter(
        df, df.where("id < 10000").select("hash"), block_bits=6
    )
    counts = row_multiset(
        filtered_df.select(F.expr("id < 10000").alias("is_known")), "is_known"
    )
    assert counts[True] == 10_000 and 0 < counts[False] < 250
    assert "hashpartitioning" not in get_final_plan(filtered_df)


def test_large_hash_set_is_matched_exactly(spark, nothing_is_small):
    # The last two hashes collide: they differ only in a bit the Bloom filter ignores.
    hashes = [None, 0, 0, -1, -(2**63), 5, 5 + 2**40]
    df = make_df(
        spark, [(h, "a", "b") for h in hashes], "hash long, block string, words string"
    )
    known_df = make_df(spark, [(h,) for h in hashes[:-1]], "hash long")
    assert row_multiset(keep_known_hashes(df, known_df), "hash") == {
        0: 2,
        -1: 1,
        -(2**63): 1,
        5: 1,
    }
