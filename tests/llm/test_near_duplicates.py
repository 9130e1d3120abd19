import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from loglake.llm import near_duplicates, probminhash
from loglake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from loglake.session import sql_settings
from tests.llm.corpus import make_documents, make_edge_case_documents, prose
from tests.support import row_multiset, make_df, rows_by_key


def weighted_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x, y):
    """Compute probability Jaccard similarity directly from its definition."""
    keys = list(x.keys() | y.keys())
    xs, ys = (np.array([bag.get(key, 0) for key in keys]) for bag in (x, y))
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() & y.keys())
    return sum(
        n / np.maximum(xs / a, ys / b).sum() for (a, b), n in weight_pair_counts.items()
    )


def brute_force_groups(texts):
    bags, groups = list(map(weighted_shingles, texts)), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if groups[a] != groups[b] and not bags[a].keys().isdisjoint(bags[b]):
            if reference_similarity(bags[a], bags[b]) >= 0.8 - 1e-9:
                low, high = sorted((groups[a], groups[b]))
                groups = [low if group == high else group for group in groups]
    return dict(enumerate(groups))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_exact_and_estimated_similarity_match_reference():
    line = prose("line", 12)
    suffix = prose("rest", 30)
    texts = [
        f"{line} " * 9 + suffix,
        f"{line} {suffix}",
        f"{line} " * 3 + prose(2, 9),
        "one two",
    ]
    bags = probminhash.shingle_bags(texts, 5)
    weights = probminhash.shingle_weights(bags.counts)
    signatures = probminhash.compute_signatures(bags, 8000)
    for a, b in itertools.combinations_with_replacement(range(len(texts)), 2):
        expected = reference_similarity(
            weighted_shingles(texts[a]), weighted_shingles(texts[b])
        )
        keys_and_weights = [
            column[bags.of(doc_index)]
            for doc_index in (a, b)
            for column in (bags.keys, weights)
        ]
        assert probminhash.probability_jaccard(*keys_and_weights) == pytest.approx(
            expected
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.02
        )


def test_signature_does_not_depend_on_batching():
    texts = [
        prose(seed, num_words) for seed, num_words in enumerate([1, 7, 3000, 60, 400])
    ]
    batch_signatures = probminhash.compute_signatures(
        probminhash.shingle_bags(["", *texts], 5), 160
    )[1:]
    for text, signature in zip(texts, batch_signatures):
        assert (
            probminhash.compute_signatures(probminhash.shingle_bags([text], 5), 160)
            == signature
        ).all()


@pytest.mark.parametrize("small_bucket", [1, 8, 1000])
def test_groups_match_brute_force_across_bucket_thresholds(spark, small_bucket):
    rng = random.Random(4)
    passage = prose("passage", 90)
    texts = [prose(seed) for seed in range(10)]
    texts += [
        apply_random_edits(prose("crowd", 150), rng.randint(1, 5), rng)
        for _ in range(70)
    ]
    texts += [f"{passage} {prose(seed, rng.randint(5, 40))}" for seed in range(70)]
    repeated_phrase = prose("refrain", 8)
    suffix = prose("song", 25)
    texts += [f"{repeated_phrase} " * rng.randint(1, 30) + suffix for _ in range(20)]
    for _ in range(120):
        base_text = rng.choice([*texts[:2], *texts[170:]])
        texts.append(apply_random_edits(base_text, rng.randint(0, 3), rng))
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), small_bucket=small_bucket
    )
    assert rows_by_key(groups_df, "doc_id", "group_id") == brute_force_groups(texts)


def test_verified_pair_count_is_linear_for_large_clusters(spark, monkeypatch):
    rng = random.Random(1)
    passage = prose("passage", 100)
    texts = [apply_random_edits(prose("crowd", 200), 1, rng) for _ in range(600)] + [
        prose("copy")
    ] * 600
    texts += [f"{passage} {prose(seed, 20)}" for seed in range(600)]
    pair_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    group_sizes = row_multiset(
        near_duplicate_groups(make_documents(spark, texts)), "group_id"
    )
    assert group_sizes == {0: 600, 600: 600, **dict.fromkeys(range(1200, 1800), 1)}
    assert sum(pair_counts) < 10 * len(texts)


def test_salting_hot_duplicates_buckets_and_shingles_preserves_groups(
    spark, nothing_is_small
):
    rng = random.Random(7)
    shared_prefix = " ".join(f"word{i}" for i in range(12))
    texts = [
        f"{shared_prefix} {apply_random_edits('a b c', rng.randint(0, 2), rng)}"
        for _ in range(60)
    ]
    texts += [prose("copy", 6)] * 40 + [prose(seed, 6) for seed in range(5)]
    with sql_settings(spark, {"spark.sql.shuffle.partitions": 40}):
        groups_df = near_duplicate_groups(make_documents(spark, texts))
    assert rows_by_key(groups_df, "doc_id", "group_id") == brute_force_groups(texts)


def test_shared_shingle_yields_exactly_the_cross_group_pairs(spark):
    groups = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    rows = [
        (70, doc_id, (20.0, 20.0, 20), group_id) for doc_id, group_id in groups.items()
    ]
    rows += [(71, doc_id, (20.0, 20.0, 20), 7) for doc_id in (7, 8)]
    stats_schema = "struct<total: double, weight: double, size: long>"
    prefixes_df = make_df(
        spark, rows, f"shingle long, id long, own {stats_schema}, group_id long"
    )
    pairs_df = near_duplicates._distinct_pairs(
        near_duplicates._pairs_across_groups(prefixes_df, 0.8)
    )
    expected = {
        (a, b) for a, b in itertools.combinations(groups, 2) if groups[a] != groups[b]
    }
    assert set(row_multiset(pairs_df)) == expected


def test_threshold_is_inclusive_and_matching_is_case_insensitive(spark):
    words_a = [f"a{n}" for n in range(104)]
    words_b = [f"b{n}" for n in range(104)]
    texts = [
        " ".join(words) for words in (words_a, words_a[:84], words_b, words_b[:83])
    ]
    texts += ["Hello, world!", "hello world", "?!", "?!", "...", "", "", None, None]
    groups = rows_by_key(
        near_duplicate_groups(make_documents(spark, texts)), "doc_id", "group_id"
    )
    assert [groups[n] for n in range(len(texts))] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        6,
        8,
        9,
        9,
        11,
        12,
    ]


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    duplicates_df = edge_case_df.where("doc_id >= 100").withColumn(
        "doc_id", edge_case_df.doc_id + 50
    )
    assert row_multiset(
        drop_near_duplicates(edge_case_df.union(duplicates_df))
    ) == row_multiset(edge_case_df.distinct())
    assert drop_near_duplicates(edge_case_df.limit(0)).collect() == []
