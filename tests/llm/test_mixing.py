import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglake.llm.columns import uniform
from loglake.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.llm.corpus import make_edge_case_documents
from tests.support import row_multiset, get_final_plan, make_df, rows_by_key

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {
    "hot": 1.0,
    "small": 5.0,
    "middling": 2.0,
    None: 1.5,
    "blank": 9.0,
    "off": 0.0,
}


def make_weights_df(spark, weights):
    return make_df(spark, weights.items(), "source string, weight double")


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(8)
    counts = {
        "hot": 900,
        "small": 20,
        "middling": 300,
        None: 500,
        "off": 10,
        "unlisted": 10,
    }
    rows = [
        (source, "w " * rng.randint(1, 60)) for source in Counter(counts).elements()
    ]
    rows += [("blank", None), ("hot", "")]
    return make_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def plan(spark, corpus):
    plan_df = plan_mix(corpus, make_weights_df(spark, WEIGHTS), share=1.2)
    return plan_df.withColumn("draw", uniform("doc_id", F.lit(0))).collect()


def test_targets_match_iterative_budget_redistribution(plan):
    sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
    targets, uncapped_sources = {}, {source for source in WEIGHTS if WEIGHTS[source]}
    while True:
        budget_per_weight = (1.2 * sizes.total() - sum(targets.values())) / sum(
            map(WEIGHTS.get, uncapped_sources)
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if budget_per_weight * WEIGHTS[source] > 2 * sizes[source]
        }
        if not capped_sources:
            break
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources
    assert uncapped_sources == {"hot", None}
    targets |= {
        source: budget_per_weight * WEIGHTS[source] for source in uncapped_sources
    }
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets.get(row.source, 0))


@pytest.mark.parametrize(("source", "whole"), [("hot", 0), (None, 1)])
def test_sample_is_prefix_of_pareto_order(plan, source, whole):
    rows = [row for row in plan if row.source == source and row.size]
    remainder = rows[0].target - whole * rows[0].source_size
    assert sum(row.chance * row.size for row in rows) == pytest.approx(remainder)
    assert abs(sum(row.taken for row in rows) - rows[0].target) <= 30
    rows.sort(key=lambda row: row.draw / (1 - row.draw) * (1 - row.chance) / row.chance)
    copies = [row.copies for row in rows]
    assert copies == sorted(copies, reverse=True) and set(copies) == {whole, whole + 1}


def test_capped_and_excluded_sources_have_fixed_copy_counts(plan):
    copies = {
        (row.source, row.copies) for row in plan if row.source not in ("hot", None)
    }
    assert copies == {
        ("small", 2),
        ("middling", 2),
        ("blank", 0),
        ("off", 0),
        ("unlisted", 0),
    }


def test_mix_is_unchanged_without_broadcast(spark, corpus, plan, nothing_is_small):
    salted_plan_df = plan_mix(corpus, make_weights_df(spark, WEIGHTS), share=1.2)
    assert rows_by_key(salted_plan_df, "doc_id", "copies") == {
        row.doc_id: row.copies for row in plan
    }


def test_equal_size_documents_give_fixed_sample_size_with_unequal_probabilities(spark):
    corpus_df = make_df(spark, [(doc_id, "a", "w") for doc_id in range(6000)], SCHEMA)
    sampling_weight = F.lit([1.0, 3.0, 50.0])[F.col("doc_id") % 3]
    plan_df = plan_mix(
        corpus_df, make_weights_df(spark, {"a": 1.0}), share=0.6, appeal=sampling_weight
    )
    counts_df = plan_df.groupBy(F.round("chance", 6).alias("chance")).agg(
        F.sum("copies").alias("n")
    )
    sampled_counts = rows_by_key(counts_df, "chance", "n")
    assert sum(sampled_counts.values()) == 3600 and sampled_counts[1.0] == 2000
    assert sampled_counts == pytest.approx({0.2: 400, 0.6: 1200, 1.0: 2000}, abs=50)


def test_mix_matches_plan_regardless_of_partitioning(spark, corpus, plan):
    mixed_df = mix_sources(
        corpus.repartition(7), make_weights_df(spark, WEIGHTS), share=1.2
    )
    assert mixed_df.columns == [*corpus.columns, "copy"]
    expected = Counter(
        (row.doc_id, copy_index) for row in plan for copy_index in range(row.copies)
    )
    assert row_multiset(mixed_df, "doc_id", "copy") == expected
    assert "Python" not in get_final_plan(mixed_df)


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources_df = make_df(
        spark, [(s,) for s in ["é", None, "b", "Z", "a10", "a2", "b"]], "source string"
    )
    weights = rows_by_key(
        assign_round_robin_weights(sources_df, (3, 1, 2)), "source", "weight"
    )
    assert weights == {"Z": 3, "a10": 1, "a2": 2, "b": 3, "é": 1, None: 2}


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark).withColumn("source", F.lit("a"))
    weights_df = make_weights_df(spark, {"a": 1.0})
    nonblank_rows = row_multiset(edge_case_df.where("doc_id IS NULL OR doc_id > 2"))
    assert (
        row_multiset(mix_sources(edge_case_df, weights_df, share=9.0).drop("copy"))
        == nonblank_rows + nonblank_rows
    )
    assert (
        plan_mix(
            edge_case_df.limit(0),
            assign_round_robin_weights(edge_case_df.limit(0), [1]),
        ).collect()
        == []
    )
