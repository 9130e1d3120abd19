"""Test toxicity scoring. The insults here are invented words."""

import math
import pickle
import random
import re
from collections import Counter

import numpy as np
import pytest

from loglake.llm.block_max import BlockMaxIndex
from loglake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import make_documents, make_edge_case_documents, prose
from tests.support import make_df, rows_by_key

INSULTS = ["zub", "wex", "gof", "juv", "pob", "dax"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text(doc_id):
    rng = random.Random(doc_id)
    words = prose(doc_id).split()
    for _ in range(rng.randint(2, 6) if doc_id % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


TEXTS = [make_text(doc_id) for doc_id in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 1), (None, 1), (401, None), (402, 7), (9999, 1)]
    return train_toxicity_model(
        make_documents(spark, TEXTS), make_df(spark, labels, LABEL_SCHEMA)
    )


def test_index_returns_exact_top_k_and_skips_most_blocks(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.integers(1, 4, (2000, 60)) * (rng.random((2000, 60)) < 0.04)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    vectors = vectors[np.argsort(vectors.argmax(axis=1), kind="stable")]
    index = BlockMaxIndex(
        *vectors.nonzero(), vectors[vectors > 0], n_terms=60, block_size=16
    )
    scored_block_counts = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_block_counts.append(len(args[2])) or original_score(*args),
    )

    for query in vectors[::10]:
        exact_scores = (vectors @ query).round(12)
        expected_ids = [
            n
            for n in np.argsort(-exact_scores, kind="stable")[:7]
            if exact_scores[n] > 0
        ]
        actual_ids, scores = index.nearest(query.nonzero()[0], query[query > 0], 7)
        assert actual_ids.tolist() == expected_ids and scores == pytest.approx(
            exact_scores[expected_ids]
        )
    assert sum(scored_block_counts) < 0.25 * 200 * 125


def test_index_size_scales_with_nonzero_entries():
    ids = np.arange(10_000)
    index = BlockMaxIndex(ids, ids, np.ones(10_000), n_terms=10_000)
    assert len(pickle.dumps(index)) < 100 * 10_000
    assert index.nearest(np.array([3, 9_999]), np.array([0.6, 0.8]), 5)[0].tolist() == [
        9_999,
        3,
    ]


def test_model_keeps_all_discriminative_terms(spark):
    insults = [chr(0x4E00 + offset) for offset in range(2_500)]
    texts = [
        " ".join(random.Random(seed).sample(insults, len(insults)))
        for seed in range(20)
    ]
    texts += [prose(seed) for seed in range(60)]
    labels_df = make_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(80)], LABEL_SCHEMA
    )
    custom_model = train_toxicity_model(make_documents(spark, texts), labels_df)
    assert len(custom_model.terms) == len(insults)
    assert all(
        row.evidence
        for row in score_toxicity(
            make_documents(spark, insults), custom_model
        ).collect()
    )


def test_near_duplicates_of_long_toxic_text_do_not_bias_model(spark):
    toxic_text = (
        f"{prose('tirade', 2_500, 'el')} {prose('tirade', 2_500, 'br')} zub wex"
    )
    near_duplicates = [f"{toxic_text} {i}" for i in range(200)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(doc_id, 1) for doc_id in range(600, 800)]
    custom_model = train_toxicity_model(
        make_documents(spark, TEXTS + near_duplicates),
        make_df(spark, labels, LABEL_SCHEMA),
    )
    rows = score_toxicity(
        make_documents(spark, TEXTS).where("doc_id >= 400"), custom_model
    ).collect()
    assert {row.doc_id for row in rows if row.predicted} == set(range(400, 600, 5))
    assert (
        len(custom_model.terms) == len(INSULTS) and len(custom_model.example_ids) == 600
    )


def test_classifies_unlabelled_documents_correctly_with_high_confidence(spark, model):
    scored_df = score_toxicity(
        make_documents(spark, TEXTS).where("doc_id >= 400"), model
    )
    for doc_id, (score, predicted) in rows_by_key(
        scored_df, "doc_id", "score", "predicted"
    ).items():
        assert predicted == (doc_id % 5 == 0)
        assert abs(score - predicted) < 0.1


def test_evidence_matches_brute_force_cosine_similarity(spark, model):
    counts = [
        Counter(w for w in re.findall(r"\w+", text) if w in INSULTS) for text in TEXTS
    ]
    idf = {
        w: 1 + math.log(601 / (1 + sum(w in count for count in counts)))
        for w in INSULTS
    }
    tfidf = np.array(
        [[c[w] and (1 + math.log(c[w])) * idf[w] for w in INSULTS] for c in counts]
    )
    tfidf /= np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1)
    assert len(model.terms) == len(INSULTS)

    for row in score_toxicity(
        make_documents(spark, TEXTS).where("doc_id >= 400"), model
    ).collect():
        cosines = tfidf[:400] @ tfidf[row.doc_id]
        top_cosines = sorted(cosines[cosines > 0], reverse=True)[: model.neighbours]
        assert [example.cosine for example in row.evidence] == pytest.approx(
            top_cosines
        )
        assert [
            cosines[example.example_id] for example in row.evidence
        ] == pytest.approx(top_cosines)


def test_detects_insults_at_end_of_long_document(spark, model):
    long_doc_df = make_documents(spark, [f"{prose(0, 60_000)} ZUB, wex!"])
    assert score_toxicity(long_doc_df, model).first().predicted == 1


def test_handles_edge_case_rows_and_empty_input(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    empty_model = train_toxicity_model(
        edge_case_df.limit(0), make_df(spark, [], LABEL_SCHEMA)
    )
    single_class_model = train_toxicity_model(
        edge_case_df, make_df(spark, [(0, 0), (100, 0), (101, 0)], LABEL_SCHEMA)
    )
    for candidate_model in (model, empty_model, single_class_model):
        rows = score_toxicity(edge_case_df, candidate_model).collect()
        assert len(rows) == edge_case_df.count()
        assert all(0 <= row.score < 0.1 and row.evidence == [] for row in rows)
    assert score_toxicity(edge_case_df.limit(0), model).collect() == []
