import numpy as np
import pytest

from loglake.llm import quality_classifier as quality
from loglake.llm.quality_classifier import ABSTAIN, score_quality, train_quality_model
from tests.llm.corpus import make_documents, make_edge_case_documents, prose
from tests.support import rows_by_key

# Corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:3] for _ in range(40)),
]


def spoiled(seed):
    return TEXT_CORRUPTIONS[seed % len(TEXT_CORRUPTIONS)](prose(seed).split())


@pytest.fixture(scope="module")
def model(spark):
    texts = [*map(prose, range(300)), *map(spoiled, range(300, 380))]
    return train_quality_model(make_documents(spark, texts))


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN

    label_model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert label_model.good_share == pytest.approx(0.7, abs=0.015)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert np.mean((label_model.posterior(votes) > 0.5) == true_labels.T) > np.mean(
        majority_vote == true_labels.T
    )


def test_computes_metrics_for_short_text(spark):
    row = quality.compute_text_metrics(
        make_documents(spark, ["Go on Go on # 42."])
    ).first()
    assert row[2:] == (6, 12, 8, 2, 1, 1, 4, 4, 2, 2)


def test_classifies_unseen_clean_and_corrupted_texts(spark, model):
    texts = [
        *map(prose, range(1000, 1040)),
        prose("short", 6),
        *map(spoiled, range(2000, 2040)),
    ]
    predictions = rows_by_key(
        score_quality(make_documents(spark, texts), model), "doc_id", "kept"
    )
    assert predictions == {doc_id: doc_id <= 40 for doc_id in range(len(texts))}


def test_handles_edge_cases_and_empty_input(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    rows = score_quality(edge_case_df, model).collect()
    assert len(rows) == edge_case_df.count() and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [row.score for row in rows if row.doc_id in (0, 1, 2)] == [0, 0, 0]
    assert all(row.kept for row in rows if row.doc_id in (100, 101, None))
    for training_df in (edge_case_df, edge_case_df.limit(0)):
        assert len(
            score_quality(edge_case_df, train_quality_model(training_df)).collect()
        ) == len(rows)
    assert score_quality(edge_case_df.limit(0), model).collect() == []
