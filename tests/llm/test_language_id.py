import numpy as np
import pytest
from pyspark.sql import functions as F

from loglake.llm.language_id import identify_languages, train_language_model
from loglake.llm.learning import balanced_sample
from tests.llm.corpus import SYLLABLES, make_documents, make_edge_case_documents, prose
from tests.support import row_multiset, make_df, rows_by_key


def make_labelled_df(spark, seeds, num_words):
    rows = [
        (prose(seed, num_words, language), language)
        for seed in seeds
        for language in SYLLABLES
    ]
    return make_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, "ka"), ("123", "digits"), (prose(0), None)]
    return make_labelled_df(spark, range(40), 80).union(
        make_df(spark, invalid_rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training)


def test_unseen_texts_are_identified_and_accepted(spark, model):
    assert model.languages == sorted(SYLLABLES)
    for row in identify_languages(
        make_labelled_df(spark, range(100, 150), 20), model
    ).collect():
        assert (row.lang_pred, row.rejected) == (row.lang, False)


def test_scores_on_single_words_are_calibrated(spark, model):
    rows = identify_languages(
        make_labelled_df(spark, range(100, 400), 1), model
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.03)


def test_rejects_unknown_script_and_scores_full_text(spark, model):
    texts = ["Это совсем другой язык", prose(1, 2_000, "el") + prose(1, 30_000, "br")]
    unknown_script_row, long_text_row = (
        identify_languages(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert unknown_script_row.rejected and unknown_script_row.lang_pred in SYLLABLES
    assert (long_text_row.lang_pred, long_text_row.rejected) == ("br", False)


def test_training_does_not_depend_on_partitioning(training, model):
    retrained_model = train_language_model(training.repartition(5))
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_handles_edge_cases_and_empty_input(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    rows = identify_languages(edge_case_df, model).collect()
    assert len(rows) == edge_case_df.count()
    for row in rows:
        has_no_letters = row.doc_id in range(5)
        assert (
            (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        ) == has_no_letters
    assert identify_languages(edge_case_df.limit(0), model).collect() == []

    empty_model = train_language_model(edge_case_df.withColumn("lang", F.lit(None)))
    assert set(
        row_multiset(
            identify_languages(edge_case_df, empty_model), "lang_pred", "rejected"
        )
    ) == {("und", True)}
    single_language_model = train_language_model(
        edge_case_df.withColumn("lang", F.lit("ka"))
    )
    assert set(
        row_multiset(
            identify_languages(edge_case_df, single_language_model), "lang_pred"
        )
    ) == {"und", "ka"}


def test_balanced_sample_respects_limits_and_keeps_rare_labels(spark):
    rows = [(f"{n:05}", "common") for n in range(3000)] + [("copy", "common")] * 1500
    rows += [("a", "rare"), ("b", "rare"), ("c" * 999, "rare")]
    items_df = make_df(spark, rows, "item string, label string")

    def count_samples_by_label(**limits):
        return rows_by_key(
            balanced_sample(items_df, **limits).groupBy("label").count(),
            "label",
            "count",
        )

    assert count_samples_by_label(max_rows=200) == {"common": 100, "rare": 3}
    assert count_samples_by_label(max_rows=200, max_chars=100) == {
        "common": 10,
        "rare": 2,
    }


def test_training_is_robust_to_quoted_passages_and_label_noise(spark):
    labelled_df = make_labelled_df(spark, range(60), 80).withColumn(
        "draw", F.pmod(F.hash("text"), 20)
    )
    quote = F.when(F.col("draw") < 8, prose("quote", 60, "el")).otherwise("")
    noisy_df = labelled_df.select(
        F.concat_ws(" ", "text", quote).alias("text"),
        F.when(F.col("draw") == 19, "ka").otherwise(F.col("lang")).alias("lang"),
    )
    predictions_df = identify_languages(
        make_labelled_df(spark, range(100, 150), 40), train_language_model(noisy_df)
    )
    assert all(
        row.lang_pred == row.lang and not row.rejected
        for row in predictions_df.collect()
    )
