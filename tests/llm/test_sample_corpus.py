"""Test the reports and the pipeline against the sample corpus."""

import hashlib
import re
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loglake.llm import reports
from loglake.session import materialize
from loglake.sources.datasets import read_dataset
from tests.llm.corpus import make_edge_case_documents, prose
from tests.llm.test_quality_rules import COUNT_COLUMNS, brute_force
from tests.support import assert_matches_sql, row_multiset, make_df


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def join_sample_tables(result_df, sample_dir, *tables):
    joined_pdf = result_df.toPandas()
    for table in tables:
        joined_pdf = joined_pdf.merge(pd.read_parquet(f"{sample_dir}/{table}.parquet"))
    return joined_pdf


def test_url_rules_match_reference_sql(spark, sample):
    sql = (Path(reports.__file__).parent / "sql" / "url_rule_matches.sql").read_text()
    verdicts_df = reports.url_verdicts(spark, sample)
    assert_matches_sql(
        verdicts_df.select("page_id", "host", "path", "rule"), sql, sample
    )


def test_rule_ledger_matches_brute_force(spark, sample):
    pdf = join_sample_tables(reports.rule_ledger(spark, sample), sample, "documents")
    assert list(pdf[COUNT_COLUMNS].itertuples(index=False)) == list(
        map(brute_force, pdf.text)
    )
    assert pdf.base_failed.equals(
        (pdf.n_words < 50) | (2 * pdf.n_repeat_words > pdf.n_words)
    )
    assert not (pdf.base_failed & pdf.kept).any()


def test_quality_scores_agree_with_unseen_labels(spark, sample):
    pdf = join_sample_tables(reports.quality_scores(spark, sample), sample, "labels")
    assert (
        pdf.kept[pdf.quality == 1].mean()
        > 0.98
        > 0.1
        > pdf.kept[pdf.quality == 0].mean()
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(spark, sample):
    pdf = join_sample_tables(
        reports.toxicity_scores(spark, sample).where("held_out"), sample, "labels"
    )
    assert pdf.predicted[pdf.toxic == 1].mean() > 0.6
    assert pdf.predicted[pdf.toxic == 0].mean() < 0.03


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    pdf = join_sample_tables(
        reports.language_guesses(spark, sample).where("held_out"), sample, "documents"
    )
    assert (pdf.lang_pred == pdf.lang).mean() > 0.98 > 0.01 > pdf.rejected.mean()


def test_secret_digests_match_reported_spans(spark, sample):
    for row in join_sample_tables(
        reports.secret_spans(spark, sample), sample, "documents"
    ).itertuples():
        pattern_spans = [
            span for span in row.spans.split(",") if not span.startswith("random")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        hex_spans = [
            f"hex:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]{16,}", row.text)
        ]
        assert [span for span in pattern_spans if span.startswith("hex")] == hex_spans
        assert row.n_hex == len(hex_spans)


def test_pipeline_removes_duplicates_contamination_and_secrets(spark, sample):
    output_pdf = corpus_pipeline.run(spark, sample).toPandas()
    original_texts = (
        pd.read_parquet(f"{sample}/documents.parquet").set_index("doc_id").text
    )
    benchmark_items = pd.read_parquet(f"{sample}/benchmark.parquet").text
    first_copy_pdf = output_pdf[output_pdf["copy"] == 0]
    assert 0.75 * len(original_texts) < len(first_copy_pdf) and set(
        output_pdf["copy"]
    ) == {0, 1}
    assert original_texts[first_copy_pdf.doc_id].is_unique
    assert not any(
        item in text for item in benchmark_items for text in first_copy_pdf.text
    )
    assert not first_copy_pdf.text.str.contains("[0-9a-f]{16}").any()
    assert first_copy_pdf.n_chars.equals(first_copy_pdf.text.str.len())


def test_each_stage_handles_edge_case_rows(spark, sample):
    benchmark_text = read_dataset(spark, sample, "benchmark").first().text
    # The token is a fake credential.
    texts = [
        prose(1),
        f"{prose(1)} ka",
        f"{prose(2, 400)} {benchmark_text}",
        f"{prose(3)} token={'1f' * 9}",
    ]
    injected_df = make_df(spark, enumerate(texts, 200), "doc_id long, text string")
    docs_df = make_edge_case_documents(spark).unionByName(
        injected_df, allowMissingColumns=True
    )
    docs_df = docs_df.withColumns(
        {
            "lang": F.when(F.col("doc_id") >= 100, "ka"),
            "source": F.when(F.col("doc_id") >= 200, "planted"),
            "n_chars": F.lit(None).cast("long"),
        }
    )
    input_columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, sample))
        ids_by_stage[name] = row_multiset(
            docs_df.where("doc_id IS NULL OR doc_id NOT IN (5, 6, 7)"), "doc_id"
        )

    assert ids_by_stage["language_id"] == {
        None: 1,
        100: 1,
        101: 2,
        200: 1,
        201: 1,
        202: 1,
        203: 1,
    }
    assert ids_by_stage["near_dedup"] == dict.fromkeys(
        [None, 100, 101, 200, 202, 203], 1
    )
    assert ids_by_stage["decontamination"] == dict.fromkeys(
        [None, 100, 101, 200, 203], 1
    )
    assert ids_by_stage["secret_scan"] == ids_by_stage["decontamination"]
    assert row_multiset(docs_df.where("doc_id = 203"), "text") == {
        f"{prose(3)} token=[SECRET]": 2
    }
    assert set(row_multiset(docs_df, "score", "size", "rejected")) <= {
        ("mine",) * 3,
        (None,) * 3,
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_empty_output(spark, sample, stage):
    assert (
        stage(
            spark, read_dataset(spark, sample, "documents").limit(0), sample
        ).collect()
        == []
    )
