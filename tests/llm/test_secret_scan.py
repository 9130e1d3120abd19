"""Test secret detection and redaction. All keys and passwords here are fake."""

import hashlib
import random
import string

import pytest

from loglake.llm.reports import secret_spans
from loglake.llm.secret_scan import (
    derive_samples,
    find_secrets,
    log_likelihood_ratios,
    redact_secrets,
    train_secret_model,
)
from tests.llm.corpus import SYLLABLES, make_documents, make_edge_case_documents, prose
from tests.support import row_multiset, make_df

SAMPLE_SCHEMA = "value string, is_secret boolean"
HEX = "0123456789abcdef"
RANDOM = "q8Zx2LmV0pR7tYw4KbN9sJd3"


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(seed, 80, language) for seed in range(100) for language in SYLLABLES]
    return train_secret_model(derive_samples(make_documents(spark, texts)))


def collect_secrets(spark, model, texts):
    rows = find_secrets(make_documents(spark, texts), model).collect()
    return {
        row.text: [(s.kind, row.text[s.start : s.end]) for s in row.secrets]
        for row in rows
    }


def test_detects_known_patterns_without_training_data(spark):
    expected = {
        '😀 PassWord\' :  "horse.battery"': [("assign", "horse.battery")],
        "APIKEY=twelve_chars api_key=elevenchars": [("assign", "twelve_chars")],
        "token=secret=abcdefghijk": [("assign", "secret=abcdefghijk")],
        "token=secret: abcdefghijklmnop": [],
        "ſecret=abcdefghijklmnop token\t=abcdefghijklmnop": [],
        f"token = {HEX}": [("assign", HEX), ("hex", HEX)],
        f"x{HEX}g {HEX[1:]} {HEX.upper()}": [("hex", HEX)],
        f"AKIA{'X' * 13} xAKIA{'X' * 14}x": [("access", f"AKIA{'X' * 14}")],
    }
    assert (
        collect_secrets(
            spark, train_secret_model(make_df(spark, [], SAMPLE_SCHEMA)), expected
        )
        == expected
    )


def test_report_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    expected = {
        '😀 PassWord\' :  "horse.battery"': "assign:2:29",
        f"token = {HEX}": "assign:0:24,hex:8:24",
        f"{HEX}api_key=twelve_chars": "hex:0:17,assign:16:36",
        f"AKIA{'X' * 9}TOKEN=twelve_chars": "access:0:18,assign:13:31",
        "token=elevenchars": "",
        None: "",
    }
    docs_df = make_df(spark, enumerate(expected), "doc_id long, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, expected.values(), strict=True):
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("random"))
            == spans
        )
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        assert [row.n_assign, row.n_access, row.n_hex] == counts


def test_model_detects_random_tokens_and_ignores_identifiers(spark, model):
    identifiers = (
        "getCustomerAccountName MAX_RETRY_COUNT_2024 project/build/output-file-12"
    )
    expected = {
        f"use {RANDOM}.": [("random", RANDOM)],
        identifiers: [],
        prose(999, 3000, "br"): [],
    }
    assert collect_secrets(spark, model, expected) == expected


def test_detects_and_redacts_keys_in_paths(spark, model):
    path = "com/service/account/download/document"
    reversed_key = RANDOM[::-1]
    key_with_slash = f"{RANDOM[:12]}/{RANDOM[12:]}=="
    expected = {
        f"https://example.{path}/{RANDOM}": [("random", RANDOM)],
        f"{RANDOM}_{path}/{path}/{path}-{reversed_key}/{path}": [
            ("random", RANDOM),
            ("random", reversed_key),
        ],
        f"/{path}/{path}/{key_with_slash}": [("random", key_with_slash)],
        f"{path}/{path}/{HEX}/": [("hex", HEX)],
        f"{path}//{path}/": [],
    }
    assert collect_secrets(spark, model, expected) == expected
    url_df = make_documents(spark, [f"https://example.{path}/{RANDOM}/{path}"])
    standalone_ratio = log_likelihood_ratios(model, [RANDOM])[0]
    assert find_secrets(url_df, model).first().secrets[0].log_ratio == pytest.approx(
        standalone_ratio
    )
    assert (
        redact_secrets(url_df, model).first().text
        == f"https://example.{path}/[SECRET]/{path}"
    )


def test_unseen_keys_score_above_threshold(model):
    rng = random.Random("unseen")
    for alphabet in (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ):
        keys = [
            "".join(rng.choices(alphabet, k=rng.randint(20, 40))) for _ in range(500)
        ]
        assert (log_likelihood_ratios(model, keys) > model.threshold).mean() > 0.98


def test_model_learns_from_custom_labels(spark):
    rng = random.Random(0)
    alphabets = {True: "xyz", False: "klm", None: "xyz"}
    rows = [
        ("".join(rng.choices(alphabets[label], k=20)), label)
        for label in [*alphabets] * 100
    ]
    custom_model = train_secret_model(
        make_df(spark, [*rows, (None, True), ("", False), ("é", True)], SAMPLE_SCHEMA)
    )
    text = f"{'xyzzy' * 4} {'klmml' * 4}"
    assert collect_secrets(spark, custom_model, [text]) == {
        text: [("random", "xyzzy" * 4)]
    }


def test_redaction_masks_overlapping_spans_once(spark, model):
    long_text = prose(0, 50_000)
    redacted_df = redact_secrets(
        make_documents(spark, [f"{long_text} é token={HEX}.x, {RANDOM}!"]), model
    )
    assert redacted_df.first().text == f"{long_text} é token=[SECRET], [SECRET]!"
    assert find_secrets(redacted_df, model).first().secrets == []


def test_handles_edge_case_rows_and_empty_input(spark, model):
    edge_case_df = make_edge_case_documents(spark).where("doc_id IS DISTINCT FROM 7")
    assert row_multiset(redact_secrets(edge_case_df, model)) == row_multiset(
        edge_case_df
    )
    for training_df in (make_edge_case_documents(spark), edge_case_df.limit(0)):
        custom_model = train_secret_model(derive_samples(training_df))
        assert (
            len(find_secrets(training_df, custom_model).collect())
            == training_df.count()
        )
