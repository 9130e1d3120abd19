import random
import re
from collections import Counter

import pytest

from loglake.llm import quality_rules as rules
from loglake.llm.quality_rules import BASE_POLICY, RULES, STANDARD_POLICY, STRICT_POLICY
from tests.llm.corpus import make_documents, make_edge_case_documents, prose
from tests.support import row_multiset, get_final_plan, make_df, rows_by_key

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "#",
        "<😀>",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    corpus_df = make_documents(spark, texts).unionByName(
        make_edge_case_documents(spark), allowMissingColumns=True
    )
    expected = Counter(
        (row.doc_id, *brute_force(row.text)) for row in corpus_df.collect()
    )
    assert (
        row_multiset(rules.build_ledger(corpus_df), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_policies_evaluate_persisted_failure_bitmask(spark, tmp_path):
    unique_words = [f"word{a}{b}" for a in "abcdefghij" for b in "abcdefghij"]
    texts = [
        prose(1, 50),
        prose(1, 49),
        " ".join(unique_words[:25] * 2 + unique_words[50:]) + ".",
        " ".join(unique_words[:25] * 2 + unique_words[51:]) + ".",
        prose(2).replace(" ", " | "),
        prose(3).rstrip("."),
        "\n".join(f"- {word}" for word in unique_words),
    ]
    rules.build_ledger(make_documents(spark, texts)).write.parquet(
        str(tmp_path / "ledger")
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))

    def get_passing_ids(policy):
        return set(
            row_multiset(rules.apply_policy(ledger_df, policy).where("kept"), "doc_id")
        )

    assert get_passing_ids(BASE_POLICY) == {0, 2, 4, 5, 6}
    assert get_passing_ids(STANDARD_POLICY) == {0, 2, 5}
    assert get_passing_ids(STRICT_POLICY) == {0, 2}
    failed_rules = rows_by_key(rules.apply_policy(ledger_df), "doc_id", "failed_rules")
    assert (failed_rules[0], failed_rules[6]) == ("", "bullet_lines,unfinished_lines")
    comparison_df = rules.compare_policies(
        ledger_df, BASE_POLICY, STANDARD_POLICY
    ).drop("words")
    assert set(row_multiset(comparison_df)) == {
        (True, True, 3),
        (True, False, 2),
        (False, False, 2),
    }


def test_ablations_match_rerunning_policy_without_each_rule(spark):
    rng = random.Random(2)
    masks = [rng.getrandbits(10) & rng.getrandbits(10) & ~1 for _ in range(300)] + [
        0b101,
        0b111,
    ]
    ledger_df = make_df(
        spark, [(mask, 7) for mask in masks], "failure_bits long, n_words long"
    )

    def count_passing_without(excluded_rule):
        failures = [
            {r.name for r in RULES if mask >> r.bit & 1} - {excluded_rule}
            for mask in masks
        ]
        fatal = set(STANDARD_POLICY.fatal)
        minor = set(STANDARD_POLICY.minor)
        return sum(
            not failed_rules & fatal and len(failed_rules & minor) <= 1
            for failed_rules in failures
        )

    report = {row.rule: row for row in rules.ablate_rules(ledger_df).collect()}
    for rule in RULES:
        num_recovered = count_passing_without(rule.name) - count_passing_without(None)
        num_failed = sum(mask >> rule.bit & 1 for mask in masks)
        assert report[rule.name][1:4] == (num_failed, num_recovered, 7 * num_recovered)
    assert report["too_short"][4:] == ("symbols", "repeated_words,symbols")


def test_computes_metrics_once_without_shuffle_or_python_udf(spark, tmp_path):
    make_documents(spark, [prose(1)]).write.parquet(str(tmp_path / "corpus"))
    ledger_df = rules.build_ledger(spark.read.parquet(str(tmp_path / "corpus")))
    plan = get_final_plan(rules.apply_policy(ledger_df).where("kept"))
    assert plan.count("sort_array") == 1 and not re.search("Exchange|Python", plan)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    empty_df = make_documents(spark, [])
    assert rules.ablate_rules(rules.build_ledger(empty_df)).collect() == []
    with pytest.raises(ValueError):
        rules.build_ledger(empty_df, [RULES[0], RULES[0]])
    with pytest.raises(ValueError):
        rules.passes_policy(rules.Policy("typo", fatal=["to_short"]))
