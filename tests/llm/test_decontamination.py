"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import pytest

from loglake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_template,
)
from tests.llm.corpus import make_documents, make_edge_case_documents, prose
from tests.support import row_multiset, get_final_plan, make_df

QUESTION_TEMPLATE = (
    "{a} buys {n} {u} of rice at the market and gives {m} {u} to {b}. Later {c} cooks half of "
    "what is left while {d} sleeps. How many {u} of rice does {e} still have?"
)
ORIGINAL = QUESTION_TEMPLATE.format(
    a="Ann", b="Tom", c="Ann", d="Tom", e="Ann", n=12, m=4, u="kg"
)
PASSAGE = prose("passage", 40)
CASES = {
    "verbatim": ORIGINAL,
    "refilled": QUESTION_TEMPLATE.format(
        a="Zoë", b="Li", c="Zoë", d="Li", e="Zoë", n="1,250.5", m="seven", u="pounds"
    ),
    "inconsistent": QUESTION_TEMPLATE.format(
        a="Al", b="Bo", c="Cy", d="Di", e="Ed", n=12, m=4, u="kg"
    ),
    "lower case": ORIGINAL.lower(),
    "upper case and rewrapped": ORIGINAL.upper().replace(" ", " \n "),
    "one phrase": "She went to get a bag of rice at the market and gives it away.",
    "half a passage": " ".join(PASSAGE.split()[10:30]),
    "interrupted": " ".join(
        [*PASSAGE.split()[:20], "and so on", *PASSAGE.split()[20:]]
    ),
    "two items": f"{PASSAGE} {ORIGINAL}",
    "short item": "why is the sky blue",
    "other numbers": "9 8 7 6 5 4 3 2 1 0",
}
SLOT_HEAVY_QUESTIONS = [
    "Find the mean of 12, 15, 18, 22, 27, 31, 35, 40, 44, 52 and 60.",
    "3, 9, 27, 81, 243, 729, 2187, 6561: what number comes next?",
    "Which of these cities is largest? Paris, London, Berlin, Madrid, Rome, Vienna, Prague",
    "What is 15% of $240?",
    "Who wrote Pride and Prejudice?",
    "Ann buys 3 kg of rice",
    "2 3 5 7 11 13 17 19 23 29",
]
UNSEGMENTED_TEXTS = [
    "世界上最长的河流是哪一条",
    "にほんでいちばんたかいやまはどれ",
    "แม่น้ำสายใดยาวที่สุดในโลก",
]


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, ORIGINAL), (1, ORIGINAL), (2, PASSAGE), (None, "Why is the sky blue?")]
    items += [(4, None), (5, ""), (6, "x"), (7, "1 2 3 4 5 6 7 8 9 10")]
    return make_df(spark, items, "item_id long, text string")


def check_contamination_cases(spark, benchmark):
    texts = [
        f"{prose(case, 50)} {text} {prose(text, 50)}" for case, text in CASES.items()
    ]
    rows = (
        find_contamination(make_documents(spark, texts), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    return dict(zip(CASES, rows, strict=True))


@pytest.fixture(scope="module")
def found(spark, benchmark):
    return check_contamination_cases(spark, benchmark)


def test_numbers_names_and_units_become_typed_slots(spark):
    tokens = (
        make_documents(spark, ["If Ann pays $3.50 for two kg"])
        .select(build_template("text"))
        .first()[0]
    )
    assert " ".join(tokens) == "IF <name> PAYS <unit> <number> FOR <number> <unit>"


def test_flags_only_copies_and_template_variants(found):
    clean_cases = {case for case, row in found.items() if not row.contaminated}
    assert clean_cases == {"inconsistent", "one phrase", "other numbers"}


def test_reports_match_details(found):
    def get_match_details(case):
        row = found[case]
        return (
            row.n_items,
            row.item_id,
            row.coverage,
            row.slot_consistency,
            row.changed_slots,
        )

    assert get_match_details("verbatim") == (1, 1, 1.0, 1.0, 0)
    assert get_match_details("refilled") == (1, 1, 1.0, 1.0, 5)
    assert get_match_details("interrupted") == (1, 2, 1.0, 1.0, 0)
    assert get_match_details("half a passage") == (1, 2, 0.5, 1.0, 0)
    assert get_match_details("two items")[:2] == (2, 1)
    assert get_match_details("one phrase") == (0, None, None, None, None)


def test_results_are_unchanged_without_broadcast(
    spark, benchmark, found, nothing_is_small
):
    assert check_contamination_cases(spark, benchmark) == found


def find_benchmark_matches(spark, texts):
    benchmark_df = make_df(
        spark,
        enumerate(SLOT_HEAVY_QUESTIONS + UNSEGMENTED_TEXTS),
        "item_id long, text string",
    )
    rows = (
        find_contamination(make_documents(spark, texts), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.item_id, row.coverage) if row.contaminated else None for row in rows]


def test_detects_verbatim_slot_heavy_and_unsegmented_items(spark):
    texts = [f"{prose(1, 30)} {item} {prose(2, 30)}" for item in SLOT_HEAVY_QUESTIONS]
    texts += [f"请问{item}谢谢" for item in UNSEGMENTED_TEXTS]
    assert find_benchmark_matches(spark, texts) == [
        (item_id, 1.0) for item_id in range(len(texts))
    ]


def test_slot_heavy_variants_require_enough_matching_words(spark):
    expected = {
        "Find the mean of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10 and 11.": (0, 1.0),
        "Look at 2, 4, 8, 16, 32, 64, 128, 256: what number comes next?": (1, 1.0),
        "32, 64, 128, 256: what number comes next?": None,
        "What is 20% of $90?": None,
        "Who wrote War and Peace?": None,
        " ".join(map(str, range(500))): None,
    }
    assert find_benchmark_matches(spark, expected) == list(expected.values())


def test_warns_on_items_too_short_to_match(spark, benchmark):
    with pytest.warns(UserWarning, match="1 benchmark row.*item 6"):
        find_contamination(make_documents(spark, ["x"]), benchmark)


def test_keeps_edge_case_rows_and_drops_long_text_with_contaminated_suffix(
    spark, benchmark
):
    edge_case_df = make_edge_case_documents(spark)
    contaminated_df = make_df(
        spark,
        [(None, f"{prose(1, 30_000)} {ORIGINAL}")] * 2,
        "doc_id long, text string",
    )
    clean_df = drop_contaminated(
        edge_case_df.unionByName(contaminated_df, allowMissingColumns=True), benchmark
    )
    assert row_multiset(clean_df) == row_multiset(edge_case_df)
    assert "Python" not in get_final_plan(clean_df)


def test_handles_empty_input(spark, benchmark):
    corpus_df = make_documents(spark, [ORIGINAL])
    assert row_multiset(
        find_contamination(corpus_df, benchmark.limit(0)), "contaminated"
    ) == {False: 1}
    assert find_contamination(corpus_df.limit(0), benchmark).collect() == []
