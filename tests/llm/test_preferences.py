"""Tests for preference pair formatting. All chat turns are synthetic."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from loglake.llm.preferences import format_preferences, format_sided_turns
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_final_plan, make_df

START, END = 50257, 50258
SCHEMA = "conv_id long, turn long, role string, text string"
OPENING_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2 + 2?"),
]


@pytest.fixture(scope="module")
def decode():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.add_special_tokens(["<|im_start|>", "<|im_end|>"])
    return lambda ids: tokenizer.decode(ids, skip_special_tokens=False)


def make_turn_rows(conv_id, turns, first=0):
    return [
        (conv_id, turn_index, *turn) for turn_index, turn in enumerate(turns, first)
    ]


def rendered(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def collect_preference_examples(spark, chosen, rejected, **options):
    side_dfs = [
        with_conflicting_columns(make_df(spark, rows[::-1], SCHEMA))
        for rows in (chosen, rejected)
    ]
    return (
        format_preferences(*side_dfs, **options).orderBy("conv_id", "piece").collect()
    )


def test_common_prefix_becomes_prompt_and_loss_mask_selects_only_replies(spark, decode):
    chosen = [
        ("assistant", "4 é😀 <|im_end|>"),
        ("user", "Thanks"),
        ("assistant", "Sure"),
    ]
    rejected = [("assistant", "5"), ("user", "Thanks")]
    (row,) = collect_preference_examples(
        spark,
        make_turn_rows(1, OPENING_TURNS + chosen),
        make_turn_rows(1, OPENING_TURNS + rejected, first=10),
    )

    assert (row.prompt_turns, row.usable) == (4, True)
    assert (row.prompt, row.chosen, row.rejected) == tuple(
        map(rendered, (OPENING_TURNS, chosen, rejected))
    )
    for column in ("prompt", "chosen", "rejected"):
        assert decode(row[f"{column}_ids"]) == row[column]
    assert row.chosen_ids.count(START) == row.chosen_ids.count(END) == 3

    def decode_loss_tokens(side):
        token_mask_pairs = zip(row[f"{side}_ids"], row[f"{side}_mask"], strict=True)
        return decode([token_id for token_id, mask in token_mask_pairs if mask])

    assert decode_loss_tokens("chosen") == "4 é😀 <|im_end|><|im_end|>Sure<|im_end|>"
    assert decode_loss_tokens("rejected") == "5<|im_end|>"


def test_pairs_missing_a_reply_are_flagged_not_dropped(spark):
    chosen = (
        make_turn_rows(1, OPENING_TURNS)
        + make_turn_rows(2, OPENING_TURNS)
        + make_turn_rows(3, OPENING_TURNS)
    )
    rejected = (
        make_turn_rows(1, OPENING_TURNS)
        + make_turn_rows(2, OPENING_TURNS[:2])
        + make_turn_rows(4, OPENING_TURNS)
    )
    actual = [
        (r.conv_id, r.prompt_turns, r.usable)
        for r in collect_preference_examples(spark, chosen, rejected)
    ]
    assert actual == [(1, 4, False), (2, 2, False), (3, 0, False), (4, 0, False)]
    assert collect_preference_examples(spark, [], []) == []


def test_handles_nulls_ties_duplicates_and_long_turns(spark, decode):
    long_text = "word " * 100_000 + " " * 1_200_000 + "z" * 300_000
    chosen = [
        (1, None, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    chosen += [(1, 0, "user", "a"), (1, 1, None, None), (None, 0, "user", "lost")]
    (row,) = collect_preference_examples(
        spark, chosen, [(1, 0, "user", "a"), (1, 1, "assistant", "")]
    )
    assert row.prompt == rendered([("user", "a")])
    assert row.chosen == rendered(
        [("user", "b"), ("unknown", ""), ("assistant", long_text)]
    )
    assert row.usable and decode(row.chosen_ids) == row.chosen


def test_concatenated_chunks_match_unchunked_output(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(40)]
    chosen = make_turn_rows(99, OPENING_TURNS)
    rejected = make_turn_rows(99, OPENING_TURNS[:1])
    for prefix_len in (0, 8, 13, 40):
        chosen += make_turn_rows(prefix_len, turns)
        rejected += make_turn_rows(
            prefix_len,
            [*turns[:prefix_len], ("assistant", "other"), *turns[prefix_len + 1 :]],
            5,
        )
    chunks = collect_preference_examples(spark, chosen, rejected, turns_per_row=8)
    assert len(chunks) == 5 + 5 + 5 + 6 + 1
    for expected in collect_preference_examples(spark, chosen, rejected):
        conv_chunks = [chunk for chunk in chunks if chunk.conv_id == expected.conv_id]
        assert sum(chunk.prompt_turns for chunk in conv_chunks) == expected.prompt_turns
        for column in ("prompt", "chosen", "rejected", "chosen_ids", "rejected_mask"):
            assert [item for chunk in conv_chunks for item in chunk[column]] == list(
                expected[column]
            )


def test_input_partitioned_by_conversation_avoids_extra_shuffle(spark):
    turns_by_side = {
        "chosen": make_turn_rows(1, [*OPENING_TURNS, ("assistant", "4")]),
        "rejected": make_turn_rows(1, [*OPENING_TURNS, ("assistant", "5")]),
        "draft": make_turn_rows(2, OPENING_TURNS),
        None: make_turn_rows(1, [("user", "stray")]),
    }
    rows = [(*turn, side) for side, turns in turns_by_side.items() for turn in turns]
    pairs_df = format_sided_turns(
        make_df(spark, rows, f"{SCHEMA}, side string").repartition("conv_id")
    )
    assert pairs_df.collect() == collect_preference_examples(
        spark, turns_by_side["chosen"], turns_by_side["rejected"]
    )
    assert get_final_plan(pairs_df).count("Exchange") == 1
