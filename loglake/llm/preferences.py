"""Format conversation pairs as preference examples: a prompt and two loss-masked completions."""

import base64
import os
import re
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loglake.llm.columns import text_or_empty
from loglake.operators.ordering import with_prefix_sums
from loglake.operators.skew import lookup_join
from loglake.session import is_empty, materialize

# Pre-tokenization pattern for GPT-2-style byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer is slow or fails on very long runs. Splitting before a space preserves the tokens.
_TEXT_CHUNK_PATTERN = re.compile(
    r".{1,20000}\Z|.{1,20000}(?= \S)|.{1,20000}", re.DOTALL
)
_SIDES = ("chosen", "rejected")
_PAIRS_PER_STEP = 256
_EXAMPLE_SCHEMA = (
    "prompt string, chosen string, rejected string, prompt_ids array<int>, "
    "chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)


class ChatTemplate(NamedTuple):
    """Template for a turn: ``start``, the role, a newline, the text, ``end`` and a newline.

    The markers use the two ids after the end-of-text token, which follows the last vocabulary id.
    Only ``trained_role`` turns contribute to the loss.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(chosen: DataFrame, rejected: DataFrame, **options) -> DataFrame:
    """Apply :func:`format_sided_turns` to one DataFrame per side, without a ``side`` column."""
    chosen_turns, rejected_turns = (
        turns.select("conv_id", "turn", "role", "text", F.lit(side).alias("side"))
        for turns, side in zip((chosen, rejected), _SIDES)
    )
    return format_sided_turns(chosen_turns.union(rejected_turns), **options)


def format_sided_turns(
    turns: DataFrame,
    tokenizer_file: str | os.PathLike | None = None,
    split_pattern: str = SPLIT_PATTERN,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 256,
) -> DataFrame:
    """Build a preference example per ``conv_id`` from ``side``, ``turn``, ``role`` and ``text``.

    The longest common prefix of the two conversations (``prompt_turns`` turns) is rendered once as
    ``prompt``, and the remaining turns as ``chosen`` and ``rejected``. All three are also returned
    as token ids. The loss masks are true for the text and end marker of the trained role's turns.
    Markers within a text are encoded as ordinary text. ``usable`` requires a true entry in both
    masks, so it is false if the sides are identical, or one is missing or a prefix of the other.

    Pairs with more than ``turns_per_row`` turns are split into rows numbered by ``piece``.
    Concatenating a column across pieces gives its full value, so nothing is truncated and no task
    has to hold an entire conversation. Turns of shorter pairs are shuffled once, or not at all if
    they are already partitioned by ``conv_id``.

    Turns are ordered by ``turn`` (nulls last), then role and text; the sides may number them
    differently. Rows are deduplicated. A null text is treated as empty, and a null role defaults to
    the template's ``missing_role``. Turns with a null ``conv_id``, or a ``side`` other than
    ``chosen`` or ``rejected``, are dropped. Other columns are ignored.

    ``tokenizer_file`` is a ``tiktoken`` rank file and is only needed on the driver. It defaults to
    ``byte_bpe_50k.tiktoken`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    schema = StructType.fromDDL(_EXAMPLE_SCHEMA)
    example_type = to_arrow_type(schema)

    def render(prompts: pa.Array, *completions: pa.Array) -> pa.Array:
        renderer = _Renderer(ranks, split_pattern, template)
        rendered_batches = [pa.array([], example_type)]
        for offset in range(0, len(prompts), _PAIRS_PER_STEP):
            batch = [
                c.slice(offset, _PAIRS_PER_STEP).to_pylist()
                for c in (prompts, *completions)
            ]
            rendered_batches.append(
                pa.array(list(map(renderer.example, *batch)), example_type)
            )
        return pa.concat_arrays(rendered_batches)

    chunks = _chunk_conversations(_to_sortable_turns(turns, template), turns_per_row)
    turn_matches = F.zip_with(
        *_SIDES, lambda left, right: left.eqNullSafe(right) & ~F.col("parted")
    )
    prefix_length = (
        F.array_position(F.array_append(turn_matches, False), False) - 1
    ).cast("int")
    completion_turns = [
        F.slice(side, prefix_length + 1, F.size(side)) for side in _SIDES
    ]
    example = F.arrow_udf(render, schema)(
        F.slice("chosen", 1, prefix_length), *completion_turns
    )
    is_usable = F.array_contains("chosen_mask", True) & F.array_contains(
        "rejected_mask", True
    )
    return (
        chunks.select(
            "conv_id",
            "piece",
            prefix_length.alias("prompt_turns"),
            example.alias("example"),
        )
        .select("conv_id", "piece", "prompt_turns", "example.*")
        .withColumn("usable", is_usable)
    )


def _to_sortable_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Pack each valid turn into a ``turn`` struct that sorts in conversation order."""
    message = F.struct(
        text_or_empty(F.coalesce("role", F.lit(template.missing_role))).alias("role"),
        text_or_empty("text").alias("text"),
    )
    turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", message.alias("said"))
    valid_turns = turns.where(
        F.col("conv_id").isNotNull() & F.col("side").isin(*_SIDES)
    )
    return valid_turns.select("conv_id", "side", turn.alias("turn"))


def _value_for_side(side: str, column: str) -> Column:
    return F.when(F.col("side") == side, F.col(column))


def _collect_turns_by_side(
    turns: DataFrame, piece: Column, parted: Column
) -> DataFrame:
    aggregates = [
        F.sort_array(F.collect_set(_value_for_side(side, "turn")))["said"].alias(side)
        for side in _SIDES
    ]
    return turns.groupBy("conv_id", piece.alias("piece"), parted.alias("parted")).agg(
        *aggregates
    )


def _chunk_conversations(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Collect both sides' turns into chunks numbered by ``piece``.

    ``parted`` is true if the sides diverged in an earlier chunk.
    """
    turn_counts = turns.groupBy("conv_id").agg(
        *[F.count(_value_for_side(s, "side")).alias(s) for s in _SIDES]
    )
    long_conv_ids = materialize(
        turn_counts.where(F.greatest(*_SIDES) > turns_per_row).select("conv_id")
    )
    collect_single_chunk = partial(
        _collect_turns_by_side, piece=F.lit(0).cast("long"), parted=F.lit(False)
    )
    if is_empty(long_conv_ids):
        return collect_single_chunk(turns)

    long_conv_turns = lookup_join(
        turns, long_conv_ids, ["conv_id"], "left_semi"
    ).distinct()
    indexed_turns = materialize(
        with_prefix_sums(
            long_conv_turns, ["conv_id", "side"], ["turn"], {"place": F.lit(1)}
        )
    )
    chunk_index = F.floor(F.col("place") / turns_per_row)
    divergences = materialize(
        indexed_turns.groupBy(
            "conv_id", "place", "turn.said.role", F.sha2("turn.said.text", 256)
        )
        .count()
        .where(F.col("count") < len(_SIDES))
        .groupBy("conv_id")
        .agg(F.min(chunk_index).alias("parting"))
    )
    has_diverged = F.coalesce(chunk_index > F.col("parting"), F.lit(False))
    chunks = _collect_turns_by_side(
        lookup_join(indexed_turns, divergences, ["conv_id"], "left"),
        chunk_index,
        has_diverged,
    )
    return collect_single_chunk(
        lookup_join(turns, long_conv_ids, ["conv_id"], "left_anti")
    ).union(chunks)


class _Renderer:
    def __init__(
        self, ranks: dict[bytes, int], split_pattern: str, template: ChatTemplate
    ):
        self._tokenizer = tiktoken.Encoding(
            "chat", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._template = template
        self._start, self._end = (
            self._tokenizer.n_vocab + 1,
            self._tokenizer.n_vocab + 2,
        )
        self._line_break = self._encode("\n")

    def example(
        self, prompt: list[dict], chosen: list[dict], rejected: list[dict]
    ) -> dict:
        example = {}
        for name, turns in {
            "prompt": prompt,
            "chosen": chosen,
            "rejected": rejected,
        }.items():
            example[name], example[f"{name}_ids"], example[f"{name}_mask"] = (
                self._render(turns)
            )
        return example

    def _encode(self, text: str) -> list[int]:
        token_ids = []
        for chunk in _TEXT_CHUNK_PATTERN.findall(text):
            token_ids += self._tokenizer.encode_ordinary(chunk)
        return token_ids

    def _render(self, turns: list[dict]) -> tuple[str, list[int], list[bool]]:
        rendered_turns, token_ids, loss_mask = [], [], []
        for turn in turns:
            role, text = turn["role"], turn["text"]
            header = [self._start, *self._encode(f"{role}\n")]
            body = [*self._encode(text), self._end]
            is_trained_role = role == self._template.trained_role
            rendered_turns.append(
                f"{self._template.start}{role}\n{text}{self._template.end}\n"
            )
            token_ids += header + body + self._line_break
            loss_mask += (
                [False] * len(header)
                + [is_trained_role] * len(body)
                + [False] * len(self._line_break)
            )
        return "".join(rendered_turns), token_ids, loss_mask
