"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = {
    "ka": "ka ki ku ta to mi na shi ra yo".split(),
    "el": "el ar ón ci es que do la ñe mos".split(),
    "br": "br sch ung ei pf ö ach ver keit st".split(),
}
# Output and intermediate column names that may collide with input columns.
CONFLICTING_COLUMNS = """
    id score size rank count weight label item digest hash row plan traits verdict finding kept
    rejected secrets redacted copies group_id bucket n_words failure_bits host slice own_key
""".split()
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "?!", "1234", "x", "a\x00b 😀 é", "z" * 200_000]


def prose(seed: object, words: int = 120, language: str = "ka") -> str:
    """Generate sentences of synthetic words, deterministically for the given arguments."""
    rng = random.Random(f"{seed}")
    tokens = []
    starts_sentence = True
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        ends_sentence = rng.random() < 0.1
        tokens.append(
            (word.title() if starts_sentence else word) + ("." if ends_sentence else "")
        )
        starts_sentence = ends_sentence
    return " ".join(tokens).rstrip(".") + "."


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of edge-case documents with conflicting column names.

    Includes ``EDGE_CASE_TEXTS`` (IDs from 0), a very long text, a duplicate row and a null ID.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, prose("long", 60_000)),
        (None, prose("no id")),
    ]
    rows += [(101, prose("twice"))] * 2
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
