"""Shared utilities for model-based filters: bounded training samples and the sigmoid function."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.columns import uniform
from loglake.session import materialize

MAX_CLASSES = 1_000

# Oversample, since duplicates are removed and some candidates exceed the character budget.
_OVERSAMPLING_FACTOR = 2


def balanced_sample(
    examples: DataFrame, max_rows: int, max_chars: float = float("inf"), seed: int = 0
) -> DataFrame:
    """Sample distinct (``item``, ``label``) rows, splitting both limits equally across labels.

    ``max_chars`` limits the total length of the items. Rows with a null item or label are excluded.
    Sampling depends only on the values, not on row order or partitioning. ``weight`` is the number
    of input rows with the same label that each sampled row represents.
    """
    examples = examples.select("item", "label").where(F.col("label").isNotNull())
    label_counts = dict(
        examples.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"There are more than {MAX_CLASSES} different labels.")
    row_quota, char_quota = (
        limit / max(len(label_counts), 1) for limit in (max_rows, max_chars)
    )
    count_map = F.create_map(
        *[F.lit(part) for pair in label_counts.items() for part in pair]
    )

    candidates_df = materialize(
        examples.where(F.col("item").isNotNull())
        .withColumn("draw", uniform("item", "label", F.lit(seed)))
        .where(
            F.col("draw") * (count_map[F.col("label")] if label_counts else 0)
            < _OVERSAMPLING_FACTOR * row_quota
        )
        .distinct()
    )
    lengths_df = candidates_df.select(
        "draw", "label", F.length(F.col("item").cast("string"))
    )
    row_counts = Counter()
    char_counts = Counter()
    label_by_draw = {}
    for draw, label, length in lengths_df.orderBy("draw").take(
        2 * _OVERSAMPLING_FACTOR * max_rows
    ):
        if (
            row_counts[label] + 1 <= row_quota
            and char_counts[label] + length <= char_quota
        ):
            row_counts[label] += 1
            char_counts[label] += length
            label_by_draw[draw] = label
    weights = np.array(
        [label_counts[label] / row_counts[label] for label in label_by_draw.values()]
    )
    weights_table = pa.table({"draw": np.array(list(label_by_draw)), "weight": weights})
    return candidates_df.join(
        F.broadcast(examples.sparkSession.createDataFrame(weights_table)), "draw"
    )


def collect_sample(sample: DataFrame) -> pa.Table:
    """Collect a :func:`balanced_sample` as an Arrow table, sorted by its random ``draw`` column."""
    return sample.toArrow().sort_by("draw")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
