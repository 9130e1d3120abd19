"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory (see
:mod:`loglake.llm.reports`). See the operators' docstrings for how nulls, empty texts and duplicate
rows are handled. Extra columns are preserved, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.decontamination import drop_contaminated
from loglake.llm.language_id import identify_languages, train_language_model
from loglake.llm.mixing import assign_round_robin_weights, mix_sources
from loglake.llm.near_duplicates import drop_near_duplicates
from loglake.llm.reports import MIX_SETTINGS, SOURCE_WEIGHTS
from loglake.llm.secret_scan import derive_samples, redact_secrets, train_secret_model
from loglake.session import frees_scratch, materialize
from loglake.sources.datasets import read_dataset


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the language ID model, including those with null text.

    The model is trained on the ``lang`` labels in ``docs``, or on the corpus if there are none.
    """
    model = train_language_model(docs)
    if not model.languages:
        model = train_language_model(read_dataset(spark, sf_dir, "documents"))
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    return predictions.where(~F.col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or with different template values."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents."""
    redacted = redact_secrets(docs, train_secret_model(derive_samples(docs)))
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, adding a ``copy`` column."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_SETTINGS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, saving each as Parquet in the shared checkpoint folder."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
