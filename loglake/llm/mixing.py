"""Mix sources to target weights using full copies, then Pareto order sampling for the remainder.

See Rosén, "On Sampling with Probability Proportional to Size" (1997). Supports any number of
sources and heavy skew: ordered computations run over evenly sized ranges, and texts are never
sorted. Uses only built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.columns import (
    left_join_as_struct,
    index_range,
    uniform,
    unique_column_name,
    word_count,
)
from loglake.operators.joins import join_null_safe
from loglake.operators.ordering import with_prefix_sums
from loglake.operators.skew import lookup_join
from loglake.session import frees_scratch, materialize


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources_df = documents.select(F.col(source_column).alias("source")).distinct()
    ranked_df = with_prefix_sums(
        sources_df, [], [F.asc_nulls_last("source")], {"rank": F.lit(1)}
    )
    weights = F.array(*[F.lit(float(weight)) for weight in weight_cycle])
    return ranked_df.select(
        "source", weights[F.col("rank") % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    appeal: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix and their total word count, ``taken``.

    The fraction ``share`` of all words is allocated to sources by ``weights`` (``source``,
    ``weight``). Each ``target`` is capped at ``max_copies`` times the ``source_size``, and the
    excess is redistributed to the other sources by weight.

    Every document gets as many full copies as its source's target allows. The probability of one
    extra copy, ``chance``, is proportional to the sampling weight ``appeal``, capped at 1, and
    scaled so that the expected word count fills the rest of the target. The default sampling
    weight, log(1 + ``size``), favours full texts over fragments. Documents are ranked by random
    odds divided by inclusion odds and selected in ascending order. This fixes the sample size in
    words: each source ends up within half a document of its target.

    The random odds are derived from the id and ``seed``, so reruns are deterministic. Duplicate
    rows all count, have the same rank and are selected or skipped together. A null source is
    treated like any other. Sources without a positive weight and null or empty texts get no copies,
    and rows without a positive ``appeal`` get no extra copy. Result columns overwrite input columns
    of the same name.
    """
    features_column = unique_column_name(documents, "traits")
    plan_column = unique_column_name(documents, "plan")
    features = F.col(features_column)
    source_plan = F.col(plan_column)

    def build_features(size: Column) -> Column:
        sampling_weight = (
            F.log1p(size)
            if appeal is None
            else F.nanvl(appeal.cast("double"), F.lit(0.0))
        )
        return F.struct(
            F.col(source_column).alias("source"),
            size.alias("size"),
            F.when((size > 0) & (sampling_weight > 0), sampling_weight)
            .otherwise(0.0)
            .alias("appeal"),
            uniform(id_column, F.lit(seed)).alias("draw"),
        )

    # Wrap in a generator so that Spark cannot recompute word counts in later filters or projections.
    features_df = documents.withColumn(
        features_column,
        F.explode(F.transform(F.array(word_count(text_column)), build_features)),
    )
    sources_df = _plan_sources(
        features_df.select(f"{features_column}.*"), weights, share, max_copies
    )
    probability = _inclusion_probability(features["appeal"], source_plan["level"])
    is_sampled = F.coalesce(
        _sampling_rank(features["draw"], probability) <= source_plan["last_rank"],
        F.lit(False),
    )
    copies = F.when(
        features["size"] > 0, source_plan["whole"] + is_sampled.cast("int")
    ).otherwise(0)
    results = {
        "size": features["size"],
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "taken": copies * features["size"],
        "copies": copies,
        "chance": probability,
    }
    return (
        left_join_as_struct(features_df, features["source"], sources_df, plan_column)
        .withColumns(results)
        .drop(features_column, plan_column)
    )


def mix_sources(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Replicate each row according to :func:`plan_mix`, adding a zero-based ``copy`` index."""
    row_column = unique_column_name(documents, "original_row")
    planned_df = plan_mix(
        documents.withColumn(row_column, F.struct("*")), weights, **options
    )
    replicated_df = planned_df.select(
        row_column, F.explode(index_range(F.col("copies"))).alias("copy")
    )
    return replicated_df.withColumn(
        row_column, F.col(row_column).withField("copy", F.col("copy"))
    ).select(f"{row_column}.*")


def _inclusion_probability(appeal: Column, level: Column) -> Column:
    return F.least(appeal * level, F.lit(1.0))


def _sampling_rank(draw: Column, probability: Column) -> Column:
    """Return random odds divided by inclusion odds: 0 if ``probability`` is 1, null if it is 0."""
    return F.try_divide(draw * (1 - probability), (1 - draw) * probability)


@frees_scratch
def _plan_sources(
    traits: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's sampling parameters, including the inclusive cutoff ``last_rank``."""
    traits = materialize(traits)
    sizes_df = traits.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights_df = weights.where(F.nanvl("weight", F.lit(0.0)) > 0)
    weights = positive_weights_df.groupBy("source").agg(F.max("weight").alias("weight"))
    sources_df = materialize(join_null_safe(sizes_df, weights, ["source"], "left"))

    cap = max_copies * F.col("source_size")
    word_budget = share * (sources_df.select(F.sum("source_size")).first()[0] or 0)
    breakpoints_df = _water_filling_breakpoints(
        sources_df, [], F.col("weight"), cap, cap / F.col("weight")
    )
    level = (
        breakpoints_df.select(_water_filling_level(F.lit(word_budget))).first()[0]
        or 0.0
    )
    target = F.least(cap, level * F.zeroifnull("weight")).cast("double")
    full_copies = F.zeroifnull(F.floor(F.try_divide(target, "source_size"))).cast("int")
    sources_df = sources_df.withColumns(
        {
            "target": target,
            "whole": full_copies,
            "missing": target - full_copies * F.col("source_size"),
        }
    )

    size = F.col("size")
    sampling_weight = F.col("appeal")
    breakpoints_df = _water_filling_breakpoints(
        traits, ["source"], size * sampling_weight, size, 1 / sampling_weight
    )
    levels_df = (
        left_join_as_struct(breakpoints_df, F.col("source"), sources_df, "plan")
        .groupBy("source")
        .agg(_water_filling_level(F.col("plan.missing")).alias("level"))
    )
    sources_df = materialize(
        join_null_safe(sources_df, levels_df, ["source"], "left").fillna(0.0, "level")
    )

    rank = _sampling_rank(
        F.col("draw"), _inclusion_probability(sampling_weight, F.col("plan.level"))
    )
    rank_sizes_df = (
        left_join_as_struct(traits, F.col("source"), sources_df, "plan")
        .where(rank.isNotNull())
        .groupBy("source", "plan.missing", rank.alias("rank"))
        .agg(F.sum("size").alias("size"))
    )
    rank_cutoffs_df = (
        with_prefix_sums(rank_sizes_df, ["source"], ["rank"], {"before": size})
        .where(F.col("before") + size / 2 <= F.col("missing"))
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
    return join_null_safe(sources_df, rank_cutoffs_df, ["source"], "left")


def _water_filling_breakpoints(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column,
    cap: Column,
    saturation_level: Column,
) -> DataFrame:
    """Compute the breakpoints of the water-filling allocation ``min(cap, level * weight)``.

    A row reaches its cap at ``saturation_level``. For each such level, return the total allocation
    of the rows that saturate earlier and the total weight of the remaining rows.
    :func:`_water_filling_level` can then solve for any total without iterating.
    """
    breakpoints_df = (
        df.where(weight > 0)
        .groupBy(*keys, saturation_level.alias("full_at"))
        .agg(F.sum(weight).alias("step_weight"), F.sum(cap).alias("step_cap"))
        .withColumn("vessel_set", F.struct(F.lit(0), *keys))
    )
    prefix_sum_columns = {
        "held": F.col("step_cap"),
        "full_weight": F.col("step_weight"),
    }
    breakpoints_df = materialize(
        with_prefix_sums(
            breakpoints_df, ["vessel_set"], ["full_at"], prefix_sum_columns
        )
    )
    totals_df = breakpoints_df.groupBy("vessel_set").agg(
        F.sum("step_weight").alias("all_weight")
    )
    unsaturated_weight = F.greatest(
        F.col("all_weight") - F.col("full_weight"), "step_weight"
    )
    return lookup_join(breakpoints_df, totals_df, ["vessel_set"]).select(
        *keys, "held", unsaturated_weight.alias("open_weight")
    )


def _water_filling_level(total: Column) -> Column:
    """Solve for the level that allocates ``total``; wrong breakpoints underestimate, so use max."""
    return F.max((total - F.col("held")) / F.col("open_weight"))
