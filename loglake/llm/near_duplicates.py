"""Detect near-duplicate documents by weighted shingle similarity.

1. Compute a ProbMinHash signature for each text and deduplicate exact copies.
2. Assign texts to the same LSH bucket when their signatures match on an entire band.
3. Generate candidate pairs directly from small buckets. Large buckets, caused by many near
   duplicates or shared boilerplate, would yield too many pairs and use an exact prefix filter.
4. Verify candidates against the full texts and group the matches into connected components.

Joins on a text, bucket or shingle are salted when the join key is skewed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.llm.batches import map_text_batches, list_array
from loglake.llm.columns import left_join_as_struct, unique_column_name
from loglake.llm.probminhash import (
    band_keys,
    probability_jaccard,
    shingle_bags,
    shingle_weights,
    compute_signatures,
)
from loglake.operators.components import connected_components
from loglake.operators.joins import broadcast_if_small
from loglake.operators.skew import find_hot_keys, salted_join, spread_join
from loglake.session import frees_scratch, is_empty, materialize

_EPSILON = 1e-9


@frees_scratch
def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 5,
    small_bucket: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``group_id`` (the group's minimum id) and ``is_duplicate``.

    Two documents match if their probability Jaccard similarity is at least ``threshold``. Groups
    are the connected components of the matches, and every match is verified exactly. LSH misses a
    pair of similarity ``s`` with probability ``(1 - s ** band_size) ** bands``, about three in a
    million at 0.8 with the defaults. ``small_bucket`` only selects the candidate generation
    strategy and does not affect recall.

    A text shorter than ``shingle_words`` forms a single shingle. Texts without words, including
    empty strings, are grouped only with exact duplicates. A row with a null text or id forms its
    own group. Duplicate input rows produce duplicate output rows, and different texts with the
    same id may be treated as one document. Other columns are ignored.
    """

    def compute_buckets(texts: list[str]) -> dict:
        bags = shingle_bags(texts, shingle_words)
        has_words = np.diff(bags.bounds) > 0
        keys = band_keys(compute_signatures(bags, bands * band_size), bands)[has_words]
        return {"buckets": list_array(keys.ravel(), np.cumsum([0, *has_words]) * bands)}

    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    digest = F.when(F.col("id").isNotNull(), F.unhex(F.md5("text"))).alias("digest")
    sketches = materialize(
        map_text_batches(
            texts, ["text"], "buckets array<long>", compute_buckets
        ).select("id", digest, "buckets")
    )
    unique_sketches = materialize(
        sketches.where(F.col("digest").isNotNull())
        .groupBy("digest", "buckets")
        .agg(F.min("id").alias("id"))
    )
    roots = _find_duplicate_roots(
        texts, unique_sketches, threshold, shingle_words, small_bucket
    )

    groups = _with_group_id(unique_sketches, roots).select("digest", "group_id")
    group_id = F.coalesce("group_id", "id")
    return spread_join(sketches, groups, ["digest"], "left").select(
        F.col("id").alias(id_column),
        group_id.alias("group_id"),
        (~group_id.eqNullSafe(F.col("id"))).alias("is_duplicate"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`near_duplicate_groups`.

    Ties on id are broken by the text that sorts first. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(
        documents, id_column=id_column, text_column=text_column, **options
    )
    duplicate_ids = materialize(
        groups.groupBy(F.col(id_column).alias("id"))
        .agg(F.min("is_duplicate").alias("goes"), F.count(id_column).alias("rows"))
        .where(F.col("goes") | (F.col("rows") > 1))
        .drop("rows")
    )
    status_column = unique_column_name(documents, "verdict")
    flagged = left_join_as_struct(
        documents, F.col(id_column), duplicate_ids, status_column
    )
    unique_rows = flagged.where(F.col(status_column).isNull()).drop(status_column)
    if is_empty(duplicate_ids.where(~F.col("goes"))):
        return unique_rows
    tied_rows = flagged.where(~F.col(status_column)["goes"]).drop(status_column)
    first_row = F.min_by(F.struct("*"), F.coalesce(text_column, F.lit(""))).alias(
        status_column
    )
    return unique_rows.union(
        tied_rows.groupBy(id_column).agg(first_row).select(f"{status_column}.*")
    )


def _find_duplicate_roots(
    texts: DataFrame,
    unique_sketches: DataFrame,
    threshold: float,
    shingle_words: int,
    small_bucket: int,
) -> DataFrame:
    """Map each distinct text (``node``) connected to a smaller id to its component's ``root``."""
    members = unique_sketches.select("id", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().where(F.col("count") > 1)
    members = materialize(spread_join(members, shared_buckets, ["bucket"]))
    large_bucket_flags = members.groupBy("id").agg(
        (F.max("count") > small_bucket).alias("crowded")
    )
    large_bucket_flags = broadcast_if_small(materialize(large_bucket_flags))
    candidate_texts = materialize(texts.join(large_bucket_flags, "id").distinct())

    small_bucket_members = members.where(F.col("count") <= small_bucket).join(
        large_bucket_flags, "id"
    )
    prefixes = _build_prefix_index(
        candidate_texts.where("crowded"), threshold, shingle_words
    )
    leader_pairs = prefixes.where(_passes_positional_filter("own", "leader", threshold))
    candidate_pairs = _pairs_in_buckets(small_bucket_members).union(
        leader_pairs.select("id", "leader_id")
    )
    initial_pairs = materialize(_distinct_pairs(candidate_pairs))
    roots = connected_components(
        _verify(initial_pairs, candidate_texts, threshold, shingle_words)
    )

    grouped_prefixes = materialize(
        _with_group_id(prefixes.select("shingle", "id", "own"), roots)
    )
    cross_group_pairs = _pairs_across_groups(grouped_prefixes, threshold)
    new_pairs = materialize(
        _distinct_pairs(cross_group_pairs).join(
            initial_pairs, initial_pairs.columns, "left_anti"
        )
    )
    if is_empty(new_pairs):
        return roots
    return connected_components(
        roots.union(_verify(new_pairs, candidate_texts, threshold, shingle_words))
    )


def _with_group_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("group_id", F.coalesce("root", "id")).drop("root")


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        F.least(*pairs.columns).alias("low"), F.greatest(*pairs.columns)
    )
    return ordered.toDF("low", "high").where(F.col("low") != F.col("high")).distinct()


def _pairs_in_buckets(members: DataFrame) -> DataFrame:
    """Pair texts within small buckets, leaving pairs of ``crowded`` texts to the prefix filter."""
    buckets = members.groupBy("bucket").agg(
        F.collect_list(F.struct("id", "crowded")).alias("all")
    )
    return (
        buckets.select(F.inline("all"), "all")
        .where(~F.col("crowded"))
        .select("id", F.explode("all.id"))
    )


def _build_prefix_index(
    large_bucket_texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Index each text's rarest shingles, enough to include the first one shared with any match.

    This is a weighted version of the positional filter in Xiao et al., "Efficient Similarity Joins
    for Near Duplicate Detection" (2008). With shingles ordered from rare to common, ``own`` holds
    the text's total weight and the weight and size of the suffix starting at that shingle. The
    shingle's ``leader`` is the text with the largest fraction of its weight in that suffix.

    Boilerplate falls outside the prefix of a text with enough unique content, and near duplicates
    are all paired with the same few leaders, so neither produces a quadratic number of pairs.
    """

    def extract_shingles(texts: list[str]) -> dict:
        bags = shingle_bags(texts, shingle_words)
        weights = shingle_weights(bags.counts)
        return {
            "shingle": list_array(bags.keys, bags.bounds),
            "weight": list_array(weights, bags.bounds),
            "total": np.bincount(bags.owners, weights, minlength=len(texts)),
        }

    shingles = map_text_batches(
        large_bucket_texts,
        ["text"],
        "shingle array<long>, weight array<double>, total double",
        extract_shingles,
    ).select("id", "total", F.inline(F.arrays_zip("shingle", "weight")))
    shingles = materialize(shingles)
    shared_shingles = shingles.groupBy("shingle").count().where(F.col("count") > 1)
    suffix_window = Window.partitionBy("id", "total").orderBy(
        F.desc("count"), "shingle"
    )
    suffix_stats = F.struct(
        "total",
        F.sum("weight").over(suffix_window).alias("weight"),
        F.count("*").over(suffix_window).alias("size"),
    )
    prefixes = materialize(
        spread_join(shingles, shared_shingles, ["shingle"])
        .select("shingle", "id", suffix_stats.alias("own"))
        .where(_min_unshared_ratio("own") <= _max_unshared_ratio_sum(threshold))
    )
    leader_sort_key = F.struct(_min_unshared_ratio("own"), F.col("id"), F.col("own"))
    leaders = prefixes.groupBy("shingle").agg(
        F.min(leader_sort_key)["id"].alias("leader_id"),
        F.min(leader_sort_key)["own"].alias("leader"),
    )
    return materialize(
        spread_join(prefixes, leaders, ["shingle"])
        .where(F.col("id") != F.col("leader_id"))
        .where(
            _min_unshared_ratio("own") + _min_unshared_ratio("leader")
            <= _max_unshared_ratio_sum(threshold)
        )
    )


def _min_unshared_ratio(
    suffix_column: str, max_overlap: Column | None = None
) -> Column:
    """Return the minimum ratio of unshared to shared weight, assuming only the suffix overlaps."""
    weight = F.col(suffix_column)["weight"]
    if max_overlap is not None:
        # Shingles beyond max_overlap cannot be shared, and each has a weight of at least 1.
        weight = weight - F.greatest(
            F.col(suffix_column)["size"] - max_overlap, F.lit(0)
        )
    return F.col(suffix_column)["total"] / weight - 1


def _max_unshared_ratio_sum(threshold: float) -> float:
    """Return the largest sum of unshared ratios at which a pair can still reach ``threshold``.

    The similarity of two texts is at most ``1 / (1 + the sum of their unshared ratios)``.
    """
    return 1 / threshold - 1 + _EPSILON


def _passes_positional_filter(left: str, right: str, threshold: float) -> Column:
    ratio_sum = _min_unshared_ratio(left, F.col(right)["size"]) + _min_unshared_ratio(
        right, F.col(left)["size"]
    )
    return ratio_sum <= _max_unshared_ratio_sum(threshold)


def _pairs_across_groups(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs that pass the positional filter and are not yet in the same group.

    At least one text in such a pair has an unshared ratio within half the allowed sum. Texts with
    identical filter inputs are evaluated once. Texts in a shingle's largest group are joined only
    to texts outside it, which avoids self-joining a large cluster of near duplicates.
    """
    prefixes = materialize(_filter_cross_group_shingles(prefixes))
    join_flags = F.when(F.col("in_largest"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    short_prefixes = prefixes.where(
        2 * _min_unshared_ratio("own") <= _max_unshared_ratio_sum(threshold)
    ).select(
        "shingle",
        F.explode(join_flags).alias("in_largest"),
        F.col("group_id").alias("other_group"),
        F.col("own").alias("other"),
        F.col("id").alias("other_id"),
    )
    filter_inputs = short_prefixes.drop("other_id").distinct()
    return (
        spread_join(prefixes, filter_inputs, ["shingle", "in_largest"])
        .where(
            (F.col("group_id") != F.col("other_group"))
            & _passes_positional_filter("own", "other", threshold)
        )
        .join(short_prefixes, filter_inputs.columns)
        .select("id", "other_id")
    )


def _filter_cross_group_shingles(prefixes: DataFrame) -> DataFrame:
    """Keep shingles that span multiple groups, flagging the largest group's rows ``in_largest``."""
    largest_groups = (
        prefixes.groupBy("shingle", "group_id")
        .count()
        .groupBy("shingle")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("count", "group_id")).alias("largest"),
        )
        .where(F.col("groups") > 1)
    )
    in_largest = (F.col("group_id") == F.col("largest.group_id")).alias("in_largest")
    return spread_join(prefixes, largest_groups, ["shingle"]).select(
        *prefixes.columns, in_largest
    )


def _verify(
    pairs: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the pairs whose exact similarity is at least ``threshold``."""

    def compute_similarities(left_texts: list[str], right_texts: list[str]) -> dict:
        def build_shingle_lookup(
            strings: list[str],
        ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
            unique_texts = list(dict.fromkeys(strings))
            bags = shingle_bags(unique_texts, shingle_words)
            weights = shingle_weights(bags.counts)
            return {
                t: (bags.keys[bags.of(i)], weights[bags.of(i)])
                for i, t in enumerate(unique_texts)
            }

        left = build_shingle_lookup(left_texts)
        right = build_shingle_lookup(right_texts)
        similarities = [
            probability_jaccard(*left[a], *right[b])
            for a, b in zip(left_texts, right_texts)
        ]
        return {"similarity": similarities}

    hot_keys = {
        join_key: find_hot_keys(pairs, [join_key]) for join_key in pairs.columns
    }
    for join_key in hot_keys:
        text_lookup = texts.select(
            F.col("id").alias(join_key), F.col("text").alias(f"{join_key}_text")
        )
        pairs = salted_join(pairs, text_lookup, [join_key], "inner", hot_keys[join_key])
    scored_pairs = map_text_batches(
        pairs, ["low_text", "high_text"], "similarity double", compute_similarities
    )
    return scored_pairs.where(F.col("similarity") >= threshold - _EPSILON).select(
        "low", "high"
    )
