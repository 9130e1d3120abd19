"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and in practice a chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.operators.skew import HotKeys, find_hot_keys, salted_join
from loglake.session import frees_scratch, is_empty, materialize


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the component's smallest node.

    Roots have no row of their own. Edges of high-degree nodes are salted across several tasks.
    """
    src, dst = edges.columns
    current_edges = materialize(
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .distinct()
    )
    while not _has_converged(current_edges):
        hot_keys = {
            name: find_hot_keys(current_edges, [name]) for name in current_edges.columns
        }
        current_edges = materialize(
            _small_star(_large_star(current_edges, hot_keys["root"]), hot_keys["node"])
        )
    return current_edges


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbour(edges).withColumnRenamed("node", "root")
    joined_df = salted_join(edges, min_neighbours, ["root"], "left", hot_keys)
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(edges, _min_neighbour(edges), ["node"], "inner", hot_keys)
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return is_empty(degrees.where((F.col("points") == 1) & (F.col("links") > 1)))
