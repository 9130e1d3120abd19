"""Cluster users by their action distribution using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.operators.cleaning import clean_logs
from loglake.session import materialize

_MAX_RESTARTS = 20


def get_top_actions(requests: DataFrame, limit: int) -> list[str]:
    """Return the most frequent actions, breaking ties by name in ascending order."""
    counts = requests.where(F.col("action").isNotNull()).groupBy("action").count()
    return [row.action for row in counts.orderBy(F.desc("count"), "action").take(limit)]


def cluster_users(
    logs: DataFrame, k: int = 4, top_actions: int = 10, min_requests: int = 10
) -> DataFrame:
    """Assign a ``cluster_id`` and centroid ``distance`` to users with at least ``min_requests``.

    A user's profile is the relative frequency of each top action in their requests. A cluster's
    centroid is the mean profile of its users.
    """
    requests = clean_logs(logs).where(F.col("action").isNotNull())
    actions = get_top_actions(requests, top_actions)
    frequencies = [
        F.count_if(F.col("action") == action) / F.count("*") for action in actions
    ]
    users = materialize(
        requests.groupBy("user_id")
        .agg(
            F.count("*").alias("requests"),
            _to_double_array(frequencies).alias("profile"),
        )
        .where(F.col("requests") >= min_requests)
    )
    users = _assign_clusters(users, k)
    means = [F.avg(F.col("profile")[index]) for index in range(len(actions))]
    centroids = users.groupBy("cluster_id").agg(_to_double_array(means).alias("centre"))
    squared_diffs = (
        (F.col("profile")[i] - F.col("centre")[i]) ** 2 for i in range(len(actions))
    )
    distance = F.sqrt(sum(squared_diffs, F.lit(0.0))).alias("distance")
    # There is one centroid per cluster, so the broadcast size is bounded.
    joined_df = users.join(F.broadcast(centroids), "cluster_id")
    return joined_df.select("user_id", "requests", "cluster_id", distance)


def _to_double_array(values: list[Column]) -> Column:
    return F.array(*values).cast("array<double>")


def _assign_clusters(users: DataFrame, k: int) -> DataFrame:
    features = array_to_vector("profile")
    profiles = materialize(users.groupBy("profile").count())
    k = profiles.limit(k).count()
    if k < 2:
        return users.withColumn("cluster_id", F.lit(0))

    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="cluster_id", maxIter=200, tol=1e-5
    )
    for seed in range(_MAX_RESTARTS):
        model = kmeans.setSeed(seed).fit(profiles.withColumn("features", features))
        # A poor initialization can leave a cluster empty.
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(users.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"Each of {_MAX_RESTARTS} starts left one of {k} clusters empty."
    )
