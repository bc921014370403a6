"""Cluster projects by their distribution of spend across cost categories.

Implements k-means with joins: profiles and centroids both remain tables with one row per category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.analytics.profiles import build_spend_profiles
from floorcost.functions.money import or_zero, ratio
from floorcost.operators.joins import lookup_join
from floorcost.sources import read_table
from floorcost.workspace import materialize, materialize_and_measure

# Number of projects sampled as candidate initial centroids. Each is evaluated on all projects.
NUM_SEED_CANDIDATES = 24
# Clustering has converged once at most this fraction of projects is closer to another centroid,
# and reassigning them would reduce the sum of squared distances by at most this fraction.
REASSIGNMENT_TOLERANCE = 0.02
# A profile within this distance of its centroid differs from it only by rounding error.
SAME_PROFILE_TOLERANCE = 1e-12
# Squared distances that differ by less than this are a tie.
ROUNDING_TOLERANCE = 1e-14


def compute_centroid_distances(weights: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each project in ``assignments`` to its cluster centroid."""
    members = lookup_join(weights, assignments, "project_id", "left")
    cluster_sizes = assignments.groupBy("cluster").agg(F.count("*").alias("size"))
    weight_sums = members.groupBy("cluster", "cpi").agg(F.sum("weight").alias("sum"))
    centroids = materialize(
        lookup_join(weight_sums, cluster_sizes, "cluster").withColumn(
            "mean", F.expr("sum / size")
        )
    )
    centroid_aggs = [
        F.sum(F.pow("mean", 2)).alias("squares"),
        F.count("*").alias("categories"),
    ]
    centroid_totals = centroids.groupBy("cluster").agg(
        F.struct(*centroid_aggs).alias("whole")
    )
    partial_distances = (
        lookup_join(members, centroids, ["cluster", "cpi"], "left")
        .groupBy("project_id", "cluster")
        .agg(
            F.sum(F.pow(F.col("weight") - F.col("mean"), 2)).alias("apart"),
            *centroid_aggs,
        )
    )
    # Each category in which a project has no spend contributes the squared centroid value.
    missing_squares = F.expr(
        "if(categories = whole.categories, 0, greatest(whole.squares - squares, 0))"
    )
    distance = F.sqrt(F.col("apart") + missing_squares).alias("distance")
    return lookup_join(partial_distances, centroid_totals, "cluster", "left").select(
        "project_id", "cluster", distance
    )


def _compute_squared_distances(
    weights: DataFrame, assignments: DataFrame, cluster_sizes: Sequence[int]
) -> DataFrame:
    """Return each project's ``cluster``, if any, and its squared distance to each centroid (``to``)."""
    members = lookup_join(weights, assignments, "project_id", "left")
    weight = F.col("weight")
    centroid_cols = [f"mean_{cluster}" for cluster in range(len(cluster_sizes))]
    contributions = [
        F.when(F.col("cluster") == i, weight / max(n, 1))
        for i, n in enumerate(cluster_sizes)
    ]
    by_category = members.dropna(subset="cluster").groupBy("cpi")
    centroids, squared_norms = materialize_and_measure(
        by_category.agg(*map(F.sum, contributions)).toDF("cpi", *centroid_cols),
        **{name: F.sum(F.pow(name, 2)) for name in centroid_cols},
    )
    squared_distances = [
        F.sum(weight * (weight - 2 * or_zero(name))) + squared_norms[name]
        for name in centroid_cols
    ]
    by_project = lookup_join(members, centroids, "cpi", "left").groupBy(
        "project_id", "cluster"
    )
    return by_project.agg(F.array(*squared_distances).alias("to"))


def _initialize_clusters(weights: DataFrame, num_clusters: int) -> DataFrame:
    """Greedily pick seeds that minimize total squared distance; assign each project to the nearest."""
    shuffled_ids = (
        weights.select("project_id").distinct().orderBy(F.xxhash64("project_id"))
    )
    sampled_ids = shuffled_ids.limit(NUM_SEED_CANDIDATES).agg(
        F.sort_array(F.collect_list("project_id")).alias("ids")
    )
    candidates = materialize(
        sampled_ids.select(F.posexplode("ids").alias("cluster", "project_id"))
    )
    distances = materialize(
        _compute_squared_distances(weights, candidates, [1] * NUM_SEED_CANDIDATES)
    )
    distance_cols = [F.col("to")[i] for i in range(NUM_SEED_CANDIDATES)]
    selected_cols = []
    for _ in range(num_clusters):
        costs = distances.agg(
            *(F.sum(F.array_min(F.array(*selected_cols, col))) for col in distance_cols)
        ).first()
        selected_cols.append(
            distance_cols[costs.index(min(cost for cost in costs if cost is not None))]
        )
    nearest_cluster = (
        F.array_position(F.array(*selected_cols), F.array_min(F.array(*selected_cols)))
        - 1
    )
    return distances.select("project_id", nearest_cluster.cast("int").alias("cluster"))


def cluster_profiles(weights: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on the profiles. No cluster is empty if there are enough distinct profiles."""
    if weights.isEmpty():
        return weights.selectExpr("project_id", "0 AS cluster", "0d AS distance")
    cluster = F.col("cluster")
    current_distance = F.get("to", "cluster")
    min_distance = F.array_min("to")
    should_reassign = current_distance > min_distance + ROUNDING_TOLERANCE
    nearest_cluster = F.when(
        should_reassign, F.array_position("to", min_distance).cast("int") - 1
    ).otherwise(cluster)

    assignments = _initialize_clusters(weights, num_clusters)
    while True:
        cluster_sizes = assignments.agg(
            *(F.count_if(cluster == i) for i in range(num_clusters))
        ).first()
        distances, metrics = materialize_and_measure(
            _compute_squared_distances(weights, assignments, cluster_sizes),
            projects=F.count_if(should_reassign) / F.count("*"),
            saving=or_zero(
                ratio(
                    F.sum(F.when(should_reassign, current_distance - min_distance)),
                    F.sum(current_distance),
                )
            ),
        )
        if max(metrics.values()) > REASSIGNMENT_TOLERANCE:
            assignments = distances.select(
                "project_id", nearest_cluster.alias("cluster")
            )
            continue
        result = compute_centroid_distances(weights, assignments)
        if all(cluster_sizes):
            return result
        # k-means can leave a cluster empty, especially when many profiles are identical.
        farthest = result.orderBy(F.desc("distance"), "project_id").first()
        if farthest.distance <= SAME_PROFILE_TOLERANCE:
            return result
        new_cluster = F.when(
            F.col("project_id") == farthest.project_id, cluster_sizes.index(0)
        )
        assignments = assignments.withColumn("cluster", new_cluster.otherwise(cluster))


def cost_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group projects into four clusters by their share of spend per category."""
    return cluster_profiles(
        build_spend_profiles(read_table(spark, source_dir, "job_costs"), norm=1)
    )
