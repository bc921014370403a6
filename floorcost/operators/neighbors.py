"""Approximate nearest neighbors among sparse unit vectors, by cosine similarity.

A k-means tree partitions the vectors into cells, and each vector is compared with the members of
its nearest cells. The tree is stored as a DataFrame and its centroids are distributed aggregates,
so no step needs all vectors, centroids or dimensions in memory.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorcost.operators.grouping import top_n_per_group
from floorcost.operators.joins import TILE_KEYS, lookup_join, salt_into_tiles
from floorcost.workspace import materialize, materialize_and_measure

TRAINING_PASSES = 3
ROWS_PER_TILE = 2_000
# Vectors that are equal to this many decimal places are treated as duplicates.
DECIMALS = 8
# A vector below this similarity to every seed is initially clustered by its dominant dimension.
NEAR_SEED_THRESHOLD = 0.5


def nearest_neighbors(
    weights: DataFrame,
    k: int,
    cell_size: int = 256,
    probes: int = 16,
    max_children: int = 512,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbors of each vector.

    ``weights`` has a string id, a dimension of any type and a weight per row. The result has
    ``id``, ``position``, ``neighbor`` and the exact ``similarity``. Increasing ``probes``, the
    number of cells searched, improves recall.
    """
    weights = weights.toDF("id", "dimension", "weight")
    vectors = (
        weights.withColumn("dimension", F.xxhash64("dimension"))
        .groupBy("id")
        .agg(_collect_vector())
    )
    # Index at most ``k + 1`` duplicates of a vector, since no query can need more.
    rounded = F.transform("vector.weight", lambda weight: F.rint(weight * 10**DECIMALS))
    fingerprints = vectors.select(
        "id", F.xxhash64("vector.dimension", rounded).alias("point")
    )
    queries, metrics = materialize_and_measure(
        vectors.join(
            top_n_per_group(fingerprints, ["point"], ["id"], k + 1), "id", "left"
        ).selectExpr(
            "id",
            "vector",
            "point IS NOT NULL AS offered",
            "'' AS cell",
            "1 AS position",
        ),
        offered=F.count_if("offered"),
    )
    vectors = queries.drop("cell", "position")

    # Skip building the tree if every cell would be probed anyway.
    num_cells = metrics["offered"] / cell_size
    depth = math.ceil(math.log(num_cells, max_children)) if num_cells > probes else 0
    for remaining_levels in range(depth, 0, -1):
        centroids = _split_cells(
            _get_cell_members(queries), cell_size, remaining_levels, max_children
        )
        nearest = top_n_per_group(
            _find_nearest_in_cell(queries, centroids, probes),
            ["id"],
            _closest_first(),
            probes,
        )
        probed_cells = materialize(
            nearest.selectExpr("id", "neighbor AS cell", "position")
        )
        queries = probed_cells.join(vectors, "id")

    candidates = _find_nearest_in_cell(
        queries, _get_cell_members(queries), k + 1
    ).filter("id != neighbor")
    nearest = top_n_per_group(candidates, ["id"], _closest_first(), k)
    return nearest.select("id", "position", "neighbor", "similarity")


def _collect_vector() -> Column:
    return F.sort_array(F.collect_list(F.struct("dimension", "weight"))).alias("vector")


def _closest_first() -> list[Column]:
    return [F.desc("similarity"), F.asc("neighbor")]


def _get_cell_members(queries: DataFrame) -> DataFrame:
    return queries.filter("offered AND position = 1").select("cell", "id", "vector")


def _split_cells(
    members: DataFrame, cell_size: int, remaining_levels: int, max_children: int
) -> DataFrame:
    """Compute each cell's child centroids by running spherical k-means over all its members."""
    branching_factor = F.ceil(F.pow(F.count("*") / cell_size, 1 / remaining_levels))
    child_counts = members.groupBy("cell").agg(
        F.least(branching_factor, F.lit(max_children)).alias("parts")
    )
    dominant_dimension = F.array_max(F.arrays_zip("vector.weight", "vector.dimension"))[
        "dimension"
    ]
    members = materialize(
        lookup_join(members, child_counts, "cell").withColumn(
            "part", F.pmod(dominant_dimension, "parts") + 1
        )
    )
    seeds = top_n_per_group(members, ["cell"], [F.xxhash64("cell", "id")], max_children)
    centroids = seeds.filter("position <= parts").select(
        "cell", F.concat_ws("/", "cell", "position").alias("id"), "vector"
    )
    nearest_seed = F.when(F.col("similarity") >= NEAR_SEED_THRESHOLD, F.col("neighbor"))
    child_id = nearest_seed.otherwise(F.concat_ws("/", "cell", "part"))
    for _ in range(TRAINING_PASSES):
        assignments = members.join(_find_nearest_in_cell(members, centroids, 1), "id")
        centroids = materialize(_compute_centroids(assignments, child_id))
        child_id = F.col("neighbor")
    return centroids


def _compute_centroids(members: DataFrame, child_id: Column) -> DataFrame:
    normalized = F.transform(
        "vector", lambda x: x.withField("weight", x.weight / F.col("length"))
    )
    return (
        members.select("cell", child_id.alias("id"), F.inline("vector"))
        .groupBy("cell", "id", "dimension")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
        .groupBy("cell", "id")
        .agg(_collect_vector(), F.sqrt(F.sum(F.pow("weight", 2))).alias("length"))
        .select("cell", "id", normalized.alias("vector"))
    )


def _find_nearest_in_cell(queries: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Return at least the ``k`` most similar targets in each query row's cell."""
    schema = pa.schema(
        {"id": pa.string(), "neighbor": pa.string(), "similarity": pa.float64()}
    )

    def build_inverted_index(
        table: pa.Table,
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        vectors = table["vector"].combine_chunks()
        dimensions, weights = (
            field.to_numpy() for field in vectors.flatten().flatten()
        )
        order = np.argsort(dimensions, kind="stable")
        unique_dims, offsets = np.unique(dimensions[order], return_index=True)
        columns = vectors.value_parent_indices().to_numpy(), weights
        return dict(
            zip(
                unique_dims,
                zip(*(np.split(column[order], offsets[1:]) for column in columns)),
            )
        )

    def find_top_k(query_table: pa.Table, target_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not target_table.num_rows:
            return schema.empty_table()
        target_table = target_table.sort_by("id")
        similarity = np.zeros((query_table.num_rows, target_table.num_rows))
        target_index = build_inverted_index(target_table)
        for dimension, (row_idx, query_weights) in build_inverted_index(
            query_table
        ).items():
            if dimension in target_index:
                col_idx, target_weights = target_index[dimension]
                similarity[np.ix_(row_idx, col_idx)] += np.outer(
                    query_weights, target_weights
                )
        num_neighbors = min(k, target_table.num_rows)
        col_idx = np.argpartition(-similarity, num_neighbors - 1, axis=1)[
            :, :num_neighbors
        ].ravel()
        row_idx = np.repeat(np.arange(query_table.num_rows), num_neighbors)
        pairs = [
            query_table["id"].take(row_idx),
            target_table["id"].take(col_idx),
            similarity[row_idx, col_idx],
        ]
        return pa.table(pairs, schema=schema)

    salted_dfs = salt_into_tiles(
        queries.select("cell", "id", "vector"), targets, "cell", ROWS_PER_TILE
    )
    query_groups, target_groups = (
        df.toDF(*df.columns).groupBy("cell", *TILE_KEYS) for df in salted_dfs
    )
    return query_groups.cogroup(target_groups).applyInArrow(
        find_top_k, "id string, neighbor string, similarity double"
    )
