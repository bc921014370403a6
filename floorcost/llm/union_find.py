"""Union-find on DataFrames: attach roots to smaller roots and compress paths with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcost.llm.corpus import checkpoint_lookup_table, checkpoint
from floorcost.operators.joins import lookup_join

HOPS_PER_PASS = 4


def union_find(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two numeric columns. Pass a previous result as ``roots`` to extend it. The number
    of groups at least halves every two iterations, and each iteration is checkpointed.
    """
    edges = edges.toDF("a", "b")
    parents = roots
    while True:
        if parents is not None:
            edges = map_to_roots(map_to_roots(edges, "a", parents), "b", parents)
        ordered_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = checkpoint(ordered_edges.filter("a != b").distinct())
        parents = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        if edges.isEmpty():
            return checkpoint_lookup_table(parents if roots is None else roots)
        parents = _compress_paths(parents)
        roots = (
            parents
            if roots is None
            else map_to_roots(roots, "root", parents).unionByName(parents)
        )


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    joined = lookup_join(df, roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root. Each pass shortens paths by a factor of five."""
    while True:
        parents = checkpoint_lookup_table(parents)
        if lookup_join(
            parents, parents.selectExpr("node AS root"), "root", "semi"
        ).isEmpty():
            return parents
        ancestors = parents
        for _ in range(HOPS_PER_PASS):
            ancestors = map_to_roots(ancestors, "root", parents)
        parents = ancestors
