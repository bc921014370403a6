"""Graph operators whose iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.workspace import materialize, materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a representative of its ``component``.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbors,
    which shrinks the graph by a constant fraction regardless of shape (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Isolated nodes are omitted.
    """
    remaining_edges = _materialize_edges(edges.toDF("a", "b"))
    mappings = []
    while not remaining_edges.isEmpty():
        both_directions = F.expr(
            "array(struct(a AS node, b AS to), struct(b AS node, a AS to))"
        )
        neighbors = remaining_edges.select(F.inline(both_directions))
        seed = F.lit(len(mappings))
        candidates = [
            F.struct(F.xxhash64(seed, name), F.col(name).alias("to"))
            for name in neighbors.columns
        ]
        mapping = neighbors.groupBy("node").agg(
            F.min(F.least(*candidates))["to"].alias("to")
        )
        mappings.append(mapping)
        remaining_edges = _materialize_edges(
            _remap_nodes(_remap_nodes(remaining_edges, "a", mapping), "b", mapping)
        )

    labels = mappings.pop() if mappings else remaining_edges
    for mapping in reversed(mappings):
        labels = _remap_nodes(mapping, "to", labels)
    return labels.toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter("a != b").distinct())


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, mapping.toDF(column, "_moved"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_moved", column)).drop("_moved")


def roll_up(nodes: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Return each node's ``root``, ``depth`` and ``sum_cols`` totals over it and its descendants.

    ``nodes`` must have one row per ``node``, a ``parent`` that is null or another row's node, and
    no nulls in ``sum_cols``. Root and depth are null if the ancestor chain leads to a cycle.

    Uses pointer jumping to avoid building the transitive closure. Each node keeps one pointer,
    ``up``, whose jump length doubles every iteration, and propagates its partial sums along it.
    """
    state = nodes.select(
        "node",
        F.coalesce("parent", "node").alias("up"),
        F.isnotnull("parent").cast("long").alias("steps"),
        F.col("node").alias("least"),
        F.struct(*sum_cols).alias("own"),
        *sum_cols,
    )
    finalized_dfs = []
    jump_length = 1
    prev_reached = None
    while True:
        state, metrics = materialize_and_measure(
            _jump_pointers(state, jump_length, sum_cols),
            reached=F.count_if("reached"),
            unnamed=F.count_if(F.col("reached") & ~F.col("loop_named")),
        )
        jump_length *= 2
        # The set of reached nodes shrinks monotonically until only nodes on cycles remain.
        if metrics["reached"] == 0 or (
            metrics["reached"] == prev_reached and metrics["unnamed"] == 0
        ):
            break
        prev_reached = metrics["reached"]
        is_active = F.col("reached") | (F.col("steps") == jump_length)
        finalized_dfs.append(state.filter(~is_active))
        state = state.filter(is_active)

    rooted_df = union_by_name(
        *finalized_dfs, state.filter(F.col("steps") < jump_length)
    )
    rootless_df = state.filter(F.col("steps") == jump_length)
    # Every node on a cycle is reachable from all nodes that lead to that cycle.
    cycle_sums = rootless_df.groupBy("loop").agg(
        *(F.sum(f"own.{name}").alias(name) for name in sum_cols)
    )
    return union_by_name(
        rooted_df.selectExpr("node", "up AS root", "int(steps) AS depth", *sum_cols),
        rootless_df.filter("NOT reached").select("node", *sum_cols),
        lookup_join(
            rootless_df.filter("reached").select("node", "loop"), cycle_sums, "loop"
        ).drop("loop"),
    )


def _jump_pointers(
    state: DataFrame, jump_length: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Run one iteration of ``roll_up``. Each cycle's label converges to its smallest node."""
    ancestors = state.select(
        F.col("node").alias("up"), F.struct("up", "steps", "least").alias("ahead")
    )
    propagated_sums = (
        state.filter(F.col("steps") == jump_length)
        .groupBy(F.col("up").alias("node"))
        .agg(
            F.struct(*(F.sum(name).alias(name) for name in sum_cols)).alias("received")
        )
    )
    return (
        lookup_join(state, ancestors, "up", "left")
        .join(propagated_sums, "node", "left")
        .select(
            "node",
            "ahead.up",
            (F.col("steps") + F.col("ahead.steps")).alias("steps"),
            F.least("least", "ahead.least").alias("least"),
            F.col("ahead.least").alias("loop"),
            (F.col("least") == F.col("ahead.least")).alias("loop_named"),
            F.isnotnull("received").alias("reached"),
            "own",
            *(
                F.expr(f"coalesce({name} + received.{name}, {name}) AS {name}")
                for name in sum_cols
            ),
        )
    )
