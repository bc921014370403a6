"""Clustering of bucketed candidate sets, with every edge verified by exact Jaccard similarity.

Members of a bucket that meet the threshold always end up in the same cluster, without materializing
all pairs of a large bucket. A few likely pairs per member are checked first, which merges any
number of near-duplicates. Only buckets that still span multiple clusters need further comparisons.
Every pair is prefiltered on its sketches (set size and bitmap) before the full sets are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorcost.llm.columns import with_column_no_inline
from floorcost.llm.corpus import checkpoint
from floorcost.llm.union_find import map_to_roots, union_find
from floorcost.operators.joins import lookup_join, repartition_for_compute, tiled_join

# Buckets with more members than this are treated as large.
SMALL_BUCKET_SIZE = 8
SETS_PER_TILE = 500
BITMAP_COLUMNS = [f"bits_{word}" for word in range(16)]
# Bitmaps detect most differences up to this count. Above a quarter of the bits, too many cancel out.
MAX_DETECTABLE_DIFFERENCES = 64 * len(BITMAP_COLUMNS) // 4


class JaccardThreshold:
    """Minimum Jaccard similarity; ``elements`` maps content to an array, with duplicates allowed."""

    def __init__(
        self, threshold: float, elements: Callable[[Column], Column] = lambda x: x
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must lie in (0, 1]")
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self.elements = elements

    def reached_by(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check overlap / (size + other_size - overlap) >= threshold by cross-multiplying integers.

        Doubles represent these values exactly and avoid the overflow checks of integer arithmetic.
        """
        scaled_overlap = overlap.cast("double") * (self.part + self.whole)
        return scaled_overlap >= (size.cast("double") + other_size) * self.part

    def leeway(self, size: Column) -> Column:
        """Return the largest symmetric difference at which two sets of ``size`` still match."""
        return size * (2 * (self.whole - self.part) / (self.whole + self.part))

    def sets(self, contents: DataFrame) -> DataFrame:
        """Return each ``node`` and its ``set``. Expects ``contents`` to be partitioned by node."""
        distinct_elements = F.array_distinct(self.elements(F.col("content")))
        return contents.select("node", distinct_elements.alias("set"))

    def within_reach(self, *overlap_bounds: str) -> Column:
        """Check whether sketches ``a`` and ``b`` and any extra ``overlap_bounds`` allow a match."""
        hamming_expr = " + ".join(
            f"double(bit_count(a_{word} ^ b_{word}))" for word in BITMAP_COLUMNS
        )
        sizes = F.col("a_size"), F.col("b_size")
        bitmap_bound = F.expr(f"double(a_size) + b_size - ({hamming_expr})") * 0.5
        return self.reached_by(
            F.least(*sizes, *overlap_bounds), *sizes
        ) & self.reached_by(bitmap_bound, *sizes)

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, using each side's ``content`` and ``size``."""
        element_arrays = (self.elements(F.col(f"{side}_content")) for side in "ab")
        # Keep the exact check out of the joins so the cheap bounds still run in whole-stage codegen.
        pairs_with_overlap = with_column_no_inline(
            pairs, "common", F.size(F.array_intersect(*element_arrays))
        )
        return pairs_with_overlap.filter(
            self.reached_by(F.col("common"), F.col("a_size"), F.col("b_size"))
        )


def cluster_similar_nodes(
    members: DataFrame,
    likely_pairs: DataFrame,
    contents: DataFrame,
    similarity: JaccardThreshold,
) -> DataFrame:
    """Cluster nodes that share a bucket and meet ``similarity``, returning ``union_find`` roots.

    ``members`` has distinct ``node`` and ``bucket`` rows, ``likely_pairs`` has the ``a`` and ``b``
    pairs to check first, and ``contents`` maps each ``node`` to its ``content``.
    """
    sketches = checkpoint(_build_bitmap_sketches(contents, similarity)).fillna(
        0, ["size", *BITMAP_COLUMNS]
    )
    initial_pairs = checkpoint(_deduplicate_pairs(likely_pairs))
    roots = union_find(_verify_pairs(initial_pairs, sketches, contents, similarity))

    unresolved = checkpoint(_find_multi_group_members(members, roots))
    (max_bucket_size,) = unresolved.agg(F.max("members")).first()
    if not max_bucket_size:
        return roots
    unchecked_pairs = _build_cross_group_pairs(
        unresolved.filter(F.col("members") <= SMALL_BUCKET_SIZE)
    ).subtract(initial_pairs)
    edges = _verify_pairs(unchecked_pairs, sketches, contents, similarity)
    if max_bucket_size > SMALL_BUCKET_SIZE:
        candidates = _find_large_bucket_candidates(
            unresolved.filter(F.col("members") > SMALL_BUCKET_SIZE),
            sketches,
            contents,
            similarity,
        )
        edges = edges.union(_link_large_buckets(candidates, similarity))
    return union_find(edges, roots)


def _explode_elements(contents: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    sets = similarity.sets(
        repartition_for_compute(contents.select("node", "content"), "node")
    )
    # A plain explode would recompute each set to check whether it is empty.
    return sets.select("node", F.explode_outer("set").alias("element"))


def _build_bitmap_sketches(
    contents: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Compute the ``size`` and ``BITMAP_COLUMNS`` of each node's set.

    Each element flips one bit, so Hamming distance is a lower bound on the symmetric difference.
    """
    word_index = F.pmod(F.shiftright("element", 6), F.lit(len(BITMAP_COLUMNS))).alias(
        "word"
    )
    bitmap_words = [
        F.expr(f"bit_xor(if(word = {i}, bits, 0)) AS {name}")
        for i, name in enumerate(BITMAP_COLUMNS)
    ]
    bits = F.expr("bit_xor(shiftleft(1L, int(element & 63))) AS bits")
    return (
        _explode_elements(contents, similarity)
        .groupBy("node", word_index)
        .agg(F.count("element").alias("size"), bits)
        .groupBy("node")
        .agg(F.sum("size").alias("size"), *bitmap_words)
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter("a != b").distinct()


def _verify_pairs(
    pairs: DataFrame,
    sketches: DataFrame,
    contents: DataFrame,
    similarity: JaccardThreshold,
) -> DataFrame:
    def join_node_columns(df: DataFrame, lookup: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            prefixed_names = (f"{side}_{name}" for name in columns)
            df = lookup_join(
                df, lookup.select("node", *columns).toDF(side, *prefixed_names), side
            )
        return df

    candidates = join_node_columns(pairs, sketches, "size", *BITMAP_COLUMNS).filter(
        similarity.within_reach()
    )
    return similarity.links(join_node_columns(candidates, contents, "content")).select(
        "a", "b"
    )


def _find_multi_group_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets with their ``root`` and the ``largest`` cluster's."""
    members = map_to_roots(
        members.select("node", "bucket", F.col("node").alias("root")), "root", roots
    )
    multi_cluster_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root")).alias("most"),
            F.sum("count").alias("members"),
        )
        .filter("most.count < members")
        .selectExpr("bucket", "members", "most.root AS largest")
    )
    return lookup_join(members, multi_cluster_buckets, "bucket")


def _build_cross_group_pairs(members: DataFrame) -> DataFrame:
    bucket_window = Window.partitionBy("bucket").orderBy("root")
    preceding_nodes = F.collect_list("node").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    candidate_lists = members.select(
        F.col("node").alias("a"), preceding_nodes.alias("b")
    )
    return _deduplicate_pairs(candidate_lists.withColumn("b", F.explode("b")))


def _find_large_bucket_candidates(
    members: DataFrame,
    sketches: DataFrame,
    contents: DataFrame,
    similarity: JaccardThreshold,
) -> DataFrame:
    """Return the large-bucket members that may have a match, with their sketch and ``content``.

    Each row has a node's ``buckets``, the ``minor`` ones where its cluster is not the largest, and
    an overlap bound, ``shared``. For buckets with few, small sets, comparing sketches is faster
    than counting elements. A node's other buckets go in a separate row, flagged as ``hard``.
    """
    large_sets = sketches.filter(
        similarity.leeway(F.col("size")) > MAX_DETECTABLE_DIFFERENCES
    )
    large_set_counts = (
        lookup_join(members, large_sets.select("node"), "node", "semi")
        .groupBy("bucket")
        .count()
    )
    needs_pruning = (F.col("members") > SETS_PER_TILE) | F.col("count").isNotNull()
    minority_buckets = F.collect_list(
        F.when(F.col("root") != F.col("largest"), F.col("bucket"))
    )
    nodes = (
        lookup_join(
            members,
            large_set_counts.filter(F.col("count") > SMALL_BUCKET_SIZE),
            "bucket",
            "left",
        )
        .groupBy("node", "root", needs_pruning.alias("hard"))
        .agg(F.collect_list("bucket").alias("buckets"), minority_buckets.alias("minor"))
    )
    nodes = checkpoint(
        nodes.join(sketches, "node").join(contents.select("node", "content"), "node")
    )
    fast_path_nodes = nodes.filter("NOT hard").withColumn("shared", F.col("size"))
    nodes_to_prune = nodes.filter("hard")
    return (
        fast_path_nodes
        if nodes_to_prune.isEmpty()
        else fast_path_nodes.unionByName(
            checkpoint(_prune_by_overlap(nodes_to_prune, similarity))
        )
    )


def _prune_by_overlap(nodes: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Drop sets with too many elements found in no other set, in time linear in set size.

    This prunes the large buckets caused by boilerplate shared across otherwise different texts.
    """
    unique_element_counts = (
        _explode_elements(nodes, similarity)
        .groupBy("element")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    return (
        nodes.join(unique_element_counts, "node", "left")
        .withColumn("shared", F.col("size") - F.zeroifnull("own"))
        .filter(similarity.reached_by(F.col("shared"), F.col("size"), F.col("shared")))
        .drop("own")
    )


def _link_large_buckets(nodes: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Compare each bucket's smaller clusters with its other members, in tiles of bounded size."""

    def build_join_side(prefix: str, buckets_column: str) -> DataFrame:
        # The join processes every pair, so use few columns and avoid null checks.
        bounds = (
            f"coalesce({name}, 0) AS {prefix}_{name}"
            for name in ("size", "shared", *BITMAP_COLUMNS)
        )
        payload = (
            f"root AS {prefix}_root",
            f"struct(node, buckets, minor, content) AS {prefix}",
        )
        return nodes.selectExpr(
            f"explode({buckets_column}) AS bucket", *bounds, *payload
        )

    left = build_join_side("a", "minor")
    right = lookup_join(
        build_join_side("b", "buckets"),
        left.select("bucket").distinct(),
        "bucket",
        "semi",
    )
    candidates = (
        tiled_join(left, right, "bucket", SETS_PER_TILE)
        .filter("a_root != b_root")
        .filter(similarity.within_reach("a_shared", "b_shared"))
        .filter("a.node < b.node OR NOT array_contains(b.minor, bucket)")
        .filter("array_min(array_intersect(a.buckets, b.buckets)) = bucket")
    )
    pairs = candidates.withColumns(
        {f"{side}_content": F.col(f"{side}.content") for side in "ab"}
    )
    return similarity.links(pairs).select("a_root", "b_root")
