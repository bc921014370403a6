"""Near-duplicate document clustering using an LSH forest over MinHash signatures.

Each tree is one rotation of the signature and orders documents by their paths (Bawa, Condie and
Ganesan, "LSH forest", 2005). Search depth adapts to the density of each bucket. A document is
first compared with the neighbors that share its longest prefixes, whatever their length. The
search expands to the whole bucket (all documents sharing a prefix of ``min_depth`` labels) only
if the bucket still spans multiple connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.llm.corpus import (
    DOCUMENT_KEYS,
    join_on_document_keys,
    with_document_keys,
    checkpoint_lookup_table,
    read_table,
    document_sort_key,
    checkpoint,
    exclude_documents,
)
from floorcost.llm.hashing import (
    NON_WHITESPACE_TABLE,
    hash_shingles,
    hash_words,
    map_texts,
    mix64,
)
from floorcost.llm.linking import JaccardThreshold, cluster_similar_nodes
from floorcost.llm.union_find import map_to_roots
from floorcost.operators.joins import lookup_join
from floorcost.operators.ordered import add_window_columns

# Number of labels in a path beyond the prefix that identifies its bucket.
DEEPER_LABELS = 12
SHINGLE_BATCH_SIZE = 1_024

# These columns, which include two independent 64-bit hashes, identify a document's shingle set.
SET_FINGERPRINT_COLUMNS = ["n_shingles", "checksum", "signature_hash"]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    trees: int = 32,
    min_depth: int = 6,
) -> DataFrame:
    """Return the document keys, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, or a single
    shingle of all its words if it is shorter. Words are split on ASCII whitespace, with A-Z
    lowercased. Two documents are linked if the Jaccard similarity of their full sets is at least
    ``threshold``. A pair with similarity s is missed with probability
    (1 - s ** min_depth) ** trees: 6 in 100,000 at 0.8.

    ``component_id`` is the smallest ``doc_id`` in the connected component. That document is marked
    ``kept``, as are any duplicate rows of it. Null ids sort last, and the text hash breaks ties.
    Null or empty texts are never linked. Other columns are ignored.
    """
    if min(shingle_words, trees, min_depth) < 1:
        raise ValueError("shingle_words, trees and min_depth must be positive")
    documents = with_document_keys(documents)
    similarity = JaccardThreshold(threshold)
    sketches = checkpoint(
        _compute_minhash_signatures(documents, shingle_words, trees * min_depth)
    )
    nodes = checkpoint(
        sketches.filter("n_shingles > 0")
        .groupBy(*SET_FINGERPRINT_COLUMNS)
        .agg(
            F.min(document_sort_key()).alias("eldest"),
            F.first("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = checkpoint(_find_shared_buckets(nodes, trees, min_depth))
    candidate_nodes = lookup_join(nodes, members.select("node").distinct(), "node")
    candidate_keys = checkpoint_lookup_table(candidate_nodes.select("node", "eldest.*"))
    texts = lookup_join(
        documents, candidate_keys, DOCUMENT_KEYS, nulls_match=True
    ).select("node", "text")
    shingle_sets = checkpoint(
        _with_shingle_sets(texts.dropDuplicates(["node"]), shingle_words)
    )
    roots = cluster_similar_nodes(
        members, _select_candidate_pairs(members, min_depth), shingle_sets, similarity
    )

    nodes = map_to_roots(
        nodes.select(*SET_FINGERPRINT_COLUMNS, "node", "eldest"), "node", roots
    )
    canonical_keys = nodes.groupBy("node").agg(F.min("eldest").alias("eldest"))
    clustered = lookup_join(
        sketches,
        lookup_join(nodes.drop("eldest"), canonical_keys, "node"),
        SET_FINGERPRINT_COLUMNS,
        "left",
    )
    canonical_key = F.coalesce("eldest", document_sort_key())
    return clustered.select(
        *DOCUMENT_KEYS,
        "n_shingles",
        canonical_key.doc_id.alias("component_id"),
        (canonical_key == document_sort_key()).alias("kept"),
    )


def _iter_shingle_sets(texts: list[bytes], shingle_words: int) -> Iterator[np.ndarray]:
    hashes, bounds = hash_shingles(
        hash_words(texts, NON_WHITESPACE_TABLE), shingle_words
    )
    for start, end in pairwise(bounds.tolist()):
        ordered = np.sort(hashes[start:end]).view(np.int64)
        yield np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _compute_minhash_signatures(
    documents: DataFrame, shingle_words: int, num_hashes: int
) -> DataFrame:
    """Compute each shingle set's size, checksum and signature (one byte per MinHash value)."""
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)

    def sketch_batch(texts: list[bytes]) -> list:
        sizes, checksums = np.zeros((2, len(texts)), np.int64)
        minima = np.full((len(texts), num_hashes), np.iinfo(np.uint32).max, np.uint32)
        for i, shingles in enumerate(_iter_shingle_sets(texts, shingle_words)):
            sizes[i], checksums[i] = len(shingles), shingles.sum()
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                chunk = shingles[start : start + SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(
                    minima[i], np.outer(multipliers, chunk).min(axis=1), out=minima[i]
                )
        signatures = mix64(minima.astype(np.uint64)).astype(np.uint8)
        return [
            sizes,
            checksums,
            pa.array([row.tobytes() for row in signatures], pa.binary()),
        ]

    sketches = map_texts(
        documents, "n_shingles long, checksum long, signature binary", sketch_batch
    )
    return sketches.withColumn("signature_hash", F.xxhash64("signature"))


def _with_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_shingle_sets(batch: list[bytes]) -> list:
        return [
            pa.array(
                list(_iter_shingle_sets(batch, shingle_words)), pa.list_(pa.int64())
            )
        ]

    return map_texts(texts, "content array<long>", compute_shingle_sets)


def _find_shared_buckets(nodes: DataFrame, trees: int, min_depth: int) -> DataFrame:
    """Return each node's ``path`` and ``bucket`` per tree, excluding single-node buckets."""
    doubled_signature = F.concat("signature", "signature")
    path = F.substring(
        doubled_signature, F.col("tree") * min_depth + 1, min_depth + DEEPER_LABELS
    )
    entries = (
        nodes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
        .withColumn("path", path)
        .withColumn("bucket", F.xxhash64("tree", F.substring("path", 1, min_depth)))
        .select("node", "path", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("head"), F.count("*").alias("size")
    )
    return lookup_join(
        entries,
        checkpoint_lookup_table(buckets.filter("size > 1").drop("size")),
        "bucket",
    )


def _select_candidate_pairs(members: DataFrame, min_depth: int) -> DataFrame:
    """Select up to four candidates per node for the first round of comparisons.

    Among a node's sort-order neighbors in all trees, the two with the longest common prefix are
    the likeliest matches, and the one with the shortest connects it to another branch. Pairing it
    with the bucket's smallest node (``head``) keeps large components shallow.
    """

    def build_neighbor(side: str) -> Column:
        def shares_prefix(depth: Column) -> Column:
            return F.substring("path", 1, depth) == F.substring(
                f"path_{side}", 1, depth
            )

        depths = F.sequence(F.lit(min_depth), F.lit(min_depth + DEEPER_LABELS))
        node = F.col(f"node_{side}")
        neighbor = F.struct(
            F.array_max(F.filter(depths, shares_prefix)).alias("depth"),
            F.xxhash64("node", node).alias("draw"),
            node.alias("node"),
        )
        return F.when(node.isNotNull(), neighbor)

    sort_keys = ["path", F.xxhash64("bucket", "node")]
    neighbors_by_depth = F.sort_array(F.collect_list("neighbor"), asc=False).node
    candidates = (
        add_window_columns(members, ["bucket"], sort_keys, neighbors=["node", "path"])
        .withColumn(
            "neighbor",
            F.explode(F.array(build_neighbor("before"), build_neighbor("after"))),
        )
        .groupBy(F.col("node").alias("a"))
        .agg(
            F.array_distinct(neighbors_by_depth).alias("near"),
            F.min("head").alias("head"),
        )
    )
    selected = F.concat(
        F.slice("near", 1, 2), F.array(F.element_at("near", -1), "head")
    )
    return candidates.select("a", F.explode(selected).alias("b"))


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, even if the kept row has duplicates."""
    row_counts = (
        find_near_duplicates(documents, **options)
        .groupBy(*DOCUMENT_KEYS, "kept")
        .count()
    )
    duplicates = checkpoint(row_counts.filter("NOT kept OR count > 1"))
    unique_docs = exclude_documents(documents, duplicates)
    repeated_keys = duplicates.filter("kept").select(DOCUMENT_KEYS)
    if repeated_keys.isEmpty():
        return unique_docs
    deduplicated = join_on_document_keys(
        documents, checkpoint_lookup_table(repeated_keys), "semi"
    ).dropDuplicates(DOCUMENT_KEYS)
    return unique_docs.union(deduplicated.select("document.*"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents at 0.8 Jaccard similarity of word bigrams and flag the ones to keep."""
    documents = read_table(spark, source_dir, "documents")
    return find_near_duplicates(documents, shingle_words=2).drop("text_hash")
