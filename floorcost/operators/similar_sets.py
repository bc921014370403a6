"""Set similarity join: MinHash LSH finds candidate pairs, then exact Jaccard verifies them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcost.operators.joins import lookup_join, tiled_join
from floorcost.workspace import materialize, materialize_and_measure

BITMAP_WORDS = 4


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    false_negative_rate: float = 0.005,
) -> DataFrame:
    """Find pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` has distinct (set name, member) rows. The result has ``a``, ``b``, ``shared`` and
    ``jaccard``, once per pair with ``a < b``. Identical sets are always found; a pair exactly at
    the threshold is missed with probability ``false_negative_rate``, and more similar pairs far
    less often. Identical sets are deduplicated to their smallest name for the search, and no set
    is ever collected into a single row.
    """
    # Range partitioning co-locates a set's members, so they partially aggregate before a shuffle.
    members = materialize(
        members.toDF("name", "member").repartitionByRange("name", "member")
    )
    eligible_sets = _summarize_sets(members).filter(F.col("size") >= min_size)
    summaries, metrics = materialize_and_measure(eligible_sets, sets=F.count("*"))
    distinct_sets = summaries.groupBy("content", "size", "bitmap").agg(
        F.min("name").alias("name")
    )
    buckets = _assign_lsh_buckets(
        members, *_choose_lsh_params(metrics["sets"], threshold, false_negative_rate)
    )
    candidates = _find_candidate_pairs(
        materialize(buckets.join(distinct_sets, "name")), threshold
    )

    scored_pairs = (
        lookup_join(members.toDF("a", "member"), candidates, "a")
        .join(members.toDF("b", "member"), ["b", "member"], "semi")
        .groupBy("content_a", "content_b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .withColumn("jaccard", F.expr("shared / (size_a + size_b - shared)"))
    )
    duplicate_sets = summaries.groupBy("content", "size").count().filter("count > 1")
    similar_pairs = materialize(
        scored_pairs.filter(F.col("jaccard") >= threshold)
        .select("content_a", "content_b", "shared", "jaccard")
        .union(duplicate_sets.select("content", "content", "size", F.lit(1.0)))
    )

    left_names = summaries.selectExpr("content AS content_a", "name AS a")
    right_names = summaries.selectExpr("content AS content_b", "name AS b")
    return (
        tiled_join(
            lookup_join(left_names, similar_pairs, "content_a"),
            right_names,
            "content_b",
        )
        .filter("content_a != content_b OR a < b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "shared", "jaccard")
    )


def _summarize_sets(members: DataFrame) -> DataFrame:
    """Compute each set's ``size``, 128-bit ``content`` hash and member ``bitmap``."""
    hashes = [F.xxhash64(F.lit(seed), "member") for seed in range(2)]
    word = F.pmod(hashes[0], F.lit(BITMAP_WORDS))
    bit = F.pmod(hashes[1], F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = [
        F.bit_or(F.when(word == i, mask).otherwise(0)) for i in range(BITMAP_WORDS)
    ]
    return members.groupBy("name").agg(
        F.count("*").alias("size"),
        F.concat_ws(":", *(F.bit_xor(value) for value in hashes)).alias("content"),
        F.array(*bitmap).alias("bitmap"),
    )


def _choose_lsh_params(
    num_sets: int, threshold: float, false_negative_rate: float
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    Unrelated sets collide on a hash about 10% of the time. Adding one hash for every tenfold
    increase in sets therefore keeps the random collisions per set and band constant.
    """
    hashes_per_band = max(3, round(math.log10(max(num_sets, 1))))
    collision_prob = min(threshold**hashes_per_band, 1 - false_negative_rate)
    return (
        math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob)),
        hashes_per_band,
    )


def _assign_lsh_buckets(
    members: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Hash each set's MinHash values into one ``bucket`` per band."""
    min_hashes = [
        F.min(F.xxhash64("hash", "band", F.lit(i))) for i in range(hashes_per_band)
    ]
    return (
        members.select("name", F.xxhash64("member").alias("hash"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("name", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
    )


def _find_candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that share a bucket and pass the bitmap filter.

    Each bit that differs between two bitmaps implies a member that only one set has, so this
    join filter prunes most dissimilar pairs in a bucket with no false negatives.
    """
    left, right = (
        buckets.select(
            "bucket",
            F.col("name").alias(side),
            *(
                F.col(name).alias(f"{name}_{side}")
                for name in ("content", "size", "bitmap")
            ),
        )
        for side in "ab"
    )
    hamming_distance = sum(
        F.expr(f"bit_count(bitmap_a[{i}] ^ bitmap_b[{i}])") for i in range(BITMAP_WORDS)
    )
    total_size = F.col("size_a") + F.col("size_b")
    is_candidate = (total_size - hamming_distance) / (
        total_size + hamming_distance
    ) >= threshold
    pairs = tiled_join(left, right, "bucket").filter(
        (F.col("a") < F.col("b")) & is_candidate
    )
    return pairs.drop("bucket", "bitmap_a", "bitmap_b").distinct()
