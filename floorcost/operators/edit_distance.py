"""Exact string similarity join for small Levenshtein distances, without a cross join.

Strings are compared only within small blocks, which bounds the comparisons per string and block.
Initial blocking is by group and length. Oversized blocks are split by segment: if a string is
divided into ``limit + 1`` segments, at least one appears unchanged, at nearly the same position,
in any string within the limit (Li, Deng, Wang and Feng, "Pass-Join", 2011).

Many strings may share a segment, such as the prefix of an order number. Their block is then split
recursively on the remainder of each string. Splitting never drops a match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.workspace import materialize, materialize_and_measure

# Stop splitting once the oversized blocks total at most this multiple of the maximum block size.
# At that point, comparing directly is cheaper than another pass.
FINAL_BLOCK_SIZE_FACTOR = 4


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    limit: int,
    max_block_size: int = 128,
) -> DataFrame:
    """Return ``by``, ``left``, ``right`` and ``distance`` for all pairs 1 to ``limit`` edits apart.

    Both inputs must have distinct, non-null rows of ``by`` and ``text``, and are read repeatedly.
    Distances are measured in code points over the full string. Blocks with more than
    ``max_block_size`` strings from ``left`` are split, which only affects performance.
    """
    initial_cols = {"block": F.xxhash64(F.lit(0), *by), "rest": F.col("text")}
    left, right = (
        df.select(*by, "text").withColumns(initial_cols) for df in (left, right)
    )
    # Without grouping keys, every length-based block would be oversized.
    left, right = (_split_by_length if by else _split_by_segment)(left, right, limit)
    candidates = []
    while True:
        # A remainder no longer than the limit matches almost any other and cannot be split further.
        block_sizes = left.filter(F.length("rest") > limit).groupBy("block").count()
        oversized_blocks, metrics = materialize_and_measure(
            block_sizes.filter(F.col("count") > max_block_size), texts=F.sum("count")
        )
        if (metrics["texts"] or 0) <= FINAL_BLOCK_SIZE_FACTOR * max_block_size:
            candidates.append(_join_within_blocks(left, right, by))
            break
        flagged_df = lookup_join(left, oversized_blocks, "block", "left")
        needs_split = F.isnotnull("count") & (F.length("rest") > limit)
        candidates.append(
            _join_within_blocks(flagged_df.filter(~needs_split), right, by)
        )
        left, right = _split_by_segment(
            *_trim_common_affixes(flagged_df.filter(needs_split).drop("count"), right),
            limit,
        )

    distance = F.levenshtein("left", "right", limit).alias("distance")
    return (
        union_by_name(*candidates)
        .select(*by, "left", "right", distance)
        .filter("distance > 0")
        .distinct()
    )


def _join_within_blocks(
    left: DataFrame, right: DataFrame, by: Sequence[str]
) -> DataFrame:
    lookup_df = left.select("block", *by, F.col("text").alias("left"))
    return lookup_join(
        right.select("block", *by, F.col("text").alias("right")),
        lookup_df,
        ["block", *by],
    )


def _split_by_length(
    left: DataFrame, right: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Block by length, using buckets wide enough that each left string probes at most two."""

    def length_bucket(length_delta: int) -> Column:
        return F.floor((F.length("rest") + length_delta) / max(2 * limit, 1))

    probe_buckets = F.sequence(length_bucket(-limit), length_bucket(limit))
    exploded_left = left.withColumn("length", F.explode(probe_buckets))
    return (
        exploded_left.withColumn("block", F.xxhash64("block", "length")).drop("length"),
        right.withColumn("block", F.xxhash64("block", length_bucket(0))),
    )


def _split_by_segment(
    left: DataFrame, right: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split left strings into even segments and probe right strings at every feasible offset.

    In any match, some unchanged segment has no more edits than segments on each side of it.
    """
    segments = range(limit + 1)
    probes = [
        [length_delta, segment, shift]
        for length_delta in range(-limit, limit + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_delta - shift) <= limit - segment
    ]
    return _extract_segments(
        left, [[0, segment, 0] for segment in segments], limit
    ), _extract_segments(right, probes, limit)


def _extract_segments(
    df: DataFrame, segment_specs: list[list[int]], limit: int
) -> DataFrame:
    """Emit one row per segment, removing it from ``rest`` and hashing it into the block key."""
    length_delta, segment, shift = (F.col("cut")[i] for i in range(3))
    length = F.col("length") - length_delta
    start = F.col("start")
    width = F.col("width")
    begin, end = (
        F.floor(length * i / (limit + 1)).cast("int") for i in (segment, segment + 1)
    )
    updated_cols = {
        "block": F.xxhash64(
            "block", length, segment, F.col("rest").substr(start + 1, width)
        ),
        "rest": F.overlay("rest", F.lit(""), start + 1, width),
    }
    return (
        df.withColumn("length", F.length("rest"))
        .withColumn("cut", F.explode(F.lit(segment_specs)))
        .withColumns({"start": begin + shift, "width": end - begin})
        .filter((length >= 0) & start.between(0, F.col("length") - width))
        .withColumns(updated_cols)
        .select(df.columns)
    )


def _trim_common_affixes(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Trim each block's common left-side prefix and suffix from ``rest`` on both sides.

    Only blocks present in ``left`` are kept, and the result is materialized. Removing the same
    number of code points from the same end of two strings never increases their distance.
    """

    def common_prefix_length(text: Column) -> Column:
        min_chars = F.split(F.min(text), "")
        max_chars = F.split(F.max(text), "")
        mismatches = F.zip_with(min_chars, max_chars, lambda a, b: ~a.eqNullSafe(b))
        return F.greatest(F.array_position(mismatches, True) - 1, F.lit(0)).cast("int")

    remainder = F.col("rest")
    prefix_len = F.col("head")
    suffix_len = F.col("tail")
    affix_lengths = left.groupBy("block").agg(
        common_prefix_length(remainder).alias("head"),
        common_prefix_length(F.reverse(remainder)).alias("tail"),
    )
    combined_df = union_by_name(
        left.withColumn("is_left", F.lit(True)),
        right.withColumn("is_left", F.lit(False)),
    )
    middle = remainder.substr(
        prefix_len + 1, F.length(remainder) - prefix_len - suffix_len
    )
    trimmed_df = lookup_join(combined_df, affix_lengths, "block").withColumn(
        "rest", middle
    )
    result_df = materialize(trimmed_df.select(combined_df.columns).distinct())
    return result_df.filter("is_left").drop("is_left"), result_df.filter(
        "NOT is_left"
    ).drop("is_left")
