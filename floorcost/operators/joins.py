"""Join operators that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Flags the output rows of an anchored join that include a row from the anchor side.
ANCHOR_FLAG = "_anchored"

# Salt columns that identify a tile: one left bucket and one right bucket of a join key.
TILE_KEYS = ("_left_part", "_right_part")

# Bloom filter size in 64-bit words: 4 MB, for a 1% false positive rate at 2 million keys.
FILTER_WORDS = 1 << 19


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_compute(df: DataFrame, *by: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a compute-heavy step.

    Adaptive query execution sizes partitions by bytes, which leaves too few tasks for a step
    that multiplies rows or is expensive per row.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` that has few rows per key.

    ``how`` is inner, left, semi or anti. Spark broadcasts the table if it is small enough and
    otherwise splits the skewed shuffle partitions. Skew handling only applies to a join with its
    own shuffles, not one that shares them with an upstream or downstream aggregate on the same
    key. Null-safe equality partitions by a derived key, so the join always gets its own shuffles.
    """
    keys = _normalize_join_keys(on)
    if not nulls_match:
        table = _drop_null_keys(table, keys)
        if how in ("inner", "semi"):
            df = _drop_null_keys(df, keys)
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def add_bloom_flag(df: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Add a ``_possible`` flag, which is false only if the row's key is not in ``table``.

    The keys are broadcast as a bounded-size Bloom filter. Excess keys only add false positives.
    """
    hash_sql = f"xxhash64(string(`{on}`))"
    word_index = F.expr(f"pmod({hash_sql}, {FILTER_WORDS})").alias("_word")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = (
        _drop_null_keys(table, [on])
        .groupBy(word_index)
        .agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias("_possible")
    probed_df = df.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return probed_df.select(*df.columns, might_contain)


def bloom_prefilter(df: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Keep rows whose key is in ``table``, plus a few false positives, to reduce a join's shuffle."""
    return add_bloom_flag(df, table, on).filter("_possible").drop("_possible")


def bloom_anti_join(df: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Perform an anti join that shuffles only the rows whose key may be in ``table``."""
    flagged_df = add_bloom_flag(df, table, on)
    false_positives = flagged_df.filter("_possible").join(table.select(on), on, "anti")
    return (
        flagged_df.filter("NOT _possible")
        .unionByName(false_positives)
        .drop("_possible")
    )


def anchored_full_join(
    anchor: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a full outer join in which only rows from the original anchor can be matched.

    The result can be the ``anchor`` of another call, where unmatched rows from an earlier ``other``
    stay unmatched. They keep their own key values and are distinguished by ``ANCHOR_FLAG``, whereas
    joining on the anchor's key columns would shuffle them all to one task as null keys.
    Non-key columns present on both sides are coalesced, preferring the anchor's value.
    """
    aliases = {
        name: f"_other_{name}" for name in other.columns if name in anchor.columns
    }
    conditions = [F.col(key) == F.col(aliases[key]) for key in on]
    if ANCHOR_FLAG in anchor.columns:
        conditions.append(F.col(ANCHOR_FLAG))
    else:
        anchor = anchor.withColumn(ANCHOR_FLAG, F.lit(True))
    return (
        anchor.join(other.withColumnsRenamed(aliases), conditions, "full")
        .withColumns({name: F.coalesce(name, alias) for name, alias in aliases.items()})
        .drop(*aliases.values())
    )


def salt_into_tiles(
    left: DataFrame, right: DataFrame, on: str, rows_per_tile: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join so they can be joined on ``on`` and ``TILE_KEYS``.

    Rows with a hot key are salted into buckets on each side, and each bucket is replicated for
    every bucket on the other side. Each pair is still joined exactly once, in a bounded-size tile.
    """
    sides = dict(zip(TILE_KEYS, (left, right)))
    bucket_counts = {
        salt_col: F.greatest(F.ceil(F.count(salt_col) / rows_per_tile), F.lit(1))
        for salt_col in TILE_KEYS
    }
    hot_keys = (
        union_by_name(
            *(df.select(on, F.lit(1).alias(salt_col)) for salt_col, df in sides.items())
        )
        .groupBy(on)
        .agg(*(count.alias(salt_col) for salt_col, count in bucket_counts.items()))
        .filter(F.greatest(*TILE_KEYS) > 1)
    )

    def salt_and_replicate(salt_col: str, other_salt_col: str) -> DataFrame:
        df = sides[salt_col]
        return repartition_for_compute(
            lookup_join(df, hot_keys, on, "left")
            .withColumn(
                salt_col,
                F.pmod(F.xxhash64(*df.columns), F.coalesce(salt_col, F.lit(1))),
            )
            .withColumn(
                other_salt_col,
                F.explode(
                    F.sequence(F.lit(0), F.coalesce(other_salt_col, F.lit(1)) - 1)
                ),
            ),
            on,
            *TILE_KEYS,
        )

    return salt_and_replicate(*TILE_KEYS), salt_and_replicate(*reversed(TILE_KEYS))


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, rows_per_tile: int = 1_000
) -> DataFrame:
    """Perform a many-to-many inner join, spreading hot keys across tasks; see ``salt_into_tiles``."""
    left, right = salt_into_tiles(left, right, on, rows_per_tile)
    return left.hint("merge").join(right, [on, *TILE_KEYS]).drop(*TILE_KEYS)
