"""Deduplication and top-N operators that reduce skewed groups before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MERGE_SALT_BUCKETS = 256


def merge_salt() -> Column:
    """Return a salt to group by in the first stage of a sketch merge.

    Every task produces a sketch per group. Without the salt, one task would have to merge them all.
    """
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_SALT_BUCKETS))


def newest_first(time_col: str, tiebreak_col: str) -> list[Column]:
    """Return a descending sort order by time, then tiebreaker. Null times count as newest."""
    return [F.desc_nulls_first(time_col), F.desc(tiebreak_col)]


def recency_key(time_col: str, tiebreak_col: str, *payload_cols: str) -> Column:
    """Return a struct sort key that is largest for the row that ``newest_first`` ranks first."""
    return F.struct(
        F.isnull(time_col).alias("_undated"), time_col, tiebreak_col, *payload_cols
    )


def get_latest_records(
    df: DataFrame, by: Sequence[str], time_col: str, tiebreak_col: str
) -> DataFrame:
    """Return the latest record in each group, as ordered by ``newest_first``."""
    payload_cols = [
        name for name in df.columns if name not in (*by, time_col, tiebreak_col)
    ]
    latest_df = df.groupBy(*by).agg(
        F.max(recency_key(time_col, tiebreak_col, *payload_cols)).alias("_newest")
    )
    return latest_df.select(
        *(name if name in by else f"_newest.{name}" for name in df.columns)
    )


def max_per_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with the maximum non-null value of each non-key column."""
    max_exprs = [F.max(name).alias(name) for name in df.columns if name not in by]
    return df.groupBy(*by).agg(*max_exprs)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with the row number in ``position``.

    Spark also applies the limit within each task before the shuffle, so a skewed group shuffles
    at most ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def top_n_with_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    value_col: str,
) -> DataFrame:
    """Compute ``top_n_per_group`` and the group total, ``<value_col>_overall``, in a single pass.

    Each group is first reduced per input partition. Each partition contributes its top rows, and
    its subtotal is counted once, from the first of them.
    """
    tagged_df = df.withColumn("_part", F.spark_partition_id())
    partition_window = Window.partitionBy(*by, "_part")
    group_window = Window.partitionBy(*by)
    candidates = top_n_per_group(
        tagged_df.withColumn("_sum", F.sum(value_col).over(partition_window)),
        [*by, "_part"],
        order_by,
        n,
    )
    group_total = F.sum(F.when(F.col("position") == 1, F.col("_sum"))).over(
        group_window
    )
    with_totals = candidates.withColumn(f"{value_col}_overall", group_total).drop(
        "_part", "_sum"
    )
    return top_n_per_group(with_totals, by, order_by, n)
