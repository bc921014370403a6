"""Quantiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorcost.operators.grouping import merge_salt
from floorcost.operators.ordered import add_window_columns

# The rank error of an estimate is at most about group size / GRID_POINTS.
GRID_POINTS = 1_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreaker_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute linearly interpolated quantiles of a non-null ``value_col``, plus any ``extra_aggs``.

    Spark's ``percentile`` buffers a group's values in one task's memory. This ranks them instead
    and interpolates between the two around each quantile. ``tiebreaker_col`` orders equal values.
    """
    ranked = add_window_columns(df, group_cols, [value_col, tiebreaker_col])
    quantile_aggs = []
    for name, quantile in quantiles.items():
        rank = (F.col("group_size") - 1) * quantile
        lower = F.max(F.when(F.col("position") - 1 == F.floor(rank), F.col(value_col)))
        upper = F.max(F.when(F.col("position") - 1 == F.ceil(rank), F.col(value_col)))
        quantile_aggs.append(
            (lower + (upper - lower) * F.max(rank - F.floor(rank))).alias(name)
        )
    return ranked.groupBy(*group_cols).agg(*extra_aggs, *quantile_aggs)


def estimated_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute approximate quantiles and the exact ``count``, ``min`` and ``max`` per group.

    ``value_col`` must be non-null. The input rows are never shuffled. Each salted subgroup is
    reduced to a sketch of evenly spaced quantiles, and the sketches are merged, weighted by
    row count.
    """
    grid = F.lit((np.arange(GRID_POINTS) + 0.5) / GRID_POINTS)
    sketches = (
        df.withColumn("_part", merge_salt())
        .groupBy(*group_cols, "_part")
        .agg(
            F.count("*").alias("_rows"),
            F.min(value_col).alias("_min"),
            F.max(value_col).alias("_max"),
            F.percentile_approx(value_col, grid, 2 * GRID_POINTS).alias("_points"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_share = F.sum("_rows").over(group_window.orderBy("_point")) / F.sum(
        "_rows"
    ).over(group_window)
    points = sketches.select(
        *group_cols, "_rows", "_min", "_max", F.explode("_points").alias("_point")
    )
    return (
        points.withColumn("_share", cumulative_share)
        .groupBy(*group_cols)
        .agg(
            F.expr(f"sum(_rows) DIV {GRID_POINTS}").alias("count"),
            F.min("_min").alias("min"),
            F.max("_max").alias("max"),
            *(
                F.min(F.when(F.col("_share") >= quantile, F.col("_point"))).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )
