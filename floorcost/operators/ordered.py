"""Row numbers, running sums and lag/lead values for groups too large for one task.

A window partitioned only by the group key sends each group to a single task. Here the rows are
range-partitioned by group and sort keys, so a large group is split into consecutive slices.
Windows run within each slice, and a small offsets table supplies the counts, sums and boundary
values from the other slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorcost.operators.joins import lookup_join
from floorcost.workspace import materialize


def add_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sums: Sequence[str] = (),
    neighbors: Sequence[str] = (),
) -> DataFrame:
    """Sort each group and add row numbers, running sums and lag/lead values.

    Every row gets a 1-based ``position`` and ``group_size``. Each column ``x`` in ``sums`` adds
    ``x_running``, which includes the current row, and ``x_overall``; nulls count as 0. Each
    column ``x`` in ``neighbors`` adds ``x_before`` (lag) and ``x_after`` (lead).
    An empty ``group_cols`` orders the whole table. Rows that tie on ``order_cols`` stay in one
    slice, so the sort key should be mostly unique to avoid skew.
    """
    sliced = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    slice_window = Window.partitionBy("_slice", *group_cols).orderBy("_row")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(slice_window)
    slice_size = F.count("*").over(full_window)

    window_cols = {
        "position": _null_safe_add(row_number, "_rows_earlier"),
        "group_size": F.coalesce("_rows_all", slice_size),
    }
    for name in sums:
        window_cols[f"{name}_running"] = _null_safe_add(
            F.sum(name).over(running_window), f"_{name}_earlier"
        )
        window_cols[f"{name}_overall"] = F.coalesce(
            f"_{name}_all", F.sum(name).over(full_window), F.lit(0)
        )
    for name in neighbors:
        lag = F.lag(name).over(slice_window)
        lead = F.lead(name).over(slice_window)
        window_cols[f"{name}_before"] = F.when(row_number > 1, lag).otherwise(
            F.col(f"_{name}_before")
        )
        window_cols[f"{name}_after"] = F.when(row_number < slice_size, lead).otherwise(
            F.col(f"_{name}_after")
        )

    # Safe to broadcast: at most two groups cross a slice's boundaries, and each adds one row.
    offsets = F.broadcast(_compute_slice_offsets(sliced, group_cols, sums, neighbors))
    joined = lookup_join(
        sliced, offsets, ["_slice", *group_cols], "left", nulls_match=True
    )
    return joined.select(
        *df.columns, *(expr.alias(name) for name, expr in window_cols.items())
    )


def _null_safe_add(local_value: Column, offset_col: str) -> Column:
    return F.coalesce(local_value, F.lit(0)) + F.coalesce(offset_col, F.lit(0))


def _compute_slice_offsets(
    sliced: DataFrame,
    group_cols: Sequence[str],
    sums: Sequence[str],
    neighbors: Sequence[str],
) -> DataFrame:
    """Compute per-slice offsets, totals and boundary values for groups spanning several slices."""
    slice_stats = sliced.groupBy("_slice", *group_cols).agg(
        F.count("*").alias("_rows"),
        *(F.sum(name).alias(f"_{name}") for name in sums),
        *(F.min_by(name, "_row").alias(f"_{name}_first") for name in neighbors),
        *(F.max_by(name, "_row").alias(f"_{name}_last") for name in neighbors),
    )
    group_window = Window.partitionBy(*(group_cols or [F.col("_slice") >= 0])).orderBy(
        "_slice"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_cols = []
    for name in ("rows", *sums):
        offset_cols.append(
            F.sum(f"_{name}").over(preceding_window).alias(f"_{name}_earlier")
        )
        offset_cols.append(F.sum(f"_{name}").over(full_window).alias(f"_{name}_all"))
    for name in neighbors:
        offset_cols.append(
            F.lag(f"_{name}_last").over(group_window).alias(f"_{name}_before")
        )
        offset_cols.append(
            F.lead(f"_{name}_first").over(group_window).alias(f"_{name}_after")
        )
    return slice_stats.select("_slice", *group_cols, "_rows", *offset_cols).filter(
        "_rows_all > _rows"
    )
