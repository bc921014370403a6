"""Line-level diffs between consecutive versions of a budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorcost.functions.money import to_money, or_zero
from floorcost.operators.joins import lookup_join


def diff_line_versions(
    lines: DataFrame, versions: DataFrame, entity_col: str, version_col: str
) -> DataFrame:
    """Compare the summed ``cost`` per ``cpi`` and ``line_item`` between consecutive versions.

    ``versions`` must include the lag and lead of ``version_col`` in newest-first order. Each line
    is emitted as the new value for its own version and the old value for the next, so a single
    aggregation compares all version pairs.
    """
    newer_col = f"{version_col}_before"
    older_col = f"{version_col}_after"
    previous_col = f"previous_{version_col}"

    def build_diff_side(to_col: str, from_col: str, is_new: bool) -> Column:
        pair = F.struct(
            F.col(to_col).alias(version_col), F.col(from_col).alias(previous_col)
        )
        return F.struct(pair.alias("pair"), F.lit(is_new).alias("is_new"))

    diff_sides = F.inline(
        F.array(
            build_diff_side(version_col, older_col, True),
            build_diff_side(newer_col, version_col, False),
        )
    )
    old_cost = F.col("old_cost")
    new_cost = F.col("new_cost")
    change_type = (
        F.when(old_cost.isNull(), "added")
        .when(new_cost.isNull(), "removed")
        .otherwise("changed")
    )
    delta = to_money(or_zero(new_cost) - or_zero(old_cost))
    group_keys = (entity_col, version_col, "cpi", "line_item", previous_col)
    join_keys = [name for name in (entity_col, version_col) if name in lines.columns]
    return (
        lookup_join(
            lines,
            versions.select(entity_col, version_col, newer_col, older_col),
            join_keys,
        )
        .select(entity_col, "cpi", "line_item", "cost", diff_sides)
        .select(entity_col, "cpi", "line_item", "cost", "is_new", "pair.*")
        .dropna(subset=[version_col, previous_col])
        .groupBy(*group_keys)
        .agg(
            to_money(F.sum(F.when(~F.col("is_new"), or_zero("cost")))).alias(
                "old_cost"
            ),
            to_money(F.sum(F.when(F.col("is_new"), or_zero("cost")))).alias("new_cost"),
        )
        .filter(~old_cost.eqNullSafe(new_cost))
        .select(
            *group_keys,
            change_type.alias("change"),
            old_cost,
            new_cost,
            delta.alias("delta"),
        )
    )
