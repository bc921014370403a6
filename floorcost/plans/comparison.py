"""Join the three source systems by project, category and line item.

System A is the anchor: job costs and system S lines join to the A line with exactly the same
key, and are otherwise kept as unmatched rows. When several rows share a key, the reports keep
the maximum of each measure. Duplicates don't affect a maximum, so systems A and W are
pre-aggregated to one row per key, which avoids join fan-out between entries and lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorcost.functions.money import per_desk, per_usf
from floorcost.operators.grouping import max_per_group
from floorcost.operators.joins import (
    ANCHOR_FLAG,
    anchored_full_join,
    lookup_join,
    union_by_name,
    add_bloom_flag,
)
from floorcost.plans import system_a, system_s, system_w
from floorcost.plans.gathering import PARTITION_KEYS, LinePartitioner, ProjectLookups
from floorcost.plans.sizes import SIZE, get_listed_projects_with_area
from floorcost.sources import ReportSources

LINE_ITEM_KEYS = ("cpi", "line_item")
A_VARIANT_KEYS = ("at_sign_date", "at_currency")
S_VARIANT_KEYS = ("sg_budget_date", "sg_currency")
A_MEASURES = ("at_budget_line",)
W_MEASURES = tuple(system_w.MEASURES)
S_UNIT_COSTS = ("sg_budget_per_usf", "sg_budget_per_desk")


def aggregate_min_max(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    *extra_aggs: Column,
    low_if: str = "true",
) -> DataFrame:
    """Compute ``MEASURE_high`` and ``MEASURE_low`` per group, the only amounts unit costs need."""
    return df.groupBy(*group_cols).agg(
        *(F.max(measure).alias(f"{measure}_high") for measure in measures),
        *(
            F.expr(f"min(if({low_if}, {measure}, NULL)) AS {measure}_low")
            for measure in measures
        ),
        *extra_aggs,
    )


def _min_max_columns(measures: Sequence[str]) -> list[str]:
    return [f"{measure}_{suffix}" for measure in measures for suffix in ("high", "low")]


def compute_max_unit_costs(
    min_max_by_code: DataFrame, projects: DataFrame
) -> DataFrame:
    """Convert system A and W min/max amounts per project code to maximum unit costs per project."""
    return _to_unit_costs(lookup_join(min_max_by_code, projects, "project_code")).drop(
        "project_code"
    )


def _to_unit_costs(df: DataFrame) -> DataFrame:
    measures = (*A_MEASURES, *W_MEASURES)
    # With a negative desk count, the minimum amount gives the maximum unit cost.
    has_negative_desks = F.col("project_total_desks") < 0
    unit_costs: dict[str, Column] = {}
    for measure in measures:
        high = F.col(f"{measure}_high")
        low = F.col(f"{measure}_low")
        unit_costs[f"{measure}_per_usf"] = per_usf(high)
        unit_costs[f"{measure}_per_desk"] = per_desk(
            F.when(has_negative_desks, low).otherwise(high)
        )
    return df.withColumns(unit_costs).drop(*_min_max_columns(measures))


def _current_a_rows(a_budgets: DataFrame, per_line: bool) -> DataFrame:
    """Return the current system A rows, mapped to the report's columns.

    If ``per_line`` is false, each submission is first reduced to its min and max amounts.
    """
    if per_line:
        return system_a.translate(system_a.get_current_rows(a_budgets))
    translated = system_a.translate(a_budgets, "submitted_date", "id")
    min_max = aggregate_min_max(
        translated, [*system_a.SUBMISSION_KEYS, *A_VARIANT_KEYS], A_MEASURES
    )
    exploded_amount = F.explode(F.array("at_budget_line_low", "at_budget_line_high"))
    return system_a.get_current_rows(min_max).withColumn(
        "at_budget_line", exploded_amount
    )


class Comparison:
    """Transformations from a snapshot of the sources to one row per matched key.

    If ``per_line`` is false, the join key is only the project. Callers that already aggregate the
    job costs can pass the ``aggregate_min_max`` result as ``w_lines`` to avoid a second scan.
    Likewise, ``a_lines`` takes the system A aggregate and ``owners`` the project lookups.
    """

    def __init__(
        self,
        sources: ReportSources,
        per_line: bool = True,
        w_lines: DataFrame | None = None,
        a_lines: DataFrame | None = None,
        owners: ProjectLookups | None = None,
    ):
        self.a_lines = a_lines
        self.w_lines = w_lines
        self.line = LINE_ITEM_KEYS if per_line else ()
        self.key = ("project_uuid", *self.line, *A_VARIANT_KEYS, *S_VARIANT_KEYS)
        self.projects = get_listed_projects_with_area(sources.projects, sources.floors)
        has_code = "project_code IS NOT NULL"
        self.a_rows = _current_a_rows(sources.a_budgets, per_line).filter(has_code)
        self.w_rows = system_w.translate(sources.job_costs).filter(has_code)
        self._gathering = LinePartitioner(
            sources, self.w_rows if w_lines is None else w_lines, owners
        )
        s_lines = self._gathering.s_lines(
            system_s.get_extreme_daily_rates(sources.fx), per_line
        )
        self._s_lines = s_lines.drop("budget_uuid", "sg_exchange_rate")
        self.s_rows = self._s_lines.drop(*PARTITION_KEYS)

    def _extremes(
        self, df: DataFrame, measures: Sequence[str], *variant_keys: str
    ) -> DataFrame:
        """Aggregate min/max amounts per key.

        The minimum is only needed for codes that have a project with a negative desk count.
        """
        negative_desk_projects = self._gathering.projects.filter(
            "project_total_desks < 0"
        )
        df = add_bloom_flag(df, negative_desk_projects, "project_code")
        return aggregate_min_max(
            df,
            ["project_code", *self.line, *variant_keys],
            measures,
            low_if="_possible",
        )

    def a_extremes(self) -> DataFrame:
        if self.a_lines is not None:
            return self.a_lines
        return self._extremes(self.a_rows, A_MEASURES, *A_VARIANT_KEYS)

    def w_extremes(self) -> DataFrame:
        if self.w_lines is not None:
            return self.w_lines
        return self._extremes(self.w_rows, W_MEASURES)

    def a_with_w(self) -> DataFrame:
        """Join system A with system W and compute unit costs.

        Both identify projects by code, so it is used in the join key. This lets the aggregation
        and the join share one shuffle of the job costs, by far the largest input.
        """
        join_keys = ["project_code", *self.line]
        joined = anchored_full_join(self.a_extremes(), self.w_extremes(), join_keys)
        return compute_max_unit_costs(joined, self.projects)

    def _matched(self) -> DataFrame:
        """Compute both full outer joins to system A with a single window over the join keys."""
        min_max_by_code = union_by_name(
            self.a_extremes(), self.w_extremes().withColumn("is_w", F.lit(True))
        )
        s_lines = self._s_lines.withColumn("is_s", F.lit(True))
        salt_key = F.col("line_item") if self.line else F.lit("")
        join_keys = [*PARTITION_KEYS, "project_uuid", *self.line]
        is_a = F.isnull("is_w") & F.isnull("is_s")
        partitioned = self._gathering.by_project(
            min_max_by_code, s_lines, salt_key
        ).select(
            *join_keys,
            *SIZE,
            F.when(
                is_a, F.struct(*A_VARIANT_KEYS, *_min_max_columns(A_MEASURES))
            ).alias("a"),
            F.when(F.col("is_w"), F.struct(*_min_max_columns(W_MEASURES))).alias("w"),
            F.when(F.col("is_s"), F.struct(*S_VARIANT_KEYS, *S_UNIT_COSTS)).alias("s"),
        )
        key_window = Window.partitionBy(*join_keys)
        window_cols = {
            "anchors": F.collect_list("a").over(key_window),
            "spend": F.first("w", ignorenulls=True).over(key_window),
            "has_s": F.count("s").over(key_window) > 0,
        }
        not_null_checks = (f"{name} IS NOT NULL" for name in self.line)
        has_anchor = F.expr(" AND ".join(["size(anchors) > 0", *not_null_checks]))
        # For a key with an anchor, pair each S row with every A row; with no S rows, keep the A rows.
        keep_row = ~has_anchor | F.isnotnull("s") | (F.isnotnull("a") & ~F.col("has_s"))
        a_matches = F.when(has_anchor & F.col("has_s"), F.col("anchors")).otherwise(
            F.array("a")
        )
        w_match = F.when(has_anchor, F.col("spend")).otherwise(F.col("w"))
        joined = (
            partitioned.withColumns(window_cols)
            .filter(keep_row)
            .select(
                *join_keys,
                *SIZE,
                F.explode(a_matches).alias("a"),
                w_match.alias("w"),
                "s",
            )
        )
        return _to_unit_costs(joined.select(*join_keys, *SIZE, "a.*", "w.*", "s.*"))

    def s_greatest(self) -> DataFrame:
        return max_per_group(self.s_rows, ["project_uuid", *self.line, *S_VARIANT_KEYS])

    def all_three(self) -> DataFrame:
        """Join all three systems without normalizing category case."""
        join_keys = ["project_uuid", *self.line]
        return anchored_full_join(self.a_with_w(), self.s_greatest(), join_keys).drop(
            ANCHOR_FLAG
        )

    def detail(self) -> DataFrame:
        """Return one row per ``key``, merging categories that differ only in case."""
        df = self._matched()
        if self.line:
            df = df.withColumn("cpi", F.lower("cpi"))
        return max_per_group(df, [*PARTITION_KEYS, *self.key]).drop(*PARTITION_KEYS)

    def unmatched(self) -> DataFrame:
        """Union the rows of all three systems, for callers that don't need them joined."""
        min_max_by_code = union_by_name(self.a_extremes(), self.w_extremes())
        return union_by_name(
            compute_max_unit_costs(min_max_by_code, self.projects), self.s_rows
        )
