"""Reconcile the reports against their sources and against each other.

Differences are expected, because the reports keep the maximum of several amounts and repeat a
line for each of its dates. Differences are reported and never fail a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.money import to_money, or_zero, total
from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.plans import system_a, system_w
from floorcost.plans.comparison import (
    A_MEASURES,
    LINE_ITEM_KEYS,
    W_MEASURES,
    aggregate_min_max,
)
from floorcost.plans.reports import (
    build_category_report,
    build_line_report,
    build_project_report,
)
from floorcost.plans.sizes import get_listed_projects_with_area
from floorcost.sources import ReportSources
from floorcost.workspace import materialize

LEVEL_MEASURES = ("at_budget_line", "sg_budget", "jcr_actuals", "jcr_projected")
AMOUNT_TOLERANCE = 0.005
PRECISE_MONEY_TYPE = "decimal(38,10)"


def reconcile_with_source(
    line_report: DataFrame,
    source: DataFrame,
    projects: DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    """Compare ``source`` totals with line report totals per project and measure.

    ``source`` must already be mapped to the report's measure names. Multiplying a unit cost by the
    area recovers the source amount, up to floating-point error. The products are summed as
    decimals so the result is order-independent, and only the sum is rounded to cents.
    """
    source_totals = source.groupBy("project_code").agg(
        *(total(m).alias(f"{m}_source") for m in measures)
    )
    area = F.col("project_total_usf")
    amounts = {
        m: (F.col(f"{m}_per_usf") * area).cast(PRECISE_MONEY_TYPE) for m in measures
    }
    report_totals = line_report.groupBy("project_uuid").agg(
        *(to_money(F.sum(amount)).alias(f"{m}_report") for m, amount in amounts.items())
    )
    measure_structs = [
        F.struct(
            F.lit(measure.removeprefix("jcr_")).alias("measure"),
            F.col(f"{measure}_source").alias("source_total"),
            or_zero(f"{measure}_report").alias("report_total"),
        )
        for measure in measures
    ]
    difference = to_money(F.col("report_total") - F.col("source_total"))
    return (
        lookup_join(projects, source_totals, "project_code")
        .join(report_totals, "project_uuid", "left")
        .select("project_uuid", F.inline(F.array(*measure_structs)))
        .withColumns({"difference": difference, "balanced": difference == 0})
    )


def reconcile_report_levels(
    category_report: DataFrame, project_report: DataFrame
) -> DataFrame:
    """Compare category report and project report amounts per project and measure."""

    def unpivot_amounts(report: DataFrame, value_col: str) -> DataFrame:
        area = F.col("project_total_usf")
        amount_cols = [
            (F.col(f"{m}_per_usf_total") * area).alias(m) for m in LEVEL_MEASURES
        ]
        wide = report.select("project_uuid", *amount_cols)
        return wide.unpivot("project_uuid", list(LEVEL_MEASURES), "measure", value_col)

    category_amount = F.col("cpi_amount")
    project_amount = F.col("project_amount")
    within_tolerance = F.abs(category_amount - project_amount) < AMOUNT_TOLERANCE
    return (
        union_by_name(
            unpivot_amounts(category_report, "cpi_amount"),
            unpivot_amounts(project_report, "project_amount"),
        )
        .groupBy("project_uuid", "measure")
        .agg(
            F.sum(category_amount).alias("cpi_amount"),
            F.sum(project_amount).alias("project_amount"),
        )
        .withColumn(
            "agrees",
            F.coalesce(within_tolerance, category_amount.eqNullSafe(project_amount)),
        )
    )


def reconcile_a(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the line report against system A's current budget for each project."""
    sources = ReportSources.read(spark, source_dir)
    costs = system_a.sum_current_costs(sources.a_budgets)
    budget = costs.withColumnRenamed("initial_cost", "at_budget_line")
    projects = get_listed_projects_with_area(sources.projects, sources.floors)
    return reconcile_with_source(
        build_line_report(sources), budget, projects, A_MEASURES
    ).drop("measure")


def reconcile_w(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the line report against the five job-cost totals for each project."""
    sources = ReportSources.read(spark, source_dir)
    entries = system_w.translate(sources.job_costs).filter("project_code IS NOT NULL")
    sum_aggs = (F.sum(measure).alias(measure) for measure in W_MEASURES)
    w_aggregates = materialize(
        aggregate_min_max(
            entries, ["project_code", *LINE_ITEM_KEYS], W_MEASURES, *sum_aggs
        )
    )
    line_report = build_line_report(sources, w_lines=w_aggregates.drop(*W_MEASURES))
    projects = get_listed_projects_with_area(sources.projects, sources.floors)
    return reconcile_with_source(line_report, w_aggregates, projects, W_MEASURES)


def reconcile_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the project report against the category report's totals."""
    sources = ReportSources.read(spark, source_dir)
    line_report = materialize(build_line_report(sources))
    return reconcile_report_levels(
        build_category_report(line_report), build_project_report(sources, line_report)
    )
