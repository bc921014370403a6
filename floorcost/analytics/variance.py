"""Variance analysis: budget versus actual spend, and discrepancies between the two budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.analytics.harmonized import AMOUNT_COLUMNS, harmonize
from floorcost.functions.money import to_money, or_zero, per_desk, per_usf, ratio, total
from floorcost.operators.grouping import top_n_with_total
from floorcost.plans.sizes import compute_project_sizes
from floorcost.sources import ReportSources

PORTFOLIO_LEVELS = ("territory", "market", "project_type")

# Budget comparison tolerance: a fraction of system A's amount plus an absolute rounding margin.
GAP_SHARE = 0.1
GAP_MARGIN = 0.0005


def compute_project_totals(sources: ReportSources) -> DataFrame:
    """Return each project's harmonized amounts with its exact area and desk count."""
    return harmonize(sources, by=()).join(
        compute_project_sizes(sources.floors, exact=True), "project_uuid"
    )


def add_variance_metrics(totals: DataFrame) -> DataFrame:
    """Add overrun against system A's budget and paid unit costs to ``compute_project_totals`` output."""
    overrun = to_money(F.col("w_projected") - F.col("a_budget"))
    return totals.select(
        "project_uuid",
        F.col("project_total_usf").cast("double").alias("project_usf"),
        F.col("project_total_desks").cast("double").alias("project_desks"),
        *AMOUNT_COLUMNS,
        overrun.alias("overrun"),
        ratio(overrun, "a_budget").alias("overrun_ratio"),
        per_usf("w_paid").alias("paid_per_usf"),
        per_desk("w_paid").alias("paid_per_desk"),
    )


def roll_up_portfolio(totals: DataFrame, projects: DataFrame) -> DataFrame:
    """Roll up ``compute_project_totals`` output; ``level`` is a row's number of grouping columns."""
    project_dimensions = projects.select(
        F.col("uuid").alias("project_uuid"), *PORTFOLIO_LEVELS
    )
    level = sum(1 - F.grouping(name).cast("int") for name in PORTFOLIO_LEVELS)
    subtotals = (
        totals.join(project_dimensions, "project_uuid", "left")
        .rollup(*PORTFOLIO_LEVELS)
        .agg(
            level.alias("level"),
            F.count("*").alias("project_count"),
            F.sum("project_total_usf").cast("double").alias("usf"),
            F.sum("project_total_desks").cast("double").alias("desks"),
            total("a_budget").alias("a_budget"),
            or_zero(F.sum("s_budget")).alias("s_budget"),
            total("w_projected").alias("w_projected"),
            total("w_paid").alias("w_paid"),
        )
    )
    return subtotals.select(
        "level",
        *(name for name in subtotals.columns if name != "level"),
        per_usf("w_paid", "usf").alias("paid_per_usf"),
        per_desk("w_paid", "desks").alias("paid_per_desk"),
    )


def find_budget_gaps(categories: DataFrame) -> DataFrame:
    """Return the harmonized categories where a project's two budgets disagree."""
    a_budget = F.col("a_budget").cast("double")
    s_budget = F.col("s_budget")
    gap_type = (
        F.when(a_budget.isNotNull() & s_budget.isNull(), "only_a")
        .when(a_budget.isNull() & s_budget.isNotNull(), "only_s")
        .when(
            F.abs(a_budget - s_budget) > GAP_MARGIN + GAP_SHARE * F.abs(a_budget),
            "differs",
        )
    )
    project_window = Window.partitionBy("project_uuid")
    has_both_budgets = (F.count("a_budget").over(project_window) > 0) & (
        F.count("s_budget").over(project_window) > 0
    )
    return categories.select(
        "project_uuid",
        "cpi",
        "a_budget",
        "s_budget",
        F.when(has_both_budgets, gap_type).alias("gap"),
    ).filter("gap IS NOT NULL")


def find_top_overruns(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each project's ``top_n`` harmonized lines by projected budget overrun."""
    overruns = lines.select(
        "project_uuid",
        "cpi",
        "line_item",
        "a_budget",
        "s_budget",
        "w_projected",
        to_money(F.col("w_projected") - F.col("a_budget")).alias("overrun"),
    ).filter("overrun > 0")
    order_by = [F.desc("overrun"), "cpi", "line_item"]
    top_overruns = top_n_with_total(
        overruns, ["project_uuid"], order_by, top_n, "overrun"
    )
    share = ratio("overrun", "overrun_overall").alias("overrun_share")
    return top_overruns.select("project_uuid", "position", *overruns.columns[1:], share)


def summarize_unmatched_lines(lines: DataFrame) -> DataFrame:
    """Summarize spend-only and budget-only harmonized lines by category for budgeted projects."""
    budget = F.coalesce(F.col("a_budget").cast("double"), "s_budget")
    is_unbudgeted = budget.isNull() & F.isnotnull("w_paid")
    is_unspent = budget.isNotNull() & F.isnull("w_paid") & F.isnull("w_projected")
    categories = lines.groupBy("project_uuid", "cpi").agg(
        F.count_if(is_unbudgeted).alias("unbudgeted_lines"),
        total(F.when(is_unbudgeted, F.col("w_paid"))).alias("unbudgeted_paid"),
        F.count_if(is_unspent).alias("unspent_lines"),
        or_zero(F.sum(F.when(is_unspent, budget))).alias("unspent_budget"),
        F.count(budget).alias("budgeted"),
    )
    project_window = Window.partitionBy("project_uuid")
    return (
        categories.withColumn("budgeted", F.sum("budgeted").over(project_window))
        .filter("budgeted > 0 AND unbudgeted_lines + unspent_lines > 0")
        .drop("budgeted")
    )


def project_budget_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare both budgets with projected and paid spend, using harmonized project totals."""
    return add_variance_metrics(
        compute_project_totals(ReportSources.read(spark, source_dir))
    )


def portfolio_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up totals and area-weighted unit costs by territory, market and project type."""
    sources = ReportSources.read(spark, source_dir, extras=True)
    return roll_up_portfolio(compute_project_totals(sources), sources.projects)


def budget_system_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the cost categories where the two budget systems disagree."""
    return find_budget_gaps(
        harmonize(ReportSources.read(spark, source_dir), by=["cpi"])
    )


def top_overrun_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's top five budgeted lines by projected overrun."""
    return find_top_overruns(harmonize(ReportSources.read(spark, source_dir)))


def unbudgeted_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize spend on items missing from both budgets, and budgeted items with no spend."""
    return summarize_unmatched_lines(harmonize(ReportSources.read(spark, source_dir)))
