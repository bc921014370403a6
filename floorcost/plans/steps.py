"""Intermediate report results, for tracing a published number back to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.dates import day_start
from floorcost.functions.money import resolve_fx_rate, rate_source, unit_costs
from floorcost.functions.text import (
    normalize_a_category,
    is_spreadsheet_error,
    normalize_s_category,
)
from floorcost.operators.grouping import newest_first
from floorcost.operators.joins import lookup_join
from floorcost.operators.ordered import add_window_columns
from floorcost.plans import system_a, system_s, system_w
from floorcost.plans.comparison import (
    A_VARIANT_KEYS,
    LINE_ITEM_KEYS,
    S_VARIANT_KEYS,
    Comparison,
)
from floorcost.plans.reports import UNIT_COSTS
from floorcost.plans.sizes import SIZE, get_listed_projects_with_area
from floorcost.sources import ReportSources, read_table, read_tables, scans


def a_revision_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number system A rows within each project code, newest first; row 1 has the current id."""
    df = scans.scan_a_budgets(spark, source_dir).select(
        "project_code", "id", "submitted_date"
    )
    # Tied rows are identical in these columns, so an arbitrary tiebreaker gives the same result.
    df = df.withColumn("line", F.monotonically_increasing_id())
    ranked = add_window_columns(
        df, ["project_code"], [*newest_first("submitted_date", "id"), "line"]
    )
    return ranked.select(
        "project_code", "id", "submitted_date", F.col("position").alias("rn")
    )


def normalize_category_a(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw and normalized category of each system A line."""
    df = scans.scan_a_budgets(spark, source_dir)
    return df.select("id", "category", normalize_a_category("category").alias("at_cpi"))


def normalize_category_s(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw and normalized category of each system S line."""
    df = scans.scan_revision_details(spark, source_dir)
    return df.select(
        "revision_uuid", "category", normalize_s_category("category").alias("sg_cpi")
    )


def normalize_line_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct system W purchase item with its entry count and normalized join key."""
    by_item = scans.scan_job_costs(spark, source_dir).groupBy("purchase_item")
    return by_item.agg(
        F.count("*").alias("entries"), F.lower("purchase_item").alias("line_item")
    )


def map_project_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each job-cost entry to all projects with the same code, regardless of area."""
    job_costs, projects = read_tables(
        spark, source_dir, "job_costs", "projects", extras=False
    )
    project_codes = projects.toDF("project_uuid", "project_code")
    return lookup_join(system_w.translate(job_costs), project_codes, "project_code")


def attach_project_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the project code lookup with the area and desk totals used for unit costs."""
    return get_listed_projects_with_area(
        *read_tables(spark, source_dir, "projects", "floors", extras=False)
    )


def per_unit_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current system A amounts with their project sizes and resulting unit costs."""
    lines = system_a.get_current_rows(scans.scan_a_budgets(spark, source_dir))
    lines_with_sizes = lookup_join(
        lines, attach_project_total(spark, source_dir), "project_code"
    )
    return lines_with_sizes.select(
        "project_uuid", "id", "initial_cost", *SIZE, *unit_costs("initial_cost", "cost")
    )


def s_revision_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number the revisions within each budget, newest first, including deleted ones."""
    revisions = scans.scan_revisions(spark, source_dir)
    ranked = add_window_columns(
        revisions, ["budget_uuid"], newest_first("created_date", "uuid")
    )
    return ranked.select(*revisions.columns, F.col("position").alias("rn"))


def s_live_revision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all revisions, current or superseded, whose deletion flag is false."""
    return scans.scan_revisions(spark, source_dir).filter(system_s.is_live())


def s_budget_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each revision's budget date, which is also used for currency conversion."""
    revisions = scans.scan_revisions(spark, source_dir)
    return revisions.select(
        "uuid", "created_date", day_start("created_date").alias("sg_budget_date")
    )


def s_iteration_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add each revision's planning stage; unknown or duplicate stages preserve the row count."""
    iterations = read_table(spark, source_dir, "budget_iterations")
    return system_s.with_stage(scans.scan_revisions(spark, source_dir), iterations)


def s_live_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the system S lines included in budget totals."""
    return system_s.filter_usable_details(
        scans.scan_revision_details(spark, source_dir), per_line=False
    )


def s_numeric_category_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter system S lines for the line report, excluding deletions and numeric categories."""
    return system_s.filter_usable_details(
        scans.scan_revision_details(spark, source_dir), per_line=True
    )


def s_error_category_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag, but keep, ``s_numeric_category_filter`` rows whose category is a spreadsheet error."""
    lines = s_numeric_category_filter(spark, source_dir)
    return lines.withColumn("spreadsheet_error", is_spreadsheet_error("category"))


def s_budget_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join project budgets to their current revisions and aggregated lines, in local currency."""
    budgets, revisions, details = read_tables(
        spark, source_dir, "budgets", "revisions", "revision_details", extras=False
    )
    current_revisions = system_s.get_current_revisions(revisions, budgets)
    return system_s.aggregate_current_details(current_revisions, details, per_line=True)


def implied_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current system S lines whose local and reporting amounts imply an exchange rate."""
    return s_budget_chain(spark, source_dir).filter("rate IS NOT NULL")


def fx_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join current system S lines to all rates published for their date and currency."""
    lines = s_budget_chain(spark, source_dir)
    return system_s.with_published_rate(lines, scans.scan_fx(spark, source_dir))


def exchange_rate_choice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the resolved exchange rate and its source to each current system S line."""
    rate_cols = ("rate", "published_rate")
    fx_exprs = {
        "sg_exchange_rate": resolve_fx_rate(*rate_cols),
        "rate_source": rate_source(*rate_cols),
    }
    return fx_lookup(spark, source_dir).withColumns(fx_exprs)


def s_nonzero_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the converted, nonzero system S lines used in the reports, with ``budget_uuid``."""
    return system_s.build_unit_cost_lines(
        *read_tables(spark, source_dir, *system_s.TABLES, extras=False)
    )


def _select_comparison_columns(df: DataFrame) -> DataFrame:
    column_order = (
        "project_uuid",
        *SIZE,
        *LINE_ITEM_KEYS,
        *A_VARIANT_KEYS,
        *S_VARIANT_KEYS,
        *UNIT_COSTS,
    )
    return df.select(*(name for name in column_order if name in df.columns))


def full_join_a_w(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full outer join of systems A and W on the line keys, before adding system S."""
    return _select_comparison_columns(
        Comparison(ReportSources.read(spark, source_dir)).a_with_w()
    )


def full_join_a_w_s(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full outer join of all three systems, with categories as used in the join key."""
    return _select_comparison_columns(
        Comparison(ReportSources.read(spark, source_dir)).all_three()
    )


def collapse_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the maximum of each measure per matched key, before publishing."""
    return _select_comparison_columns(
        Comparison(ReportSources.read(spark, source_dir)).detail()
    )


def project_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the project report broken down by sign-off date, budget date and currencies."""
    return _select_comparison_columns(
        Comparison(ReportSources.read(spark, source_dir), per_line=False).detail()
    )
