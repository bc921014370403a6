"""Amounts and budgets excluded from the reports, with the reason for each exclusion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.money import resolve_fx_rate, or_zero, total
from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.plans import system_a, system_s
from floorcost.plans.sizes import fill_missing_floor_sizes, compute_project_sizes
from floorcost.sources import read_tables


def find_unreported_codes(
    a_budgets: DataFrame, job_costs: DataFrame, projects: DataFrame, floors: DataFrame
) -> DataFrame:
    """Return current budget and paid spend for codes matching no project with a positive area."""
    budgeted = system_a.sum_current_costs(a_budgets).withColumnRenamed(
        "initial_cost", "amount"
    )
    paid = job_costs.selectExpr(
        "project_id AS project_code", "total_paid_amount AS amount"
    )
    amounts = union_by_name(
        budgeted.selectExpr("'A' AS source", "project_code", "amount", "row_count"),
        paid.selectExpr("'W' AS source", "project_code", "amount", "1 AS row_count"),
    )
    totals_by_code = amounts.groupBy("source", "project_code").agg(
        F.sum("row_count").alias("row_count"), total("amount").alias("amount")
    )
    areas = (
        fill_missing_floor_sizes(floors)
        .groupBy("project_uuid")
        .agg(F.sum("floor_usf").alias("area"))
    )
    known_codes = (
        projects.join(areas, F.col("uuid") == F.col("project_uuid"), "left")
        .groupBy(F.col("id").alias("project_code"))
        .agg(F.count("*").alias("projects"), F.max("area").alias("largest_area"))
    )
    reason = (
        F.when(F.isnull("project_code"), "no_code")
        .when(F.isnull("projects"), "unknown_code")
        .when(F.isnull("largest_area"), "no_floors")
        .when(F.col("largest_area") <= 0, "no_area")
    )
    return (
        totals_by_code.join(known_codes, "project_code", "left")
        .select("source", "project_code", reason.alias("reason"), "row_count", "amount")
        .filter("reason IS NOT NULL")
    )


def find_unreported_budgets(
    budgets: DataFrame,
    revisions: DataFrame,
    details: DataFrame,
    fx: DataFrame,
    floors: DataFrame,
) -> DataFrame:
    """Return system S budgets with no reported lines, and the first step that excluded each."""
    revision_counts = revisions.groupBy("budget_uuid").agg(
        F.count_if(system_s.is_live()).alias("live")
    )
    current_revisions = system_s.get_current_revisions(revisions)
    lines = system_s.aggregate_current_details(
        current_revisions, details, per_line=True
    )
    # Aggregated amounts are always positive, so only a zero rate can produce a zero value.
    has_value = F.max(resolve_fx_rate("rate", "published_rate") != 0).alias("has_value")
    lines_with_rates = system_s.with_published_rate(
        lines, system_s.get_extreme_daily_rates(fx)
    )
    value_flags = lines_with_rates.groupBy("budget_uuid").agg(has_value)
    reason = (
        F.when(F.isnull("project_total_usf"), "no_area")
        .when(F.isnull("live"), "no_revision")
        .when(F.isnull("revision_uuid"), "latest_deleted")
        .when(F.isnull("has_value"), "no_lines")
        .when(~F.col("has_value"), "zero_value")
    )
    return (
        lookup_join(budgets, compute_project_sizes(floors), "project_uuid", "left")
        .withColumnRenamed("uuid", "budget_uuid")
        .join(revision_counts, "budget_uuid", "left")
        .join(current_revisions, "budget_uuid", "left")
        .join(value_flags, "budget_uuid", "left")
        .withColumns({"reason": reason, "live_revisions": or_zero("live")})
        .filter("reason IS NOT NULL")
        .select("budget_uuid", "project_uuid", "reason", "live_revisions")
    )


def excluded_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return budget and spend excluded for a null or unknown project code, or for lack of area."""
    table_names = ("a_budgets", "job_costs", "projects", "floors")
    return find_unreported_codes(
        *read_tables(spark, source_dir, *table_names, extras=False)
    )


def missing_s_budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the exclusion reason for each system S budget missing from the line report."""
    return find_unreported_budgets(
        *read_tables(spark, source_dir, *system_s.TABLES, extras=False)
    )
