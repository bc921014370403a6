"""Checks for join side effects in the reports: unmatched keys, lost amounts and double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.functions.money import to_money
from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.plans import system_a, system_w
from floorcost.plans.comparison import A_VARIANT_KEYS, LINE_ITEM_KEYS, Comparison
from floorcost.plans.reports import build_line_report
from floorcost.plans.sizes import get_listed_projects_with_area
from floorcost.sources import ReportSources, read_tables

SYSTEMS = ("A", "W", "S")


def compute_key_coverage(sources: ReportSources) -> DataFrame:
    """Count each project's line keys by the combination of systems they appear in."""
    comparison = Comparison(sources)

    def tag_keys(df: DataFrame, project_col: str, system: str) -> DataFrame:
        return df.select(project_col, *LINE_ITEM_KEYS, F.lit(True).alias(system))

    def merge_keys(project_col: str, *dfs: DataFrame) -> DataFrame:
        combined = union_by_name(*dfs)
        presence_flags = [
            F.max(system).alias(system)
            for system in SYSTEMS
            if system in combined.columns
        ]
        return combined.groupBy(project_col, *LINE_ITEM_KEYS).agg(*presence_flags)

    code_col = "project_code"
    uuid_col = "project_uuid"
    by_code = merge_keys(
        code_col,
        tag_keys(comparison.a_rows, code_col, "A"),
        tag_keys(comparison.w_rows, code_col, "W"),
    )
    by_project = lookup_join(by_code, comparison.projects, code_col)
    all_keys = merge_keys(
        uuid_col, by_project, tag_keys(comparison.s_rows, uuid_col, "S")
    )

    systems_label = F.concat_ws(
        "", *(F.when(F.col(system), system) for system in SYSTEMS)
    )
    coverage_label = F.when(
        F.isnull("cpi") | F.isnull("line_item"), "unmatchable"
    ).otherwise(systems_label)
    share = F.col("key_count") / F.sum("key_count").over(Window.partitionBy(uuid_col))
    grouped = all_keys.groupBy(uuid_col, coverage_label.alias("sources"))
    return grouped.agg(F.count("*").alias("key_count")).withColumn("share", share)


def find_hidden_amounts(
    a_budgets: DataFrame, job_costs: DataFrame, projects: DataFrame, floors: DataFrame
) -> DataFrame:
    """Find line keys with multiple budgeted or paid amounts, where only the maximum is reported."""
    # Weight each line by the number of project codes whose latest submission it belongs to.
    submission_counts = (
        system_a.get_latest_submissions(a_budgets)
        .groupBy("id")
        .agg(F.count("*").alias("times"))
    )
    budgeted = system_a.translate(
        lookup_join(a_budgets, submission_counts, "id"), "times"
    )
    paid = system_w.translate(job_costs)
    amounts = union_by_name(
        budgeted.selectExpr("*", "'A' AS source", "at_budget_line AS amount"),
        paid.selectExpr("*", "'W' AS source", "jcr_actuals AS amount", "1 AS times"),
    )
    line_keys = (*LINE_ITEM_KEYS, *A_VARIANT_KEYS)
    total_amount = F.sum(to_money(F.col("amount") * F.col("times")))
    duplicates = (
        amounts.filter("amount IS NOT NULL")
        .groupBy("source", "project_code", *line_keys)
        .agg(
            F.sum("times").alias("line_count"),
            to_money(total_amount).alias("total"),
            to_money(F.max("amount")).alias("kept"),
            to_money(total_amount - F.max("amount")).alias("lost"),
        )
        .filter("line_count > 1")
    )
    reported = lookup_join(
        duplicates, get_listed_projects_with_area(projects, floors), "project_code"
    )
    return reported.select(
        "source", "project_uuid", *line_keys, "line_count", "total", "kept", "lost"
    )


def find_duplicated_lines(line_report: DataFrame) -> DataFrame:
    """Find system A lines that appear more than once in a line report."""
    area = F.col("project_total_usf")
    extra_copies = F.col("copies") - 1
    return (
        line_report.filter("at_budget_line_per_usf IS NOT NULL")
        .groupBy("project_uuid", *LINE_ITEM_KEYS, *A_VARIANT_KEYS)
        .agg(
            F.count("*").alias("copies"),
            F.max(F.col("at_budget_line_per_usf") * area).alias("a_budget"),
            F.max(F.col("jcr_actuals_per_usf") * area).alias("w_paid"),
        )
        .filter("copies > 1")
        .withColumn("a_overcount", F.col("a_budget") * extra_copies)
        .withColumn("w_overcount", F.col("w_paid") * extra_copies)
    )


def source_match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's line key coverage across the source systems."""
    return compute_key_coverage(ReportSources.read(spark, source_dir))


def collapsed_line_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the amounts the line report omits by keeping only the maximum per key."""
    table_names = ("a_budgets", "job_costs", "projects", "floors")
    return find_hidden_amounts(
        *read_tables(spark, source_dir, *table_names, extras=False)
    )


def double_counted_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find system A lines the category report counts once per matching system S date or currency."""
    return find_duplicated_lines(
        build_line_report(ReportSources.read(spark, source_dir))
    )
