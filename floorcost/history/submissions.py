"""Submission history for system A projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.dates import day_of
from floorcost.functions.money import to_money
from floorcost.functions.text import normalize_a_category
from floorcost.history.changes import diff_line_versions
from floorcost.operators.grouping import newest_first
from floorcost.operators.ordered import add_window_columns
from floorcost.plans.system_a import aggregate_submissions
from floorcost.sources import read_table


def _newest_first(a_budgets: DataFrame, value_col: str) -> DataFrame:
    """Rank submissions newest first, so ``{value_col}_after`` refers to the previous submission."""
    order = newest_first("submitted_date", "id")
    return add_window_columns(
        aggregate_submissions(a_budgets), ["project_code"], order, neighbors=[value_col]
    )


def build_submission_history(a_budgets: DataFrame) -> DataFrame:
    """Return each submission with its rank (newest first), change in total and days to sign-off."""
    return _newest_first(a_budgets, "total").select(
        "project_code",
        "id",
        F.col("position").cast("int").alias("rn"),
        "submitted_date",
        "signed_off_date",
        "line_count",
        "total",
        to_money(F.col("total") - F.col("total_after")).alias("total_change"),
        F.datediff("signed_off_date", day_of("submitted_date")).alias("days_to_sign"),
    )


def diff_submissions(a_budgets: DataFrame) -> DataFrame:
    """Return the lines added, removed or changed between consecutive submissions."""
    valid_budgets = a_budgets.filter("project_code IS NOT NULL")
    lines = valid_budgets.select(
        "project_code",
        "id",
        normalize_a_category("category").alias("cpi"),
        F.lower("description").alias("line_item"),
        F.col("initial_cost").alias("cost"),
    )
    return diff_line_versions(
        lines, _newest_first(valid_budgets, "id"), "project_code", "id"
    )


def a_submission_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report system A submissions ranked per project, with totals and days to sign-off."""
    return build_submission_history(read_table(spark, source_dir, "a_budgets"))


def a_submission_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report line-level changes between consecutive system A submissions."""
    return diff_submissions(read_table(spark, source_dir, "a_budgets"))
