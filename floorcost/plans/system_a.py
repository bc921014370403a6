"""System A: project budgets, where each submission is a full snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.money import total, unit_costs
from floorcost.functions.text import normalize_a_category
from floorcost.operators.grouping import get_latest_records
from floorcost.operators.joins import lookup_join, bloom_prefilter
from floorcost.plans.sizes import SIZE, get_listed_projects_with_area
from floorcost.sources import read_table, read_tables

# The columns that determine whether a row is current.
SUBMISSION_KEYS = ("project_code", "submitted_date", "id")


def get_latest_submissions(a_budgets: DataFrame) -> DataFrame:
    """Return the latest submission's date and ``id`` per project code. Codes may share an id."""
    # Selecting the latest record needs a sort, so first hash aggregate to one row per code and date.
    submissions = a_budgets.groupBy("project_code", "submitted_date").agg(
        F.max("id").alias("id")
    )
    return get_latest_records(submissions, ["project_code"], "submitted_date", "id")


def get_current_rows(a_budgets: DataFrame) -> DataFrame:
    """Return the rows of the current submissions without adding or removing duplicates.

    Rows are matched on submission ``id`` alone, even if their code or date differs. If line
    detail is not needed, pre-aggregate by ``SUBMISSION_KEYS`` to shuffle fewer rows.
    """
    latest_ids = get_latest_submissions(a_budgets).select("id")
    return lookup_join(
        bloom_prefilter(a_budgets, latest_ids, "id"), latest_ids, "id", "semi"
    )


def get_current_rows_per_code(a_budgets: DataFrame) -> DataFrame:
    """Return each current row once per project code whose latest submission it belongs to."""
    return lookup_join(a_budgets, get_latest_submissions(a_budgets).select("id"), "id")


def sum_current_costs(a_budgets: DataFrame) -> DataFrame:
    """Return ``row_count`` and total ``initial_cost`` of current rows by ``SUBMISSION_KEYS``."""
    aggs = F.count("*").alias("row_count"), F.sum("initial_cost").alias("initial_cost")
    return get_current_rows(a_budgets.groupBy(*SUBMISSION_KEYS).agg(*aggs))


def translate(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map system A rows to the report schema, without currency conversion."""
    return df.select(
        "project_code",
        normalize_a_category("category").alias("cpi"),
        F.lower("description").alias("line_item"),
        F.col("signed_off_date").alias("at_sign_date"),
        F.col("currency").alias("at_currency"),
        F.col("initial_cost").alias("at_budget_line"),
        *passthrough_cols,
    )


def aggregate_submissions(a_budgets: DataFrame) -> DataFrame:
    """Aggregate by project code and submission. ``submitted_date`` is null if any line lacks it."""
    all_dated = F.count("submitted_date") == F.count("*")
    return a_budgets.groupBy("project_code", "id").agg(
        F.when(all_dated, F.max("submitted_date")).alias("submitted_date"),
        F.max("signed_off_date").alias("signed_off_date"),
        F.count("*").alias("line_count"),
        total("initial_cost").alias("total"),
    )


def get_current_budgets(a_budgets: DataFrame) -> DataFrame:
    """Return each ``project_code`` with the total of its latest submission as ``budget``."""
    totals = aggregate_submissions(a_budgets).select(
        "project_code", "submitted_date", "id", "total"
    )
    latest_totals = get_latest_records(totals, ["project_code"], "submitted_date", "id")
    return latest_totals.select("project_code", F.col("total").alias("budget"))


def get_current_items(a_budgets: DataFrame) -> DataFrame:
    """Return the distinct non-null (``project_code``, ``line_item``) pairs in current budgets."""
    items = translate(get_current_rows(a_budgets)).select("project_code", "line_item")
    return items.filter("project_code IS NOT NULL AND line_item IS NOT NULL").distinct()


def build_unit_cost_lines(
    a_budgets: DataFrame, projects: DataFrame, floors: DataFrame
) -> DataFrame:
    """Join current lines by code to all projects with a positive area and compute unit costs."""
    lines = translate(get_current_rows_per_code(a_budgets))
    return lookup_join(
        lines, get_listed_projects_with_area(projects, floors), "project_code"
    ).select(
        "project_uuid",
        *SIZE,
        "at_sign_date",
        F.col("cpi").alias("at_cpi"),
        F.col("line_item").alias("at_line_item"),
        *unit_costs("at_budget_line", "at_budget_line"),
        "at_currency",
    )


def a_latest_revision_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all lines of each project's latest submission in system A."""
    return get_current_rows_per_code(read_table(spark, source_dir, "a_budgets"))


def a_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current system A lines with normalized category and cost per square foot and desk."""
    tables = read_tables(
        spark, source_dir, "a_budgets", "projects", "floors", extras=False
    )
    return build_unit_cost_lines(*tables)


def a_lines_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current system A lines for the project report, without category or line item."""
    return a_lines(spark, source_dir).drop("at_cpi", "at_line_item")
