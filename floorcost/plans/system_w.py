"""System W: the job-cost entries that record what was ordered, billed and paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.money import per_desk, per_usf, total
from floorcost.operators.joins import lookup_join
from floorcost.plans.sizes import SIZE, get_listed_projects_with_area
from floorcost.sources import read_tables

# Maps each measure to its source column, in report order.
MEASURES = {
    "jcr_invoiced_amount": "invoiced_amount",
    "jcr_expense_report": "expense_report",
    "jcr_budget_line": "current_budget",
    "jcr_actuals": "total_paid_amount",
    "jcr_projected": "total_projected_spend",
}
UNIT_COSTS = tuple(
    f"{measure}_per_{unit}" for unit in ("usf", "desk") for measure in MEASURES
)


def translate(job_costs: DataFrame) -> DataFrame:
    """Map job-cost entries to the report schema. The category is not normalized."""
    return job_costs.select(
        F.col("project_id").alias("project_code"),
        "cpi",
        F.lower("purchase_item").alias("line_item"),
        *(F.col(source_col).alias(measure) for measure, source_col in MEASURES.items()),
    )


def sum_paid_by_code(job_costs: DataFrame) -> DataFrame:
    """Return the exact total ``paid`` for each ``project_code``."""
    by_code = job_costs.groupBy(F.col("project_id").alias("project_code"))
    return by_code.agg(total("total_paid_amount").alias("paid"))


def build_unit_cost_lines(
    job_costs: DataFrame, projects: DataFrame, floors: DataFrame
) -> DataFrame:
    """Join entries by code to all projects with a positive area and compute unit costs."""
    return lookup_join(
        translate(job_costs),
        get_listed_projects_with_area(projects, floors),
        "project_code",
    ).select(
        "project_uuid",
        *SIZE,
        F.col("line_item").alias("jcr_line_item"),
        F.col("cpi").alias("jcr_cpi"),
        *(per_usf(measure).alias(f"{measure}_per_usf") for measure in MEASURES),
        *(per_desk(measure).alias(f"{measure}_per_desk") for measure in MEASURES),
    )


def w_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return job-cost entries with their five measures per square foot and per desk."""
    tables = read_tables(
        spark, source_dir, "job_costs", "projects", "floors", extras=False
    )
    return build_unit_cost_lines(*tables)


def w_lines_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return job-cost entries for the project report, without category or line item."""
    return w_lines(spark, source_dir).drop("jcr_cpi", "jcr_line_item")
