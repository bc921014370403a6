"""Allocate report amounts to floors by multiplying each floor's size by the unit cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.operators.joins import lookup_join
from floorcost.plans.reports import (
    LINE_KEY,
    build_category_report,
    build_line_report,
    build_project_report,
)
from floorcost.plans.sizes import fill_missing_floor_sizes
from floorcost.sources import ReportSources

# Map each allocated amount column to the report measure it is derived from.
LINE_AMOUNTS = {
    "a_budget": "at_budget_line",
    "s_budget": "sg_cpi_budget",
    "w_budget": "jcr_budget_line",
    "w_invoiced": "jcr_invoiced_amount",
    "w_expense": "jcr_expense_report",
    "w_paid": "jcr_actuals",
    "w_projected": "jcr_projected",
}
SUMMARY_AMOUNTS = {
    "a_budget": "at_budget_line",
    "s_budget": "sg_budget",
    "paid": "jcr_actuals",
    "projected": "jcr_projected",
}


def aggregate_floors_by_name(floors: DataFrame) -> DataFrame:
    """Sum sizes per project and floor name, using the same fallback values as project totals."""
    size_aggs = [
        F.sum(name).cast("double").alias(name) for name in ("floor_usf", "floor_desks")
    ]
    return (
        fill_missing_floor_sizes(floors)
        .groupBy("project_uuid", "floor_name")
        .agg(*size_aggs)
    )


def allocate_lines(line_report: DataFrame, floors: DataFrame) -> DataFrame:
    """Allocate each line report row across its project's floors by area."""
    allocations = [
        (F.col("floor_usf") * F.col(f"{measure}_per_usf")).alias(amount)
        for amount, measure in LINE_AMOUNTS.items()
    ]
    joined = lookup_join(line_report, aggregate_floors_by_name(floors), "project_uuid")
    return joined.select(*LINE_KEY, "floor_name", "floor_usf", *allocations)


def allocate_summary(report: DataFrame, floors: DataFrame, *key_cols: str) -> DataFrame:
    """Allocate each category or project report row across floors by area and by desk count."""
    allocations = [
        (F.col(f"floor_{size}") * F.col(f"{measure}_per_{unit}_total")).alias(
            f"{amount}_by_{unit}"
        )
        for size, unit in (("usf", "usf"), ("desks", "desk"))
        for amount, measure in SUMMARY_AMOUNTS.items()
    ]
    joined = lookup_join(report, aggregate_floors_by_name(floors), "project_uuid")
    return joined.select(
        *key_cols, "floor_name", "floor_usf", "floor_desks", *allocations
    )


def floor_allocation_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each budget line and its spend across the project's floors by area."""
    sources = ReportSources.read(spark, source_dir, extras=True)
    return allocate_lines(build_line_report(sources), sources.floors)


def floor_allocation_cpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each cost category across the project's floors by area and by desk count."""
    sources = ReportSources.read(spark, source_dir, extras=True)
    report = build_category_report(build_line_report(sources))
    return allocate_summary(report, sources.floors, "project_uuid", "cpi")


def floor_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate the project report across each project's floors by area and by desk count."""
    sources = ReportSources.read(spark, source_dir, extras=True)
    return allocate_summary(
        build_project_report(sources), sources.floors, "project_uuid"
    )
