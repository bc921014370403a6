"""Harmonize the three source systems using shared text normalization and sums instead of maxima."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.money import to_money
from floorcost.functions.text import clean_category, clean_item
from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.plans import system_a, system_s
from floorcost.plans.comparison import LINE_ITEM_KEYS
from floorcost.plans.gathering import PARTITION_KEYS, LinePartitioner
from floorcost.plans.sizes import get_listed_projects_with_area
from floorcost.sources import ReportSources

DECIMAL_AMOUNT_COLUMNS = ("a_budget", "w_budget", "w_projected", "w_paid")
AMOUNT_COLUMNS = ("a_budget", "s_budget", "w_budget", "w_projected", "w_paid")
COLUMN_CLEANERS = {"cpi": clean_category, "line_item": clean_item}


def harmonize(sources: ReportSources, by: Sequence[str] = LINE_ITEM_KEYS) -> DataFrame:
    """Sum ``AMOUNT_COLUMNS`` by project and, optionally, ``cpi`` and/or ``line_item``.

    A sum with no values is null. The systems are unioned and aggregated rather than joined.
    Text is normalized only after a pre-aggregation has deduplicated it, and text columns not
    listed in ``by`` are never read.
    """
    if by:
        text_cols = {"cpi": F.col("category"), "line_item": F.lower("description")}
        a_rows = system_a.get_current_rows(sources.a_budgets).withColumns(text_cols)
    else:
        a_rows = system_a.sum_current_costs(sources.a_budgets)
    a_rows = a_rows.select("project_code", *by, F.col("initial_cost").alias("a_budget"))
    w_rows = sources.job_costs.selectExpr(
        "project_id AS project_code",
        "cpi",
        "lower(purchase_item) AS line_item",
        "current_budget AS w_budget",
        "total_projected_spend AS w_projected",
        "total_paid_amount AS w_paid",
    )
    decimal_sums = [
        to_money(F.sum(name)).alias(name) for name in DECIMAL_AMOUNT_COLUMNS
    ]
    totals_by_code = (
        union_by_name(a_rows, w_rows).groupBy("project_code", *by).agg(*decimal_sums)
    )

    partitioner = LinePartitioner(sources, w_rows)
    s_budget = F.col("sg_budget_per_usf") * F.col("project_total_usf")
    s_rows = partitioner.s_lines(system_s.get_max_daily_rates(sources.fx)).withColumn(
        "s_budget", s_budget
    )
    if "line_item" in by:
        combined = partitioner.by_project(
            totals_by_code, s_rows, clean_item("line_item")
        )
        partition_keys = PARTITION_KEYS
    else:
        projects = get_listed_projects_with_area(sources.projects, sources.floors)
        combined = union_by_name(
            lookup_join(totals_by_code, projects, "project_code"), s_rows
        )
        partition_keys = ()
    return (
        combined.groupBy(
            *partition_keys,
            "project_uuid",
            *(COLUMN_CLEANERS[name](name).alias(name) for name in by),
        )
        .agg(*decimal_sums, F.sum("s_budget").alias("s_budget"))
        .select("project_uuid", *by, *AMOUNT_COLUMNS)
    )


def harmonized_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum both budgets and spend per line item without dropping or double-counting amounts."""
    return harmonize(ReportSources.read(spark, source_dir))
