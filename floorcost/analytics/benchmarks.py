"""Benchmarks and outlier detection for cost per square foot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.money import per_usf
from floorcost.operators.joins import lookup_join
from floorcost.operators.quantiles import estimated_quantiles, exact_quantiles
from floorcost.plans import system_w
from floorcost.plans.sizes import MIN_MEASURED_USF, get_listed_projects_with_area
from floorcost.sources import read_tables
from floorcost.workspace import materialize

TABLES = ("job_costs", "projects", "floors")
PEER_GROUP_COLUMNS = ("project_type", "cpi")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MIN_PEERS = 5
IQR_MULTIPLIER = 1.5

TAIL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_category_unit_costs(
    job_costs: DataFrame, projects: DataFrame, floors: DataFrame
) -> DataFrame:
    """Compute paid ``unit_cost`` per square foot by measured project and lowercased category."""
    paid_by_category = (
        job_costs.filter("total_paid_amount IS NOT NULL")
        .groupBy(F.col("project_id").alias("project_code"), F.lower("cpi").alias("cpi"))
        .agg(F.sum("total_paid_amount").alias("paid"))
    )
    projects_with_area = get_listed_projects_with_area(
        projects, floors, "project_type", "completed_date"
    )
    measured_projects = projects_with_area.filter(
        F.col("project_total_usf") >= MIN_MEASURED_USF
    )
    return lookup_join(paid_by_category, measured_projects, "project_code").select(
        "project_uuid",
        *PEER_GROUP_COLUMNS,
        F.isnotnull("completed_date").alias("finished"),
        per_usf("paid").alias("unit_cost"),
    )


def compute_peer_benchmarks(unit_costs: DataFrame) -> DataFrame:
    """Compute the unit cost mean and exact quartiles of completed projects by type and category."""
    return exact_quantiles(
        unit_costs.filter("finished"),
        PEER_GROUP_COLUMNS,
        "unit_cost",
        "project_uuid",
        QUARTILES,
        F.count("*").alias("project_count"),
        F.avg("unit_cost").alias("mean_cost"),
    )


def find_cost_outliers(unit_costs: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Return unit costs outside Tukey's fences. Only completed projects can be low outliers."""
    iqr_margin = IQR_MULTIPLIER * (F.col("p75") - F.col("p25"))
    fences = benchmarks.filter(F.col("project_count") >= MIN_PEERS).select(
        *PEER_GROUP_COLUMNS,
        "p50",
        (F.col("p25") - iqr_margin).alias("low_fence"),
        (F.col("p75") + iqr_margin).alias("high_fence"),
    )
    is_high_outlier = F.col("unit_cost") > F.col("high_fence")
    is_low_outlier = (F.col("unit_cost") < F.col("low_fence")) & F.col("finished")
    side = F.when(is_high_outlier, "high").when(is_low_outlier, "low").alias("side")
    output_cols = (
        "project_uuid",
        "cpi",
        "project_type",
        "unit_cost",
        "p50",
        "low_fence",
        "high_fence",
    )
    with_fences = lookup_join(unit_costs, fences, PEER_GROUP_COLUMNS, nulls_match=True)
    return with_fences.select(*output_cols, side).filter("side IS NOT NULL")


def estimate_entry_cost_quantiles(w_lines: DataFrame) -> DataFrame:
    """Estimate quantiles of entry-level paid cost per square foot using mergeable summaries."""
    costs = w_lines.selectExpr("lower(jcr_cpi) AS cpi", "jcr_actuals_per_usf AS cost")
    quantiles = estimated_quantiles(
        costs.filter("cost IS NOT NULL"), ["cpi"], "cost", TAIL_QUANTILES
    )
    return quantiles.withColumnsRenamed(
        {"count": "entries", "min": "min_cost", "max": "max_cost"}
    )


def cost_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quartiles of paid cost per square foot by project type and category, for estimators."""
    return compute_peer_benchmarks(
        compute_category_unit_costs(*read_tables(spark, source_dir, *TABLES))
    )


def cost_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find project categories whose cost per square foot is an outlier in their peer group."""
    unit_costs = materialize(
        compute_category_unit_costs(*read_tables(spark, source_dir, *TABLES))
    )
    return find_cost_outliers(unit_costs, compute_peer_benchmarks(unit_costs))


def approx_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of entry-level paid cost per square foot for each category."""
    return estimate_entry_cost_quantiles(system_w.w_lines(spark, source_dir))
