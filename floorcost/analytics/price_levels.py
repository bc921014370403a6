"""Price indexes that isolate the effect of each cost driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.money import ratio, total
from floorcost.operators.joins import lookup_join
from floorcost.operators.margins import fit_margins
from floorcost.plans.sizes import MIN_MEASURED_USF, get_listed_projects_with_area
from floorcost.plans.system_w import sum_paid_by_code
from floorcost.sources import read_table, read_tables
from floorcost.workspace import materialize

SUPPLIER_ITERATIONS = 10
# Steps in the same query plan reuse two input shuffles, but longer plans are slower to optimize.
STEPS_PER_PLAN = 10


def fit_market_rates(
    job_costs: DataFrame, projects: DataFrame, floors: DataFrame
) -> DataFrame:
    """Fit multiplicative market, type and year factors to completed projects' paid cost per usf."""
    completed_projects = get_listed_projects_with_area(
        projects, floors, "market", "project_type", "completed_date"
    ).filter(
        F.isnotnull("completed_date") & (F.col("project_total_usf") >= MIN_MEASURED_USF)
    )
    segment_totals = (
        lookup_join(
            completed_projects,
            sum_paid_by_code(job_costs).filter("paid > 0"),
            "project_code",
        )
        .groupBy(
            "market", "project_type", F.year("completed_date").alias("completed_year")
        )
        .agg(
            F.count("*").alias("project_count"),
            F.sum("project_total_usf").alias("usf"),
            total("paid").alias("paid"),
        )
    )
    fitted = fit_margins(
        segment_totals, ["market", "project_type", "completed_year"], "usf", "paid"
    )
    return fitted.withColumnRenamed("fitted_rate", "fitted_per_usf")


def fit_supplier_indexes(
    job_costs: DataFrame, iterations: int = SUPPLIER_ITERATIONS
) -> DataFrame:
    """Fit the model: projected spend = budget * project factor * supplier index.

    Each iteration updates the project factors and then the supplier indexes. Entries are
    aggregated by project and supplier once, before iterating.
    """
    project_supplier_totals = materialize(
        job_costs.dropna(subset=["project_id", "supplier_id"])
        .filter("current_budget > 0 AND total_projected_spend > 0")
        .groupBy("project_id", "supplier_id")
        .agg(
            F.sum("current_budget").cast("double").alias("budget"),
            F.sum("total_projected_spend").cast("double").alias("projected"),
        )
    )
    updated_factor = ratio(F.sum("projected"), F.sum(F.col("budget") * F.col("factor")))
    weighted = project_supplier_totals.withColumn("factor", F.lit(1.0))
    *group_keys, final_key = ["project_id", "supplier_id"] * iterations
    for step, group_key in enumerate(group_keys, start=1):
        factors = weighted.groupBy(group_key).agg(updated_factor.alias("factor"))
        if step % STEPS_PER_PLAN == 0:
            factors = materialize(factors)
        weighted = lookup_join(project_supplier_totals, factors, group_key, "left")
    return weighted.groupBy(final_key).agg(
        F.count("*").alias("project_count"),
        ratio(F.sum("projected"), F.sum("budget")).alias("raw_ratio"),
        updated_factor.alias("price_index"),
    )


def market_cost_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smooth cost per square foot over market, type and year to stabilize sparse markets' rates."""
    return fit_market_rates(
        *read_tables(spark, source_dir, "job_costs", "projects", "floors")
    )


def supplier_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each supplier's spend-to-budget ratio, controlling for project effects."""
    return fit_supplier_indexes(read_table(spark, source_dir, "job_costs"))
