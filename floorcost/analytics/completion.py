"""Project cost estimates at completion and cost allocation to floors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.analytics.harmonized import AMOUNT_COLUMNS, harmonize
from floorcost.functions.money import to_money, or_zero, ratio
from floorcost.operators.joins import lookup_join
from floorcost.operators.ordered import add_window_columns
from floorcost.plans.sizes import fill_missing_floor_sizes
from floorcost.sources import ReportSources


def _s_budget_as_money() -> Column:
    # Round to six decimals first so floating-point error in converted sums can't break half-cent ties.
    return to_money(F.col("s_budget").cast("decimal(32,6)"))


def estimate_at_completion(categories: DataFrame, projects: DataFrame) -> DataFrame:
    """Estimate the final cost of each harmonized category for in-progress projects.

    ``committed`` is the greater of projected and paid spend. Assumes each category spends its
    full budget (from system A, falling back to system S) and overruns are not recovered.
    """
    in_progress_projects = projects.filter("completed_date IS NULL").selectExpr(
        "uuid AS project_uuid"
    )
    # The two systems categorize lines differently, so use a single budget source per project.
    has_a_budget = F.count("a_budget").over(Window.partitionBy("project_uuid")) > 0
    budget = or_zero(
        F.when(has_a_budget, F.col("a_budget")).otherwise(_s_budget_as_money())
    )
    paid = or_zero("w_paid")
    committed = F.greatest("w_projected", paid)
    final_cost = F.greatest(budget, committed)
    return lookup_join(categories, in_progress_projects, "project_uuid", "semi").select(
        "project_uuid",
        "cpi",
        budget.alias("budget"),
        paid.alias("paid"),
        committed.alias("committed"),
        final_cost.alias("at_completion"),
        to_money(final_cost - paid).alias("to_complete"),
        to_money(final_cost - budget).alias("overrun"),
    )


def allocate_to_floors(totals: DataFrame, floors: DataFrame) -> DataFrame:
    """Allocate each project's harmonized totals to its floors pro rata by area.

    Rounding each share independently would leave a residual. Instead, each floor gets the
    difference between consecutive rounded running totals, so allocations reconcile to the cent.
    System S's converted budget is rounded to cents first.
    """
    floor_areas = (
        fill_missing_floor_sizes(floors)
        .groupBy("project_uuid", "floor_name")
        .agg(F.sum("floor_usf").alias("usf"))
    )
    cumulative_areas = add_window_columns(
        floor_areas, ["project_uuid"], ["floor_name"], sums=["usf"]
    )

    def allocate(amount_col: str) -> Column:
        running_usf = F.col("usf_running")
        preceding_usf = F.col("usf_running") - F.col("usf")
        running_amount = to_money(F.col(amount_col) * ratio(running_usf, "usf_overall"))
        preceding_amount = to_money(
            F.col(amount_col) * ratio(preceding_usf, "usf_overall")
        )
        return to_money(running_amount - preceding_amount).alias(amount_col)

    area = F.col("usf").cast("double").alias("floor_usf")
    allocations = map(allocate, AMOUNT_COLUMNS)
    rounded_totals = totals.withColumn("s_budget", _s_budget_as_money())
    with_totals = lookup_join(cumulative_areas, rounded_totals, "project_uuid")
    return with_totals.select("project_uuid", "floor_name", area, *allocations)


def cost_to_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the final and remaining cost per category for each in-progress project."""
    sources = ReportSources.read(spark, source_dir, extras=True)
    return estimate_at_completion(harmonize(sources, by=["cpi"]), sources.projects)


def floor_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each project's harmonized budget and spend to its floors, reconciled to the cent."""
    sources = ReportSources.read(spark, source_dir, extras=True)
    return allocate_to_floors(harmonize(sources, by=()), sources.floors)
