"""Rollups for programs, which are hierarchies of follow-on projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.money import to_money, or_zero
from floorcost.operators.graphs import roll_up
from floorcost.operators.joins import lookup_join
from floorcost.plans.sizes import compute_project_sizes
from floorcost.plans.system_w import sum_paid_by_code
from floorcost.sources import read_tables
from floorcost.workspace import materialize


def compute_hierarchy_totals(
    job_costs: DataFrame, projects: DataFrame, floors: DataFrame
) -> DataFrame:
    """Compute each project's root, depth and totals over itself and all its descendants."""
    project_keys = projects.selectExpr(
        "uuid AS project_uuid", "id AS project_code", "parent_uuid"
    )
    parent_lookup = projects.selectExpr("uuid AS parent_uuid", "uuid AS parent")
    with_parents = lookup_join(project_keys, parent_lookup, "parent_uuid", "left")
    nodes = (
        lookup_join(with_parents, sum_paid_by_code(job_costs), "project_code", "left")
        .join(compute_project_sizes(floors, exact=True), "project_uuid", "left")
        .select(
            F.col("project_uuid").alias("node"),
            "parent",
            F.lit(1).cast("long").alias("family_size"),
            or_zero("project_total_usf").alias("family_usf"),
            or_zero("paid").alias("family_paid"),
        )
    )
    return roll_up(
        materialize(nodes), ["family_size", "family_usf", "family_paid"]
    ).select(
        F.col("node").alias("project_uuid"),
        F.col("root").alias("root_uuid"),
        "depth",
        "family_size",
        F.col("family_usf").cast("double"),
        to_money("family_paid"),
    )


def program_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up area and spend from follow-on projects to their root project."""
    return compute_hierarchy_totals(
        *read_tables(spark, source_dir, "job_costs", "projects", "floors")
    )
