"""Spend profiles: the distribution of each project's paid spend across cost categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcost.operators.joins import lookup_join
from floorcost.workspace import materialize


def build_spend_profiles(job_costs: DataFrame, norm: int) -> DataFrame:
    """Return ``project_id``, ``cpi`` and ``weight`` for every category with positive spend.

    Each profile is L1-normalized (``norm=1``) or L2-normalized (``norm=2``) and can have any
    number of categories. Net credits count as 0.
    """
    paid_by_category = (
        job_costs.dropna(subset=["project_id", "cpi"])
        .groupBy("project_id", F.lower("cpi").alias("cpi"))
        .agg(F.sum("total_paid_amount").cast("double").alias("paid"))
        .filter("paid > 0")
    )
    vector_norm = F.pow(F.sum(F.pow("paid", norm)), 1 / norm).alias("length")
    with_norms = lookup_join(
        paid_by_category,
        paid_by_category.groupBy("project_id").agg(vector_norm),
        "project_id",
        "left",
    )
    return materialize(
        with_norms.selectExpr("project_id", "cpi", "paid / length AS weight")
    )
