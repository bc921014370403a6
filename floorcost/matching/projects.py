"""Find similar projects by budget items or spend profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorcost.analytics.profiles import build_spend_profiles
from floorcost.operators.neighbors import nearest_neighbors
from floorcost.operators.similar_sets import find_similar_sets
from floorcost.plans.system_a import get_current_items
from floorcost.sources import read_table

MIN_JACCARD = 0.6
MIN_ITEMS = 5


def find_copied_budgets(a_budgets: DataFrame) -> DataFrame:
    """Return pairs of project codes whose current budget items have high Jaccard similarity."""
    pairs = find_similar_sets(get_current_items(a_budgets), MIN_JACCARD, MIN_ITEMS)
    return pairs.toDF("code_a", "code_b", "shared_items", "jaccard")


def find_nearest_profiles(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return ``k`` neighbors per project by spend profile, with their exact cosine similarity."""
    return nearest_neighbors(profiles, k).selectExpr(
        "id AS project_id",
        "position",
        "neighbor AS neighbor_id",
        "least(similarity, 1d) AS similarity",
    )


def similar_budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find project pairs with near-duplicate current budget items, which suggests copying."""
    return find_copied_budgets(read_table(spark, source_dir, "a_budgets"))


def comparable_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each project's five nearest neighbors by distribution of spend across categories."""
    return find_nearest_profiles(
        build_spend_profiles(read_table(spark, source_dir, "job_costs"), norm=2)
    )
