"""Fuzzy matching of item descriptions that differ by a typo or extra whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.operators.edit_distance import find_similar_pairs
from floorcost.operators.graphs import connected_components
from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.plans import system_a, system_w
from floorcost.plans.sizes import get_listed_projects_with_area
from floorcost.sources import read_tables
from floorcost.workspace import materialize

NEAR_MATCH_EDITS = 2

# Below this length, a single edit is more likely to be a different word than a typo.
MIN_LINKED_LENGTH = 5


def suggest_matches(
    a_budgets: DataFrame, job_costs: DataFrame, projects: DataFrame, floors: DataFrame
) -> DataFrame:
    """Return the closest unmatched job-cost text for each budget text with no exact match."""
    all_lines = union_by_name(
        system_a.translate(system_a.get_current_rows(a_budgets)).withColumn(
            "in_a", F.lit(True)
        ),
        system_w.translate(job_costs).withColumn("in_a", F.lit(False)),
    )
    unmatched = materialize(
        all_lines.filter("project_code IS NOT NULL AND line_item != ''")
        .groupBy("project_code", F.col("line_item").alias("text"))
        .agg(F.min("in_a").alias("only_a"), (~F.max("in_a")).alias("only_w"))
        .filter("only_a OR only_w")
    )
    pairs = find_similar_pairs(
        unmatched.filter("only_a"),
        unmatched.filter("only_w"),
        ["project_code"],
        NEAR_MATCH_EDITS,
    )
    best_matches = pairs.groupBy("project_code", F.col("left").alias("a_item")).agg(
        F.min(F.struct("distance", F.col("right").alias("w_item"))).alias("best"),
        F.count("*").alias("candidates"),
    )
    listed_matches = lookup_join(
        best_matches, get_listed_projects_with_area(projects, floors), "project_code"
    )
    return listed_matches.select(
        "project_uuid", "a_item", "best.w_item", "best.distance", "candidates"
    )


def cluster_spellings(texts: DataFrame) -> DataFrame:
    """Cluster a text column by chains of single edits; the most frequent spelling is canonical."""
    spellings = materialize(
        texts.dropna()
        .groupBy(F.lower(texts[0]).alias("spelling"))
        .agg(F.count("*").alias("uses"))
    )
    candidates = spellings.selectExpr("spelling AS text").filter(
        F.length("text") >= MIN_LINKED_LENGTH
    )
    edges = (
        find_similar_pairs(candidates, candidates, [], 1)
        .filter("left < right")
        .select("left", "right")
    )
    components = connected_components(edges).withColumnRenamed("node", "spelling")
    members = materialize(spellings.join(components, "spelling", "left"))

    clustered = members.filter("component IS NOT NULL")
    clusters = clustered.groupBy("component").agg(
        F.min_by("spelling", F.struct(-F.col("uses"), "spelling")).alias("standard"),
        F.count("*").alias("group_size"),
    )
    singletons = members.filter("component IS NULL").withColumns(
        {"standard": F.col("spelling"), "group_size": F.lit(1)}
    )
    return union_by_name(
        lookup_join(clustered, clusters, "component"), singletons
    ).drop("component")


def near_match_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest the likely job-cost item for each budget line left unmatched by a typo."""
    table_names = ("a_budgets", "job_costs", "projects", "floors")
    return suggest_matches(*read_tables(spark, source_dir, *table_names, extras=False))


def item_spelling_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group line item spellings from all three systems under a canonical spelling."""
    text_col_by_table = {
        "a_budgets": "description",
        "job_costs": "purchase_item",
        "revision_details": "cost_description",
    }
    tables = read_tables(spark, source_dir, *text_col_by_table, extras=False)
    return cluster_spellings(
        union_by_name(
            *(
                df.selectExpr(f"{col_name} AS text")
                for df, col_name in zip(tables, text_col_by_table.values())
            )
        )
    )
