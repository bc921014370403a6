"""Purchasing analytics by item and supplier."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.money import to_money, ratio, total
from floorcost.operators.grouping import merge_salt
from floorcost.operators.joins import union_by_name
from floorcost.operators.ordered import add_window_columns
from floorcost.sources import read_table
from floorcost.workspace import materialize

# An item qualifies for a tier if higher-ranked items account for less than this share of spend.
TIER_A_SHARE = Decimal("0.80")
TIER_B_SHARE = Decimal("0.95")

# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_BITS = 14

FREQUENT_SHARE = Decimal("0.002")


def rank_items(job_costs: DataFrame) -> DataFrame:
    """Rank items with positive spend in descending order, adding cumulative share and ABC tier."""
    paid_by_item = (
        job_costs.filter("purchase_item IS NOT NULL")
        .groupBy(F.lower("purchase_item").alias("line_item"))
        .agg(total("total_paid_amount").alias("paid"))
        .filter("paid > 0")
    )
    ranked = add_window_columns(
        paid_by_item, [], [F.desc("paid"), "line_item"], sums=["paid"]
    )
    preceding_paid = F.col("paid_running") - F.col("paid")
    total_paid = to_money("paid_overall")
    tier = (
        F.when(preceding_paid < total_paid * TIER_A_SHARE, "A")
        .when(preceding_paid < total_paid * TIER_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.select(
        "line_item",
        "paid",
        "position",
        to_money("paid_running").alias("cumulative_paid"),
        ratio("paid_running", total_paid).alias("cumulative_share"),
        tier.alias("tier"),
    )


def compute_supplier_concentration(job_costs: DataFrame) -> DataFrame:
    """Return each project's top supplier and Herfindahl index of supplier concentration."""
    supplier_totals = (
        job_costs.dropna(subset=["project_id", "supplier_id"])
        .groupBy("project_id", "supplier_id")
        .agg(total("invoiced_amount").alias("billed"))
        .filter("billed > 0")
    )
    total_invoiced = F.sum("billed")
    sum_of_squares = F.sum(F.pow("billed", 2))
    return supplier_totals.groupBy("project_id").agg(
        F.count("*").alias("supplier_count"),
        to_money(total_invoiced).alias("invoiced"),
        F.min_by("supplier_id", F.struct(-F.col("billed"), "supplier_id")).alias(
            "top_supplier_id"
        ),
        ratio(F.max("billed"), total_invoiced).alias("top_share"),
        ratio(sum_of_squares, F.pow(total_invoiced, 2)).alias("concentration"),
    )


def estimate_distinct_counts(job_costs: DataFrame) -> DataFrame:
    """Estimate distinct items, suppliers and projects by category and year, by category, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser levels.
    """
    distinct_cols = {
        "item_count": F.lower("purchase_item"),
        "supplier_count": F.col("supplier_id"),
        "project_count": F.col("project_id"),
    }
    # Hash the values because the sketch ignores empty strings.
    hashes = [
        F.when(col.isNotNull(), F.xxhash64(col)).alias(name)
        for name, col in distinct_cols.items()
    ]
    group_keys = ("cpi", "posted_year")
    key_exprs = F.lower("cpi").alias("cpi"), F.year("posted_at").alias("posted_year")
    sketches = (
        job_costs.select(*key_exprs, *hashes, merge_salt().alias("part"))
        .groupBy(*group_keys, "part")
        .agg(
            F.count("*").alias("entries"),
            *(
                F.hll_sketch_agg(name, SKETCH_BITS).alias(name)
                for name in distinct_cols
            ),
        )
    )
    merge_aggs = [
        F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_cols
        ),
    ]
    rollups = [
        sketches.groupBy(*group_keys[:level]).agg(
            F.lit(level).alias("level"), *merge_aggs
        )
        for level in range(len(group_keys) + 1)
    ]
    return union_by_name(*rollups).select(
        "level", *group_keys, "entries", *distinct_cols
    )


def find_frequent_items(
    job_costs: DataFrame, min_support: Decimal = FREQUENT_SHARE
) -> DataFrame:
    """Return exact counts for items whose share of non-null items is at least ``min_support``.

    A sketch with 2 / ``min_support`` counters selects candidates, so no other text is shuffled.
    """
    items = job_costs.select(F.lower("purchase_item").alias("line_item")).dropna()
    sketch = items.freqItems(["line_item"], float(min_support) / 2).toDF("items")
    candidates = F.broadcast(sketch.select(F.explode("items").alias("candidate")))
    counts = materialize(
        items.join(candidates, F.col("line_item") == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias("line_item"))
        .agg(F.count("*").alias("estimated_entries"))
    )
    return (
        counts.withColumn(
            "total_entries", counts.agg(F.sum("estimated_entries")).scalar()
        )
        .filter(F.col("estimated_entries") >= F.col("total_entries") * min_support)
        .dropna()
    )


def item_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank purchased items by spend for Pareto analysis."""
    return rank_items(read_table(spark, source_dir, "job_costs"))


def supplier_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the supplier concentration of each project's invoiced spend."""
    return compute_supplier_concentration(read_table(spark, source_dir, "job_costs"))


def approx_distinct_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct items, suppliers and projects per category and year."""
    return estimate_distinct_counts(read_table(spark, source_dir, "job_costs"))


def frequent_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the most frequently purchased items as candidates for a standard catalog."""
    return find_frequent_items(read_table(spark, source_dir, "job_costs"))
