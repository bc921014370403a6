"""Market basket analysis of budgets: association rules and recommendations for missing items."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.operators.grouping import top_n_per_group
from floorcost.operators.itemsets import FrequentItemsets, find_frequent_itemsets
from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.operators.ordered import add_window_columns
from floorcost.plans import system_w
from floorcost.plans.system_a import get_current_items
from floorcost.sources import read_table, read_tables
from floorcost.workspace import materialize

BUDGET_ITEM_KEYS = ["project_code", "line_item"]

RULE_SUPPORT = 3
RULE_SHARE = Fraction(1, 200)
RULE_CONFIDENCE = 0.5

HINT_SUPPORT = 2
# Minimum gain in confidence over the consequent's base rate for a rule to yield a recommendation.
MIN_HINT_CONFIDENCE = 0.1
# Pseudocount of additional budgets that contain the antecedent but not the consequent.
CONFIDENCE_SMOOTHING = 5


def build_budget_baskets(a_budgets: DataFrame) -> DataFrame:
    """Materialize the distinct non-empty items in each project code's current budget for reuse."""
    return materialize(get_current_items(a_budgets).filter("line_item != ''"))


def _generate_rules(itemsets: FrequentItemsets, size: int) -> DataFrame:
    """Generate one rule per frequent itemset of ``size`` and ``consequent``, with support metrics."""
    item_cols = [f"item_{i}" for i in range(1, size + 1)]
    antecedent_cols = item_cols[:-1]
    rule_structs = []
    for consequent in item_cols:
        col_mapping = zip(
            (item for item in item_cols if item != consequent), antecedent_cols
        )
        renamed_cols = [F.col(item).alias(name) for item, name in col_mapping]
        rule_structs.append(
            F.struct(*renamed_cols, F.col(consequent).alias("consequent"))
        )
    rules = itemsets.by_size[size].select(F.inline(F.array(*rule_structs)), "support")
    antecedents = itemsets.by_size[size - 1].toDF(*antecedent_cols, "leading_support")
    base_rate = (F.col("support") / itemsets.basket_count).alias("consequent_share")
    base_rates = itemsets.by_size[1].select(
        F.col("item_1").alias("consequent"), base_rate
    )
    return lookup_join(
        lookup_join(rules, antecedents, antecedent_cols, "left"),
        base_rates,
        "consequent",
        "left",
    )


def mine_association_rules(baskets: DataFrame) -> DataFrame:
    """Return rules with one or two antecedent items that meet the minimum support and confidence."""
    itemsets = find_frequent_itemsets(baskets, 3, RULE_SUPPORT, RULE_SHARE)
    confidence = F.col("support") / F.col("leading_support")
    return (
        union_by_name(_generate_rules(itemsets, 2), _generate_rules(itemsets, 3))
        .filter(confidence >= RULE_CONFIDENCE)
        .select(
            "item_1",
            "item_2",
            "consequent",
            F.col("support").alias("support_count"),
            confidence.alias("confidence"),
            (confidence / F.col("consequent_share")).alias("lift"),
        )
    )


def _score_associated_items(baskets: DataFrame) -> DataFrame:
    """Score each budget's associated items. Squaring favors one strong rule over many weak ones."""
    rules = _generate_rules(find_frequent_itemsets(baskets, 2, HINT_SUPPORT), 2)
    gain = F.col("support") / (F.col("leading_support") + CONFIDENCE_SMOOTHING) - F.col(
        "consequent_share"
    )
    scored_rules = rules.select(
        F.col("item_1").alias("line_item"), "consequent", gain.alias("gain")
    )
    return (
        lookup_join(
            baskets,
            scored_rules.filter(F.col("gain") >= MIN_HINT_CONFIDENCE),
            "line_item",
        )
        .groupBy("project_code", F.col("consequent").alias("line_item"))
        .agg(F.round(F.sum(F.pow("gain", 2)), 9).alias("score"))
    )


def _get_popular_items(
    baskets: DataFrame, fallback_baskets: DataFrame, k: int
) -> DataFrame:
    """Return candidates that include the ``k`` most popular items missing from each fallback basket.

    In the overall popularity ranking, each such item is either in the top ``k`` or at most ``k``
    positions after an item in the basket. Scores are negative, so they rank below rule-based scores.
    """
    item_counts = baskets.groupBy("line_item").count()
    ranking = add_window_columns(
        item_counts, [], [F.desc("count"), "line_item"]
    ).select("line_item", "position")
    positions = F.concat(
        F.sequence(F.lit(1), F.lit(k)),
        F.sequence(F.col("position") + 1, F.col("position") + k),
    )
    existing_items = lookup_join(fallback_baskets, ranking, "line_item", "left")
    candidates = existing_items.select(
        "project_code", F.explode(positions).alias("position")
    ).distinct()
    return lookup_join(candidates, ranking, "position").selectExpr(
        *BUDGET_ITEM_KEYS, "-position AS score"
    )


def recommend_missing_items(baskets: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` items most likely missing from each basket, ranked by ``position``."""

    def get_top_missing(scored: DataFrame) -> DataFrame:
        missing = scored.join(baskets, BUDGET_ITEM_KEYS, "anti")
        return top_n_per_group(
            missing, ["project_code"], [F.desc("score"), "line_item"], k
        )

    rule_suggestions = materialize(get_top_missing(_score_associated_items(baskets)))
    fallback_baskets = lookup_join(
        baskets, rule_suggestions.filter(F.col("position") == k), "project_code", "anti"
    )
    candidates = union_by_name(
        rule_suggestions, _get_popular_items(baskets, fallback_baskets, k)
    ).groupBy(*BUDGET_ITEM_KEYS)
    ranked = get_top_missing(candidates.agg(F.max("score").alias("score")))
    return ranked.select("project_code", "position", "line_item")


def flag_purchased_items(suggestions: DataFrame, job_costs: DataFrame) -> DataFrame:
    """Add ``was_bought``: whether the project booked a cost under the suggested item."""
    purchases = system_w.translate(job_costs).select(
        *BUDGET_ITEM_KEYS, F.lit(True).alias("was_bought")
    )
    flagged = suggestions.join(purchases.distinct(), BUDGET_ITEM_KEYS, "left")
    return flagged.select(
        *suggestions.columns, F.isnotnull("was_bought").alias("was_bought")
    )


def item_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mine association rules with one or two antecedents for items that are budgeted together."""
    return mine_association_rules(
        build_budget_baskets(read_table(spark, source_dir, "a_budgets"))
    )


def suggest_missing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest five items likely missing from each project's budget and flag those it purchased."""
    a_budgets, job_costs = read_tables(spark, source_dir, "a_budgets", "job_costs")
    return flag_purchased_items(
        recommend_missing_items(build_budget_baskets(a_budgets)), job_costs
    )
