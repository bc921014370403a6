"""Score cost entries for review by how anomalous they are for their project and item.

Each score component is a surprisal: the negative natural log of the likelihood of the entry's value
relative to a typical one. About 0 is typical, and each additional 2.3 is ten times rarer. The score
is the sum of the components, the largest is reported as the reason, and missing values score 0.

- amount: the cost per square foot is high for the item.
- budget: the cost is far above the entry's own budget, e.g. due to a misplaced decimal point.
- payment: the amount paid, excluding expenses, exceeds what was ordered or invoiced.
- supplier: the supplier is rare in the project.
- category: the category is rare for the item.
- timing: the posting date is far from those of the project's other entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.dates import day_of
from floorcost.functions.money import or_zero, ratio
from floorcost.functions.text import normalize_category_label, wording
from floorcost.operators.joins import lookup_join
from floorcost.plans.sizes import MIN_MEASURED_USF, get_listed_projects_with_area
from floorcost.sources import read_tables
from floorcost.workspace import materialize

SCORE_COMPONENTS = ("amount", "budget", "payment", "supplier", "category", "timing")

# Prior standard deviations, so that small, low-variance groups don't produce false positives.
PRIOR_SPREAD = {
    "log_unit_cost": 1.5,
    "log_overrun": 0.3,
    "log_paid_share": 0.3,
    "day": 60.0,
}
PRIOR_WEIGHT = 5
# Degrees of freedom of the Student t distribution; costs have far heavier tails than a normal one.
DEGREES_OF_FREEDOM = 4


def compute_group_baselines(
    entries: DataFrame, group_col: str, attribute_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute baseline statistics, with one row per ``group_col`` and ``attribute_col`` value.

    ``<attribute_col>_rarity`` is how much rarer the value is than that of the group's typical entry.
    ``<measure>_mean`` and ``<measure>_spread`` describe the whole group. Both levels are returned
    in one table so that the entries need only one join.
    """
    power_sums = [
        F.sum(F.pow(measure, power)).alias(f"{measure}_{power}")
        for measure in measures
        for power in range(3)
    ]
    has_keys = F.isnotnull(group_col) & F.isnotnull(attribute_col)
    value_stats = materialize(
        entries.groupBy(group_col, attribute_col).agg(
            F.count_if(has_keys).alias("count"), *power_sums
        )
    )

    agg_exprs = [
        ratio(F.sum(F.col("count") * F.log("count")), F.sum("count")).alias("typical")
    ]
    for measure in measures:
        count, total, sum_squares = (F.sum(f"{measure}_{power}") for power in range(3))
        squared_deviations = (
            sum_squares
            - ratio(total * total, count)
            + PRIOR_WEIGHT * PRIOR_SPREAD[measure] ** 2
        )
        agg_exprs.append(ratio(total, count).alias(f"{measure}_mean"))
        agg_exprs.append(
            F.sqrt(squared_deviations / (count + PRIOR_WEIGHT)).alias(
                f"{measure}_spread"
            )
        )
    rarity = F.greatest(F.col("typical") - F.log("count"), F.lit(0.0))
    group_stats = value_stats.groupBy(group_col).agg(*agg_exprs)
    baselines = lookup_join(
        value_stats.select(group_col, attribute_col, "count"),
        group_stats,
        group_col,
        "left",
    )
    return baselines.withColumn(f"{attribute_col}_rarity", rarity).drop(
        "count", "typical"
    )


def _surprisal(measure: str, only_high: bool = False) -> Column:
    z_score = (F.col(measure) - F.col(f"{measure}_mean")) / F.col(f"{measure}_spread")
    if only_high:
        z_score = F.greatest(z_score, F.lit(0.0))
    return (
        (DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(F.pow(z_score, 2) / DEGREES_OF_FREEDOM)
    )


def compare_within_projects(
    job_costs: DataFrame, projects: DataFrame, floors: DataFrame
) -> DataFrame:
    """Add the project-level scores and the features needed for item-level scoring."""
    areas = (
        get_listed_projects_with_area(projects, floors)
        .filter(F.col("project_total_usf") >= MIN_MEASURED_USF)
        .groupBy(F.col("project_code").alias("project_id"))
        .agg(F.sum("project_total_usf").alias("usf"))
    )
    entries = job_costs.withColumn("day", F.unix_date(day_of("posted_at")))
    join_keys = ["project_id", "supplier_id"]
    baselines = lookup_join(
        compute_group_baselines(entries, *join_keys, ["day"]),
        areas,
        "project_id",
        "left",
    )
    paid = F.abs(F.col("total_paid_amount") - or_zero("expense_report"))
    committed = F.greatest(F.abs("total_projected_spend"), F.abs("invoiced_amount"))
    cost = F.greatest(paid, committed)
    return lookup_join(entries, baselines, join_keys, "left", nulls_match=True).select(
        *job_costs.columns,
        F.xxhash64(wording("purchase_item")).alias("item"),
        F.trim(normalize_category_label("cpi")).alias("category"),
        F.log(ratio(cost, "usf")).alias("log_unit_cost"),
        F.log(ratio(cost, "current_budget")).alias("log_overrun"),
        F.log(F.greatest(ratio(paid, committed), F.lit(1.0))).alias("log_paid_share"),
        F.col("supplier_id_rarity").alias("supplier_score"),
        or_zero(_surprisal("day")).alias("timing_score"),
    )


def score_entries(
    job_costs: DataFrame, projects: DataFrame, floors: DataFrame
) -> DataFrame:
    """Add a score for each of ``SCORE_COMPONENTS``, the total ``score`` and the ``reason``."""
    entries = materialize(compare_within_projects(job_costs, projects, floors))
    join_keys = ["item", "category"]
    baselines = compute_group_baselines(
        entries, *join_keys, ["log_unit_cost", "log_overrun", "log_paid_share"]
    )
    item_scores = {
        "amount_score": _surprisal("log_unit_cost", only_high=True),
        "budget_score": _surprisal("log_overrun", only_high=True),
        "payment_score": _surprisal("log_paid_share", only_high=True),
        "category_score": F.col("category_rarity"),
    }
    scored = lookup_join(
        entries, baselines, join_keys, "left", nulls_match=True
    ).withColumns(item_scores)
    scores = [F.col(f"{component}_score") for component in SCORE_COMPONENTS]
    max_score = F.greatest(*scores)
    reason = F.coalesce(
        *(
            F.when(score == max_score, component)
            for component, score in zip(SCORE_COMPONENTS, scores)
        )
    )
    return scored.select(*job_costs.columns, *scores).withColumns(
        {"score": sum(scores), "reason": F.when(max_score > 0, reason)}
    )


def entry_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each cost entry for anomalies in its amounts, supplier, category and timing."""
    return score_entries(
        *read_tables(spark, source_dir, "job_costs", "projects", "floors")
    )
