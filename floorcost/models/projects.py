"""Project cost and overrun risk models trained on completed projects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.dates import midnight
from floorcost.functions.money import clamp, or_zero, ratio, total
from floorcost.operators.effects import linear, logistic, predict_from_effects
from floorcost.operators.grouping import recency_key
from floorcost.operators.joins import lookup_join
from floorcost.plans.sizes import MIN_MEASURED_USF, compute_project_sizes
from floorcost.plans.system_a import aggregate_submissions
from floorcost.sources import read_tables
from floorcost.workspace import materialize_and_measure

TABLES = ("job_costs", "projects", "floors")
TRAINING_CUTOFF = date(2024, 1, 1)

CATEGORICAL_FEATURES = ("project_type", "territory", "market")
# L2 penalty, equivalent to adding this many zero-residual projects to each category.
COST_PENALTY = 0.5
# L2 penalty, the inverse of the prior variance of the effects on the log-odds.
RISK_PENALTY = 3.0


def build_project_facts(
    job_costs: DataFrame, projects: DataFrame, floors: DataFrame
) -> DataFrame:
    """Return each project's categorical features, size, and budget and paid totals for its code."""
    project_attributes = projects.select(
        F.col("uuid").alias("project_uuid"),
        F.col("id").alias("project_code"),
        "completed_date",
        *CATEGORICAL_FEATURES,
    )
    spend = job_costs.groupBy(F.col("project_id").alias("project_code")).agg(
        total("total_paid_amount").alias("paid"),
        total("current_budget").alias("budget"),
    )
    # Floors with no recorded area still incur costs, so the total area understates project size.
    floors_per_measured = ratio(F.count("*"), F.count_if(F.col("floor_usf") > 0))
    missing_area = floors.groupBy("project_uuid").agg(
        F.log(floors_per_measured).alias("log_unmeasured")
    )
    return (
        lookup_join(project_attributes, spend, "project_code", "left")
        .join(compute_project_sizes(floors), "project_uuid", "left")
        .join(missing_area, "project_uuid", "left")
        .withColumn(
            "log_usf", F.log(F.greatest("project_total_usf", F.lit(MIN_MEASURED_USF)))
        )
    )


def build_budgeting_features(a_budgets: DataFrame) -> DataFrame:
    """Build submission count, unsigned share and budget growth features per project code."""
    recency = recency_key("submitted_date", "id", "total")
    growth = ratio(F.max(recency)["total"], F.min(recency)["total"])
    by_code = aggregate_submissions(a_budgets).groupBy("project_code")
    return by_code.agg(
        F.log1p(F.count("*")).alias("log_submissions"),
        F.avg(F.isnull("signed_off_date").cast("double")).alias("unsigned_share"),
        clamp(or_zero(F.log(growth)), -0.5, 0.5).alias("log_growth"),
        F.lit(1.0).alias("has_budget"),
    )


def _finished_before(cutoff: date) -> Column:
    return F.coalesce(
        F.col("completed_date") < midnight(cutoff).cast("date"), F.lit(False)
    )


def estimate_costs(
    facts: DataFrame, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit ridge regression to log cost per square foot; score projects unfinished at the cutoff."""
    is_training = _finished_before(training_cutoff)
    area = F.col("project_total_usf")
    label = F.when(is_training & (F.col("paid") > 0), F.log(F.col("paid") / area))
    facts, label_stats = materialize_and_measure(
        facts.filter(area >= MIN_MEASURED_USF).withColumn("label", label),
        low=F.min("label"),
        high=F.max("label"),
    )
    log_rate = F.lit(label_stats["low"]).cast("double")
    if label_stats["low"] != label_stats["high"]:
        numeric_cols = ["log_usf", "log_unmeasured"]
        facts = predict_from_effects(
            facts, CATEGORICAL_FEATURES, numeric_cols, linear, COST_PENALTY
        )
        log_rate = clamp("prediction", label_stats["low"], label_stats["high"])
    return facts.filter(~is_training).select(
        "project_uuid",
        "completed_date",
        area.alias("project_usf"),
        or_zero("paid").alias("actual_paid"),
        (area * F.exp(log_rate)).alias("estimated_paid"),
    )


def score_overruns(
    facts: DataFrame,
    budgeting_features: DataFrame,
    training_cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Score overrun risk with logistic regression on project and budgeting features.

    Job costs are used only for the label.
    """
    is_training = _finished_before(training_cutoff)
    has_outcome = F.isnotnull("completed_date") & (F.col("budget") > 0)
    facts, label_stats = materialize_and_measure(
        lookup_join(facts, budgeting_features, "project_code", "left")
        .withColumn("overran", F.when(has_outcome, F.col("paid") > F.col("budget")))
        .withColumn("label", F.when(is_training, F.col("overran").cast("double"))),
        count=F.count("label"),
        overran=F.count_if(F.col("label") == 1),
    )
    # Fall back to the smoothed base rate unless the training data contains both classes.
    risk = F.lit((label_stats["overran"] + 1) / (label_stats["count"] + 2))
    if 0 < label_stats["overran"] < label_stats["count"]:
        numeric_cols = ["log_usf", *budgeting_features.drop("project_code").columns]
        facts = predict_from_effects(
            facts, CATEGORICAL_FEATURES, numeric_cols, logistic, RISK_PENALTY
        )
        risk = F.col("prediction")
    return facts.filter(~is_training).select(
        "project_uuid", "overran", risk.alias("risk")
    )


def estimate_project_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the cost of each recent or unfinished project from its size, type and market."""
    return estimate_costs(build_project_facts(*read_tables(spark, source_dir, *TABLES)))


def overrun_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the probability that each recent or unfinished project exceeds its budget."""
    a_budgets, *project_tables = read_tables(spark, source_dir, "a_budgets", *TABLES)
    return score_overruns(
        build_project_facts(*project_tables), build_budgeting_features(a_budgets)
    )
