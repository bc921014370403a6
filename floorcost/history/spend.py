"""Spend over time.

Entries are pre-aggregated by day or month before applying window functions, so each project's
window partition holds at most one row per period, regardless of the number of entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.functions.dates import day_of, month_of, month_sequence
from floorcost.functions.money import to_money, or_zero, ratio, total
from floorcost.operators.joins import union_by_name
from floorcost.plans.system_a import get_current_budgets, aggregate_submissions
from floorcost.sources import read_table, read_tables

AGE_BUCKETS = {
    "days_0_30": "age <= 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "days_over_90": "age > 90",
    "undated": "age IS NULL",
}


def filter_booked_entries(job_costs: DataFrame) -> DataFrame:
    """Return entries with a non-null project ID and posting timestamp."""
    return job_costs.filter("project_id IS NOT NULL AND posted_at IS NOT NULL")


def compute_burn_curves(job_costs: DataFrame, a_budgets: DataFrame) -> DataFrame:
    """Compute paid spend per project for every month from its first posting to its last."""
    project_window = Window.partitionBy("project_id").orderBy("month")
    end_month = F.coalesce(
        F.add_months(F.lead("month").over(project_window), -1), "month"
    )
    monthly_spend = (
        filter_booked_entries(job_costs)
        .groupBy("project_id", month_of("posted_at").alias("month"))
        .agg(F.sum("total_paid_amount").alias("paid"))
        .withColumn("until", end_month)
        .select(
            "project_id",
            "paid",
            F.posexplode(month_sequence("month", "until")).alias("gap", "month"),
        )
        .withColumn("paid", or_zero(F.when(F.col("gap") == 0, F.col("paid"))))
    )
    curves = monthly_spend.select(
        "project_id",
        "month",
        "paid",
        to_money(F.sum("paid").over(project_window.rowsBetween(-2, 0))).alias(
            "paid_3_months"
        ),
        to_money(F.sum("paid").over(project_window)).alias("paid_to_date"),
    )
    budgets = get_current_budgets(a_budgets).withColumnRenamed(
        "project_code", "project_id"
    )
    utilization = ratio("paid_to_date", "budget")
    return curves.join(budgets, "project_id", "left").withColumn(
        "budget_used", utilization
    )


def attribute_to_submissions(job_costs: DataFrame, a_budgets: DataFrame) -> DataFrame:
    """Aggregate entries by the submission last signed off on or before their posting date.

    The as-of join unions sign-offs and spend into one daily timeline per project and forward-fills
    the sign-offs. This avoids joining each entry to all of its project's submissions.
    """
    sign_offs = (
        aggregate_submissions(a_budgets)
        .selectExpr(
            "project_code AS project_id", "signed_off_date AS day", "id AS signed"
        )
        .dropna()
    )
    entries = filter_booked_entries(job_costs).withColumn("day", day_of("posted_at"))
    daily_timeline = (
        union_by_name(entries, sign_offs)
        .groupBy("project_id", "day")
        .agg(
            F.max("signed").alias("signed"),
            F.count("posted_at").alias("entries"),
            F.sum("total_paid_amount").alias("paid"),
            F.sum("total_projected_spend").alias("projected"),
        )
    )
    project_window = Window.partitionBy("project_id").orderBy("day")
    sign_off_day = F.when(F.isnotnull("signed"), F.col("day"))
    return (
        daily_timeline.withColumn(
            "submission_id", F.last("signed", ignorenulls=True).over(project_window)
        )
        .withColumn("signed_off_date", F.max(sign_off_day).over(project_window))
        .filter("entries > 0")
        .groupBy("project_id", "submission_id", "signed_off_date")
        .agg(
            F.sum("entries").alias("entries"),
            total("paid").alias("paid"),
            total("projected").alias("projected"),
        )
    )


def age_commitments(job_costs: DataFrame) -> DataFrame:
    """Bucket unpaid projected spend by age as of the latest posting date overall."""
    as_of_date = job_costs.agg(F.max("posted_at").cast("date")).scalar()
    unpaid = or_zero("total_projected_spend") - or_zero("total_paid_amount")
    bucket_totals = [
        total(F.when(F.expr(condition), unpaid)).alias(name)
        for name, condition in AGE_BUCKETS.items()
    ]
    return (
        job_costs.filter(unpaid > 0)
        .withColumn("age", F.datediff(as_of_date, day_of("posted_at")))
        .groupBy("project_id", F.lower("cpi").alias("cpi"))
        .agg(
            F.count("*").alias("entries"),
            total(unpaid).alias("open_total"),
            *bucket_totals,
        )
    )


def monthly_burn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each project's monthly, trailing and cumulative spend against its current budget."""
    return compute_burn_curves(
        *read_tables(spark, source_dir, "job_costs", "a_budgets")
    )


def spend_by_submission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report spend by the signed-off budget in effect at posting, including pre-sign-off spend."""
    return attribute_to_submissions(
        *read_tables(spark, source_dir, "job_costs", "a_budgets")
    )


def open_commitment_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report unpaid projected spend per project and category, with one column per aging bucket."""
    return age_commitments(read_table(spark, source_dir, "job_costs"))
