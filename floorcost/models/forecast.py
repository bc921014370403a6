"""Forecast next quarter's paid spend from the portfolio's spending curves.

Each historical month-end snapshot of a project is a training example: the project's progress, its
spend trend, and its paid spend over the following three months. A project's forecast uses the
median of the examples in its current segment, which minimizes the absolute error. Projects with
enough history are forecast from their own examples instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.functions.dates import midnight
from floorcost.functions.money import clamp, to_money, or_zero, ratio
from floorcost.history.spend import filter_booked_entries
from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.plans.system_a import aggregate_submissions
from floorcost.sources import read_tables
from floorcost.workspace import materialize

CUTOFF = date(2024, 10, 1)
QUARTER = 3

# Features that define a project's segment, most predictive first. If a segment has too few
# examples, trailing columns are dropped to fall back to a coarser segment.
SEGMENT_COLUMNS = ("left", "trend", "age")
MIN_EXAMPLES = 15
MAX_MULTIPLE = 3.0


def _month_number(timestamp: Column | str) -> Column:
    return F.year(timestamp) * 12 + F.month(timestamp)


def build_month_end_snapshots(
    job_costs: DataFrame, a_budgets: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per project and month end before ``cutoff`` with trailing-quarter entries.

    Only ``next_quarter`` uses data from after the snapshot month.
    """
    by_month = filter_booked_entries(job_costs).groupBy(
        "project_id", _month_number("posted_at").alias("month")
    )
    monthly_spend = by_month.agg(F.sum("total_paid_amount").alias("paid")).select(
        "project_id",
        "month",
        "paid",
        F.explode(F.lit(list(range(QUARTER)))).alias("later"),
    )
    # A project is active in any month with entries and in the following two months.
    active_months = monthly_spend.selectExpr(
        "project_id",
        "month + later AS month",
        "if(later = 0, paid, NULL) AS paid",
        "true AS active",
    )
    submissions = aggregate_submissions(
        a_budgets.filter(F.col("submitted_date") < midnight(cutoff))
    ).select(
        F.col("project_code").alias("project_id"),
        _month_number("submitted_date").alias("month"),
        F.struct("submitted_date", "id", "total").alias("submission"),
    )
    project_window = Window.partitionBy("project_id").orderBy("month")
    first_month = F.min(F.when(F.col("active"), F.col("month"))).over(project_window)

    def sum_paid(start: int, end: int) -> Column:
        return to_money(
            or_zero(F.sum("paid").over(project_window.rangeBetween(start, end)))
        )

    return (
        union_by_name(active_months, submissions)
        .groupBy("project_id", "month")
        .agg(
            F.sum("paid").alias("paid"),
            F.max("active").alias("active"),
            F.max("submission").alias("submission"),
        )
        .select(
            "project_id",
            "active",
            (_month_number(midnight(cutoff)) - 1 - F.col("month")).alias("months_ago"),
            (F.col("month") - first_month).alias("months_in"),
            F.max("submission").over(project_window)["total"].alias("budget"),
            sum_paid(Window.unboundedPreceding, 0).alias("to_date"),
            sum_paid(0, 0).alias("last_month"),
            sum_paid(1 - QUARTER, 0).alias("last_quarter"),
            sum_paid(1, QUARTER).alias("next_quarter"),
        )
        .filter("active AND months_ago >= 0")
    )


def add_segment_features(snapshots: DataFrame) -> DataFrame:
    """Add the bucketed ``SEGMENT_COLUMNS`` and two spend baselines, ``recent`` and ``scale``."""
    recent_spend = F.greatest(F.col("last_quarter").cast("double"), F.lit(0.0))
    remaining = F.greatest(
        (F.col("budget") - F.col("to_date")).cast("double"), F.lit(0.0)
    )

    def bucketize(share: Column, num_buckets: int) -> Column:
        return F.coalesce(F.ceil(clamp(share, 0.0, 1.0) * num_buckets), F.lit(-1))

    return snapshots.withColumns(
        {
            "recent": recent_spend,
            "scale": recent_spend + remaining,
            "left": bucketize(
                F.when(F.col("budget") > 0, ratio(remaining, recent_spend + remaining)),
                6,
            ),
            "trend": bucketize(ratio("last_month", recent_spend), 5),
            "age": F.least(F.floor(F.col("months_in") / 2), F.lit(7)),
        }
    )


def _median_spend_ratio(baseline_col: str, min_examples: int) -> Column:
    """Return the median ratio of next quarter's spend to a baseline, or null if too few examples."""
    # Round to two decimals so the median tracks a bounded number of distinct values.
    spend_ratio = F.round(
        clamp(ratio("next_quarter", baseline_col), 0.0, MAX_MULTIPLE), 2
    )
    return F.when(F.count(spend_ratio) >= min_examples, F.median(spend_ratio))


def forecast_spend(
    job_costs: DataFrame, a_budgets: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast the three months starting at ``cutoff`` (the first of a month) from earlier data."""
    if cutoff.day != 1:
        raise ValueError(f"the cutoff must be the first day of a month, not {cutoff}")
    snapshots = materialize(
        add_segment_features(build_month_end_snapshots(job_costs, a_budgets, cutoff))
    )
    examples = snapshots.filter((F.col("months_ago") >= QUARTER) & (F.col("scale") > 0))
    current_df = snapshots.filter("months_ago = 0")
    ratio_cols = []
    for num_cols in range(len(SEGMENT_COLUMNS), 0, -1):
        median_ratio = _median_spend_ratio("scale", MIN_EXAMPLES).alias(
            f"typical_{num_cols}"
        )
        # Safe to broadcast: there are only a few hundred segments, regardless of data size.
        segment_ratios = F.broadcast(
            examples.groupBy(*SEGMENT_COLUMNS[:num_cols]).agg(median_ratio)
        )
        current_df = lookup_join(
            current_df, segment_ratios, SEGMENT_COLUMNS[:num_cols], "left"
        )
        ratio_cols.append(f"typical_{num_cols}")
    global_ratio = examples.agg(_median_spend_ratio("scale", 1)).scalar()
    project_ratios = examples.groupBy("project_id").agg(
        _median_spend_ratio("recent", MIN_EXAMPLES).alias("own")
    )
    forecast = F.coalesce(
        F.col("own") * F.col("recent"),
        F.coalesce(*ratio_cols, global_ratio) * F.col("scale"),
        "recent",
    )
    return current_df.join(project_ratios, "project_id", "left").select(
        "project_id",
        F.col("last_quarter").alias("last_quarter_paid"),
        F.col("next_quarter").alias("actual_paid"),
        forecast.alias("forecast_paid"),
    )


def forecast_project_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return next quarter's forecast and actual paid spend for each active project."""
    return forecast_spend(*read_tables(spark, source_dir, "job_costs", "a_budgets"))
