"""Accrual estimates for costs posted before a period close but loaded after it.

Uses the chain-ladder method from claims reserving: spend for recent months is assumed to develop
at the same rate per month of lag as spend for older months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.functions.dates import midnight, month_of
from floorcost.functions.money import or_zero, ratio, total
from floorcost.operators.joins import lookup_join
from floorcost.sources import read_table
from floorcost.workspace import materialize

YEAR_END_CLOSE = date(2025, 1, 1)


def _months_from_posting(end_month: Column) -> Column:
    return F.months_between(end_month, month_of("posted_at")).cast("int")


def estimate_remaining_growth(known_costs: DataFrame) -> DataFrame:
    """Estimate the cumulative development factor (``growth``) for each ``age``.

    The input holds ``paid`` amounts by ``age`` and ``lag``. The factor from lag k to k + 1 compares
    the cumulative spend of older months at the two lags. An amount counts toward the denominator
    from its lag until its age, so a single running sum yields every denominator. The windows
    process one row per calendar month, regardless of the number of entries.
    """
    deltas = F.expr(
        "stack(3, lag, paid, NULL, age, -paid, NULL, lag - 1, NULL, paid) AS (age, joins, arrives)"
    )
    by_age = (
        known_costs.select(deltas)
        .groupBy("age")
        .agg(total("joins").alias("joins"), total("arrives").alias("arrives"))
    )
    age_window = Window.partitionBy(F.isnull("age"))
    base_paid = F.sum("joins").over(age_window.orderBy("age"))
    link_ratio = ratio(base_paid + F.col("arrives"), base_paid)
    factors = by_age.withColumn(
        "factor", F.when(link_ratio > 0, link_ratio).otherwise(1.0)
    )
    growth = F.product("factor").over(age_window.orderBy(F.desc("age")))
    return factors.select("age", growth.alias("growth"))


def accrue_late_costs(
    job_costs: DataFrame, close_date: date = YEAR_END_CLOSE
) -> DataFrame:
    """Return known, late-arriving and expected spend at the close per project and posting month."""
    if close_date.day != 1:
        raise ValueError("the close must be the first day of a month")
    is_on_time = F.col("synced_at") < midnight(close_date)
    paid_by_lag = materialize(
        job_costs.filter(
            (F.col("posted_at") < midnight(close_date)) & F.isnotnull("synced_at")
        )
        .groupBy(
            "project_id",
            month_of("posted_at").alias("month"),
            (_months_from_posting(midnight(close_date).cast("date")) - 1).alias("age"),
            F.when(
                is_on_time,
                F.greatest(_months_from_posting(month_of("synced_at")), F.lit(0)),
            ),
        )
        .agg(total("total_paid_amount"))
        .toDF("project_id", "month", "age", "lag", "paid")
    )
    is_known = F.isnotnull("lag")
    monthly_spend = paid_by_lag.groupBy("project_id", "month", "age").agg(
        total(F.when(is_known, F.col("paid"))).alias("known_paid"),
        total(F.when(~is_known, F.col("paid"))).alias("later_paid"),
    )
    expected_paid = or_zero(F.col("known_paid").cast("double") * F.col("growth"))
    with_growth = lookup_join(
        monthly_spend,
        F.broadcast(estimate_remaining_growth(paid_by_lag.filter(is_known))),
        "age",
        "left",
    )
    return with_growth.withColumn("expected_paid", expected_paid).drop("age", "growth")


def late_cost_accrual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly spend per project at the year-end close, including late-arriving costs."""
    return accrue_late_costs(read_table(spark, source_dir, "job_costs"))
