"""Exchange rate auditing and FX revaluation for system S budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.functions.dates import day_of
from floorcost.functions.money import resolve_fx_rate, currency_code, rate_source
from floorcost.operators.joins import lookup_join
from floorcost.plans import system_s
from floorcost.sources import read_table, read_tables

TABLES = ("revisions", "revision_details", "fx")

# Implied rates outside these multiples of the published rate are flagged as off-market.
MARKET_RANGE = (0.75, 1.25)


def build_daily_calendar(fx: DataFrame) -> DataFrame:
    """Forward-fill daily rates from each currency's first quote through the last quote overall."""
    quotes = system_s.get_max_daily_rates(fx).withColumnRenamed(
        "rate_date", "quoted_date"
    )
    max_rate_date = fx.filter("rate IS NOT NULL").agg(F.max("rate_date")).scalar()
    currency_window = Window.partitionBy("from_currency").orderBy("quoted_date")
    next_quote_date = F.lead("quoted_date").over(currency_window)
    fill_days = F.datediff(
        F.coalesce(F.date_sub(next_quote_date, 1), max_rate_date), "quoted_date"
    )
    return (
        quotes.withColumn("days_carried", fill_days)
        .withColumn("days_stale", F.explode(F.sequence(F.lit(0), "days_carried")))
        .withColumn("rate_date", F.date_add("quoted_date", "days_stale"))
        .select("from_currency", "rate_date", "rate", "quoted_date", "days_stale")
    )


def revalue_budgets(
    revisions: DataFrame, details: DataFrame, fx: DataFrame
) -> DataFrame:
    """Convert each current budget at both the rate as of its budget date and the latest rate."""
    current_revisions = system_s.get_current_revisions(revisions)
    budgets = system_s.aggregate_current_details(
        current_revisions, details, per_line=False
    )
    latest_rates = (
        system_s.get_max_daily_rates(fx)
        .groupBy(F.col("from_currency").alias("currency_code"))
        .agg(
            F.max("rate_date").alias("last_day"),
            F.max_by("rate", "rate_date").alias("rate_now"),
        )
    )
    daily_rates = build_daily_calendar(fx).selectExpr(
        "from_currency AS currency_code", "rate_date", "rate AS rate_then"
    )
    budget_date = day_of("sg_budget_date")
    rate_date = F.when(budget_date > F.col("last_day"), F.col("last_day")).otherwise(
        budget_date
    )
    with_currency = budgets.withColumn("currency_code", currency_code("currency"))
    with_rate_date = lookup_join(
        with_currency, latest_rates, "currency_code", "left"
    ).withColumn("rate_date", rate_date)
    return lookup_join(
        with_rate_date, daily_rates, ["currency_code", "rate_date"], "left"
    ).select(
        "budget_uuid",
        "sg_budget_date",
        "currency_code",
        F.col("budget").alias("local_budget"),
        "rate_then",
        "rate_now",
        (F.col("budget") * F.col("rate_then")).alias("value_then"),
        (F.col("budget") * F.col("rate_now")).alias("value_now"),
    )


def audit_rates(revisions: DataFrame, details: DataFrame, fx: DataFrame) -> DataFrame:
    """Aggregate current system S lines by currency and exchange rate source."""
    lines = system_s.aggregate_current_details(
        system_s.get_current_revisions(revisions), details, per_line=True
    )
    implied_rate = F.col("rate")
    published_rate = F.col("published_rate")
    is_off_market = ~implied_rate.between(
        *(published_rate * bound for bound in MARKET_RANGE)
    )
    return (
        system_s.with_published_rate(lines, system_s.get_max_daily_rates(fx))
        .groupBy(
            "currency_code",
            rate_source(implied_rate, published_rate).alias("rate_source"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.sum("budget").alias("local_total"),
            F.sum(
                F.col("budget") * resolve_fx_rate(implied_rate, published_rate)
            ).alias("converted_total"),
            F.count_if(is_off_market).alias("off_market_lines"),
        )
    )


def fx_daily_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily exchange rates, forward-filling gaps with the last published rate."""
    return build_daily_calendar(read_table(spark, source_dir, "fx"))


def fx_revaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report FX drift by valuing each current system S budget at historical and latest rates."""
    return revalue_budgets(*read_tables(spark, source_dir, *TABLES, extras=False))


def exchange_rate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report budget totals converted at an implied rate, a published rate or the fallback of 1."""
    return audit_rates(*read_tables(spark, source_dir, *TABLES, extras=False))
