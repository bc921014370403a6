"""Streaming spend aggregations and budget overrun alerts over job-cost entries.

Spark keeps the aggregates in streaming state and emits those updated by each micro-batch. They
are cumulative totals rather than deltas, so upserting them is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.functions.dates import day_of, week_of
from floorcost.functions.money import to_money, per_desk, per_usf, total
from floorcost.history.spend import filter_booked_entries
from floorcost.operators.joins import lookup_join
from floorcost.plans.sizes import get_listed_projects_with_area
from floorcost.plans.system_a import get_current_budgets
from floorcost.sinks import KeyedTable
from floorcost.sources import read_table, read_tables
from floorcost.streaming.runner import Pace, StreamRun
from floorcost.workspace import held

DAYS_TO_CLOSE_WEEK = 9


def aggregate_category_spend(job_costs: DataFrame) -> DataFrame:
    """Aggregate entry count, paid and projected spend by project code and lowercased category."""
    project_code = F.col("project_id").alias("project_code")
    category = F.lower("cpi").alias("cpi")
    return job_costs.groupBy(project_code, category).agg(
        F.count("*").alias("entries"),
        total("total_paid_amount").alias("paid"),
        total("total_projected_spend").alias("projected"),
    )


def compute_spend_per_unit(spend: DataFrame, projects: DataFrame) -> DataFrame:
    """Join category spend to projects on project code and add spend per square foot and desk."""
    amount_cols = ("paid", "projected")
    return lookup_join(spend, projects, "project_code").select(
        "project_uuid",
        "cpi",
        "entries",
        *amount_cols,
        *(per_usf(column).alias(f"{column}_per_usf") for column in amount_cols),
        *(per_desk(column).alias(f"{column}_per_desk") for column in amount_cols),
    )


def weekly_spend(job_costs: DataFrame) -> DataFrame:
    """Aggregate spend by project and booking week, subtotaling entries loaded after week close."""
    is_late = day_of("synced_at") >= F.date_add("week_start", DAYS_TO_CLOSE_WEEK)
    return (
        job_costs.filter("posted_at IS NOT NULL")
        .withColumn("week_start", week_of("posted_at"))
        .groupBy("project_id", "week_start")
        .agg(
            F.count("*").alias("entries"),
            total("total_paid_amount").alias("paid"),
            F.count_if(is_late).alias("late_entries"),
            total(F.when(is_late, F.col("total_paid_amount"))).alias("late_paid"),
        )
    )


def aggregate_daily_projection(job_costs: DataFrame) -> DataFrame:
    """Sum the projected spend of booked entries by project code and booking date."""
    project_code = F.col("project_id").alias("project_code")
    day = day_of("posted_at").alias("day")
    grouped = filter_booked_entries(job_costs).groupBy(project_code, day)
    return grouped.agg(total("total_projected_spend").alias("projected"))


def find_first_overruns(daily_projection: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the first day cumulative projected spend exceeds the budget for each project code."""
    running_total = to_money(
        F.sum("projected").over(Window.partitionBy("project_code").orderBy("day"))
    )
    return (
        daily_projection.withColumn("running", running_total)
        .join(budgets, "project_code")
        .filter("running > budget")
        .groupBy("project_code", "budget")
        .agg(
            F.min("day").alias("alert_date"),
            F.min_by("running", "day").alias("projected_to_date"),
        )
    )


def sync_alerts(table: KeyedTable, alerts: DataFrame, project_codes: DataFrame) -> None:
    """Upsert new or changed alerts and delete stale ones for the given project codes."""
    if not table.exists():
        table.replace(alerts)
        return
    existing_alerts = table.read(only=project_codes)
    with held(alerts) as current_alerts:
        stale_alerts = existing_alerts.join(current_alerts, "project_code", "anti")
        table.upsert(current_alerts.subtract(existing_alerts), remove=stale_alerts)


def stream_spend_per_usf(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update spend per square foot and per desk by project and category."""
    run = StreamRun(spark, source_dir, output_dir, "spend_per_usf", pace)
    projects = get_listed_projects_with_area(
        *read_tables(spark, source_dir, "projects", "floors", extras=False)
    )
    table = run.table("totals", ["project_uuid", "cpi"])
    spend = aggregate_category_spend(run.read("job_costs"))
    run.consume(
        spend,
        lambda batch_df, _: table.upsert(compute_spend_per_unit(batch_df, projects)),
    )
    return table.read()


def stream_weekly_spend(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update weekly spend by project, restating closed weeks as late data arrives."""
    run = StreamRun(spark, source_dir, output_dir, "weekly_spend", pace)
    table = run.table("weeks", ["project_id", "week_start"])
    run.consume(
        weekly_spend(run.read("job_costs")), lambda batch_df, _: table.upsert(batch_df)
    )
    return table.read()


def stream_overrun_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain one alert per project for the day projected spend first exceeded its system A budget.

    A late-arriving entry is attributed to its booking date, so it can move or retract an alert.
    Each micro-batch therefore re-evaluates the full daily history of the affected project codes.
    """
    run = StreamRun(spark, source_dir, output_dir, "overrun_alerts", pace)
    daily_projection = aggregate_daily_projection(run.read("job_costs"))
    a_budgets = read_table(spark, source_dir, "a_budgets")
    budgets_table = run.table("budgets", ["project_code"])
    budgets_table.replace(get_current_budgets(a_budgets).filter("budget > 0"))
    daily_table = run.table("days", ["project_code", "day"])
    alerts_table = run.table("alerts", ["project_code"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Reuse the written rows so that Spark does not run the state update a second time.
        upserted_df = daily_table.upsert(batch_df)
        with held(upserted_df.select("project_code").distinct()) as project_codes:
            overruns = find_first_overruns(
                daily_table.read(only=project_codes),
                budgets_table.read(only=project_codes),
            )
            sync_alerts(alerts_table, overruns, project_codes)

    run.consume(daily_projection, process_batch)
    return alerts_table.read()
