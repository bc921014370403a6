"""Revision history for system S budgets. All amounts are in local currency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.functions.dates import month_of, month_sequence
from floorcost.functions.money import to_money, or_zero, ratio, total
from floorcost.functions.text import normalize_s_category
from floorcost.history.changes import diff_line_versions
from floorcost.operators.grouping import get_latest_records, newest_first
from floorcost.operators.ordered import add_window_columns
from floorcost.operators.quantiles import exact_quantiles
from floorcost.plans.system_s import is_live, with_stage
from floorcost.sources import read_tables

TABLES = ("revisions", "revision_details", "budget_iterations")
SESSION_GAP = timedelta(hours=1)


def add_revision_totals(
    revisions: DataFrame, details: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each revision with its ``live`` flag and the ``total`` of its live lines."""
    live_lines = details.filter(is_live())
    totals = live_lines.groupBy("revision_uuid").agg(total("final_cost").alias("total"))
    return (
        revisions.withColumnRenamed("uuid", "revision_uuid")
        .join(totals, "revision_uuid", "left")
        .withColumns({"live": is_live(), "total": or_zero("total")})
        .select(
            "revision_uuid", "budget_uuid", "created_date", "live", "total", *extra_cols
        )
    )


def build_revision_history(
    revisions: DataFrame, details: DataFrame, iterations: DataFrame
) -> DataFrame:
    """Return every revision with its rank (newest first) and validity interval."""
    revision_totals = add_revision_totals(
        with_stage(revisions, iterations), details, "stage_name"
    )
    order = newest_first("created_date", "revision_uuid")
    return add_window_columns(
        revision_totals, ["budget_uuid"], order, neighbors=["created_date", "total"]
    ).select(
        "revision_uuid",
        "budget_uuid",
        F.col("position").cast("int").alias("rn"),
        F.col("created_date").alias("valid_from"),
        F.col("created_date_before").alias("valid_to"),
        "live",
        "stage_name",
        "total",
        to_money(F.col("total") - F.col("total_after")).alias("total_change"),
    )


def diff_revisions(revisions: DataFrame, details: DataFrame) -> DataFrame:
    """Return the live lines added, removed or changed between consecutive live revisions."""
    live_revisions = revisions.filter(is_live()).withColumnRenamed(
        "uuid", "revision_uuid"
    )
    order = newest_first("created_date", "revision_uuid")
    versions = add_window_columns(
        live_revisions, ["budget_uuid"], order, neighbors=["revision_uuid"]
    )
    lines = details.filter(is_live()).select(
        "revision_uuid",
        normalize_s_category("category").alias("cpi"),
        F.lower("cost_description").alias("line_item"),
        F.col("final_cost").alias("cost"),
    )
    return diff_line_versions(lines, versions, "budget_uuid", "revision_uuid")


def sessionize_revisions(
    revisions: DataFrame, details: DataFrame, pause: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each budget's live, dated revisions into sessions with a maximum gap of ``pause``.

    Revisions that are deleted or not known to be live are ignored: they neither extend a session
    nor contribute a total.

    ``total_change`` is the net change over the session, with each budget starting from 0.

    A session boundary cannot fall within a time bucket of length ``pause``, so revisions are
    pre-aggregated by bucket. With a one-hour gap, this leaves at most 24 rows per budget per day.
    """
    if pause <= timedelta(0):
        raise ValueError("pause must be positive")
    revision_totals = add_revision_totals(
        revisions.filter(is_live() & F.isnotnull("created_date")), details
    )
    elapsed = F.expr("created_date - TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    time_buckets = revision_totals.groupBy(
        "budget_uuid", F.call_function("div", elapsed, F.lit(pause))
    ).agg(
        F.min("created_date").alias("started_at"),
        F.count("*").alias("saves"),
        F.max(F.struct("created_date", "revision_uuid", "total")).alias("last"),
    )
    budget_window = Window.partitionBy("budget_uuid").orderBy("started_at")
    previous_revision = F.lag("last").over(budget_window)
    is_same_session = F.col("started_at") - previous_revision.created_date <= F.lit(
        pause
    )
    change = F.col("last.total") - or_zero(previous_revision.total)
    return (
        time_buckets.withColumns(
            {"change": change, "starts": F.when(is_same_session, 0).otherwise(1)}
        )
        .withColumn("session", F.sum("starts").over(budget_window))
        .groupBy("budget_uuid", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last").created_date.alias("ended_at"),
            F.sum("saves").alias("saves"),
            F.max("last").revision_uuid.alias("last_revision_uuid"),
            F.max("last").total.alias("total"),
            total("change").alias("total_change"),
        )
    )


def compute_stage_growth(
    revisions: DataFrame, details: DataFrame, iterations: DataFrame
) -> DataFrame:
    """Compute budget growth between consecutive stages, using each stage's latest revision."""
    valid_revisions = add_revision_totals(
        with_stage(revisions, iterations), details, "stage_name"
    ).filter(
        "live AND created_date IS NOT NULL AND stage_name IS NOT NULL AND total > 0"
    )
    # Deduplicate to one row per budget and planning stage to bound the window partition size.
    stages = get_latest_records(
        valid_revisions, ["budget_uuid", "stage_name"], "created_date", "revision_uuid"
    )
    budget_window = Window.partitionBy("budget_uuid").orderBy(
        "created_date", "revision_uuid"
    )
    previous_total = F.lag("total").over(budget_window)
    transitions = stages.select(
        "budget_uuid",
        F.lag("stage_name").over(budget_window).alias("from_stage"),
        F.col("stage_name").alias("to_stage"),
        (F.col("total") > previous_total).alias("grown"),
        ratio("total", previous_total).alias("ratio"),
    )
    return exact_quantiles(
        transitions.filter("from_stage IS NOT NULL"),
        ["from_stage", "to_stage"],
        "ratio",
        "budget_uuid",
        {"median_ratio": 0.5},
        F.count("*").alias("budget_count"),
        F.count_if("grown").alias("grown_count"),
    )


def build_month_end_snapshots(revisions: DataFrame, details: DataFrame) -> DataFrame:
    """Return the revision in effect at each month end, through the latest revision month overall.

    Only a month's last revision can be in effect, so revisions are first deduplicated to one row
    per budget and month. Each row is then forward-filled until the next revision.
    """
    dated_revisions = revisions.withColumn("month", month_of("created_date")).filter(
        "month IS NOT NULL"
    )
    latest_per_month = get_latest_records(
        dated_revisions, ["budget_uuid", "month"], "created_date", "uuid"
    )
    next_month = F.lead("month").over(
        Window.partitionBy("budget_uuid").orderBy("month")
    )
    last_month = F.coalesce(
        F.add_months(next_month, -1), dated_revisions.agg(F.max("month")).scalar()
    )
    validity_ranges = latest_per_month.withColumn("last_month", last_month).filter(
        is_live()
    )
    return (
        add_revision_totals(validity_ranges, details, "month", "last_month")
        .withColumn("covered", F.explode(month_sequence("month", "last_month")))
        .select(
            "budget_uuid",
            F.last_day("covered").alias("month_end"),
            "revision_uuid",
            "total",
            (F.col("covered") == F.col("month")).alias("revised"),
        )
    )


def s_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the rank, validity, stage, total and change of every system S budget revision."""
    return build_revision_history(*read_tables(spark, source_dir, *TABLES))


def s_revision_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report line-level changes between consecutive system S revisions."""
    return diff_revisions(
        *read_tables(spark, source_dir, "revisions", "revision_details")
    )


def s_editing_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report system S editing sessions with the net change in budget total for each."""
    return sessionize_revisions(
        *read_tables(spark, source_dir, "revisions", "revision_details")
    )


def budget_growth_by_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report median budget growth between consecutive planning stages."""
    return compute_stage_growth(*read_tables(spark, source_dir, *TABLES))


def month_end_budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the effective revision and total of every system S budget at each month end."""
    return build_month_end_snapshots(
        *read_tables(spark, source_dir, "revisions", "revision_details")
    )
