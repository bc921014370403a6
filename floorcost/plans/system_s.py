"""System S: budgets stored as a series of revisions, with amounts in local currency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.dates import day_of, day_start
from floorcost.functions.money import (
    resolve_fx_rate,
    currency_code,
    or_zero,
    implied_fx_rate,
    unit_costs,
)
from floorcost.functions.text import is_numeric_category, normalize_s_category
from floorcost.operators.grouping import recency_key
from floorcost.operators.joins import lookup_join, union_by_name, bloom_prefilter
from floorcost.plans.sizes import SIZE, compute_project_sizes
from floorcost.sources import read_table, read_tables
from floorcost.sources.schemas import DELETED

TABLES = ("budgets", "revisions", "revision_details", "fx", "floors")


def is_live() -> Column:
    """Return true only when the soft-delete flag is false. A null flag is treated as deleted."""
    return F.col(DELETED).eqNullSafe(False)


def get_current_revisions(
    revisions: DataFrame, budgets: DataFrame | None = None
) -> DataFrame:
    """Return the latest revision's ``revision_uuid`` and ``sg_budget_date`` per ``budget_uuid``.

    If the latest revision is deleted, the budget is dropped with no fallback to an older one.
    If ``budgets`` is given, ``project_uuid`` is added in the same aggregation and budgets
    without a project are dropped.
    """
    df = revisions.select(
        "budget_uuid", recency_key("created_date", "uuid", DELETED).alias("newest")
    )
    project_cols = []
    if budgets is not None:
        project_cols = ["project_uuid"]
        df = union_by_name(
            df, budgets.select(F.col("uuid").alias("budget_uuid"), *project_cols)
        )
    return (
        df.groupBy("budget_uuid")
        .agg(*(F.max(name).alias(name) for name in ("newest", *project_cols)))
        .dropna()
        .select("budget_uuid", "newest.*", *project_cols)
        .filter(is_live())
        .select(
            "budget_uuid",
            F.col("uuid").alias("revision_uuid"),
            day_start("created_date").alias("sg_budget_date"),
            *project_cols,
        )
    )


def with_stage(revisions: DataFrame, iterations: DataFrame) -> DataFrame:
    """Add each revision's planning stage as ``stage_name``. Not used by the reports."""
    stages = iterations.selectExpr(
        "uuid AS budget_iteration_uuid", "stage_name"
    ).distinct()
    return lookup_join(revisions, stages, "budget_iteration_uuid", "left")


def filter_usable_details(details: DataFrame, per_line: bool) -> DataFrame:
    """Return non-deleted details, also excluding numeric categories if ``per_line`` is set."""
    live_details = details.filter(is_live())
    return (
        live_details.filter(~is_numeric_category("category"))
        if per_line
        else live_details
    )


def aggregate_details(
    details: DataFrame, group_cols: Sequence[str], per_line: bool
) -> DataFrame:
    """Sum usable details and return each positive ``budget`` with ``currency`` and implied ``rate``.

    If ``per_line`` is set, also group by raw category and description. These are normalized
    after aggregation, so two rows may have the same ``cpi`` and ``line_item``.
    """
    raw_cols, normalized_cols = [], []
    if per_line:
        raw_cols = ["category", "cost_description"]
        normalized_cols = [
            normalize_s_category("category").alias("cpi"),
            F.lower("cost_description").alias("line_item"),
        ]
    totals = (
        filter_usable_details(details, per_line)
        .groupBy(*group_cols, *raw_cols)
        .agg(
            F.max("currency").alias("currency"),
            F.sum("final_cost").alias("local"),
            F.sum("initial_cost").alias("reporting"),
        )
    )
    return totals.filter("local > 0").select(
        *group_cols,
        "currency",
        F.col("local").cast("double").alias("budget"),
        *normalized_cols,
        implied_fx_rate("local", "reporting").alias("rate"),
    )


def aggregate_current_details(
    current_revisions: DataFrame, details: DataFrame, per_line: bool
) -> DataFrame:
    """Aggregate the details of ``current_revisions``, reducing row count as early as possible.

    Aggregating per revision removes most rows, so it runs before the join. Aggregating per line
    removes few, so in that case older revisions are prefiltered out first.
    """
    if per_line:
        totals = aggregate_details(
            bloom_prefilter(details, current_revisions, "revision_uuid"),
            ["revision_uuid"],
            per_line,
        )
        detail_cols = [
            name for name in totals.columns if name not in current_revisions.columns
        ]
        return lookup_join(totals, current_revisions, "revision_uuid").select(
            *current_revisions.columns, *detail_cols
        )
    return aggregate_details(details, ["revision_uuid"], per_line).join(
        current_revisions, "revision_uuid"
    )


def get_max_daily_rates(fx: DataFrame) -> DataFrame:
    """Return the maximum non-null rate per currency and date."""
    non_null_rates = fx.filter("rate IS NOT NULL")
    return non_null_rates.groupBy("from_currency", "rate_date").agg(
        F.max("rate").alias("rate")
    )


def get_extreme_daily_rates(fx: DataFrame) -> DataFrame:
    """Return the min and max rate per currency and date, which preserves maximum unit costs.

    A null rate is treated as 1. A rate of 0 zeroes out a line, so it is kept only if no other exists.
    """
    nonzero_rate = F.nullif(F.coalesce("rate", F.lit(1.0)), F.lit(0.0))
    rate_bounds = F.array_distinct(
        F.array(or_zero(F.min(nonzero_rate)), or_zero(F.max(nonzero_rate)))
    )
    daily_rates = fx.groupBy("from_currency", "rate_date").agg(
        rate_bounds.alias("rate")
    )
    return daily_rates.withColumn("rate", F.explode("rate"))


def with_published_rate(amounts: DataFrame, fx: DataFrame) -> DataFrame:
    """Add ``currency_code`` and the budget date's ``published_rate``, one row per ``fx`` match."""
    published_rates = fx.select(
        "rate_date",
        F.col("from_currency").alias("currency_code"),
        F.col("rate").alias("published_rate"),
    )
    keyed_amounts = amounts.withColumns(
        {
            "rate_date": day_of("sg_budget_date"),
            "currency_code": currency_code("currency"),
        }
    )
    return lookup_join(
        keyed_amounts, published_rates, ["rate_date", "currency_code"], "left"
    ).drop("rate_date")


def build_unit_cost_lines(
    budgets: DataFrame,
    revisions: DataFrame,
    details: DataFrame,
    fx: DataFrame,
    floors: DataFrame,
    per_line: bool = True,
) -> DataFrame:
    """Return current budgets in the reporting currency, per square foot and per desk.

    Rows are lines if ``per_line`` is set, otherwise budget totals. Zero-value rows are dropped.
    """
    current_revisions = lookup_join(
        get_current_revisions(revisions, budgets),
        compute_project_sizes(floors),
        "project_uuid",
    )
    return compute_revision_unit_costs(current_revisions, details, fx, per_line)


def compute_revision_unit_costs(
    current_revisions: DataFrame,
    details: DataFrame,
    fx: DataFrame,
    per_line: bool,
    *passthrough_cols: str,
) -> DataFrame:
    """Compute unit costs for revisions with ``project_uuid``, ``SIZE`` and ``passthrough_cols``."""
    rate = resolve_fx_rate("rate", "published_rate")
    return (
        with_published_rate(
            aggregate_current_details(current_revisions, details, per_line), fx
        )
        .select(
            "budget_uuid",
            "project_uuid",
            *SIZE,
            *(("cpi", "line_item") if per_line else ()),
            rate.alias("sg_exchange_rate"),
            "sg_budget_date",
            *unit_costs(F.col("budget") * rate, "sg_budget"),
            F.col("currency").alias("sg_currency"),
            *passthrough_cols,
        )
        .filter("sg_budget_per_usf != 0")
    )


def s_latest_revision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current revision of each budget in system S."""
    return get_current_revisions(
        read_table(spark, source_dir, "revisions", extras=False)
    )


def s_revision_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum non-deleted lines by revision, category and description, with the implied rate."""
    details = read_table(spark, source_dir, "revision_details", extras=False)
    renames = {"cpi": "cpi_categories", "line_item": "cost_description"}
    return aggregate_details(
        details, ["revision_uuid"], per_line=True
    ).withColumnsRenamed(renames)


def s_revision_detail_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum non-deleted lines of all categories by revision, with the implied rate."""
    details = read_table(spark, source_dir, "revision_details", extras=False)
    return aggregate_details(details, ["revision_uuid"], per_line=False)


def s_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current system S lines in the reporting currency, per square foot and per desk."""
    lines = build_unit_cost_lines(
        *read_tables(spark, source_dir, *TABLES, extras=False)
    )
    renames = {"cpi": "sg_cpi", "line_item": "sg_line_item"}
    return lines.drop("budget_uuid").withColumnsRenamed(renames)


def s_lines_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current system S budget totals in the reporting currency, per square foot and desk."""
    tables = read_tables(spark, source_dir, *TABLES, extras=False)
    return build_unit_cost_lines(*tables, per_line=False).drop("budget_uuid")
