"""The three comparison reports: by budget line, by cost category and by project.

Amounts are reported per usable square foot and per desk, along with the project's total area and
desk count, so a BI tool can compute any floor's share with one multiplication. Columns prefixed
with ``at_`` come from system A, ``sg_`` from system S and ``jcr_`` from system W.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.operators.joins import union_by_name
from floorcost.plans import system_w
from floorcost.plans.comparison import (
    A_VARIANT_KEYS,
    LINE_ITEM_KEYS,
    S_UNIT_COSTS,
    S_VARIANT_KEYS,
    Comparison,
)
from floorcost.plans.gathering import ProjectLookups
from floorcost.plans.sizes import SIZE
from floorcost.sinks import PublishedTable
from floorcost.sources import ReportSources
from floorcost.workspace import output_folder

LINE_KEY = ("project_uuid", *LINE_ITEM_KEYS, *A_VARIANT_KEYS, *S_VARIANT_KEYS)
A_UNIT_COSTS = ("at_budget_line_per_usf", "at_budget_line_per_desk")
UNIT_COSTS = (*A_UNIT_COSTS, *S_UNIT_COSTS, *system_w.UNIT_COSTS)

# The line report uses different column names for system S unit costs.
LINE_COLUMN_RENAMES = {name: name.replace("sg_", "sg_cpi_") for name in S_UNIT_COSTS}

A_COLUMNS = ("at_sign_date", *A_UNIT_COSTS, "at_currency")
S_COLUMNS = ("sg_budget_date", *S_UNIT_COSTS, "sg_currency")
DETAIL_COLUMNS = (*A_COLUMNS, *S_COLUMNS, *system_w.UNIT_COSTS)
SUMMARY_COLUMNS = (*A_COLUMNS, *SIZE, *S_COLUMNS, *system_w.UNIT_COSTS)


def _summary_aggregates(agg_func: Callable[[str], Column]) -> list[Column]:
    """Aggregate unit costs into ``_total`` columns with ``agg_func``, and the rest with ``max``."""
    return [
        (
            agg_func(name).alias(f"{name}_total")
            if name in UNIT_COSTS
            else F.max(name).alias(name)
        )
        for name in SUMMARY_COLUMNS
    ]


def build_line_report(
    sources: ReportSources,
    w_lines: DataFrame | None = None,
    a_lines: DataFrame | None = None,
    lookups: ProjectLookups | None = None,
) -> DataFrame:
    """Return one row per ``LINE_KEY`` with the maximum of each measure; see ``Comparison``."""
    detail = Comparison(
        sources, w_lines=w_lines, a_lines=a_lines, owners=lookups
    ).detail()
    columns = ("project_uuid", *SIZE, *LINE_ITEM_KEYS, *DETAIL_COLUMNS)
    return detail.select(*columns).withColumnsRenamed(LINE_COLUMN_RENAMES)


def build_category_report(line_report: DataFrame) -> DataFrame:
    """Sum the line report per project and category.

    This inherits two limitations of the line report, which the ``quality`` jobs measure: only the
    maximum amount per key is included, and a line with several dates is counted once per date.
    """
    line_report = line_report.withColumnsRenamed(
        {alias: name for name, alias in LINE_COLUMN_RENAMES.items()}
    )
    return line_report.groupBy("project_uuid", "cpi").agg(*_summary_aggregates(F.sum))


def build_project_report(
    sources: ReportSources,
    line_report: DataFrame | None = None,
    lookups: ProjectLookups | None = None,
) -> DataFrame:
    """Return one row per project; ``_total`` columns hold the maximum line or budget, not a sum.

    A maximum doesn't depend on how rows are matched, so the systems are unioned without a join.
    Pass an existing ``line_report`` to avoid rescanning systems A and W.
    """
    comparison = Comparison(sources, per_line=False, owners=lookups)
    if line_report is None:
        combined = comparison.unmatched()
    else:
        a_and_w = line_report.select(
            "project_uuid", *SIZE, *A_COLUMNS, *system_w.UNIT_COSTS
        )
        combined = union_by_name(a_and_w, comparison.s_rows)
    return combined.groupBy("project_uuid").agg(*_summary_aggregates(F.max))


def _publish(
    report: DataFrame, table_name: str, output_dir: str | None, view: str | None
) -> DataFrame:
    """Overwrite ``table_name`` with ``report`` and replace the catalog ``view``, if given."""
    spark = report.sparkSession
    table = PublishedTable(spark, output_folder(spark, output_dir, table_name))
    table.replace(report)
    if view:
        table.expose(view)
    return table.read()


def line_level(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Publish the line-level comparison of both budgets and job costs; return it sorted by project."""
    report = build_line_report(ReportSources.read(spark, source_dir))
    # Sort after writing so Spark doesn't recompute the joins to sample the sort keys.
    return _publish(report, "line_level", output_dir, view).orderBy(*LINE_KEY)


def cpi_level(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Publish the comparison summed per project and cost category."""
    report = build_category_report(
        build_line_report(ReportSources.read(spark, source_dir))
    )
    return _publish(report, "cpi_level", output_dir, view)


def project_level(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Publish one row per project with each system's maximum values."""
    report = build_project_report(ReportSources.read(spark, source_dir))
    return _publish(report, "project_level", output_dir, view)
