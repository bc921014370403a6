"""Incrementally refresh the stored category report from system S changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.jobs.merge import changed_lines, overlay, unchanged_lines
from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.plans.reports import build_category_report, build_line_report
from floorcost.plans.system_a import get_latest_submissions
from floorcost.sinks import KeyedTable
from floorcost.sources import ReportSources, read_table
from floorcost.workspace import materialize, output_folder


def _filter_by_keys(
    df: DataFrame, join_key: str, keys: DataFrame, how: str = "semi"
) -> DataFrame:
    return lookup_join(df, keys.toDF(join_key).distinct(), join_key, how)


def find_affected_projects(sources: ReportSources, changes: DataFrame) -> DataFrame:
    """Return projects whose revisions contained a changed line before or after any change."""
    original_lines = _filter_by_keys(
        sources.revision_details, "detail_id", changes.select("detail_id")
    )
    revisions = _filter_by_keys(
        sources.revisions,
        "uuid",
        union_by_name(changes, original_lines).select("revision_uuid"),
    )
    budgets = _filter_by_keys(sources.budgets, "uuid", revisions.select("budget_uuid"))
    return budgets.select("project_uuid").dropna().distinct()


def get_project_keys(sources: ReportSources, projects: DataFrame) -> DataFrame:
    """Return the code, budget and revision keys for ``projects``, with one row per revision."""
    project_budgets = _filter_by_keys(sources.budgets, "project_uuid", projects)
    budgets = project_budgets.withColumnRenamed("uuid", "budget_uuid")
    codes = sources.projects.selectExpr("uuid AS project_uuid", "id AS code")
    revisions = sources.revisions.selectExpr("uuid AS revision_uuid", "budget_uuid")
    return lookup_join(
        revisions, lookup_join(budgets, codes, "project_uuid", "left"), "budget_uuid"
    )


def filter_sources_by_keys(sources: ReportSources, keys: DataFrame) -> ReportSources:
    """Filter the sources to the rows needed for the ``keys`` returned by ``get_project_keys``."""
    project_uuids, project_codes, revision_uuids = map(
        keys.select, ("project_uuid", "code", "revision_uuid")
    )
    # If a submission is the latest for another project code, its rows under the selected codes are
    # also current. Keep one placeholder row per other code to identify that submission. These rows
    # match no project and produce no report lines.
    other_submissions = _filter_by_keys(
        get_latest_submissions(sources.a_budgets), "project_code", project_codes, "anti"
    )
    return replace(
        sources,
        a_budgets=union_by_name(
            _filter_by_keys(sources.a_budgets, "project_code", project_codes),
            other_submissions,
        ),
        job_costs=_filter_by_keys(sources.job_costs, "project_id", project_codes),
        budgets=_filter_by_keys(sources.budgets, "project_uuid", project_uuids),
        revisions=_filter_by_keys(sources.revisions, "uuid", revision_uuids),
        revision_details=_filter_by_keys(
            sources.revision_details, "revision_uuid", revision_uuids
        ),
        projects=_filter_by_keys(sources.projects, "uuid", project_uuids),
        floors=_filter_by_keys(sources.floors, "project_uuid", project_uuids),
    )


def refresh(table: KeyedTable, sources: ReportSources, changes: DataFrame) -> None:
    """Recompute the affected projects and replace all their stored rows in a single upsert."""
    # Materialize the keys so Spark knows their size and can broadcast small sets to avoid a shuffle.
    keys = materialize(
        get_project_keys(sources, find_affected_projects(sources, changes))
    )
    affected_sources = filter_sources_by_keys(sources, keys)
    details = overlay(
        unchanged_lines(affected_sources.revision_details), changed_lines(changes)
    )
    updated_rows = build_category_report(
        build_line_report(replace(affected_sources, revision_details=details))
    )
    stale_rows = table.read(only=keys.select("project_uuid").distinct())
    table.upsert(updated_rows.withColumn("refreshed", F.lit(True)), remove=stale_rows)


def refresh_cpi_level(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored category report, recomputing only affected projects."""
    sources = ReportSources.read(spark, source_dir, extras=True)
    changes = read_table(spark, source_dir, "detail_changes")
    path = output_folder(spark, output_dir, "cpi_level_refreshed")
    table = KeyedTable(spark, path, ["project_uuid", "cpi"])
    if not table.exists():
        table.replace(
            build_category_report(build_line_report(sources)).withColumn(
                "refreshed", F.lit(False)
            )
        )
    refresh(table, sources, changes)
    return table.read()
