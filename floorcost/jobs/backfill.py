"""Backfill point-in-time snapshots of the category report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost import files
from floorcost.functions.dates import midnight
from floorcost.operators.joins import union_by_name
from floorcost.plans.reports import build_category_report, build_line_report
from floorcost.sinks import SnapshotTable
from floorcost.sources import ReportSources
from floorcost.workspace import output_folder, run_concurrently

YEAR_STARTS = (date(2022, 1, 1), date(2023, 1, 1), date(2024, 1, 1))

# Arrival time column for each source. The other tables have none and are used unfiltered.
ARRIVAL_TIME_COLUMNS = {
    "a_budgets": "submitted_date",
    "job_costs": "synced_at",
    "revisions": "synced_at",
    "revision_details": "synced_at",
}


def filter_sources_as_of(sources: ReportSources, as_of: date) -> ReportSources:
    """Drop source rows whose arrival time is null, or at or after the start of ``as_of``."""
    filtered_tables = {
        table: getattr(sources, table).filter(F.col(column) < midnight(as_of))
        for table, column in ARRIVAL_TIME_COLUMNS.items()
    }
    return replace(sources, **filtered_tables)


def _get_snapshot_table(
    spark: SparkSession, path: str, as_of: date | str
) -> SnapshotTable:
    return SnapshotTable(spark, f"{path}/as_of={as_of}")


def _read_with_as_of(table: SnapshotTable, as_of: date | str) -> DataFrame:
    return table.read().select(midnight(as_of).cast("date").alias("as_of"), "*")


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read all completed snapshot partitions under ``path``, regardless of which run wrote them."""
    as_of_dates = [
        folder.rpartition("=")[2] for folder in files.glob(spark, path, "as_of=*")
    ]
    tables = {as_of: _get_snapshot_table(spark, path, as_of) for as_of in as_of_dates}
    snapshots = [
        _read_with_as_of(table, as_of)
        for as_of, table in tables.items()
        if table.exists()
    ]
    if not snapshots:
        raise FileNotFoundError(f"nothing has been written to {path} yet")
    return union_by_name(*snapshots)


def cpi_level_as_of(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of_dates: Sequence[date] = YEAR_STARTS,
    overwrite: bool = False,
) -> DataFrame:
    """Backfill and return a category report snapshot for each date in ``as_of_dates``.

    Each date is written to its own ``as_of=DATE`` partition. Completed partitions are skipped so an
    interrupted run can resume; set ``overwrite`` to rebuild them. Other dates are left unchanged.
    """
    sources = ReportSources.read(spark, source_dir, extras=True)
    path = output_folder(spark, output_dir, "cpi_level_as_of")

    def backfill_partition(as_of: date) -> DataFrame:
        table = _get_snapshot_table(spark, path, as_of)
        if overwrite or not table.exists():
            table.replace(
                build_category_report(
                    build_line_report(filter_sources_as_of(sources, as_of))
                )
            )
        return _read_with_as_of(table, as_of)

    return union_by_name(
        *run_concurrently(spark, backfill_partition, sorted(set(as_of_dates)))
    )
