"""Source table scans as the reports use them: validated and pruned to the required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorcost.sources.tables import read_table


def scan_a_budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the line items of all budgets submitted to system A."""
    return read_table(spark, source_dir, "a_budgets", extras=False)


def scan_job_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the cost entries from system W."""
    return read_table(spark, source_dir, "job_costs", extras=False)


def scan_budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the system S budgets and their project keys."""
    return read_table(spark, source_dir, "budgets", extras=False)


def scan_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the revisions (saved versions) of the system S budgets."""
    return read_table(spark, source_dir, "revisions", extras=False)


def scan_revision_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the line items of all revisions in system S."""
    return read_table(spark, source_dir, "revision_details", extras=False)


def scan_fx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the published daily exchange rates."""
    return read_table(spark, source_dir, "fx", extras=False)


def scan_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the UUID and short code of each project."""
    return read_table(spark, source_dir, "projects", extras=False)


def scan_floors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the area and desk count of each floor."""
    return read_table(spark, source_dir, "floors", extras=False)
