"""Data quality checks on source keys and references, with quarantine of failing rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.sinks import SnapshotTable
from floorcost.sources import read_tables
from floorcost.sources.schemas import STATE_TABLES
from floorcost.workspace import output_folder, run_concurrently

# A rule takes the DataFrame to validate and all tables by name, and returns the violating rows.
Rule = Callable[[DataFrame, Mapping[str, DataFrame]], DataFrame]


def foreign_key_rule(column: str, parent_table: str, parent_key: str) -> Rule:
    """Build a rule that flags rows whose ``column`` is null or has no match in ``parent_table``."""

    def find_violations(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        parent_keys = (
            tables[parent_table].select(F.col(parent_key).alias(column)).distinct()
        )
        return lookup_join(df, parent_keys, column, "anti")

    return find_violations


def check_rule(condition: str) -> Rule:
    """Build a rule that flags rows where the SQL ``condition`` is false or null."""
    return lambda df, _: df.filter(f"({condition}) IS NOT TRUE")


def unique_key_rule(*key_columns: str) -> Rule:
    """Build a rule that flags duplicates: all but the first row per key, ordered by all columns."""

    def find_violations(df: DataFrame, _: Mapping[str, DataFrame]) -> DataFrame:
        first_per_key = df.groupBy(*key_columns).agg(
            F.min(F.struct(*df.columns)).alias("first")
        )
        return df.exceptAll(first_per_key.select("first.*"))

    return find_violations


RULES: dict[str, dict[str, Rule]] = {
    "projects": {"repeated_key": unique_key_rule("id")},
    "floors": {
        "unknown_project": foreign_key_rule("project_uuid", "projects", "uuid"),
        "no_area": check_rule("floor_usf > 0"),
    },
    "a_budgets": {
        "unknown_project": foreign_key_rule("project_code", "projects", "id"),
        "no_date": check_rule("submitted_date IS NOT NULL"),
    },
    "job_costs": {"unknown_project": foreign_key_rule("project_id", "projects", "id")},
    "budgets": {
        "unknown_project": foreign_key_rule("project_uuid", "projects", "uuid")
    },
    "revisions": {
        "unknown_budget": foreign_key_rule("budget_uuid", "budgets", "uuid"),
        "unknown_iteration": foreign_key_rule(
            "budget_iteration_uuid", "budget_iterations", "uuid"
        ),
        "no_date": check_rule("created_date IS NOT NULL"),
    },
    "revision_details": {
        "unknown_revision": foreign_key_rule("revision_uuid", "revisions", "uuid")
    },
    "budget_iterations": {"repeated_key": unique_key_rule("uuid")},
    "fx": {"repeated_key": unique_key_rule("rate_date", "from_currency")},
}


def find_failing_rows(source: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows of a source that fail validation, once per violated ``rule``."""
    df = tables[source]
    rules = RULES[source].items()
    return union_by_name(
        *(rule(df, tables).withColumn("rule", F.lit(name)) for name, rule in rules)
    )


def count_violations(
    source: str, source_df: DataFrame, failing_df: DataFrame
) -> DataFrame:
    """Return one row of counts per rule of a source, including rules with no violations."""
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(F.col("rule") == name).alias("bad_rows"),
        )
        for name in RULES[source]
    ]
    counts_df = failing_df.agg(F.array(*rule_counts).alias("rules")).select(
        F.inline("rules")
    )
    checked_count = source_df.agg(F.count("*")).scalar().alias("checked_rows")
    return counts_df.select(
        F.lit(source).alias("source"), "rule", checked_count, "bad_rows"
    )


def validate_sources(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate keys and references, quarantine failing rows per source, and count them by rule."""
    tables = dict(zip(STATE_TABLES, read_tables(spark, source_dir, *STATE_TABLES)))
    quarantine_dir = output_folder(spark, output_dir, "quarantine")

    def validate_source(source: str) -> DataFrame:
        quarantine_table = SnapshotTable(spark, f"{quarantine_dir}/{source}")
        quarantine_table.replace(find_failing_rows(source, tables))
        return count_violations(source, tables[source], quarantine_table.read())

    return union_by_name(*run_concurrently(spark, validate_source, RULES))
