"""Batch readers. Each table is a file or directory named ``NAME.parquet`` in the source directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from floorcost.sources.layouts import validate_file_schemas
from floorcost.sources.schemas import SchemaError, conform, schema_of
from floorcost.workspace import run_concurrently


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, source_dir: str, table: str, extras: bool = True
) -> DataFrame:
    """Read one table with its declared schema, failing fast if any file does not match it.

    Files are listed eagerly, so every plan built on the result reads only the validated files.
    """
    path = table_path(source_dir, table)
    schema = schema_of(table, extras)
    df = spark.read.schema(schema).parquet(path)
    if not (input_files := df.inputFiles()):
        raise SchemaError(f"{table}: {path} holds no files")
    validate_file_schemas(spark, table, path, input_files, schema)
    return df


def read_tables(
    spark: SparkSession, source_dir: str, *tables: str, extras: bool = True
) -> list[DataFrame]:
    """Call ``read_table`` for several tables, listing and validating their files concurrently."""
    return run_concurrently(
        spark, lambda table: read_table(spark, source_dir, table, extras), tables
    )


@dataclass(frozen=True)
class ReportSources:
    """A snapshot of the eight source tables used by the comparison reports."""

    a_budgets: DataFrame
    job_costs: DataFrame
    budgets: DataFrame
    revisions: DataFrame
    revision_details: DataFrame
    fx: DataFrame
    projects: DataFrame
    floors: DataFrame

    @classmethod
    def table_names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def read(
        cls, spark: SparkSession, source_dir: str, extras: bool = False
    ) -> ReportSources:
        """Read and validate all eight tables from a source directory."""
        return cls(*read_tables(spark, source_dir, *cls.table_names(), extras=extras))

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        table_mapping: Mapping[str, str] | None = None,
        column_mapping: Mapping[str, str] | None = None,
        extras: bool = False,
    ) -> ReportSources:
        """Read from catalog tables or views, whose amounts may be of any numeric type.

        ``table_mapping`` overrides table names, as in ``{"fx": "finance.rates"}``, and
        ``column_mapping`` overrides column names, as in ``{"fx.rate_date": "date"}``.
        """
        tables = {}
        for table in cls.table_names():
            catalog_table = (table_mapping or {}).get(table, table)
            if not spark.catalog.tableExists(catalog_table):
                raise SchemaError(f"{table}: there is no table {catalog_table}")
            df = spark.table(catalog_table)
            schema = schema_of(table, extras)
            tables[table] = conform(table, df, schema, column_mapping or {})
        return cls(**tables)
