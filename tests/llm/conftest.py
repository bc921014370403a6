from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floorcost.plain_sql import build_statement
from tests.llm.made_up import DOCUMENT_SCHEMA, get_executed_plan


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """Return a factory that writes rows across ``files`` Parquet files and reads them back."""
    root = tmp_path_factory.mktemp("tables")

    def create_table(
        rows: Iterable[tuple], columns: str = DOCUMENT_SCHEMA, files: int = 1
    ) -> DataFrame:
        schema = StructType.fromDDL(columns)
        table_dir = root / uuid.uuid4().hex
        records = [dict(zip(schema.names, row)) for row in rows]
        table_dir.mkdir()
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                records[part::files], to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, table_dir / f"{part}.parquet")
        return spark.read.schema(schema).parquet(str(table_dir))

    return create_table


@pytest.fixture(scope="session")
def by_sql(sample_dir) -> Callable[[str], pa.Table]:
    """Run a query's reference SQL against the sample tables in DuckDB."""

    def run_query(query_name: str) -> pa.Table:
        with duckdb.connect() as connection:
            for view in ("documents", "benchmark"):
                connection.sql(
                    f"CREATE VIEW {view} AS FROM '{sample_dir}/{view}.parquet'"
                )
            return connection.sql(build_statement(query_name)).to_arrow_table()

    return run_query


@pytest.fixture
def built_in_only(monkeypatch) -> Callable[[DataFrame], DataFrame]:
    """Fail on Python UDFs or cross joins in the plan of any DataFrame written or passed in."""

    def check_plan(df: DataFrame) -> DataFrame:
        assert not re.search(
            "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", get_executed_plan(df)
        )
        return df

    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: original_init(self, check_plan(df)),
    )
    return check_plan
