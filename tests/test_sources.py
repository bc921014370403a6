from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from floorcost.plans.reports import cpi_level, line_level, project_level
from floorcost.quality.validation import validate_sources
from floorcost.sources import SchemaError, read_stream, read_table
from floorcost.streaming.spend import stream_weekly_spend
from tests.comparing import run_reference_sql


def rewrite_source_table(source_dir: str, table: str, transform) -> None:
    path = f"{source_dir}/{table}.parquet"
    pq.write_table(transform(pq.read_table(path)), path)


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_schema_error_lists_all_missing_and_mistyped_columns(spark, sources, read):
    source_dir = sources()
    rewrite_source_table(
        source_dir,
        "fx",
        lambda _: pa.table({"from_currency": ["EUR"], "rate": ["1.1"]}),
    )
    with pytest.raises(
        SchemaError, match="fx: rate_date is missing; rate is string, expected double"
    ):
        read(spark, source_dir, "fx")
