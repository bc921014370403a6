"""Batch and streaming readers for the source tables, using declared schemas."""

from floorcost.sources.schemas import SchemaError, schema_of
from floorcost.sources.streams import read_stream
from floorcost.sources.tables import ReportSources, read_table, read_tables

__all__ = [
    "ReportSources",
    "SchemaError",
    "read_stream",
    "read_table",
    "read_tables",
    "schema_of",
]
