"""Streaming readers that pick up a source table's files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorcost import files
from floorcost.sources.layouts import validate_file_schemas
from floorcost.sources.schemas import schema_of
from floorcost.sources.tables import table_path

# By default Spark skips files over a week older than the latest, but late loads must be processed.
MAX_FILE_AGE = "36500d"


class FileStreamSource:
    """A streaming file source for one table. Its directory may initially be empty."""

    def __init__(self, spark: SparkSession, source_dir: str, table: str):
        self.spark = spark
        self.source_dir = source_dir
        self.table = table
        self.path = table_path(source_dir, table)
        self.declared = schema_of(table)
        self._checked: set[str] = set()

    def check_new_files(self) -> None:
        """Raise a ``SchemaError`` if a file added since the last call does not match the schema."""
        current_files = set(
            self.spark.read.schema(self.declared).parquet(self.path).inputFiles()
        )
        new_files = sorted(current_files - self._checked)
        validate_file_schemas(
            self.spark, self.table, self.path, new_files, self.declared
        )
        self._checked = current_files

    def read(self, files_per_batch: int | None = None) -> DataFrame:
        self.check_new_files()
        reader = self.spark.readStream.schema(self.declared).option(
            "maxFileAge", MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a directory or a glob, so match a single file with a glob.
        pattern = f"{self.source_dir}/{{{self.table}.parquet}}"
        return reader.parquet(
            self.path if files.is_folder(self.spark, self.path) else pattern
        )


def read_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table with its declared schema, after validating its existing files."""
    return FileStreamSource(spark, source_dir, table).read(files_per_batch)
