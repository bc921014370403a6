"""Per-file schema validation for source tables.

Spark reads a column missing from a file as null, and even schema merging hides the problem if
other files have the column.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorcost import files
from floorcost.sources.schemas import SchemaError, check_schema
from floorcost.workspace import run_concurrently

FOOTERS_PER_TASK = 500


def validate_file_schemas(
    spark: SparkSession,
    table: str,
    base_path: str,
    uris: Sequence[str],
    expected_schema: StructType,
) -> None:
    """Raise a ``SchemaError`` if any file in ``uris`` does not match ``expected_schema``.

    The executors read all Parquet footers and group the files by schema. One file per group is
    then validated with Spark.
    """
    options = {"basePath": base_path} if files.is_folder(spark, base_path) else {}

    def validate_file(uri: str) -> None:
        path = files.from_uri(spark, uri)
        actual_schema = (
            spark.read.options(**options).parquet(files.escape_glob(path)).schema
        )
        try:
            check_schema(table, actual_schema, expected_schema)
        except SchemaError as error:
            raise SchemaError(f"{error} (in {path})") from None

    run_concurrently(
        spark,
        validate_file,
        _sample_file_per_schema(spark, uris) if len(uris) > 1 else uris,
    )


def _sample_file_per_schema(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    def fingerprint_schema(uri: str) -> str:
        try:
            filesystem, path = pyarrow.fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )
            parquet_schema = pq.read_metadata(path, filesystem=filesystem).schema
        except (OSError, pa.ArrowException):
            # Give a file that PyArrow cannot open a unique fingerprint, so Spark validates it.
            return uri
        return repr(
            [
                (col.path, col.physical_type, str(col.logical_type))
                for col in parquet_schema
            ]
        )

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout", pa.array(map(fingerprint_schema, batch["path"].to_pylist()))
            )

    paths_df = spark.createDataFrame(pa.table({"path": list(uris)}))
    fingerprints_df = paths_df.repartition(
        len(uris) // FOOTERS_PER_TASK + 1
    ).mapInArrow(read_footers, "path string, layout string")
    return [
        path
        for _, path in fingerprints_df.groupBy("layout").agg(F.min("path")).collect()
    ]
