"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from floorcost import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 9

Item = TypeVar("Item")
Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="floorcost-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/floorcost-{app_id}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, or a unique path for a one-off run."""
    return f"{output_dir}/{name}" if output_dir else new_folder(spark, name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back.

    Unlike ``DataFrame.checkpoint``, this gives the optimizer accurate size statistics for join
    planning and allows column pruning downstream. The files are deleted on application exit.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "step")
    rows.write.parquet(path)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result with the given global aggregate metrics."""
    materialized_df = materialize(rows)
    metrics_df = materialized_df.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialized_df, metrics_df.first().asDict()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so that micro-batches do not leak files."""
    spark = rows.sparkSession
    path = new_folder(spark, "batch")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
