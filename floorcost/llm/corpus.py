"""Document keys, and helpers for checkpointing and joining per-document results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.operators.joins import lookup_join
from floorcost.workspace import materialize

DOCUMENT_KEYS = ["doc_id", "text_hash"]

# Assumes a few numeric columns per row, or tens of megabytes in total.
MAX_BROADCAST_ROWS = 1_000_000

# Neither setting affects results.
CHECKPOINT_CONF = {
    # Once a step is checkpointed, its shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Stream input that is already sorted by key through a sort aggregate instead of buffering it.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def with_document_keys(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``DOCUMENT_KEYS``, ``text`` (with nulls as empty strings) and ``extra_cols``."""
    text = F.coalesce("text", F.lit(""))
    text_hash = F.xxhash64(text).alias("text_hash")
    return documents.select("doc_id", text_hash, text.alias("text"), *extra_cols)


def document_sort_key(*extra_cols: str) -> Column:
    """Build a struct of ``DOCUMENT_KEYS`` and ``extra_cols`` that sorts by id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEYS, *extra_cols)


def join_on_document_keys(
    documents: DataFrame, lookup: DataFrame, how: str
) -> DataFrame:
    """Join null-safely on ``DOCUMENT_KEYS``, nesting the original columns under ``document``."""
    wrapped = with_document_keys(documents, F.struct("*").alias("document")).drop(
        "text"
    )
    return lookup_join(wrapped, lookup, DOCUMENT_KEYS, how, nulls_match=True)


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the documents with ``excluded`` on ``DOCUMENT_KEYS``, preserving their columns."""
    return join_on_document_keys(
        documents, checkpoint_lookup_table(excluded.select(DOCUMENT_KEYS)), "anti"
    ).select("document.*")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it is computed once and survives executor loss."""
    with configured(df.sparkSession, CHECKPOINT_CONF):
        return materialize(df)


def checkpoint_lookup_table(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Checkpoint a narrow lookup table and add a broadcast hint if it is small enough.

    If ``weight`` is given, each row counts as that many rows, to account for array columns.
    """
    checkpointed = checkpoint(df)
    size = (
        checkpointed.count()
        if weight is None
        else checkpointed.agg(F.sum(weight)).first()[0] or 0
    )
    return F.broadcast(checkpointed) if size <= MAX_BROADCAST_ROWS else checkpointed
