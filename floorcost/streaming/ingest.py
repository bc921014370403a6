"""Exactly-once ingestion of job-cost entries into plain Parquet tables partitioned by month."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost import files
from floorcost.functions.dates import month_of
from floorcost.functions.money import total
from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.sources import schema_of
from floorcost.streaming.runner import Pace, StreamRun
from floorcost.workspace import run_concurrently

ENTRY_SCHEMA = schema_of("job_costs").add("status", "string").add("month", "date")

# The job's two output tables and the filter that routes entries to each.
ZONE_FILTERS = {"landing": "status = 'accepted'", "quarantine": "status != 'accepted'"}

# The value Spark uses for null in a partition directory name.
NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def classify(entries: DataFrame) -> DataFrame:
    """Add each entry's validation ``status`` and the ``month`` partition column."""
    status = (
        F.when(F.isnull("project_id"), "no_project")
        .when(F.isnull("posted_at"), "no_date")
        .otherwise("accepted")
    )
    return entries.withColumns({"status": status, "month": month_of("posted_at")})


def read_duplicate_candidates(entries: DataFrame, path: str) -> DataFrame | None:
    """Return stored rows that could duplicate ``entries``, or ``None`` if no partition matches.

    A duplicate has the same month and load time as its original, which allows partition pruning
    and data skipping based on Parquet file statistics.
    """
    spark = entries.sparkSession
    partitions = {
        subdir.rpartition("=")[2]: subdir
        for subdir in files.glob(spark, path, "month=*")
    }
    if not partitions:
        return None
    synced_at = F.col("synced_at")
    months, has_null_synced_at, *time_bounds = entries.agg(
        F.collect_set(
            F.coalesce(F.col("month").cast("string"), F.lit(NULL_MONTH_PARTITION))
        ),
        F.max(synced_at.isNull()),
        F.min(synced_at).cast("string"),
        F.max(synced_at).cast("string"),
    ).first()
    matching_paths = [partitions[month] for month in months if month in partitions]
    if not matching_paths:
        return None
    in_time_range = synced_at.between(
        *(F.lit(bound).cast("timestamp_ntz") for bound in time_bounds)
    )
    existing_entries = (
        spark.read.schema(ENTRY_SCHEMA)
        .option("basePath", path)
        .parquet(*matching_paths)
    )
    return existing_entries.filter(
        in_time_range | (synced_at.isNull() & F.lit(has_null_synced_at))
    )


def append_new_entries(entries: DataFrame, path: str) -> None:
    """Deduplicate ``entries`` and append those not already in the table.

    Deduplicating against the target table avoids unbounded streaming state, and a batch replayed
    after a restart appends only the entries that were not yet written.
    """
    new_entries = entries.distinct()
    existing_entries = read_duplicate_candidates(entries, path)
    if existing_entries is not None:
        new_entries = lookup_join(
            new_entries, existing_entries, new_entries.columns, "anti", nulls_match=True
        )
    (
        # Rebalancing keeps the file count per month low while still splitting a skewed month.
        new_entries.hint("rebalance", "month")
        .write.partitionBy("month")
        # Use a unique staging directory to avoid committing files left behind by a killed write.
        .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        .parquet(path, mode="append")
    )


def stream_ingest_job_costs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest cost entries exactly once by month, quarantine invalid ones, and count both."""
    run = StreamRun(spark, source_dir, output_dir, "job_cost_intake", pace)
    filters = {
        f"{run.folder}/{zone}": condition for zone, condition in ZONE_FILTERS.items()
    }

    def process_batch(entries: DataFrame, _: int) -> None:
        run_concurrently(
            spark,
            lambda path: append_new_entries(entries.filter(filters[path]), path),
            filters,
        )

    run.consume(classify(run.read("job_costs")), process_batch)
    written_df = union_by_name(
        *(spark.read.schema(ENTRY_SCHEMA).parquet(path) for path in filters)
    )
    return written_df.groupBy("status", "month").agg(
        F.count("*").alias("entries"), total("total_paid_amount").alias("paid")
    )
