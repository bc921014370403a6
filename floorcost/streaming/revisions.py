"""Streaming jobs for system S revisions, their lines and the line change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.functions.money import or_zero, total
from floorcost.jobs.merge import (
    changed_lines,
    not_yet_applied,
    overlay,
    unchanged_lines,
)
from floorcost.operators.grouping import recency_key
from floorcost.operators.joins import lookup_join, union_by_name
from floorcost.plans.system_s import is_live
from floorcost.sources import read_table
from floorcost.sources.schemas import DELETED
from floorcost.streaming.runner import Pace, StreamRun
from floorcost.workspace import held

LATENESS_THRESHOLD = timedelta(hours=24)

LINE_STATE = (
    "detail_id",
    "revision_uuid",
    "final_cost",
    "initial_cost",
    DELETED,
    "last_change_id",
)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each budget's latest revision, whether it is live, and the budget's revision count."""
    latest = F.max(recency_key("created_date", "uuid", "live"))
    by_budget = revisions.withColumn("live", is_live()).groupBy("budget_uuid")
    return by_budget.agg(
        latest["uuid"].alias("revision_uuid"),
        latest["created_date"].alias("created_date"),
        latest["live"].alias("live"),
        F.count("*").alias("revision_count"),
    )


def compute_live_totals(lines: DataFrame) -> DataFrame:
    """Count live lines and sum their final and initial costs, for each revision that has any."""
    return (
        lines.filter(is_live())
        .groupBy("revision_uuid")
        .agg(
            F.count("*").alias("live_lines"),
            total("final_cost").alias("final_total"),
            total("initial_cost").alias("initial_total"),
        )
    )


def _merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("revision_uuid").agg(
        F.sum("live_lines").alias("live_lines"),
        total("final_total").alias("final_total"),
        total("initial_total").alias("initial_total"),
        F.max("batch").alias("batch"),
    )


def compute_on_time_totals(revisions: DataFrame, line_loads: DataFrame) -> DataFrame:
    """Add the count and total of lines loaded within ``LATENESS_THRESHOLD`` of their revision."""
    on_time_totals = (
        lookup_join(
            line_loads, revisions.select("revision_uuid", "synced_at"), "revision_uuid"
        )
        .filter(
            F.abs(F.col("loaded_at") - F.col("synced_at")) <= F.lit(LATENESS_THRESHOLD)
        )
        .groupBy("revision_uuid")
        .agg(
            F.sum("lines").alias("timely_lines"), total("amount").alias("timely_total")
        )
    )
    zero_filled_columns = {
        name: or_zero(name) for name in ("timely_lines", "timely_total")
    }
    return revisions.join(on_time_totals, "revision_uuid", "left").withColumns(
        zero_filled_columns
    )


def stream_latest_revision(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track each budget's latest revision as revisions arrive out of order."""
    run = StreamRun(spark, source_dir, output_dir, "latest_revision", pace)
    table = run.table("budgets", ["budget_uuid"])
    run.consume(
        get_latest_revisions(run.read("revisions")),
        lambda batch_df, _: table.upsert(batch_df),
    )
    return table.read()


def stream_revision_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally maintain each revision's live totals as lines are updated, moved or deleted.

    The first batch stores the state of every line. Later batches look up only the changed lines
    and apply the deltas to the totals of each line's previous and new revision.
    """
    run = StreamRun(spark, source_dir, output_dir, "revision_totals", pace)
    base_lines = unchanged_lines(read_table(spark, source_dir, "revision_details"))
    lines_table = run.table("lines", ["detail_id"])
    totals_table = run.table("totals", ["revision_uuid"])

    # Lines are committed last to keep replays idempotent. Until then, a replayed batch computes
    # the same deltas and skips the totals that already carry its batch ID.
    def process_batch(changes: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("long")
        if not lines_table.exists():
            current_lines = overlay(base_lines, changed_lines(changes)).select(
                *LINE_STATE
            )
            totals_table.replace(
                compute_live_totals(current_lines).withColumn("batch", batch_id_col)
            )
            lines_table.replace(current_lines)
            return
        previous_lines = lines_table.read(only=changes.select("detail_id"))
        with held(
            not_yet_applied(previous_lines, changes).select(*LINE_STATE)
        ) as updated_lines:
            retractions = compute_live_totals(
                lookup_join(previous_lines, updated_lines, "detail_id", "semi")
            )
            retractions = retractions.withColumns(
                {name: -F.col(name) for name in retractions.columns[1:]}
            )
            with held(
                union_by_name(retractions, compute_live_totals(updated_lines))
            ) as deltas:
                affected_keys = deltas.select("revision_uuid")
                totals = _merge_partial_totals(
                    union_by_name(totals_table.read(only=affected_keys), deltas)
                )
                updates = totals.filter(
                    ~F.col("batch").eqNullSafe(batch_id_col)
                ).withColumn("batch", batch_id_col)
                totals_table.upsert(updates.filter("live_lines > 0"), remove=updates)
            lines_table.upsert(updated_lines)

    run.consume(run.read("detail_changes"), process_batch)
    return totals_table.read().drop("batch")


def stream_revision_arrivals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join streamed revisions and lines, totaling the lines loaded within a day of each revision.

    Either side may arrive arbitrarily late. A stream-stream join would keep every line in state
    indefinitely and process all lines of a revision in one task. Instead, lines are pre-aggregated
    by revision and load time, and each batch recomputes the join for the affected revisions.
    """
    run = StreamRun(spark, source_dir, output_dir, "revision_arrivals", pace)
    revision_columns = ("revision_uuid", "budget_uuid", "synced_at")
    revisions = (
        run.read("revisions")
        .withColumnRenamed("uuid", "revision_uuid")
        .select(*revision_columns)
    )
    lines = run.read("revision_details").filter(is_live())
    arrivals = union_by_name(
        revisions.withColumn("is_line", F.lit(False)),
        lines.selectExpr(
            "revision_uuid", "synced_at AS loaded_at", "final_cost", "true AS is_line"
        ),
    )
    # Include the batch ID in the key so that a replayed batch overwrites its own aggregates.
    load_key = ["revision_uuid", "loaded_at", "batch"]
    loads_table = run.table("line_loads", load_key)
    result_table = run.table("revisions", ["revision_uuid"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = batch_df.filter("is_line").withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        aggregations = F.count("*").alias("lines"), total("final_cost").alias("amount")
        loads_table.upsert(new_lines.groupBy(*load_key).agg(*aggregations))
        new_revisions = batch_df.filter("NOT is_line").select(*revision_columns)
        if not result_table.exists():
            result_table.replace(
                compute_on_time_totals(new_revisions, loads_table.read())
            )
            return
        with held(batch_df.select("revision_uuid").distinct()) as keys:
            affected_df = union_by_name(
                new_revisions, result_table.read(only=keys).select(*revision_columns)
            ).distinct()
            result_table.upsert(
                compute_on_time_totals(affected_df, loads_table.read(only=keys))
            )

    run.consume(arrivals, process_batch)
    return result_table.read()
