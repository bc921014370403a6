"""Estimate reserves for unfinished projects by Monte Carlo simulation of historical overruns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.analytics.variance import compute_project_totals
from floorcost.functions.money import or_zero, total
from floorcost.operators.joins import (
    lookup_join,
    union_by_name,
    repartition_for_compute,
)
from floorcost.operators.ordered import add_window_columns
from floorcost.sources import ReportSources
from floorcost.workspace import materialize_and_measure

QUANTILES = {"p50": 0.5, "p80": 0.8, "p95": 0.95}
# With this many scenarios, the chance of a 2% rank error in a quantile is below one in ten million.
NUM_SCENARIOS = 20_000
PROJECTS_PER_BATCH = 200
RATIOS_PER_BATCH = 100_000

GROUP_KEYS = ["level", "market"]
# Fallback peer group for project types with no completed projects.
ALL_TYPES = "all"


def estimate_reserves(
    totals: DataFrame, projects: DataFrame, seed: int = 0
) -> DataFrame:
    """Estimate the final cost of unfinished projects per market (level 1) and overall (level 0).

    A project's cost is its system A budget times the paid-to-budget ratio of a random completed
    project of the same type, floored at the amount already paid. The mean is exact and the quantiles
    are simulated. Samples depend only on the project UUID and ``seed``, so retries are deterministic.
    """
    project_attrs = projects.selectExpr(
        "uuid AS project_uuid", "market", "project_type", "completed_date"
    )
    is_reference_project = F.isnotnull("completed_date") & (F.col("paid") > 0)
    budgeted, metrics = materialize_and_measure(
        totals.filter("a_budget > 0")
        .join(project_attrs, "project_uuid")
        .select(
            "project_uuid",
            "market",
            "completed_date",
            "a_budget",
            F.to_json(F.struct("project_type")).alias("peers"),
            F.col("a_budget").cast("double").alias("budget"),
            or_zero("w_paid").cast("double").alias("paid"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "project_uuid"), 1).alias(
                "seed"
            ),
        ),
        precedents=F.count_if(is_reference_project),
    )
    ratios = budgeted.filter(is_reference_project).selectExpr(
        "peers", "paid / budget AS ratio", "seed"
    )
    peer_groups = ratios.select("peers", F.col("peers").alias("own")).distinct()
    unfinished = lookup_join(
        budgeted.filter("completed_date IS NULL"), peer_groups, "peers", "left"
    )
    unfinished = unfinished.withColumn("peers", F.coalesce("own", F.lit(ALL_TYPES)))
    fallback_ratios = (
        ratios
        if metrics["precedents"]
        else totals.sparkSession.sql("SELECT 1d AS ratio")
    )
    ratios = union_by_name(
        ratios, fallback_ratios.withColumn("peers", F.lit(ALL_TYPES))
    )

    batch_pairs = lookup_join(
        _batch_rows(
            unfinished,
            ["market", "seed", "budget", "paid"],
            PROJECTS_PER_BATCH,
            "projects",
        ),
        _batch_rows(ratios, ["ratio", "seed"], RATIOS_PER_BATCH, "ratios"),
        "peers",
    )
    estimates = _summarize(
        _simulate(
            repartition_for_compute(
                batch_pairs.withColumn("ratios", F.col("ratios.ratio"))
            )
        )
    )
    level = (1 - F.grouping("market").cast("int")).alias("level")
    group_totals = unfinished.rollup("market").agg(
        level, F.count("*").alias("project_count"), total("a_budget").alias("budget")
    )
    summary = lookup_join(group_totals, estimates, GROUP_KEYS, nulls_match=True)
    return summary.select(
        *GROUP_KEYS, "project_count", "budget", "expected_cost", *QUANTILES
    )


def _batch_rows(df: DataFrame, columns: list[str], size: int, name: str) -> DataFrame:
    """Batch each ``peers`` group into sorted arrays, with the batch offset and group row count."""
    return (
        add_window_columns(df.select("peers", *columns), ["peers"], columns)
        .groupBy("peers", F.floor((F.col("position") - 1) / size).alias("batch"))
        .agg(
            F.sort_array(F.collect_list(F.struct(*columns))).alias(name),
            (F.min("position") - 1).alias(f"{name}_before"),
            F.max("group_size").alias(f"{name}_in_all"),
        )
        .drop("batch")
    )


def _simulate(batch_pairs: DataFrame) -> DataFrame:
    """Simulate each project batch's costs for the samples that fall in its paired ratio batch."""

    def simulate_markets(row: dict) -> Iterator[dict]:
        ratios = np.array(row["ratios"])
        num_ratios = row["ratios_in_all"]
        for market, projects in groupby(
            row["projects"], lambda project: project["market"]
        ):
            mean, costs = 0.0, np.zeros(NUM_SCENARIOS)
            for project in projects:
                possible_costs = np.maximum(project["budget"] * ratios, project["paid"])
                sample_indices = np.random.default_rng(project["seed"]).integers(
                    num_ratios, size=NUM_SCENARIOS
                )
                mean += possible_costs.sum() / num_ratios
                costs += np.pad(possible_costs, 1).take(
                    sample_indices - row["ratios_before"] + 1, mode="clip"
                )
            yield {"level": 1, "market": market, "mean": mean, "costs": costs}

    def simulate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        types = [pa.int32(), pa.string(), pa.float64(), pa.list_(pa.float64())]
        schema = pa.schema(zip([*GROUP_KEYS, "mean", "costs"], types))
        for batch in batches:
            for i in range(batch.num_rows):
                market_results = list(simulate_markets(*batch.slice(i, 1).to_pylist()))
                overall = {
                    name: sum(result[name] for result in market_results)
                    for name in ("mean", "costs")
                }
                yield pa.RecordBatch.from_pylist(
                    [*market_results, {"level": 0, **overall}], schema
                )

    return batch_pairs.mapInArrow(
        simulate_partition, "level int, market string, mean double, costs array<double>"
    )


def _summarize(outcomes: DataFrame) -> DataFrame:
    """Incrementally sum each group's partial results and compute quantiles of the scenario totals."""
    metric_cols = ["expected_cost", *QUANTILES]

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        types = [pa.int32(), pa.string(), *[pa.float64()] * len(metric_cols)]
        schema = pa.schema(zip([*GROUP_KEYS, *metric_cols], types))
        rows = (row for batch in batches for row in zip(*batch.columns))
        for group_key, group_rows in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            mean = costs = 0
            for *_, partial_mean, partial_costs in group_rows:
                mean, costs = (
                    mean + partial_mean.as_py(),
                    costs + partial_costs.values.to_numpy(),
                )
            quantiles = np.quantile(
                costs, list(QUANTILES.values()), method="inverted_cdf"
            )
            yield pa.record_batch(
                [[value] for value in (*group_key, mean, *quantiles)], schema=schema
            )

    output_schema = ", ".join(
        ["level int, market string", *(f"{name} double" for name in metric_cols)]
    )
    return (
        outcomes.repartition(*GROUP_KEYS)
        .sortWithinPartitions(*GROUP_KEYS)
        .mapInArrow(summarize_partition, output_schema)
    )


def portfolio_contingency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the final cost distribution of unfinished projects, per market and overall."""
    sources = ReportSources.read(spark, source_dir, extras=True)
    return estimate_reserves(compute_project_totals(sources), sources.projects)
