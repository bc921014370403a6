"""Tests of model quality on high-cardinality categories, markets, types and items."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from floorcost.models.baskets import recommend_missing_items
from floorcost.models.clusters import cluster_profiles
from floorcost.models.projects import estimate_costs, score_overruns
from floorcost.operators import margins
from floorcost.operators.itemsets import find_frequent_itemsets
from floorcost.operators.neighbors import nearest_neighbors


def as_weights(spark, points: np.ndarray):
    rows, columns = points.nonzero()
    weights = {
        "project_id": rows.astype(str),
        "cpi": columns,
        "weight": points[rows, columns],
    }
    return spark.createDataFrame(pa.table(weights))


def make_profiles(dominant: np.ndarray, num_categories: int, norm: int) -> np.ndarray:
    """Generate normalized profiles, each with one dominant and two random minor categories."""
    rng = np.random.default_rng(1)
    points = np.zeros((len(dominant), num_categories))
    for _ in range(2):
        minor = rng.integers(num_categories, size=len(dominant))
        points[np.arange(len(dominant)), minor] = rng.uniform(0.05, 0.4, len(dominant))
    points[np.arange(len(dominant)), dominant] = 1
    return points / np.linalg.norm(points, norm, axis=1, keepdims=True)


def test_nearest_neighbors_recall_with_500_categories(spark):
    points = make_profiles(
        np.random.default_rng(2).integers(500, size=3_000), 500, norm=2
    )
    cosines = points @ points.T
    np.fill_diagonal(cosines, -1)
    result = (
        nearest_neighbors(as_weights(spark, points), 5, cell_size=40)
        .toArrow()
        .to_pandas()
    )
    query_ids = result["id"].astype(int)
    neighbor_ids = result["neighbor"].astype(int)
    assert len(result) == 5 * len(points)
    assert result["similarity"].to_numpy() == pytest.approx(
        cosines[query_ids, neighbor_ids]
    )
    assert (
        np.mean(result["similarity"] >= np.sort(cosines)[query_ids, -5] - 1e-6) >= 0.95
    )


def test_clustering_recovers_four_clusters_with_800_categories(spark):
    labels = np.random.default_rng(3).choice(
        [796, 797, 798, 799], 1_000, p=[0.55, 0.2, 0.15, 0.1]
    )
    result = cluster_profiles(
        as_weights(spark, make_profiles(labels, 800, norm=1))
    ).collect()
    assert len({(labels[int(row.project_id)], row.cluster) for row in result}) == 4
    assert {row.cluster for row in result} == {0, 1, 2, 3}


def test_recommends_omitted_item_across_many_small_budget_groups(spark):
    # Each group of eight projects shares eight items; a project omits the item matching its code.
    baskets_df = (
        spark.range(8_000 * 8)
        .where("id div 8 % 8 != id % 8")
        .selectExpr(
            "string(id div 8) project_code", "string(id div 64 * 8 + id % 8) line_item"
        )
    )
    top_ranked_df = recommend_missing_items(baskets_df).where("position = 1")
    assert top_ranked_df.where("project_code = line_item").count() == 8_000


def test_frequent_itemsets_count_huge_basket_without_enumerating_subsets(spark):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(n // 4 * 4, n // 4 * 4 + 4), 3)) for n in range(20_000)
    ]
    rows = [
        (i, item)
        for i, basket in enumerate([*baskets, range(20_000)])
        for item in basket
    ]
    result = find_frequent_itemsets(
        spark.createDataFrame(pa.table(list(zip(*rows)), ["a", "b"])), 3, 3
    )
    for size, itemsets_df in result.by_size.items():
        counts = Counter(
            items for basket in baskets for items in combinations(basket, size)
        )
        assert sorted(itemsets_df.collect()) == sorted(
            (*s, n + 1) for s, n in counts.items() if n > 1
        )


def test_cost_and_risk_models_learn_effects_of_16000_markets(spark):
    market = F.col("id") % 16_000
    market_effect = (F.pmod(F.xxhash64(market), F.lit(1_000)) - 500) / 500
    facts_df = spark.range(64_000).select(
        *(F.col("id").alias(name) for name in ("project_uuid", "project_code")),
        *(
            F.lit(None).cast("string").alias(name)
            for name in ("territory", "project_type")
        ),
        *map(
            F.lit(1.0).alias,
            ("project_total_usf", "log_usf", "log_unmeasured", "budget"),
        ),
        market.alias("market"),
        F.exp(market_effect + F.randn(1) / 20).alias("paid"),
        F.expr("make_date(2021 + int(id div 16000), 1, 1) AS completed_date"),
    )
    estimates = estimate_costs(facts_df).toArrow().to_pandas()
    error = np.median(abs(estimates.estimated_paid / estimates.actual_paid - 1))
    assert len(estimates) == 16_000 and error < 0.3 * np.median(
        abs(1 / estimates.actual_paid - 1)
    )
    risks = (
        score_overruns(facts_df, facts_df.select("project_code")).toArrow().to_pandas()
    )
    assert np.mean((risks.risk > 0.5) == risks.overran) > 0.9


@pytest.mark.parametrize(
    ("levels", "in_one_task"), [((2_000, 1_500, 4), 10**6), ((3, 2, 2), 0)]
)
def test_margins_match_with_high_cardinality_or_raking_only(
    spark, monkeypatch, levels, in_one_task
):
    monkeypatch.setattr(margins, "CELLS_IN_ONE_TASK", in_one_task)
    rng = np.random.default_rng(5)
    factors = ["market", "kind", "year"]
    cells = pd.DataFrame(
        rng.integers(levels, size=(5_000, 3)), columns=factors
    ).drop_duplicates()
    cells["area"], cells["paid"] = rng.uniform(1, 2, (2, len(cells)))
    cells_df = spark.createDataFrame(pa.Table.from_pandas(cells, preserve_index=False))
    fitted = (
        margins.fit_margins(cells_df, factors, "area", "paid").toArrow().to_pandas()
    )
    for factor in factors:
        sums = fitted.eval("fit = area * fitted_rate").groupby(factor).sum()
        assert sums.fit.to_numpy() == pytest.approx(sums.paid.to_numpy(), rel=1e-9)
