"""Test approximate and iterative jobs against independently computed exact results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from floorcost.analytics.benchmarks import approx_cost_quantiles
from floorcost.analytics.completion import floor_charges
from floorcost.analytics.harmonized import AMOUNT_COLUMNS
from floorcost.analytics.price_levels import market_cost_index
from floorcost.analytics.purchasing import approx_distinct_items
from floorcost.matching.projects import comparable_projects, similar_budgets
from floorcost.models.clusters import cost_profile_clusters
from floorcost.plain_sql import build_statement
from tests.comparing import assert_same_rows, run_reference_sql, run_sql


@pytest.fixture(params=["messy_dir", "large_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def to_tuples(table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def exact_profiles(source_dir: str, norm: int) -> pd.DataFrame:
    sql = """
        SELECT project_id, lower(cpi) AS category, sum(total_paid_amount)::DOUBLE AS paid
        FROM job_costs WHERE project_id IS NOT NULL AND cpi IS NOT NULL
        GROUP BY ALL HAVING paid > 0
    """
    paid_pdf = run_sql(source_dir, sql).to_pandas()
    wide_pdf = paid_pdf.pivot(
        index="project_id", columns="category", values="paid"
    ).fillna(0)
    return wide_pdf.div(np.linalg.norm(wide_pdf, norm, axis=1), axis=0)


def make_job_costs(*profiles: dict[str, int]) -> list[dict]:
    return [
        {"project_id": str(project_id), "cpi": cpi, "total_paid_amount": paid}
        for project_id, profile in enumerate(profiles)
        for cpi, paid in profile.items()
    ]


def test_distinct_counts_are_within_five_percent(spark, source_dir):
    sql = """
        SELECT 2 - bit_count(grouping(category, year)), category, year, count(*),
               count(DISTINCT lower(purchase_item)), count(DISTINCT supplier_id),
               count(DISTINCT project_id)
        FROM (SELECT *, lower(cpi) AS category, year(posted_at) AS year FROM job_costs)
        GROUP BY ROLLUP (category, year)
    """
    expected = {row[:4]: row[4:] for row in to_tuples(run_sql(source_dir, sql))}
    actual = {
        row[:4]: row[4:] for row in approx_distinct_items(spark, source_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for group, counts in expected.items():
        assert actual[group] == pytest.approx(counts, rel=0.05)


def test_market_rates_match_iterative_proportional_fitting(spark, source_dir):
    sql = f"""
        SELECT market, project_type, year(completed_date)::INT AS completed_year,
               count(*) AS project_count, sum(project_usf) AS usf,
               sum(spent)::DECIMAL(28, 2) AS paid
        FROM projects
        JOIN ({build_statement("project_total")}) ON project_uuid = uuid
        JOIN (SELECT project_id, sum(total_paid_amount) AS spent FROM job_costs GROUP BY ALL)
            ON project_id = id
        WHERE completed_date IS NOT NULL AND project_usf >= 1 AND spent > 0
        GROUP BY ALL
    """
    cells = run_sql(source_dir, sql)
    usf, paid = (np.array(cells[name].to_pylist(), float) for name in ("usf", "paid"))
    factor_codes = [
        pd.factorize(cells[i].to_numpy(), use_na_sentinel=False)[0] for i in range(3)
    ]
    rate = np.ones(len(cells))
    for codes in factor_codes * 20_000:
        rate *= (np.bincount(codes, paid) / np.bincount(codes, usf * rate))[codes]
    assert_same_rows(
        market_cost_index(spark, source_dir),
        cells.append_column("fitted_per_usf", [rate]),
    )


def test_floor_charges_are_proportional_to_area_and_reconcile_to_the_cent(
    spark, source_dir
):
    charges_pdf = floor_charges(spark, source_dir).toPandas()
    totals_pdf = (
        run_reference_sql("project_budget_vs_actual", source_dir)
        .to_pandas()
        .set_index("project_uuid")
    )
    assert set(charges_pdf.project_uuid) == set(totals_pdf.index)
    for column in AMOUNT_COLUMNS:
        actual = charges_pdf.dropna(subset=column).groupby("project_uuid")[column].sum()
        expected = dict(totals_pdf[column].dropna())
        if column == "s_budget":
            assert dict(actual.astype(float)) == pytest.approx(expected, abs=0.005001)
        else:
            assert dict(actual) == expected
        rate = (totals_pdf[column].astype(float) / totals_pdf.project_usf)[
            charges_pdf.project_uuid
        ].to_numpy()
        tolerance = 0.0151 if column == "s_budget" else 0.0101
        assert (
            np.nanmax(
                abs(charges_pdf[column].astype(float) - rate * charges_pdf.floor_usf)
            )
            <= tolerance
        )


def test_similar_budgets_have_no_false_positives_and_high_recall(spark, source_dir):
    expected = set(to_tuples(run_reference_sql("all_similar_budgets", source_dir)))
    actual = similar_budgets(spark, source_dir).collect()
    false_negatives = expected - set(map(tuple, actual))
    assert len(actual) == len(expected) - len(false_negatives)
    assert len(false_negatives) <= 0.02 * len(expected) and all(
        pair[3] < 1 for pair in false_negatives
    )


def test_comparable_projects_approximate_exact_nearest_neighbors(spark, source_dir):
    profiles_pdf = exact_profiles(source_dir, norm=2)
    cosine_similarities = profiles_pdf.to_numpy() @ profiles_pdf.to_numpy().T
    np.fill_diagonal(cosine_similarities, -1)
    actual_pdf = (
        comparable_projects(spark, source_dir)
        .orderBy("project_id", "position")
        .toPandas()
    )
    project_idx, neighbor_idx = (
        profiles_pdf.index.get_indexer(actual_pdf[name])
        for name in ("project_id", "neighbor_id")
    )
    assert list(actual_pdf["position"]) == [1, 2, 3, 4, 5] * len(profiles_pdf)
    assert actual_pdf["similarity"].to_numpy() == pytest.approx(
        cosine_similarities[project_idx, neighbor_idx]
    )
    assert (np.diff(actual_pdf["similarity"].to_numpy().reshape(-1, 5)) <= 0).all()
    assert (
        np.mean(
            actual_pdf["similarity"]
            >= np.sort(cosine_similarities)[project_idx, -5] - 1e-6
        )
        >= 0.95
    )


def test_comparable_projects_returns_all_pairs_for_small_input(spark, sources):
    job_costs = make_job_costs(
        {"a": 1}, {"A": 5}, {"b": 2, "a": -9}, {"a": 0}, {None: 4}
    )
    actual = (
        comparable_projects(spark, sources(job_costs=job_costs))
        .drop("position")
        .collect()
    )
    similar_pairs = {("0", "1"), ("1", "0")}
    assert sorted(actual) == [
        (a, b, (a, b) in similar_pairs) for a in "012" for b in "012" if a != b
    ]


def test_projects_are_assigned_to_nearest_centroid(spark, source_dir):
    actual_pdf = cost_profile_clusters(spark, source_dir).toPandas()
    profiles_pdf = exact_profiles(source_dir, norm=1)
    assert sorted(actual_pdf["project_id"]) == sorted(profiles_pdf.index)
    points = profiles_pdf.loc[actual_pdf["project_id"]].to_numpy()
    centroids = np.array(
        [points[actual_pdf["cluster"] == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), actual_pdf["cluster"]]
    assert actual_pdf["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.9 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_distinct_profiles_get_separate_clusters_even_if_nearly_identical(
    spark, sources, kinds
):
    profiles = [
        {"a": 10**6},
        {"b": 1},
        {"a": 10**6, "b": 1},
        {"a": 10**6, "b": 2},
    ][:kinds]
    actual = cost_profile_clusters(
        spark, sources(job_costs=make_job_costs(*profiles * 20))
    ).collect()
    assert len({row.cluster for row in actual}) == kinds
    assert max(row.distance for row in actual) < 1e-9
