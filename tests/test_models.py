"""Tests of the ML jobs on held-out outcomes and with insufficient training data."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from floorcost.analytics.harmonized import harmonized_lines
from floorcost.matching.linkage import link_lines
from floorcost.models import contingency
from floorcost.models.anomalies import entry_anomaly_scores
from floorcost.models.baskets import recommend_missing_items, suggest_missing_lines
from floorcost.models.categories import predict_category
from floorcost.models.forecast import CUTOFF, forecast_project_spend, forecast_spend
from floorcost.models.projects import estimate_project_cost, overrun_risk
from floorcost.plain_sql import build_statement
from floorcost.sources import read_table, read_tables
from tests.comparing import assert_same_rows, run_reference_sql, run_sql


def test_predicted_categories_match_budget_labels(spark, sample_dir):
    predicted = predict_category(spark, sample_dir).toPandas()
    lines = (
        run_reference_sql("a_translated", sample_dir)
        .to_pandas()
        .query("line_item > ''")
    )
    counts = dict(zip(predicted.line_item, predicted.line_count))
    assert counts == dict(lines.line_item.value_counts())
    assert predicted.confidence.between(0, 1).all()
    sql = """
        SELECT DISTINCT replace(upper(replace(cpi, '_', ' ')), 'COSTS', 'COST') AS label
        FROM job_costs WHERE purchase_item != '' AND label != 'OTHER'
    """
    labeled = lines[
        lines.cpi.isin(run_sql(sample_dir, sql)["label"].to_pylist())
    ].merge(predicted)
    assert np.mean(labeled.cpi == labeled.predicted_cpi) > 0.85


def test_category_prediction_handles_typos_and_unseen_words(spark, sources):
    # The misspelled and meaningless descriptions are synthetic.
    a_budgets = [
        {"id": 1, "description": text}
        for text in ("Sprinkelr", "qqq", "4711", "", None)
    ]
    purchases = [("task chair", "Furniture_Costs")] * 3 + [
        ("sprinkler head", "FIRE")
    ] * 2
    job_costs = [
        {"purchase_item": item, "cpi": cpi}
        for item, cpi in [*purchases, ("qqq", "other")]
    ]
    result = predict_category(
        spark, sources(a_budgets=a_budgets, job_costs=job_costs)
    ).collect()
    assert {row.line_item: row.predicted_cpi for row in result} == {
        "sprinkelr": "FIRE",
        "qqq": "FURNITURE COST",
        "4711": "FURNITURE COST",
    }
    untrained_result = predict_category(spark, sources(a_budgets=a_budgets)).collect()
    assert [row[2:] for row in untrained_result] == [(None, None)] * 3


def test_cost_estimates_beat_flat_rate_baseline(spark, sample_dir):
    sql = f"""
        SELECT median(paid::DOUBLE / project_usf)
        FROM projects
        JOIN ({build_statement("project_total")}) ON project_uuid = uuid
        JOIN (SELECT project_id, sum(total_paid_amount) AS paid FROM job_costs GROUP BY ALL)
            ON project_id = id
        WHERE completed_date < '2024-01-01' AND project_usf >= 1 AND paid > 0
    """
    baseline_rate = run_sql(sample_dir, sql)[0][0].as_py()
    estimates_df = estimate_project_cost(spark, sample_dir)
    completed = estimates_df.where(
        "completed_date IS NOT NULL AND actual_paid > 0"
    ).toPandas()

    def median_error(estimate: pd.Series) -> float:
        return np.median(abs(estimate / completed.actual_paid.astype(float) - 1))

    assert median_error(completed.estimated_paid) < 0.5 * median_error(
        completed.project_usf * baseline_rate
    )


def test_overrun_risk_auc_on_held_out_projects(spark, large_dir):
    labeled = overrun_risk(spark, large_dir).dropna().toPandas()
    positives, negatives = (
        labeled.risk[labeled.overran == label].to_numpy() for label in (True, False)
    )
    assert np.mean(positives[:, None] > negatives) > 0.73


@pytest.mark.parametrize("paid", [[], [50], [50, 300]])
def test_projects_are_scored_with_little_or_no_training_data(spark, sources, paid):
    completed = [
        {"uuid": str(n), "id": str(n), "completed_date": "2023-01-01"} for n in paid
    ]
    projects = [*completed, {"uuid": "new", "id": "new", "market": "unseen"}]
    source_dir = sources(
        projects=[*projects, {"uuid": "no floors", "id": "x"}],
        floors=[
            {"project_uuid": project["uuid"], "floor_usf": 10} for project in projects
        ],
        job_costs=[
            {"project_id": str(n), "total_paid_amount": n, "current_budget": 99}
            for n in paid
        ],
    )
    (new_project,) = estimate_project_cost(spark, source_dir).collect()
    assert new_project.estimated_paid == (
        pytest.approx(math.prod(paid) ** (1 / len(paid))) if paid else None
    )
    risks = overrun_risk(spark, source_dir).collect()
    assert len(risks) == 2 and all(
        0 < row.risk < 1 and row.overran is None for row in risks
    )


def test_forecast_beats_last_quarter_and_zero_baselines(spark, large_dir):
    sql = """
        SELECT project_id,
               ifnull(sum(total_paid_amount) FILTER (quarter = 3), 0)::DECIMAL(28, 2)
                   AS last_quarter_paid,
               ifnull(sum(total_paid_amount) FILTER (quarter = 4), 0)::DECIMAL(28, 2) AS actual_paid
        FROM (SELECT *, quarter(posted_at) AS quarter FROM job_costs WHERE year(posted_at) = 2024)
        WHERE project_id IS NOT NULL
        GROUP BY ALL HAVING bool_or(quarter = 3)
    """
    result = forecast_project_spend(spark, large_dir).toArrow()
    assert_same_rows(result.drop_columns("forecast_paid"), run_sql(large_dir, sql))
    previous, actual, forecast = (
        np.array(column.to_pylist(), float) for column in result.columns[1:]
    )
    assert (forecast >= 0).all()
    assert abs(forecast - actual).mean() < 0.85 * min(
        abs(previous - actual).mean(), abs(actual).mean()
    )


def test_forecast_ignores_data_on_or_after_cutoff(spark, sample_dir):
    job_costs_df, a_budgets_df = read_tables(
        spark, sample_dir, "job_costs", "a_budgets"
    )
    before = f"< '{CUTOFF}'"
    history_dfs = job_costs_df.where(f"posted_at {before}"), a_budgets_df.where(
        f"submitted_date {before}"
    )
    actual_df = forecast_spend(job_costs_df, a_budgets_df)
    expected_df = forecast_spend(*history_dfs)
    assert_same_rows(actual_df.drop("actual_paid"), expected_df.drop("actual_paid"))
    with pytest.raises(ValueError, match="first day of a month"):
        forecast_spend(job_costs_df, a_budgets_df, date(2024, 10, 2))


def test_forecast_falls_back_to_last_quarter_without_history(spark, sources):
    paid = {"steady": 70, "refunded": -5, "unpaid": None}
    job_costs = [
        {"project_id": project, "posted_at": "2024-07-01", "total_paid_amount": amount}
        for project, amount in paid.items()
    ]
    result = forecast_project_spend(spark, sources(job_costs=job_costs)).collect()
    assert {row[0]: row.forecast_paid for row in result} == {
        "steady": 70,
        "refunded": 0,
        "unpaid": 0,
    }


def test_forecast_does_not_decay_for_long_running_project(spark, sources):
    months = [
        date(year, month, 15)
        for year in (2021, 2022, 2023, 2024)
        for month in range(1, 13)
    ]
    spans = {"standing": months, **{str(i): months[:16] for i in range(40)}}
    job_costs = [
        {"project_id": project, "posted_at": month, "total_paid_amount": 100}
        for project, span in spans.items()
        for month in span
    ]
    (result,) = forecast_project_spend(spark, sources(job_costs=job_costs)).collect()
    assert result == ("standing", 300, 300, 300)


def test_recommendation_precision_beats_popularity_baseline(spark, sample_dir):
    items = (
        run_reference_sql("budget_items", sample_dir)
        .to_pandas()
        .query("line_item != ''")
    )
    budgets = items.groupby("project_code").line_item.agg(set)
    popularity = (
        items.line_item.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
    )
    purchases = run_sql(
        sample_dir, "SELECT project_id, lower(purchase_item) FROM job_costs"
    )
    purchased_pairs = set(zip(*purchases.to_pydict().values()))
    baseline_hits = [
        (code, item) in purchased_pairs
        for code, budget_items in budgets.items()
        for item in [item for item in popularity.index if item not in budget_items][:5]
    ]
    result = suggest_missing_lines(spark, sample_dir).collect()
    assert sorted(row[:2] for row in result) == [
        (code, n) for code in budgets.index for n in range(1, 6)
    ]
    for code, _, item, was_bought in result:
        assert item not in budgets[code] and was_bought == (
            (code, item) in purchased_pairs
        )
    assert np.mean([row.was_bought for row in result]) > 3 * np.mean(baseline_hits)


def test_recommendations_are_padded_until_candidates_are_exhausted(spark):
    budgets = {"all": "abcdefghij", "most": "abcdefgh", "one": "j"}
    rows = [(code, item) for code, items in budgets.items() for item in items]
    result_df = recommend_missing_items(
        spark.createDataFrame(rows, "project_code string, line_item string")
    )
    recommended_df = result_df.groupBy("project_code").agg(
        F.sort_array(F.collect_list("line_item"))
    )
    assert dict(recommended_df.collect()) == {"most": list("ij"), "one": list("abcde")}


def test_linkage_recovers_reworded_and_recategorized_costs(spark, sample_dir):
    # Apply synthetic perturbations to exact matches, so the ground-truth link is known.
    perturbations = [
        lambda cpi, item: (cpi, f"{item} po-7654321"),
        lambda cpi, item: (cpi, item[:3] + "q" + item[4:]),
        lambda cpi, item: (cpi, f"{item} extra"),
        lambda cpi, item: ("other", f"{item}."),
    ]
    lines_df = harmonized_lines(spark, sample_dir)
    rng = random.Random(0)
    rows, expected = [], {}
    for project, cpi, item, a_budget, s_budget, *costs in sorted(lines_df.collect()):
        if a_budget and costs[0] and len(item) > 5 and rng.random() < 0.2:
            perturbed_key = (project, *rng.choice(perturbations)(cpi, item))
            if perturbed_key not in expected:
                expected[perturbed_key] = (cpi, item)
                rows.append((*perturbed_key, None, None, *costs))
                costs = [None] * 3
        rows.append((project, cpi, item, a_budget, s_budget, *costs))
    unmatched_key = (project, cpi, "something else entirely")
    rows.append((*unmatched_key, None, None, None, None, Decimal(1)))

    links = {
        row[:3]: row
        for row in link_lines(spark.createDataFrame(rows, lines_df.schema)).collect()
    }
    linked = {key: links[key] for key in expected if links[key].link != "none"}
    correct = [
        (link.budget_cpi, link.budget_item) == expected[key]
        for key, link in linked.items()
    ]
    assert len(linked) > 0.95 * len(expected) > 300 and np.mean(correct) > 0.9
    assert links[unmatched_key].link == "none"


def test_linkage_handles_numbers_word_substitutions_and_split_lines(spark):
    budget = {
        "cat 5 cable": 9_000,
        "cat 6 cable": 1_000,
        "ergonomic task chair": 500,
        "carpet po-1111": 100,
        "carpet po-2222": 900,
    }
    expected_links = {
        ("it", "cat 6 cable po-123456"): "cat 6 cable",
        ("av", "cat 6 cable"): "cat 6 cable",
        ("it", "cat 5 cable deposit"): "cat 5 cable",
        ("it", "cat 5 cable balance"): "cat 5 cable",
        ("it", "cat 7 cable"): None,
        ("it", "ergonomic office chair"): "ergonomic task chair",
        ("it", "carpets po-1111"): "carpet po-1111",
    }
    rows = [
        ("p", "it", item, float(amount), *[None] * 4) for item, amount in budget.items()
    ]
    rows += [
        ("p", *cost_line, None, None, 50.0, 50.0, 50.0) for cost_line in expected_links
    ]
    amount_fields = "a_budget double, s_budget double, w_budget double, w_projected double, w_paid double"
    schema = f"project_uuid string, cpi string, line_item string, {amount_fields}"
    links = link_lines(spark.createDataFrame(rows, schema)).collect()
    assert {
        (row.cpi, row.line_item): row.budget_item for row in links
    } == expected_links


@pytest.mark.parametrize("ratios", [{"fit": [0.5, 1, 1.1, 1.3, 4], None: [2, 3]}, {}])
def test_reserves_match_exhaustive_enumeration(spark, monkeypatch, ratios):
    monkeypatch.setattr(contingency, "PROJECTS_PER_BATCH", 2)
    monkeypatch.setattr(contingency, "RATIOS_PER_BATCH", 3)
    in_progress = [("x", "fit", 100, 90), ("x", "fit", 70, None), (None, "fit", 30, 0)]
    in_progress += [("x", "new", 50, 0), (None, None, 10, 25)]
    completed = [
        ("y", kind, 10, 10 * r, date(2023, 1, 1))
        for kind in ratios
        for r in ratios[kind]
    ]
    rows = [(*row, None) for row in in_progress] + completed
    projects_df = spark.createDataFrame(
        [
            (str(i), *row[:3], row[3] and round(row[3]), row[4])
            for i, row in enumerate(rows)
        ],
        "uuid string, market string, project_type string, a int, w int, completed_date date",
    )
    totals_df = projects_df.selectExpr(
        "uuid AS project_uuid", "a AS a_budget", "w AS w_paid"
    )
    result = contingency.estimate_reserves(totals_df, projects_df).collect()
    assert {row[:2] for row in result} == {(0, None), (1, None), (1, "x")}
    for row in result:
        group = [
            project
            for project in in_progress
            if not row.level or project[0] == row.market
        ]
        fallback = sum(ratios.values(), []) or [1]
        costs = (
            [max(b * r, p or 0) for r in ratios.get(t, fallback)]
            for _, t, b, p in group
        )
        outcomes = list(map(sum, product(*costs)))
        assert (row.project_count, row.budget) == (
            len(group),
            sum(project[2] for project in group),
        )
        assert row.expected_cost == pytest.approx(np.mean(outcomes))
        for name, q in contingency.QUANTILES.items():
            low, high = np.quantile(
                outcomes, [q - 0.02, q + 0.02], method="inverted_cdf"
            )
            assert low - 1e-9 <= row[name] <= high + 1e-9


def test_injected_anomalies_score_highest_with_correct_reason(spark, sources):
    rng = random.Random(0)

    def make_entry(cost: int, **overrides) -> dict:
        defaults = {
            "project_id": "1000",
            "purchase_item": "Chair",
            "cpi": "FURNITURE",
            "supplier_id": 1,
        }
        amounts = {
            "total_paid_amount": cost,
            "total_projected_spend": cost,
            "current_budget": cost,
        }
        return {
            **defaults,
            **amounts,
            "posted_at": date(2024, 5, rng.randint(1, 28)),
            **overrides,
        }

    anomalies = {
        "amount": make_entry(100_000),
        "budget": make_entry(100, current_budget=1),
        "payment": make_entry(10, total_paid_amount=100),
        "supplier": make_entry(100, supplier_id=2),
        "category": make_entry(100, cpi="PLUMBING"),
        "timing": make_entry(100, posted_at="2021-01-01"),
    }
    job_costs = [make_entry(rng.randint(80, 120)) for _ in range(300)] + [{}]
    job_costs += [
        {**row, "expense_report": i} for i, row in enumerate(anomalies.values())
    ]
    source_dir = sources(
        job_costs=job_costs,
        projects=[{"uuid": "p", "id": "1000"}],
        floors=[{"project_uuid": "p", "floor_usf": 100}],
    )
    top_rows = (
        entry_anomaly_scores(spark, source_dir)
        .orderBy(F.desc("score"))
        .take(len(anomalies))
    )
    assert {row.expense_report: row.reason for row in top_rows} == dict(
        enumerate(anomalies)
    )


def test_100x_amounts_rank_in_top_half_percent(spark, large_dir):
    scored_df = entry_anomaly_scores(spark, large_dir).selectExpr(
        "score",
        "(current_budget > 0 AND invoiced_amount > 50 * current_budget) IS TRUE AS slipped",
    )
    entries = scored_df.toPandas()
    assert entries.score.rank(pct=True)[entries.slipped].min() > 0.995


def test_every_entry_gets_exactly_one_score(spark, messy_dir):
    job_costs_df = read_table(spark, messy_dir, "job_costs")
    scored_df = entry_anomaly_scores(spark, messy_dir)
    assert_same_rows(scored_df.select(job_costs_df.columns), job_costs_df)
    assert all(0 <= row.score < math.inf for row in scored_df.collect())
