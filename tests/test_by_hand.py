"""Test audit and analytics jobs against hand-computed results for one small synthetic project."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from numbers import Number

import pytest

from floorcost.catalog import discover_jobs
from floorcost.sources.schemas import COLUMNS
from tests.made_up import write_sources

JOBS = discover_jobs()
_ = None

# The chair appears on two budget lines in source A, in two budgets in S, and in two job cost rows.
TABLES = {
    "projects": [
        ("p", "1000", "n", "x", "fit"),
        ("floorless", "2000"),
        ("flat", "3000"),
    ],
    "floors": [("p", 6, 2, "L1"), ("p", 4, 0, "L2"), ("flat", 0, 1, "L1")],
    "a_budgets": [
        (1, "1000", "2024-01-01", "2024-01-03", "Site", "chair", 80),
        (1, "1000", "2024-01-01", _, "Site", "rug", 5),
        (2, "1000", "2024-02-01", _, "Site", "chair", 100),
        (2, "1000", "2024-02-01", _, "Site", "Chair", 40),
        (2, "1000", "2024-02-01", _, "Site", "desk", 50),
        (2, "1000", "2024-02-01", _, "IT", "wifi", 30),
        (3, _, "2024-01-01", _, "IT", "wifi", 7),
    ],
    "job_costs": [
        ("1000", "chair", "SITE", 60, 90, 60, _, 45, 2, "2024-01-31 23:59"),
        ("1000", "chair", "SITE", 30, 70, 30, _, 35, 2, "2024-04-01"),
        ("1000", "lamp", "SITE", 10, 10, 90, _, 20, 1),
        ("2000", _, _, 1),
        ("3000", _, _, 2),
        ("1000 ",),
    ],
    "budgets": [("b1", "p"), ("b2", "p")],
    "budget_iterations": [("i", "concept"), ("j", "tender"), ("j", "tender")],
    "revisions": [
        ("r0", "b1", "2024-01-10 09:00", "i", False),
        ("r1", "b1", "2024-01-10 09:50", "i", True),
        ("r2", "b1", "2024-01-10 10:40", "j", False),
        ("r3", "b2", "2024-02-10", _, False),
    ],
    "revision_details": [
        (1, "r0", "EUR", 20, 20, "Site", "chair", False),
        (2, "r1", "EUR", 999, 999, "Site", "chair", False),
        (3, "r2", "€ EUR", 30, 30, "Site", "chair", False),
        (4, "r2", "EUR", 10, 30, "Art", "vase", False),
        (5, "r2", "EUR", 500, 500, "Art", "statue", _),
        (6, "r3", "XXX", 8, 8, "Site", "chair", False),
    ],
    "fx": [
        ("2024-01-10", "EUR", 2.0),
        ("2024-03-01", "EUR", 4.0),
        ("2024-04-01", "EUR", _),
    ],
}
R0 = "2024-01-10 09:00:00"
R1 = "2024-01-10 09:50:00"
R2 = "2024-01-10 10:40:00"
R3 = "2024-02-10"

EXPECTED = {
    "reconcile_a": [("p", 220, 280, 60, False)],
    "reconcile_w": [
        ("p", "actuals", 100, 130, 30, False),
        ("p", "projected", 170, 190, 20, False),
        ("p", "invoiced_amount", 180, 210, 30, False),
        ("p", "expense_report", 0, 0, 0, True),
        ("p", "budget_line", 100, 110, 10, False),
    ],
    "reconcile_levels": [
        ("p", "at_budget_line", 280, 100, False),
        ("p", "sg_budget", 98, 60, False),
        ("p", "jcr_actuals", 130, 60, False),
        ("p", "jcr_projected", 190, 90, False),
    ],
    "floor_allocation": [
        ("p", "L1", 6, 2, 60, 36, 36, 54, 100, 60, 60, 90),
        ("p", "L2", 4, 0, 40, 24, 24, 36, 0, 0, 0, 0),
    ],
    "floor_allocation_cpi": [
        ("p", "site", "L1", 6, 2, 150, 40.8, 78, 114, 250, 68, 130, 190),
        ("p", "site", "L2", 4, 0, 100, 27.2, 52, 76, 0, 0, 0, 0),
        ("p", "it", "L1", 6, 2, 18, _, _, _, 30, _, _, _),
        ("p", "it", "L2", 4, 0, 12, _, _, _, 0, _, _, _),
        ("p", "art", "L1", 6, 2, _, 18, _, _, _, 30, _, _),
        ("p", "art", "L2", 4, 0, _, 12, _, _, _, 0, _, _),
    ],
    "floor_charges": [
        ("p", "L1", 6, 132, 58.8, 60, 102, 60),
        ("p", "L2", 4, 88, 39.2, 40, 68, 40),
    ],
    "project_budget_vs_actual": [
        ("p", 10, 2, 220, 98, 100, 170, 100, -50, -50 / 220, 10, 50)
    ],
    "portfolio_rollup": [
        (*group, 1, 10, 2, 220, 98, 170, 100, 10, 50)
        for group in [
            (0, _, _, _),
            (1, "n", _, _),
            (2, "n", "x", _),
            (3, "n", "x", "fit"),
        ]
    ],
    "budget_system_gaps": [
        ("p", "site", 190, 68, "differs"),
        ("p", "it", 30, _, "only_a"),
        ("p", "art", _, 30, "only_s"),
    ],
    "top_overrun_lines": [("p", 1, "site", "chair", 140, 68, 160, 20, 1)],
    "unbudgeted_spend": [
        ("p", "site", 1, 10, 1, 50),
        ("p", "it", 0, 0, 1, 30),
        ("p", "art", 0, 0, 1, 30),
    ],
    "source_match_coverage": [
        ("p", "A", 2, 0.4),
        *(("p", s, 1, 0.2) for s in ("AWS", "W", "S")),
    ],
    "collapsed_line_loss": [
        ("A", "p", "SITE", "chair", _, _, 2, 140, 100, 40),
        ("W", "p", "SITE", "chair", _, _, 2, 90, 60, 30),
    ],
    "double_counted_lines": [("p", "site", "chair", _, _, 2, 100, 60, 100, 60)],
    "supplier_price_index": [(1, 1, 0.5, 0.5 / 1.7), (2, 1, 2, 2 / 1.7)],
    "supplier_concentration": [("1000", 2, 180, 1, 0.5, 0.5)],
    "fx_revaluation": [
        ("b1", "2024-01-10", "EUR", 40, 2, 4, 80, 160),
        ("b2", R3, "XXX", 8, _, _, _, _),
    ],
    "exchange_rate_audit": [
        ("EUR", "published", 1, 30, 60, 0),
        ("EUR", "implied", 1, 10, 30, 1),
        ("XXX", "default", 1, 8, 8, 0),
    ],
    "monthly_burn": [
        ("1000", "2024-01-01", 60, 60, 60, 220, 60 / 220),
        ("1000", "2024-02-01", 0, 60, 60, 220, 60 / 220),
        ("1000", "2024-03-01", 0, 60, 60, 220, 60 / 220),
        ("1000", "2024-04-01", 30, 30, 90, 220, 90 / 220),
    ],
    "excluded_spend": [
        ("A", _, "no_code", 1, 7),
        ("W", "2000", "no_floors", 1, 1),
        ("W", "3000", "no_area", 1, 2),
        ("W", "1000 ", "unknown_code", 1, 0),
    ],
    "a_submission_history": [
        ("1000", 2, 1, "2024-02-01", _, 4, 220, 135, _),
        ("1000", 1, 2, "2024-01-01", "2024-01-03", 2, 85, _, 2),
        (_, 3, 1, "2024-01-01", _, 1, 7, _, _),
    ],
    "a_submission_diff": [
        ("1000", 2, "SITE", "chair", 1, "changed", 80, 140, 60),
        ("1000", 2, "SITE", "rug", 1, "removed", 5, _, -5),
        ("1000", 2, "SITE", "desk", 1, "added", _, 50, 50),
        ("1000", 2, "IT", "wifi", 1, "added", _, 30, 30),
    ],
    "s_revision_history": [
        ("r2", "b1", 1, R2, _, True, "tender", 40, -959),
        ("r1", "b1", 2, R1, R2, False, "concept", 999, 979),
        ("r0", "b1", 3, R0, R1, True, "concept", 20, _),
        ("r3", "b2", 1, R3, _, True, _, 8, _),
    ],
    "s_revision_diff": [
        ("b1", "r2", "SITE", "chair", "r0", "changed", 20, 30, 10),
        ("b1", "r2", "ART", "vase", "r0", "added", _, 10, 10),
    ],
    # The deleted revision between r0 and r2 does not merge them into one session.
    "s_editing_sessions": [
        ("b1", 1, R0, R0, 1, "r0", 20, 20),
        ("b1", 2, R2, R2, 1, "r2", 40, 20),
        ("b2", 1, R3, R3, 1, "r3", 8, 8),
    ],
    "budget_growth_by_stage": [("concept", "tender", 1, 1, 2)],
}


def normalize_rows(rows) -> list[str]:
    def normalize_value(value: object) -> object:
        if isinstance(value, date):
            return str(value).removesuffix(" 00:00:00")
        return round(float(value), 8) if isinstance(value, Number) else value

    return sorted(repr(tuple(map(normalize_value, row))) for row in rows)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    tables = {
        name: [dict(zip(COLUMNS[name], row)) for row in TABLES[name]] for name in TABLES
    }
    source_dir = write_sources(tmp_path_factory.mktemp("by_hand"), **tables)
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                lambda name: JOBS[name](spark, source_dir).collect(), name
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(outcomes, name):
    assert normalize_rows(outcomes[name].result()) == normalize_rows(EXPECTED[name])


def test_outliers_are_strictly_outside_iqr_bounds_and_low_only_if_completed(
    spark, sources
):
    completed_dates = dict.fromkeys([10, 11, 12, 13, 14], "2023-01-01") | dict.fromkeys(
        [1, 16, 17]
    )
    source_dir = sources(
        projects=[
            {"uuid": str(n), "id": str(n), "completed_date": completed_dates[n]}
            for n in completed_dates
        ],
        floors=[{"project_uuid": str(n), "floor_usf": 1} for n in completed_dates],
        job_costs=[
            {"project_id": str(n), "cpi": "IT", "total_paid_amount": n}
            for n in completed_dates
        ],
    )
    actual = JOBS["cost_outliers"](spark, source_dir).collect()
    assert actual == [("17", "it", None, 17, 12, 8, 16, "high")]


def test_late_cost_accrual_applies_historical_development_factors(spark, sources):
    # Earlier months' totals grew from 300 to 450 at a one-month lag, and from 150 to 180 at two.
    postings = [
        ("2024-10-05", "2024-09-30", 100),
        ("2024-10-31", "2024-11-01", 50),
        ("2024-10-05", "2024-12-31 23:59", 30),
        ("2024-11-05", "2024-11-05", 200),
        ("2024-11-05", "2024-12-05", 100),
        ("2024-12-05", "2024-12-06", 10),
        ("2024-12-05", "2025-01-01", 7),
        ("2024-06-01", "2025-02-01", 1),
        ("2024-12-05", None, 999),
        ("2025-01-01", "2025-01-01", 999),
    ]
    job_costs = [
        dict(zip(("posted_at", "synced_at", "total_paid_amount"), row))
        for row in postings
    ]
    assert normalize_rows(
        JOBS["late_cost_accrual"](spark, sources(job_costs=job_costs)).collect()
    ) == normalize_rows(
        [
            (_, "2024-06-01", 0, 1, 0),
            (_, "2024-10-01", 180, 0, 180),
            (_, "2024-11-01", 300, 0, 360),
            (_, "2024-12-01", 10, 7, 18),
        ]
    )
