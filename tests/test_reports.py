"""Tests of the three reports' business rules on small hand-written datasets."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from floorcost.functions.text import (
    normalize_a_category,
    is_numeric_category,
    normalize_s_category,
    wording,
)
from floorcost.plans.allocation import floor_allocation_line
from floorcost.plans.reports import cpi_level, line_level, project_level
from floorcost.plans.sizes import project_total
from floorcost.plans.system_a import a_latest_revision_lines
from floorcost.plans.system_s import s_latest_revision, s_lines, s_lines_project
from floorcost.sources.schemas import DELETED


def make_single_project(usf=10, desks=2) -> dict[str, list[dict]]:
    return {
        "projects": [{"uuid": "p", "id": "1000"}],
        "floors": [{"project_uuid": "p", "floor_usf": usf, "floor_desks": desks}],
    }


def budgeted(cost, **overrides) -> dict:
    row = {
        "id": 1,
        "project_code": "1000",
        "submitted_date": "2024-01-01",
        "currency": "USD",
    }
    return {
        **row,
        "category": "Site_Costs",
        "description": "Fence",
        "initial_cost": cost,
        **overrides,
    }


def paid(amount, **overrides) -> dict:
    row = {"project_id": "1000", "cpi": "SITE COST", "purchase_item": "FENCE"}
    return {**row, "total_paid_amount": amount, **overrides}


def make_revision(uuid, budget_uuid, created_date, deleted=False) -> dict:
    return {
        "uuid": uuid,
        "budget_uuid": budget_uuid,
        "created_date": created_date,
        DELETED: deleted,
    }


def revised(*budgets: list[dict]) -> dict[str, list[dict]]:
    """Build system S tables with one budget per list of lines, revised on consecutive days."""
    defaults = {
        "category": "site costs",
        "cost_description": "fence",
        "currency": "€ EUR",
        DELETED: False,
    }
    ids = range(1, len(budgets) + 1)
    return {
        "budgets": [{"uuid": f"b{n}", "project_uuid": "p"} for n in ids],
        "revisions": [
            make_revision(f"r{n}", f"b{n}", f"2024-02-0{n} 15:30") for n in ids
        ],
        "revision_details": [
            {**defaults, "revision_uuid": f"r{n}", **row}
            for n in ids
            for row in budgets[n - 1]
        ],
    }


def column(df, name: str) -> list:
    return sorted(
        (row[name] for row in df.collect()), key=lambda value: (value is None, value)
    )


def collect_amounts(lines_df) -> set[tuple]:
    measures = (
        "at_budget_line_per_usf",
        "jcr_actuals_per_usf",
        "sg_cpi_budget_per_usf",
    )
    return {tuple(row) for row in lines_df.select("cpi", *measures).collect()}


def test_category_normalization(spark):
    # The numeric values and error markers are synthetic.
    cases = {
        "Site_Costs": ("SITE COST", "SITE COST", False),
        "a___costs": ("A   COST", "A  COST", False),
        "costss": ("COSTS", "COSTS", False),
        "straße": ("STRASSE", "STRASSE", False),
        "": ("", "", False),
        None: ("OTHER", "OTHER", False),
        "12.5": ("12.5", "12.5", True),
        "...": ("...", "...", True),
        "12\n": ("12\n", "12\n", False),
        "#DIV/0!": ("#DIV/0!", "#DIV/0!", False),
    }
    raw_df = spark.createDataFrame([(raw,) for raw in cases], "raw string")
    result_df = raw_df.select(
        "raw",
        normalize_a_category("raw"),
        normalize_s_category("raw"),
        is_numeric_category("raw"),
    )
    assert {raw: tuple(rest) for raw, *rest in result_df.collect()} == cases


def test_wording_drops_order_numbers(spark):
    cases = {
        " Café  TABLE PO-4711234\t": "café table",
        "Cat 6, RAL-9010 #4711": "cat 6 ral 9010",
    }
    texts_df = spark.createDataFrame(
        [(text,) for text in (*cases, None)], "text string"
    )
    assert dict(texts_df.select("text", wording("text")).collect()) == cases | {
        None: ""
    }


def test_project_total_keeps_null_area_and_drops_zero_area(spark, sources):
    sizes = [
        ("blank", None, None),
        ("blank", None, None),
        ("none", 5, 1),
        ("none", -5, 1),
    ]
    floors = [
        dict(zip(("project_uuid", "floor_usf", "floor_desks"), size)) for size in sizes
    ]
    assert project_total(spark, sources(floors=floors)).collect() == [
        ("blank", 0.00002, 0.02)
    ]


@pytest.mark.parametrize(
    ("dates", "current"),
    [
        (("2024-02-01", "2024-01-01"), 7),
        (("2024-01-01", "2024-01-01"), 8),
        ((None, "2024-01-01"), 7),
    ],
    ids=["newest", "greater id on a tie", "undated first"],
)
def test_keeps_all_lines_of_latest_submission(spark, sources, dates, current):
    rows = [
        budgeted(1, id=submission_id, submitted_date=day)
        for submission_id, day in zip((7, 8), dates)
    ] * 2
    assert (
        column(a_latest_revision_lines(spark, sources(a_budgets=rows)), "id")
        == [current] * 2
    )


def test_submission_is_duplicated_when_latest_for_two_project_codes(spark, sources):
    rows = [budgeted(1), budgeted(2, project_code="2000")]
    lines_df = a_latest_revision_lines(spark, sources(a_budgets=rows))
    assert column(lines_df, "initial_cost") == [1, 1, 2, 2]


def test_deleted_latest_revision_does_not_fall_back_to_older_revision(spark, sources):
    revisions = [
        make_revision(f"old-{flag}", str(flag), "2024-01-01")
        for flag in (True, None, False)
    ]
    revisions += [
        make_revision(f"new-{f}", str(f), "2024-03-10 09:30", f)
        for f in (True, None, False)
    ]
    latest_df = s_latest_revision(spark, sources(revisions=revisions))
    assert latest_df.collect() == [("False", "new-False", datetime(2024, 3, 10))]


def test_fx_rate_prefers_implied_then_published_then_defaults_to_one(spark, sources):
    lines = [
        {"cost_description": "implied", "final_cost": 100, "initial_cost": 150},
        {"cost_description": "published", "final_cost": 100, "initial_cost": 100},
        {"cost_description": "no initial cost", "final_cost": 100},
        {"cost_description": "unquoted", "final_cost": 100, "currency": "€"},
        {"cost_description": "negative", "final_cost": 100, "initial_cost": -50},
        {"cost_description": "worthless", "final_cost": 100, "initial_cost": 0},
        {"cost_description": "credit", "final_cost": -100},
    ]
    fx = [{"rate_date": "2024-02-01", "from_currency": "EUR", "rate": 2.0}]
    rows = s_lines(
        spark, sources(**make_single_project(), **revised(lines), fx=fx)
    ).collect()
    assert {row.sg_line_item: row.sg_budget_per_usf for row in rows} == {
        "implied": 15,
        "published": 20,
        "no initial cost": 20,
        "unquoted": 10,
        "negative": -5,
    }


@pytest.mark.parametrize(
    ("rates", "unit_costs"),
    [
        ([3.0, None, 2.0, 0.0], [(30, -50)]),
        ([0.0, -1.0], [(-10, 50)]),
        ([0.0, 0.0], []),
    ],
)
def test_multiple_fx_rates_per_day_yield_max_unit_cost(
    spark, sources, rates, unit_costs
):
    fx = [
        {"rate_date": "2024-02-01", "from_currency": "EUR", "rate": rate}
        for rate in rates
    ]
    source_dir = sources(
        **make_single_project(desks=-2), **revised([{"final_cost": 100}]), fx=fx
    )
    lines_df = line_level(spark, source_dir)
    assert (
        lines_df.select("sg_cpi_budget_per_usf", "sg_cpi_budget_per_desk").collect()
        == unit_costs
    )


def test_numeric_categories_are_included_only_in_budget_totals(spark, sources):
    lines = [{"final_cost": 100}, {"final_cost": 50, "category": "12.5"}]
    source_dir = sources(**make_single_project(), **revised(lines))
    assert column(s_lines(spark, source_dir), "sg_budget_per_usf") == [10]
    assert column(s_lines_project(spark, source_dir), "sg_budget_per_usf") == [15]


def test_job_costs_and_system_s_join_only_through_system_a(spark, sources):
    tables = {
        **make_single_project(),
        **revised([{"final_cost": 30}]),
        "job_costs": [paid(20)],
    }
    unmatched_df = line_level(spark, sources(**tables))
    assert collect_amounts(unmatched_df) == {
        ("site cost", None, 2, None),
        ("site cost", None, None, 3),
    }
    matched_df = line_level(spark, sources(**tables, a_budgets=[budgeted(10)]))
    assert collect_amounts(matched_df) == {("site cost", 1, 2, 3)}


def test_job_cost_category_join_is_case_sensitive_and_null_items_never_match(
    spark, sources
):
    a_budgets = [
        budgeted(10),
        budgeted(30, description=None),
        budgeted(40, description=None),
    ]
    job_costs = [
        paid(20, cpi="Site Cost"),
        paid(70, cpi="site cost"),
        paid(50, purchase_item=None),
    ]
    lines_df = line_level(
        spark,
        sources(**make_single_project(), a_budgets=a_budgets, job_costs=job_costs),
    )
    assert {row[1:3] for row in collect_amounts(lines_df)} == {
        (1, None),
        (4, None),
        (None, 7),
        (None, 5),
    }


@pytest.mark.parametrize(("desks", "per_desk"), [(2, 15), (0, 30), (-2, -5)])
def test_line_level_keeps_max_unit_cost(spark, sources, desks, per_desk):
    source_dir = sources(
        **make_single_project(desks=desks), job_costs=[paid(10), paid(30), paid(None)]
    )
    (line,) = line_level(spark, source_dir).collect()
    assert (line.jcr_actuals_per_usf, line.jcr_actuals_per_desk) == (3, per_desk)


def test_cpi_level_sums_lines_once_per_budget_date_and_project_level_takes_max(
    spark, sources
):
    budgets = revised([{"final_cost": 30}], [{"final_cost": 40}])
    a_budgets = [budgeted(10), budgeted(50, description="Gate")]
    source_dir = sources(**make_single_project(), **budgets, a_budgets=a_budgets)
    total_cols = ("at_budget_line_per_usf_total", "sg_budget_per_usf_total")
    assert cpi_level(spark, source_dir).select(*total_cols).collect() == [
        (1 + 1 + 5, 3 + 4)
    ]
    assert project_level(spark, source_dir).select(*total_cols).collect() == [(5, 4)]


def test_costs_are_allocated_evenly_across_unmeasured_floors(spark, sources):
    floors = [
        {"project_uuid": "p", "floor_name": name} for name in ("L1", "L2", "L2", None)
    ]
    source_dir = sources(
        **{**make_single_project(), "floors": floors}, job_costs=[paid(100)]
    )
    assert column(floor_allocation_line(spark, source_dir), "w_paid") == pytest.approx(
        [25, 25, 50]
    )
