"""Test boundary conditions of the audit, analytics and history jobs with hand-written rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from floorcost.analytics.completion import cost_to_complete, floor_charges
from floorcost.analytics.harmonized import harmonized_lines
from floorcost.analytics.purchasing import item_pareto
from floorcost.history.currency import fx_daily_rates
from floorcost.history.revisions import month_end_budgets, s_editing_sessions
from floorcost.history.spend import open_commitment_aging, spend_by_submission
from floorcost.matching.spellings import item_spelling_groups
from floorcost.quality.invoices import duplicate_invoices, spot_check_sample
from floorcost.quality.omissions import missing_s_budgets
from floorcost.quality.profiling import source_profile
from floorcost.sources.schemas import DELETED


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [{**defaults, **dict(zip(columns.split(), row))} for row in values]


def collect_sorted(df, *columns: str) -> list[tuple]:
    return df.select(*columns).orderBy(*columns).collect()


def test_duplicate_invoice_window_is_two_weeks_inclusive_in_any_period(spark, sources):
    weekly_times = [datetime(1969, 10, 1) + timedelta(weeks=week) for week in range(30)]
    outside_window = weekly_times[-1] + timedelta(weeks=2, microseconds=1)
    invoice = {"project_id": "1000", "supplier_id": 1, "invoiced_amount": 5}
    job_costs = [
        {**invoice, "posted_at": posted_at}
        for posted_at in [*weekly_times, *weekly_times, outside_window]
    ]
    duplicates_df = duplicate_invoices(spark, sources(job_costs=job_costs))
    assert collect_sorted(
        duplicates_df, "posted_at", "previous_posted_at", "earlier_postings"
    ) == [
        (weekly_times[week], weekly_times[week - 1], min(week, 2))
        for week in range(1, 30)
    ]


def test_sampling_point_on_boundary_selects_earlier_invoice(spark, sources):
    amounts = [(1, 5), (2, "9.99"), (3, "0.01"), (None, 85)]
    job_costs = rows("supplier_id invoiced_amount", *amounts, project_id="1000")
    sample_df = spot_check_sample(spark, sources(job_costs=job_costs))
    assert collect_sorted(sample_df, "supplier_id", "marks") == [
        (None, 8),
        (1, 1),
        (3, 1),
    ]


def test_pareto_tier_ends_at_cumulative_share_threshold(spark, sources):
    paid = [("a", 80), ("b", 15), ("c", 5), ("refunded", -5), (None, 9)]
    ranked_df = item_pareto(
        spark, sources(job_costs=rows("purchase_item total_paid_amount", *paid))
    )
    assert collect_sorted(ranked_df, "line_item", "tier") == [
        ("a", "A"),
        ("b", "B"),
        ("c", "C"),
    ]


def test_commitment_aging_buckets_include_upper_bound(spark, sources):
    postings = [
        (date(2024, 6, 1) - timedelta(days), days)
        for days in (0, 30, 31, 60, 61, 90, 91)
    ]
    job_costs = rows("posted_at total_projected_spend", *postings, (None, 7))
    (aging_row,) = open_commitment_aging(spark, sources(job_costs=job_costs)).collect()
    assert aging_row[4:] == (30, 31 + 60, 61 + 90, 91, 7)


def test_sign_off_is_effective_from_start_of_day(spark, sources):
    sign_offs = [(1, "2024-02-01"), (2, "2024-02-01"), (3, None)]
    postings = [("2024-01-31 23:59:59", 10), ("2024-02-01", 20), ("2024-09-01", 30)]
    source_dir = sources(
        a_budgets=rows("id signed_off_date", *sign_offs, project_code="1000"),
        job_costs=rows("posted_at total_paid_amount", *postings, project_id="1000"),
    )
    spend_df = spend_by_submission(spark, source_dir)
    assert collect_sorted(spend_df, "submission_id", "paid") == [(None, 10), (2, 50)]


def test_snapshots_skip_months_where_latest_revision_is_deleted(spark, sources):
    revision_rows = [
        ("a", "2024-01-31T23", False),
        ("b", "2024-03-01", True),
        ("c", "2024-05-05", False),
    ]
    revisions = rows(f"uuid created_date {DELETED}", *revision_rows, budget_uuid="b")
    snapshots_df = month_end_budgets(spark, sources(revisions=revisions))
    assert collect_sorted(snapshots_df, "month_end", "revision_uuid", "revised") == [
        (date(2024, 1, 31), "a", True),
        (date(2024, 2, 29), "a", False),
        (date(2024, 5, 31), "c", True),
    ]


def test_session_ends_when_gap_exceeds_one_hour(spark, sources):
    revision_rows = [
        ("a", "2024-01-01 09:00"),
        ("b", "2024-01-01 10:00"),
        ("c", "2024-01-01 11:01"),
    ]
    costs = [("a", 10, False), ("b", 30, False), ("c", 25, False)]
    source_dir = sources(
        revisions=rows(
            "uuid created_date", *revision_rows, budget_uuid="b", **{DELETED: False}
        ),
        revision_details=rows(f"revision_uuid final_cost {DELETED}", *costs),
    )
    sessions_df = s_editing_sessions(spark, source_dir)
    assert collect_sorted(sessions_df, "session", "saves", "total_change") == [
        (1, 2, 30),
        (2, 1, -5),
    ]


def test_rates_are_forward_filled_to_last_quote_of_any_currency(spark, sources):
    quotes = [
        ("EUR", 1, 1.1),
        ("EUR", 1, 1.2),
        ("EUR", 2, None),
        ("GBP", 3, 1.3),
        ("JPY", 9, None),
    ]
    fx_rows = [(currency, date(2024, 1, day), rate) for currency, day, rate in quotes]
    daily_rates_df = fx_daily_rates(
        spark, sources(fx=rows("from_currency rate_date rate", *fx_rows))
    )
    assert collect_sorted(daily_rates_df, "from_currency", "days_stale", "rate") == [
        *(("EUR", days, 1.2) for days in range(3)),
        ("GBP", 0, 1.3),
    ]


def test_missing_budgets_report_first_matching_reason(spark, sources):
    revised_budgets = ["latest_deleted", "no_lines", "zero_value", "shown"]
    budget_rows = [(name, "p") for name in ["no_revision", *revised_budgets]] + [
        ("no_area", None)
    ]
    revision_rows = [(name, name, name == "latest_deleted") for name in revised_budgets]
    detail_rows = [
        ("no_lines", -5, None, False),
        ("zero_value", 5, 0, False),
        ("shown", 5, 5, False),
    ]
    source_dir = sources(
        floors=[{"project_uuid": "p", "floor_usf": 10}],
        budgets=rows("uuid project_uuid", *budget_rows),
        revisions=rows(f"uuid budget_uuid {DELETED}", *revision_rows),
        revision_details=rows(
            f"revision_uuid final_cost initial_cost {DELETED}", *detail_rows
        ),
    )
    missing = collect_sorted(
        missing_s_budgets(spark, source_dir), "budget_uuid", "reason"
    )
    assert missing == sorted((name, name) for name, _ in budget_rows if name != "shown")


def test_harmonized_lines_aggregate_across_spelling_variants(spark, sources):
    budgeted = [("site__Costs", " Task_ chair", 10), ("SITE COST", "task chair", 20)]
    paid = [("Site Cost ", "TASK  CHAIR", 5), (" ", None, 7)]
    source_dir = sources(
        projects=[{"uuid": "p", "id": "1000"}],
        floors=rows(
            "floor_name", ("L1",), ("L2",), ("L3",), project_uuid="p", floor_usf=10
        ),
        a_budgets=rows(
            "category description initial_cost", *budgeted, id=1, project_code="1000"
        ),
        job_costs=rows("cpi purchase_item total_paid_amount", *paid, project_id="1000"),
    )
    lines = collect_sorted(
        harmonized_lines(spark, source_dir), "cpi", "line_item", "a_budget", "w_paid"
    )
    assert lines == [("other", "", None, 7), ("site cost", "task chair", 30, 5)]
    forecast = collect_sorted(
        cost_to_complete(spark, source_dir), "cpi", "to_complete", "overrun"
    )
    assert forecast == [("other", 0, 7), ("site cost", 25, 0)]
    assert (
        collect_sorted(floor_charges(spark, source_dir), "a_budget", "w_paid")
        == [(10, 4)] * 3
    )


def test_spelling_groups_are_transitive_except_through_short_words(spark, sources):
    # The typos are intentional test data.
    spellings = ["Table", "table", "tables", "cables", "cab🚧es", "tabl", "tablx"]
    groups_df = item_spelling_groups(
        spark, sources(job_costs=[{"purchase_item": s} for s in spellings])
    )
    canonical_spellings = dict(collect_sorted(groups_df, "spelling", "standard"))
    assert canonical_spellings.pop("tabl") == "tabl" and set(
        canonical_spellings.values()
    ) == {"table"}


def test_profile_counts_code_points_and_treats_signed_zeros_as_equal(spark, sources):
    fx = rows("from_currency rate", ("🚧é", 0.0), ("", -0.0), (None, None))
    profile_df = (
        source_profile(spark, sources(fx=fx)).filter("source = 'fx'").drop("source")
    )
    assert collect_sorted(profile_df, *profile_df.columns) == [
        ("from_currency", 3, 1, 2, 1, 2),
        ("rate", 3, 1, 1, 2, None),
        ("rate_date", 3, 3, 0, 0, None),
    ]
