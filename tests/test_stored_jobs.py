"""Failure recovery and idempotency tests for batch jobs that persist tables."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from floorcost.jobs.backfill import cpi_level_as_of
from floorcost.jobs.refresh import refresh_cpi_level
from floorcost.quality.validation import validate_sources
from floorcost.sinks import SnapshotTable
from floorcost.sources.schemas import DELETED


def count_committed_versions(base_dir: Path, pattern: str) -> Counter:
    return Counter(
        marker.parts[-3] for marker in base_dir.glob(f"{pattern}/version=*/_COMMITTED")
    )


def test_refresh_rewrites_only_affected_projects(
    spark, sources, tmp_path, stop_before_commit
):
    names = ("from", "to", "bystander")
    line = {"final_cost": 50, "category": "Site", DELETED: False}
    source_dir = sources(
        floors=[{"project_uuid": name, "floor_usf": 10} for name in names],
        budgets=[{"uuid": name, "project_uuid": name} for name in names],
        revisions=[
            {"uuid": name, "budget_uuid": name, DELETED: False} for name in names
        ],
        revision_details=[
            {**line, "detail_id": i, "revision_uuid": name}
            for i, name in enumerate(names)
        ],
        detail_changes=[
            {
                **line,
                "change_id": 1,
                "detail_id": 0,
                "revision_uuid": "to",
                "category": "IT",
            }
        ],
    )
    stop_before_commit(lambda path: "-changes/" in path)
    with pytest.raises(InterruptedError):
        refresh_cpi_level(spark, source_dir, str(tmp_path))
    for _ in range(2):
        report_df = refresh_cpi_level(spark, source_dir, str(tmp_path))
        assert sorted(
            report_df.select("project_uuid", "cpi", "refreshed").collect()
        ) == [
            ("bystander", "site", False),
            ("to", "it", True),
            ("to", "site", True),
        ]
    rewritten_df = spark.read.parquet(
        f"{tmp_path}/*/*-changes", recursiveFileLookup=True
    )
    assert sorted(rewritten_df.select("project_uuid").distinct().collect()) == [
        ("from",),
        ("to",),
    ]


def test_refresh_retains_lines_current_via_unaffected_project_code(spark, sources):
    budget_rows = [("1000", 1, "Older"), ("1000", 2, "Newer"), ("2000", 1, "Elsewhere")]
    source_dir = sources(
        projects=[{"uuid": "p", "id": "1000"}],
        floors=[{"project_uuid": "p", "floor_usf": 10}],
        a_budgets=[
            dict(zip(("project_code", "id", "category"), row)) for row in budget_rows
        ],
        budgets=[{"uuid": "b", "project_uuid": "p"}],
        revisions=[{"uuid": "r", "budget_uuid": "b"}],
        detail_changes=[{"change_id": 1, "detail_id": 1, "revision_uuid": "r"}],
    )
    report_df = refresh_cpi_level(spark, source_dir).select("cpi", "refreshed")
    assert sorted(report_df.collect()) == [("newer", True), ("older", True)]


def test_quarantines_row_once_per_violated_rule(spark, sources, tmp_path):
    projects = [{"uuid": uuid, "id": "1000"} for uuid in "abc"]
    floors = [
        {"project_uuid": "a", "floor_usf": 5},
        {"project_uuid": None, "floor_usf": 0},
    ]
    validate_sources(spark, sources(projects=projects, floors=floors), str(tmp_path))

    def read_quarantined_rows(source: str, column: str) -> list:
        quarantine_df = SnapshotTable(spark, f"{tmp_path}/quarantine/{source}").read()
        return sorted(quarantine_df.select(column, "rule").collect())

    assert read_quarantined_rows("floors", "floor_usf") == [
        (0, "no_area"),
        (0, "unknown_project"),
    ]
    assert read_quarantined_rows("projects", "uuid") == [
        ("b", "repeated_key"),
        ("c", "repeated_key"),
    ]
    assert read_quarantined_rows("fx", "rate") == []
