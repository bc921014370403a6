"""Test that the line report avoids extra shuffles and loses no rows to partitioning or prefiltering."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from floorcost.operators import joins
from floorcost.plans import gathering
from floorcost.plans.reports import build_line_report
from floorcost.sources import ReportSources


def test_lines_are_not_reshuffled_after_project_join(spark, messy_dir):
    report_df = build_line_report(ReportSources.read(spark, messy_dir))
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning.*", plan)
    assert exchanges and not [
        node for node in exchanges if "project_uuid" in node and "line_item" in node
    ]


def test_only_large_projects_are_salted(spark, sources, monkeypatch):
    monkeypatch.setattr(gathering, "ROWS_PER_PART", 50)
    row_counts = {"1000": 400, "2000": 40}
    source_dir = sources(
        projects=[{"uuid": code, "id": code} for code in row_counts],
        floors=[{"project_uuid": code, "floor_usf": 10} for code in row_counts],
    )
    rows = [
        (code, f"item {n}") for code, count in row_counts.items() for n in range(count)
    ]
    lines_df = spark.createDataFrame(rows, "project_code string, line_item string")
    tables = ReportSources.read(spark, source_dir)
    partitioner = gathering.LinePartitioner(tables, lines_df)
    salted_rows = partitioner.by_project(
        lines_df, partitioner.s_lines(tables.fx), F.col("line_item")
    ).collect()
    salts = {
        code: {row["_part"] for row in salted_rows if row.project_uuid == code}
        for code in row_counts
    }
    assert len(salted_rows) == len(rows) and salts == {
        "1000": set(range(8)),
        "2000": {0},
    }


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_bloom_prefilter_has_no_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    probe_df = spark.range(3_000)
    build_df = spark.range(0, 3_000, 10).selectExpr("int(id) AS id")
    retained_ids = {
        row.id for row in joins.bloom_prefilter(probe_df, build_df, "id").collect()
    }
    assert retained_ids >= set(range(0, 3_000, 10))
    assert words == 1 or len(retained_ids) < 330
