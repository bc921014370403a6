"""Tests of release storage and shuffle behavior."""

from __future__ import annotations

import csv
import gzip

import pytest
from floorcost.operators import joins


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_bloom_anti_join_matches_left_anti_join(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left_df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key", "id")
    right_df = spark.range(0, 400, 3).selectExpr("nullif(id, 0) AS key")
    unmatched_df = joins.bloom_anti_join(left_df, right_df, "key")
    assert unmatched_df.columns == left_df.columns
    assert sorted(row.id for row in unmatched_df.collect()) == [
        n for n in range(600) if n % 3 or n % 300 == 0
    ]
