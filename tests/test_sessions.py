"""Tests of sessionization against a sequential scan of each budget's revisions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from floorcost.history.revisions import sessionize_revisions

REVISION_SCHEMA = "uuid string, budget_uuid string, created_date timestamp_ntz, _fivetran_deleted boolean"
DETAIL_SCHEMA = (
    "revision_uuid string, final_cost decimal(18,2), _fivetran_deleted boolean"
)
TICK = timedelta(microseconds=1)


@pytest.mark.parametrize("pause", [timedelta(hours=1), timedelta(minutes=7)])
def test_new_session_starts_only_when_gap_exceeds_timeout(spark, pause):
    rng = random.Random(1)
    gaps = [timedelta(0), TICK, pause / 3, pause - TICK, pause, pause + TICK, 2 * pause]
    revisions, details, expected = [], [], []
    # The revisions span the Unix epoch and a daylight saving gap in the Spark session time zone.
    for budget, ts in {
        "a": datetime(1969, 12, 31, 22),
        "b": datetime(2024, 3, 9, 22),
    }.items():
        session, total = 0, 0
        for i in range(300):
            gap, uuid = rng.choice(gaps), f"{budget}{i:03}"
            ts += gap
            if i == 0 or gap > pause:
                session = session + 1
                started_at = ts
                start_index = i
                total_before = total
            else:
                expected.pop()
            total = Decimal(rng.randint(-50, 500))
            revision_count = i - start_index + 1
            revisions.append((uuid, budget, ts, False))
            details.append((uuid, total, False))
            change = total - total_before
            expected.append(
                (budget, session, started_at, ts, revision_count, uuid, total, change)
            )
    rng.shuffle(revisions)
    input_dfs = spark.createDataFrame(
        revisions, REVISION_SCHEMA
    ), spark.createDataFrame(details, DETAIL_SCHEMA)
    assert (
        sorted(map(tuple, sessionize_revisions(*input_dfs, pause).collect()))
        == expected
    )


def test_session_timeout_must_be_positive(spark):
    input_dfs = spark.createDataFrame([], REVISION_SCHEMA), spark.createDataFrame(
        [], DETAIL_SCHEMA
    )
    with pytest.raises(ValueError):
        sessionize_revisions(*input_dfs, timedelta(0))
