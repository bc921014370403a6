"""Test that streaming results are independent of arrival order and restarts."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from floorcost.sources.schemas import COLUMNS, DELETED
from floorcost.streaming.ingest import stream_ingest_job_costs
from floorcost.streaming.revisions import (
    stream_latest_revision,
    stream_revision_arrivals,
    stream_revision_totals,
)
from floorcost.streaming.runner import Pace, StreamRun
from floorcost.streaming.spend import (
    stream_overrun_alerts,
    stream_spend_per_usf,
    stream_weekly_spend,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import arrow_table, generate_messy_tables

# (job, streaming sources, last versioned table written in each micro-batch)
STREAMING_JOBS = [
    (stream_ingest_job_costs, ["job_costs"], None),
    (stream_spend_per_usf, ["job_costs"], "totals"),
    (stream_weekly_spend, ["job_costs"], "weeks"),
    (stream_overrun_alerts, ["job_costs"], "alerts"),
    (stream_latest_revision, ["revisions"], "budgets"),
    (stream_revision_totals, ["detail_changes"], "lines"),
    (stream_revision_arrivals, ["revisions", "revision_details"], "revisions"),
]


class Inbox:
    """Run streaming jobs with an initially empty source directory and a sibling for output."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.sources = base_dir / "sources"
        self.output = base_dir / "output"
        for table in COLUMNS:
            (self.sources / f"{table}.parquet").mkdir(parents=True)

    def deliver(self, **tables: list[dict]) -> None:
        for table, rows in tables.items():
            table_dir = self.sources / f"{table}.parquet"
            # Spark ignores underscore-prefixed files, so rename only after the write completes.
            pq.write_table(arrow_table(table, rows), table_dir / "_arriving")
            (table_dir / "_arriving").rename(
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )

    def run(self, job, pace: Pace = Pace(files_per_batch=1)):
        return job(self.spark, str(self.sources), str(self.output), pace)

    def forget_last_batch(self) -> None:
        """Simulate a crash between the last micro-batch's writes and its checkpoint commit."""
        last_commit = max(self.output.glob("*/progress/commits/[0-9]*"))
        for commit_file in last_commit.parent.glob(f"*{last_commit.name}*"):
            commit_file.unlink()


@pytest.fixture
def inbox(spark, tmp_path, configure) -> Inbox:
    configure({"spark.sql.shuffle.partitions": "2"})
    return Inbox(spark, tmp_path)


@pytest.mark.parametrize(("job", "streamed", "written_last"), STREAMING_JOBS)
def test_matches_reference_with_out_of_order_data_and_restarts(
    inbox, messy_dir, stop_before_commit, job, streamed, written_last
):
    tables = generate_messy_tables(seed=1)
    streaming_tables = {table: tables.pop(table) for table in streamed}
    for rows in streaming_tables.values():
        random.Random(0).shuffle(rows)
    batches = [
        {table: rows[i::4] for table, rows in streaming_tables.items()}
        for i in range(4)
    ]

    inbox.deliver(**tables, **batches[0])
    inbox.deliver(**batches[1])
    if written_last:
        stop_before_commit(lambda path: f"/{written_last}/" in path, skip=1)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            inbox.run(job)
    inbox.deliver(**batches[2])
    inbox.run(job)
    inbox.forget_last_batch()
    inbox.deliver(**batches[3])
    assert_same_rows(inbox.run(job), run_reference_sql(job.__name__, messy_dir))


@pytest.mark.parametrize(("job", "streamed", "_"), STREAMING_JOBS)
def test_stream_starts_with_empty_sources(inbox, messy_dir, job, streamed, _):
    tables = generate_messy_tables(seed=1)
    streaming_tables = {table: tables.pop(table) for table in streamed}
    inbox.deliver(**tables)
    assert inbox.run(job).isEmpty() or job is stream_revision_totals
    inbox.deliver(**streaming_tables)
    assert_same_rows(inbox.run(job), run_reference_sql(job.__name__, messy_dir))


def test_late_entries_update_and_retract_alert(inbox):
    def ingest_and_get_alerts(day: str, amount: int) -> list[tuple]:
        entry = {
            "project_id": "1000",
            "posted_at": day,
            "total_projected_spend": amount,
        }
        inbox.deliver(job_costs=[entry])
        alerts = inbox.run(stream_overrun_alerts).collect()
        return [(str(alert.alert_date), alert.projected_to_date) for alert in alerts]

    inbox.deliver(a_budgets=[{"id": 1, "project_code": "1000", "initial_cost": 100}])
    assert ingest_and_get_alerts("2024-05-10", 120) == [("2024-05-10", 120)]
    assert ingest_and_get_alerts("2024-05-20", -500) == [("2024-05-10", 120)]
    assert inbox.spark.read.parquet(f"{inbox.output}/*/alerts/version=*").count() == 1
    assert ingest_and_get_alerts("2024-05-05", 101) == [("2024-05-05", 101)]
    assert ingest_and_get_alerts("2024-05-01", -121) == []


def test_moving_line_removes_empty_revision_despite_stale_change(inbox):
    line = {"detail_id": 1, "final_cost": 5, DELETED: False}
    inbox.deliver(revision_details=[{**line, "revision_uuid": "first"}])
    for change_id, revision in ((1, "second"), (3, "third"), (2, "first")):
        inbox.deliver(
            detail_changes=[{**line, "change_id": change_id, "revision_uuid": revision}]
        )
    assert inbox.run(stream_revision_totals).collect() == [("third", 1, 5, 0)]


def test_single_change_batch_reads_only_affected_buckets(inbox):
    line = {"final_cost": 5, DELETED: False}
    lines = [
        {**line, "detail_id": i, "revision_uuid": f"r{i // 2}"} for i in range(200)
    ]
    inbox.deliver(revision_details=lines, detail_changes=[{**lines[9], "change_id": 1}])
    inbox.run(stream_revision_totals)

    # Corrupt all unaffected files during the next batch to verify that their data is not read.
    unaffected_files = {
        path: path.read_bytes()
        for path in inbox.sources.glob("revision_details.parquet/*")
    }
    for table, key_column, changed_key in (
        ("lines", "detail_id", 0),
        ("totals", "revision_uuid", "r0"),
    ):
        for path in inbox.output.glob(f"*/{table}/*/*/*.parquet"):
            if changed_key not in pq.read_table(path)[key_column].to_pylist():
                unaffected_files[path] = path.read_bytes()
    assert len(unaffected_files) == 1 + 2 * 15
    for path, content in unaffected_files.items():
        path.write_bytes(content[:4] + bytes(200) + content[204:])
    inbox.deliver(detail_changes=[{**lines[0], "change_id": 2, "final_cost": 7}])
    totals_df = inbox.run(stream_revision_totals)
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert totals_df.count() == 100
    assert totals_df.filter("final_total != 10").collect() == [("r0", 2, 12, 0)]


def test_uses_rocksdb_state_store(inbox):
    inbox.deliver(job_costs=[{"project_id": "1000", "posted_at": "2024-01-01"}])
    inbox.run(stream_weekly_spend)
    assert (
        "RocksDBStateStoreProvider"
        in next(inbox.output.glob("*/*/offsets/0")).read_text()
    )


def test_stream_fails_on_new_file_with_invalid_schema(inbox):
    run = StreamRun(inbox.spark, str(inbox.sources), str(inbox.output), "rates", Pace())
    stream_df, batch_ids = run.read("fx"), []
    pq.write_table(
        arrow_table("fx", [{}]).drop_columns("rate"), inbox.sources / "fx.parquet/late"
    )
    with pytest.raises(StreamingQueryException, match="rate is missing"):
        run.consume(stream_df, lambda _, batch_id: batch_ids.append(batch_id))
    assert not batch_ids


def test_interrupted_partitioned_write_recovers_without_duplicates(inbox):
    days = ("2024-01-31 23:59:59", "2024-02-01", None)
    inbox.deliver(job_costs=[{"project_id": "1000", "posted_at": day} for day in days])
    expected_rows = sorted(inbox.run(stream_ingest_job_costs).collect())
    january_dir, february_dir = sorted(inbox.output.glob("*/landing/month=*"))
    assert (january_dir.name, february_dir.name) == (
        "month=2024-01-01",
        "month=2024-02-01",
    )

    staging_dir = (
        february_dir.parent / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    staging_dir.mkdir(parents=True)
    february_dir.rename(staging_dir / february_dir.name)
    inbox.forget_last_batch()
    assert sorted(inbox.run(stream_ingest_job_costs).collect()) == expected_rows


def test_processing_time_trigger_runs_until_stopped(spark, inbox):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inbox.run, stream_latest_revision, Pace(every="100 milliseconds")
        )
        while not spark.streams.active and not future.done():
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            inbox.deliver(revisions=[{"uuid": "r", "budget_uuid": "b", DELETED: False}])
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert future.result().collect() == [("b", "r", None, True, 1)]
