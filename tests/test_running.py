"""Tests of the CLI and the workspace for intermediate data."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from floorcost import files
from floorcost.__main__ import main
from floorcost.catalog import discover_jobs, get_job_summary
from floorcost.session import DEFAULT_CONFIG, build_session
from floorcost.sinks import KeyedTable
from floorcost.workspace import SHARED_FOLDER_SETTING, held, materialize, shared_folder
from tests.comparing import assert_same_rows, run_reference_sql


def test_cli_without_arguments_lists_all_jobs_with_summaries(capsys):
    main([])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries.keys() == discover_jobs().keys()
    assert all(summary.endswith(".") for summary in summaries.values())


def test_docs_list_all_jobs_with_summaries():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name, job in discover_jobs().items():
        assert f"[`{name}`]" in jobs_doc and get_job_summary(job) in jobs_doc


@pytest.mark.parametrize(
    ("job", "table", "options"),
    [
        ("project_total", "project_total", []),
        ("stream_weekly_spend", "weekly_spend/weeks", ["--files-per-batch", "1"]),
    ],
)
def test_job_writes_table_to_output_directory(
    spark, messy_dir, tmp_path, job, table, options
):
    main([job, "--sources", messy_dir, "--output", str(tmp_path), *options])
    path = f"{tmp_path}/{table}"
    keys = ["project_id", "week_start"]
    output_df = (
        KeyedTable(spark, path, keys).read()
        if "stream" in job
        else spark.read.parquet(path)
    )
    assert_same_rows(output_df, run_reference_sql(job, messy_dir))


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["nonsense"], "unknown job"),
        (["line_level"], "--sources is required"),
        (["line_level", "--sources", "anywhere", "--redo"], "no setting for redo"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_session_defaults_do_not_override_existing_config(spark, configure):
    assert {name: spark.conf.get(name) for name in DEFAULT_CONFIG} == DEFAULT_CONFIG
    configure({"spark.sql.adaptive.enabled": "false"})
    assert build_session().conf.get("spark.sql.adaptive.enabled") == "false"


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_held_deletes_files_on_context_exit(spark):
    with held(spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
    assert not any(files.exists(spark, path) for path in materialized_df.inputFiles())


@pytest.mark.parametrize("job", ["program_rollup", "item_pareto"])
def test_result_survives_loss_of_cached_blocks_and_shuffle_output(
    spark, messy_dir, job
):
    result_df = discover_jobs()[job](spark, messy_dir)
    result_df.collect()
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, run_reference_sql(job, messy_dir))


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
