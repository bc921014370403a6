"""Run one job from the command line: ``python -m floorcost JOB --sources DIR [--output DIR]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floorcost.catalog import Job, discover_jobs, get_job_summary
from floorcost.session import build_session
from floorcost.sinks import PublishedTable
from floorcost.sources import SchemaError
from floorcost.streaming.runner import Pace


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="floorcost", description=__doc__)
    add = parser.add_argument
    add("job", nargs="?", help="the job to run; leave out to list all jobs")
    add(
        "--sources",
        metavar="DIR",
        help="folder that holds the source tables as NAME.parquet",
    )
    add("--output", metavar="DIR", help="folder to keep the job's tables in")
    add("--master", help="Spark master, unless spark-submit names it")
    add("--show", type=int, default=20, metavar="N", help="result rows to print")
    add(
        "--view", metavar="NAME", help="reports: catalog view to point at the new table"
    )
    add("--every", metavar="INTERVAL", help="streams: keep running, e.g. '5 minutes'")
    add(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="streams: files to take at a time",
    )
    add(
        "--days",
        type=date.fromisoformat,
        nargs="+",
        metavar="DAY",
        help="backfill: days to build",
    )
    add("--redo", action="store_true", help="backfill: replace days that are finished")
    return parser


def _job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Return the job-specific keyword arguments set on the command line."""
    has_trigger_options = args.every or args.files_per_batch
    trigger = Pace(args.files_per_batch, args.every) if has_trigger_options else None
    options = {"view": args.view, "pace": trigger, "days": args.days, "redo": args.redo}
    return {name: value for name, value in options.items() if value}


def run(
    spark: SparkSession, job: Job, sources: str, output: str | None, **options
) -> DataFrame:
    """Run a job. If it writes no tables itself, publish its result under ``output`` when set."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, sources, output, **options)
    result = job(spark, sources)
    if not output:
        return result
    table = PublishedTable(spark, f"{output}/{job.__name__}")
    table.replace(result)
    return table.read()


def main(argv: Sequence[str] | None = None) -> None:
    parser, jobs = _parser(), discover_jobs()
    args = parser.parse_args(argv)
    if not args.job:
        for name, job in jobs.items():
            print(f"{name:27}{get_job_summary(job)}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; run without arguments to list the jobs")
    if not args.sources:
        parser.error("--sources is required")
    job, options = jobs[args.job], _job_kwargs(args)
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} has no setting for {', '.join(sorted(unsupported))}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("floorcost").setLevel(logging.INFO)
    try:
        result = run(
            build_session(args.master), job, args.sources, args.output, **options
        )
    except SchemaError as error:
        parser.exit(1, f"floorcost: {error}\n")
    if args.show:
        result.show(args.show)


if __name__ == "__main__":
    main()
