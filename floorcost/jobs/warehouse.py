"""Building the three reports from warehouse tables, and leaving them there for SQL readers.

    python -m floorcost.jobs.warehouse bi --sources finance \\
        --table job_costs=ledger.job_cost_report --column fx.rate_date=date
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from floorcost.jobs.publish import REPORTS, publish
from floorcost.session import build_session
from floorcost.sinks import PublishedTable
from floorcost.sources import ReportSources, SchemaError


def publish_to_warehouse(
    spark: SparkSession,
    table_mapping: Mapping[str, str],
    output_schema: str,
    column_mapping: Mapping[str, str] | None = None,
) -> None:
    """Replace ``line_level``, ``cpi_level`` and ``project_level`` in ``output_schema``.

    See ``ReportSources.from_catalog`` for ``table_mapping`` and ``column_mapping``. All sources are
    validated before anything is written. The reports are published as a single release under the
    schema location and exposed through views, so they update together.
    """
    sources = ReportSources.from_catalog(spark, table_mapping, column_mapping)
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", {"name": output_schema})
    schema_info = spark.sql(
        "DESCRIBE SCHEMA IDENTIFIER(:name)", {"name": output_schema}
    )
    release_path = f"{dict(schema_info.collect())['Location']}/cost_reports"
    publish(sources, release_path)
    for report in REPORTS:
        PublishedTable(spark, f"{release_path}/{report}").expose(
            f"{output_schema}.{report}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    def assignment(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    mapping_options = {"type": assignment, "action": "append", "default": []}
    parser.add_argument("output_schema", help="schema to leave the reports in")
    parser.add_argument(
        "--sources", default="default", help="schema that holds the source tables"
    )
    parser.add_argument(
        "--table", metavar="SOURCE=NAME", help="a table elsewhere", **mapping_options
    )
    parser.add_argument(
        "--column",
        metavar="SOURCE.COLUMN=NAME",
        help="a renamed one",
        **mapping_options,
    )
    args = parser.parse_args(argv)
    default_tables = {
        table: f"{args.sources}.{table}" for table in ReportSources.table_names()
    }
    try:
        publish_to_warehouse(
            build_session(),
            default_tables | dict(args.table),
            args.output_schema,
            dict(args.column),
        )
    except SchemaError as error:
        parser.exit(1, f"floorcost: {error}\n")


if __name__ == "__main__":
    main()
