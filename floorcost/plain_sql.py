"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each package stores them in ``sql/NAME.sql``. They favor readability over speed, and the tests
validate the Spark jobs against them. A first line such as ``-- uses: a_lines, w_lines`` declares
dependencies, which are included as CTEs. A ``{NAME}`` placeholder inlines a complete statement,
whose table names then resolve in the scope of the placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"\A-- uses: (.+)\n")
PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _files()[name].read_text(encoding="utf-8")
    uses_match = USES_PATTERN.match(sql)
    for dependency in uses_match[1].split(", ") if uses_match else ():
        if dependency not in ctes:
            _collect_dependencies(dependency, ctes)
    ctes[name] = PLACEHOLDER_PATTERN.sub(
        lambda match: build_statement(match[1]), USES_PATTERN.sub("", sql).strip()
    )


def build_statement(name: str) -> str:
    """Build a job's complete SQL statement, which reads views named after the source tables."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
