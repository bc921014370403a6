"""Co-partition the lines of all three systems by project in a single shuffle.

Systems A and W identify a project by code, and system S by UUID. Rows are partitioned by code so
that related lines and their projects are processed in the same task. Co-locating a project's
lines also compresses them far better, both in the shuffle and in downstream writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorcost.operators.joins import lookup_join, union_by_name, bloom_prefilter
from floorcost.plans import system_s
from floorcost.plans.sizes import SIZE, get_projects_with_area
from floorcost.sources import ReportSources

# Output is partitioned by these keys, so windows and aggregates that include them don't shuffle.
PARTITION_KEYS = ("_home", "_part")

# A project code with more source rows than this is salted across several tasks.
ROWS_PER_PART = 200_000


def _home() -> Column:
    """Return a project's partition hash. Collisions only co-locate projects, never merge them."""
    return F.hash(F.coalesce("project_code", "project_uuid"))


@dataclass(frozen=True)
class ProjectLookups:
    """Lookup tables: ``projects`` with area, and ``current`` system S revisions joined to them."""

    projects: DataFrame
    current: DataFrame

    @classmethod
    def of(cls, sources: ReportSources) -> ProjectLookups:
        projects = get_projects_with_area(sources.projects, sources.floors)
        projects = projects.filter("project_uuid IS NOT NULL").withColumn(
            "_home", _home()
        )
        current_revisions = system_s.get_current_revisions(
            sources.revisions, sources.budgets
        )
        return cls(
            projects,
            lookup_join(
                current_revisions, projects.drop("project_code"), "project_uuid"
            ),
        )


class LinePartitioner:
    """Co-partitions the lines of a source snapshot. ``w_rows`` must have a ``project_code``."""

    def __init__(
        self,
        sources: ReportSources,
        w_rows: DataFrame,
        owners: ProjectLookups | None = None,
    ):
        self.sources = sources
        self.w_rows = w_rows
        owners = owners or ProjectLookups.of(sources)
        self.projects = owners.projects
        self.current = owners.current

    def s_lines(self, fx: DataFrame, per_line: bool = True) -> DataFrame:
        """Compute system S unit costs as input for ``by_project``."""
        details = self.sources.revision_details
        return system_s.compute_revision_unit_costs(
            self.current, details, fx, per_line, "_home"
        )

    def by_project(
        self, lines_by_code: DataFrame, s_lines: DataFrame, salt_key: Column
    ) -> DataFrame:
        """Union ``lines_by_code`` with ``s_lines`` and join to projects, adding ``SIZE`` columns.

        Each row of ``lines_by_code`` is repeated for every project with its code. Rows with the
        same project and ``salt_key`` have the same ``PARTITION_KEYS``.
        """
        # Safe to broadcast: there is at most one skewed key per ROWS_PER_PART source rows.
        skewed_keys = F.broadcast(self._large_homes())
        num_salts = F.coalesce("_parts", F.lit(1))
        # Sorting makes repeated line item text adjacent, which improves shuffle compression.
        sort_cols = [
            name
            for name in ("line_item", "cpi", "project_code")
            if name in lines_by_code.columns
        ]
        sorted_lines = lines_by_code.sortWithinPartitions(*sort_cols)
        salted_lines = (
            union_by_name(
                sorted_lines.withColumn("_home", F.hash("project_code")),
                s_lines.drop(*SIZE),
            )
            .join(skewed_keys, "_home", "left")
            .withColumn("_part", F.pmod(F.xxhash64(salt_key), num_salts))
            .withColumnsRenamed({"project_code": "_code", "project_uuid": "_uuid"})
            .drop("_parts")
        )
        replicated_projects = (
            self.projects.join(skewed_keys, "_home", "left")
            .withColumn("_part", F.explode(F.sequence(F.lit(0), num_salts - 1)))
            .drop("_parts")
        )
        joined = salted_lines.join(
            replicated_projects.hint("shuffle_hash"), list(PARTITION_KEYS)
        )
        matched = joined.filter("_code = project_code OR _uuid = project_uuid")
        return matched.drop("_code", "_uuid", "project_code")

    def _large_homes(self) -> DataFrame:
        code_hashes = (
            df.filter("project_code IS NOT NULL").selectExpr(
                "hash(project_code) AS _home"
            )
            for df in (self.sources.a_budgets, self.w_rows)
        )
        details = bloom_prefilter(
            self.sources.revision_details, self.current, "revision_uuid"
        )
        revision_counts = details.groupBy("revision_uuid").count()
        combined = union_by_name(
            *code_hashes, revision_counts.join(self.current, "revision_uuid")
        )
        num_salts = F.ceil(F.sum(F.coalesce("count", F.lit(1))) / ROWS_PER_PART)
        return (
            combined.groupBy("_home")
            .agg(num_salts.alias("_parts"))
            .filter("_parts > 1")
        )
