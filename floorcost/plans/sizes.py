"""Project sizes: the usable area and desk count used as denominators for all unit costs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.operators.joins import union_by_name
from floorcost.sources import read_table

# Placeholder sizes for unmeasured floors. They keep a project with no measured floors in the
# reports, with its costs spread evenly over its floors.
UNMEASURED_USF = Decimal("0.00001")
UNMEASURED_DESKS = Decimal("0.01")

# Below this area a project has only placeholder sizes, so its unit costs are not meaningful.
MIN_MEASURED_USF = 1

SIZE = ("project_total_usf", "project_total_desks")


def fill_missing_floor_sizes(floors: DataFrame) -> DataFrame:
    """Replace null floor sizes with placeholders, keeping the values as exact decimals."""
    return floors.withColumns(
        {
            "floor_usf": F.coalesce("floor_usf", F.lit(UNMEASURED_USF)),
            "floor_desks": F.coalesce("floor_desks", F.lit(UNMEASURED_DESKS)),
        }
    )


def _sum_floors(df: DataFrame, *extra_aggs: Column, exact: bool) -> DataFrame:
    sums = [F.sum(floor_size) for floor_size in ("floor_usf", "floor_desks")]
    sizes = [
        (size if exact else size.cast("double")).alias(name)
        for size, name in zip(sums, SIZE)
    ]
    return (
        df.groupBy("project_uuid")
        .agg(*sizes, *extra_aggs)
        .filter("project_total_usf > 0")
    )


def compute_project_sizes(floors: DataFrame, exact: bool = False) -> DataFrame:
    """Return ``project_uuid`` and the ``SIZE`` columns for each project with a positive area.

    Sums use decimal arithmetic, so the result does not depend on row order. They are then cast
    to double unless ``exact`` is set.
    """
    return _sum_floors(fill_missing_floor_sizes(floors), exact=exact)


def get_projects_with_area(projects: DataFrame, floors: DataFrame) -> DataFrame:
    """Return project sizes with ``project_code``, which is null if missing from ``projects``."""
    return _with_project_attributes(projects, floors).select(
        "project_uuid", *SIZE, "listing.*"
    )


def get_listed_projects_with_area(
    projects: DataFrame, floors: DataFrame, *attributes: str
) -> DataFrame:
    """Return uuid, ``SIZE``, code and ``attributes`` for ``projects`` with a positive area."""
    project_sizes = _with_project_attributes(projects, floors, *attributes)
    return project_sizes.filter("listing IS NOT NULL").select(
        "project_uuid", *SIZE, "listing.*"
    )


def _with_project_attributes(
    projects: DataFrame, floors: DataFrame, *attributes: str
) -> DataFrame:
    """Return project sizes with a ``listing`` struct from ``projects``, null if unmatched.

    A union followed by a single aggregation needs one shuffle and, unlike a join, gives the
    planner a reliable size estimate when it decides whether to broadcast the result.
    """
    listing = F.struct(F.col("id").alias("project_code"), *attributes).alias("listing")
    combined = union_by_name(
        fill_missing_floor_sizes(floors).select(
            "project_uuid", "floor_usf", "floor_desks"
        ),
        projects.select(F.col("uuid").alias("project_uuid"), listing),
    )
    return _sum_floors(combined, F.max("listing").alias("listing"), exact=False)


def project_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total usable area and desk count of each project with a positive area."""
    sizes = compute_project_sizes(read_table(spark, source_dir, "floors", extras=False))
    return sizes.toDF("project_uuid", "project_usf", "project_desks")
