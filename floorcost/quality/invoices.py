"""Invoice audits: duplicate detection and monetary unit sampling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.functions.dates import epoch_micros
from floorcost.functions.money import to_money
from floorcost.operators.ordered import add_window_columns
from floorcost.sources import read_table

DUPLICATE_KEYS = ("project_id", "supplier_id", "line_item", "invoiced_amount")
SPANS_PER_PERIOD = 3


def find_duplicate_postings(
    job_costs: DataFrame, lookback: timedelta = timedelta(days=14)
) -> DataFrame:
    """Find postings with the same ``DUPLICATE_KEYS`` as an earlier one within ``lookback``.

    Postings are partitioned into time buckets, and those near the end of a bucket are replicated
    to the next. This splits a long series across tasks while preserving each row's full lookback.
    """
    lookback_micros = lookback // timedelta(microseconds=1)

    def floor_to_bucket(time: Column) -> Column:
        return time - F.pmod(time, F.lit(SPANS_PER_PERIOD * lookback_micros))

    primary_bucket = floor_to_bucket(F.col("time"))
    overlap_bucket = floor_to_bucket(F.col("time") + lookback_micros)
    postings = (
        job_costs.dropna(subset=["project_id", "supplier_id", "posted_at"])
        .filter("invoiced_amount > 0")
        .withColumn("line_item", F.lower("purchase_item"))
        .select(*DUPLICATE_KEYS, "posted_at")
        .distinct()
        .withColumn("time", epoch_micros("posted_at"))
        .withColumn(
            "period",
            F.explode(F.array_distinct(F.array(primary_bucket, overlap_bucket))),
        )
    )
    window = Window.partitionBy(*DUPLICATE_KEYS, "period").orderBy("time")
    # Two expanding frames cost O(1) per row, whereas Spark recomputes a sliding frame for each row.
    expired_count = F.count("*").over(
        window.rangeBetween(Window.unboundedPreceding, -lookback_micros - 1)
    )
    return (
        postings.withColumn("previous_posted_at", F.lag("posted_at").over(window))
        .withColumn("earlier_postings", F.row_number().over(window) - 1 - expired_count)
        .filter((F.col("period") == primary_bucket) & (F.col("earlier_postings") > 0))
        .drop("time", "period")
    )


def monetary_unit_sample(job_costs: DataFrame, num_points: int = 10) -> DataFrame:
    """Sample invoices at ``num_points`` evenly spaced points in each project's cumulative amount.

    The points are the midpoints of equal intervals of the project's invoiced total, so the
    sample is deterministic and an invoice's chance of selection is proportional to its amount.
    """
    invoice_cols = ("posted_at", "supplier_id", "invoiced_amount")
    invoices = job_costs.filter("project_id IS NOT NULL AND invoiced_amount > 0")
    invoices_with_totals = add_window_columns(
        invoices.select("project_id", *invoice_cols).distinct(),
        ["project_id"],
        [F.asc_nulls_last(name) for name in invoice_cols],
        sums=["invoiced_amount"],
    )
    project_total = to_money("invoiced_amount_overall")
    running_total = to_money("invoiced_amount_running")

    def count_points_up_to(amount: Column) -> Column:
        return F.call_function(
            "div", amount * (2 * num_points) + project_total, project_total * 2
        )

    hit_count = count_points_up_to(running_total) - count_points_up_to(
        running_total - F.col("invoiced_amount")
    )
    return invoices_with_totals.select(
        "project_id",
        *invoice_cols,
        project_total.alias("project_invoiced"),
        hit_count.cast("int").alias("marks"),
    ).filter("marks > 0")


def duplicate_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return suspected duplicate invoices posted within two weeks of an earlier match."""
    return find_duplicate_postings(read_table(spark, source_dir, "job_costs"))


def spot_check_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a deterministic audit sample of invoices per project, weighted by amount."""
    return monetary_unit_sample(read_table(spark, source_dir, "job_costs"))
