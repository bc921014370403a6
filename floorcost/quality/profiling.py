"""Source data profiling: completeness, cardinality and skew of each column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from floorcost.functions.money import or_zero
from floorcost.functions.text import (
    normalize_a_category,
    is_numeric_category,
    normalize_s_category,
)
from floorcost.operators.joins import union_by_name
from floorcost.sources import read_tables
from floorcost.sources.schemas import STATE_TABLES


def _encode_value(field: StructField) -> Column:
    """Encode a string as ``text`` and any other value as a hashed ``number``; nulls set neither.

    The non-string source types fit in 64 bits, for which this hash is collision-free. Counts
    stay exact, and hashing is far cheaper than casting timestamps and decimals to strings.
    """
    value = F.col(field.name)
    is_text = field.dataType == StringType()
    text = value if is_text else F.lit(None)
    value_hash = (
        F.lit(None) if is_text else F.when(value.isNotNull(), F.xxhash64(value))
    )
    return F.struct(
        text.cast("string").alias("text"), value_hash.cast("long").alias("number")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column, scanning each table once."""
    column_metadata, unpivoted_dfs = [], []
    for source, df in tables.items():
        exploded = F.posexplode(F.array(*map(_encode_value, df.schema))).alias(
            "at", "cell"
        )
        column_index = (F.col("at") + len(column_metadata)).alias("column")
        unpivoted_dfs.append(df.select(exploded).select(column_index, "cell.*"))
        column_metadata += [
            (source, field.name, field.dataType == StringType()) for field in df.schema
        ]

    is_not_null = F.isnotnull("text") | F.isnotnull("number")
    column_stats = (
        union_by_name(*unpivoted_dfs)
        .groupBy("column", "text", "number")
        .agg(F.count("*").alias("rows"))
        .groupBy("column")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(~is_not_null, F.col("rows"))).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, F.col("rows"))).alias("top_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    # Left join from the schema's columns so that empty tables still appear in the profile.
    schema_columns = column_stats.sparkSession.createDataFrame(
        [(index, *metadata) for index, metadata in enumerate(column_metadata)],
        "column int, source string, column_name string, is_text boolean",
    )
    count_cols = ("row_count", "null_count", "distinct_count", "top_count")
    return schema_columns.join(column_stats, "column", "left").select(
        "source",
        "column_name",
        *(or_zero(name).alias(name) for name in count_cols),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def translate_categories(
    a_budgets: DataFrame, job_costs: DataFrame, details: DataFrame
) -> DataFrame:
    """Map each system's distinct raw categories to the normalized values used in the reports."""
    raw_categories = union_by_name(
        a_budgets.selectExpr("'A' AS source", "category AS raw_category"),
        job_costs.selectExpr("'W' AS source", "cpi AS raw_category"),
        details.selectExpr("'S' AS source", "category AS raw_category"),
    )
    source = F.col("source")
    raw = F.col("raw_category")
    normalized = F.when(source == "A", normalize_a_category(raw)).when(
        source == "S", normalize_s_category(raw)
    )
    used_in_a = F.max(source == "A").over(Window.partitionBy("translated"))
    return (
        raw_categories.groupBy(source, raw)
        .agg(
            normalized.otherwise(raw).alias("translated"),
            F.count("*").alias("row_count"),
        )
        .withColumn("dropped", (source == "S") & is_numeric_category(raw))
        .withColumn("known_to_a", used_in_a)
    )


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return row, null, distinct and most-frequent-value counts for every source column."""
    return profile_columns(
        dict(zip(STATE_TABLES, read_tables(spark, source_dir, *STATE_TABLES)))
    )


def category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw category's normalized value and whether that value occurs in system A."""
    tables = read_tables(
        spark, source_dir, "a_budgets", "job_costs", "revision_details", extras=False
    )
    return translate_categories(*tables)
