"""Column expressions for document text and large arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null input."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN), "")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting Spark inline it into later filters or lambdas."""
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def index_range(count: Column) -> Column:
    """Return an array of integers from 0 up to but excluding ``count``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an integer array using a log2(size)-pass prefix scan."""

    def combine_shifted(acc: Column, exponent: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int")), acc
        )
        return F.zip_with(acc, F.slice(shifted, 1, F.size(acc)), combine)

    def scan(values: Column) -> Column:
        return F.aggregate(
            index_range(F.length(F.bin(F.size(values)))), values, combine_shifted
        )

    return bind_once(numbers, scan)
