"""Exact sums, currency conversion and unit costs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"
CURRENCY_CODE_LENGTH = 3


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    return _to_column(amount).cast(MONEY)


def or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum of ``amount``, treating nulls and empty groups as 0."""
    return to_money(or_zero(F.sum(amount)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null unless ``denominator`` is positive."""
    denominator = _to_column(denominator)
    return _to_column(numerator).cast("double") / F.when(
        denominator > 0, denominator.cast("double")
    )


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    value = _to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def per_usf(amount: Column | str, usf: Column | str = "project_total_usf") -> Column:
    """Return the cost per usable square foot."""
    return ratio(amount, usf)


def per_desk(
    amount: Column | str, desks: Column | str = "project_total_desks"
) -> Column:
    """Return the cost per desk. A desk count of 0 is treated as 1; negative counts are used as is."""
    desks = _to_column(desks)
    return _to_column(amount).cast("double") / F.when(desks == 0, 1.0).otherwise(
        desks.cast("double")
    )


def unit_costs(amount: Column | str, measure: str) -> list[Column]:
    """Return the ``{measure}_per_usf`` and ``{measure}_per_desk`` columns."""
    return [
        per_usf(amount).alias(f"{measure}_per_usf"),
        per_desk(amount).alias(f"{measure}_per_desk"),
    ]


def currency_code(label: Column | str) -> Column:
    """Extract the trailing currency code from a label such as ``€ EUR``."""
    return F.right(label, F.lit(CURRENCY_CODE_LENGTH))


def implied_fx_rate(local_total: Column | str, reporting_total: Column | str) -> Column:
    """Derive the exchange rate from two totals. Equal totals are an unconverted copy and give null."""
    return F.when(
        _to_column(local_total) != _to_column(reporting_total),
        ratio(reporting_total, local_total),
    )


def resolve_fx_rate(implied_rate: Column | str, published_rate: Column | str) -> Column:
    """Return the budget's implied rate, falling back to the published rate and then to 1."""
    return F.coalesce(implied_rate, published_rate, F.lit(1.0))


def rate_source(implied_rate: Column | str, published_rate: Column | str) -> Column:
    """Label the source of the rate that ``resolve_fx_rate`` selects."""
    return (
        F.when(F.isnotnull(implied_rate), "implied")
        .when(F.isnotnull(published_rate), "published")
        .otherwise("default")
    )
