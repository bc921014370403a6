"""Normalize free-text categories and item descriptions for comparison across source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CATEGORY = "OTHER"

# Matches a purely numeric system S category, which is an amount entered in the wrong cell.
NUMERIC_CATEGORY_PATTERN = r"\A[0-9.]+\z"

# Matches spreadsheet formula errors such as #DIV/0!, #NAME? or #N/A.
SPREADSHEET_ERROR_PATTERN = r"#(?:[A-Z0-9/]+[!?]|N/A)"

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Matches document numbers such as PO-4711 or #4711. Other numbers are part of the item name.
ORDER_NUMBER_PATTERN = (
    r"(?:(?<![\p{L}\p{N}])(?:po|so|wo|order|inv|invoice|ref)[ .:#-]{0,3}|#)(\d{4,}+)"
)


def _replace_literal(text: Column | str, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def normalize_category_label(category: Column | str) -> Column:
    """Normalize a category to system W's usual spelling, e.g. ``Site_Costs`` to ``SITE COST``."""
    return _replace_literal(
        F.upper(_replace_literal(category, "_", " ")), "COSTS", "COST"
    )


def normalize_a_category(category: Column | str) -> Column:
    """Normalize a system A category.

    Double spaces are preserved, so ``site__costs`` has no match in the other systems.
    """
    return F.coalesce(normalize_category_label(category), F.lit(DEFAULT_CATEGORY))


def normalize_s_category(category: Column | str) -> Column:
    """Normalize a system S category: apply system A's rules, then collapse each pair of spaces."""
    return _replace_literal(normalize_a_category(category), "  ", " ")


def is_numeric_category(category: Column | str) -> Column:
    """Check whether a category is numeric. Never returns null.

    Normalization does not affect the result, so raw text can be tested.
    """
    return F.coalesce(F.rlike(category, F.lit(NUMERIC_CATEGORY_PATTERN)), F.lit(False))


def is_spreadsheet_error(category: Column | str) -> Column:
    return F.coalesce(F.upper(category).rlike(SPREADSHEET_ERROR_PATTERN), F.lit(False))


def clean_item(text: Column | str) -> Column:
    """Normalize text from any system to lowercase with single spaces; null becomes empty."""
    return F.coalesce(
        F.trim(F.regexp_replace(F.lower(text), "[ _]{2,}|_", " ")), F.lit("")
    )


def clean_category(category: Column | str) -> Column:
    """Apply ``clean_item`` and replace ``costs`` with ``cost``; null and empty become ``other``."""
    cleaned = _replace_literal(clean_item(category), "costs", "cost")
    return F.coalesce(F.nullif(cleaned, F.lit("")), F.lit(DEFAULT_CATEGORY.lower()))


def words(text: Column | str) -> Column:
    """Split text into distinct lowercase alphanumeric tokens, excluding order numbers."""
    without_order_numbers = F.regexp_replace(F.lower(text), ORDER_NUMBER_PATTERN, " ")
    return F.array_distinct(
        F.regexp_extract_all(without_order_numbers, F.lit(WORD_PATTERN), 0)
    )


def extract_order_number(text: Column | str) -> Column:
    """Return the digits of the first order number in ``text``, or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(text), ORDER_NUMBER_PATTERN, 1), F.lit(""))


def wording(text: Column | str) -> Column:
    """Join the tokens from ``words`` with spaces: ``Task chair PO-4711`` becomes ``task chair``."""
    return F.concat_ws(" ", words(text))
