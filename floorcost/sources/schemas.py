"""Schema definitions and schema validation for the source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
ID = LongType()
AMOUNT = DecimalType(18, 2)
DATE = DateType()
TIME = TimestampNTZType()
FLAG = BooleanType()

# Cast target for amounts of any numeric type. Keeps sums exact and preserves fractional cents.
PRECISE_AMOUNT = DecimalType(28, 9)

# The warehouse types accepted in place of each declared type.
COMPATIBLE_TYPES = {
    PRECISE_AMOUNT: NumericType,
    DoubleType(): NumericType,
    ID: IntegralType,
    TIME: (TimestampType, DateType),
}

# Soft-delete flag: system S marks deleted rows instead of removing them.
DELETED = "_fivetran_deleted"

# Columns of a system S budget line. Every change feed record includes all of them.
DETAIL_COLUMNS = {
    "revision_uuid": TEXT,
    "currency": TEXT,
    "final_cost": AMOUNT,
    "initial_cost": AMOUNT,
    "category": TEXT,
    "cost_description": TEXT,
    DELETED: FLAG,
}

COLUMNS: dict[str, dict[str, DataType]] = {
    "projects": {
        "uuid": TEXT,
        "id": TEXT,
        "territory": TEXT,
        "market": TEXT,
        "project_type": TEXT,
        "parent_uuid": TEXT,
        "completed_date": DATE,
    },
    "floors": {
        "project_uuid": TEXT,
        "floor_usf": AMOUNT,
        "floor_desks": AMOUNT,
        "floor_name": TEXT,
    },
    "a_budgets": {
        "id": ID,
        "project_code": TEXT,
        "submitted_date": TIME,
        "signed_off_date": DATE,
        "category": TEXT,
        "description": TEXT,
        "initial_cost": AMOUNT,
        "currency": TEXT,
    },
    "job_costs": {
        "project_id": TEXT,
        "purchase_item": TEXT,
        "cpi": TEXT,
        "total_paid_amount": AMOUNT,
        "total_projected_spend": AMOUNT,
        "invoiced_amount": AMOUNT,
        "expense_report": AMOUNT,
        "current_budget": AMOUNT,
        "supplier_id": ID,
        "posted_at": TIME,
        "synced_at": TIME,
    },
    "budgets": {"uuid": TEXT, "project_uuid": TEXT},
    "revisions": {
        "uuid": TEXT,
        "budget_uuid": TEXT,
        "created_date": TIME,
        "budget_iteration_uuid": TEXT,
        DELETED: FLAG,
        "synced_at": TIME,
    },
    "revision_details": {"detail_id": ID, **DETAIL_COLUMNS, "synced_at": TIME},
    "detail_changes": {
        "change_id": ID,
        "detail_id": ID,
        **DETAIL_COLUMNS,
        "changed_at": TIME,
    },
    "budget_iterations": {"uuid": TEXT, "stage_name": TEXT},
    "fx": {"rate_date": DATE, "from_currency": TEXT, "rate": DoubleType()},
}

# The tables that hold the current state, as opposed to the change feed.
STATE_TABLES = tuple(table for table in COLUMNS if table != "detail_changes")

# Columns that the three comparison reports do not require.
EXTRA_COLUMNS = frozenset(
    {
        "territory",
        "market",
        "project_type",
        "parent_uuid",
        "completed_date",
        "floor_name",
        "supplier_id",
        "posted_at",
        "synced_at",
        "detail_id",
        "stage_name",
    }
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def schema_of(table: str, extras: bool = True) -> StructType:
    """Return the declared schema of ``table``, omitting ``EXTRA_COLUMNS`` if ``extras`` is false."""
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in COLUMNS[table].items()
            if extras or name not in EXTRA_COLUMNS
        ]
    )


def check_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise a ``SchemaError`` listing all missing or mistyped columns. Ignore undeclared columns."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def conform(
    table: str,
    df: DataFrame,
    declared_schema: StructType,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Select the declared columns of a warehouse table, casting from their ``COMPATIBLE_TYPES``."""
    source_fields = {field.name.lower(): field for field in df.schema}
    target_schema, columns = StructType(), []
    for field in declared_schema:
        target_type = PRECISE_AMOUNT if field.dataType == AMOUNT else field.dataType
        target_schema.add(field.name, target_type)
        if source_field := source_fields.get(
            column_mapping.get(f"{table}.{field.name}", field.name).lower()
        ):
            column = df[f"`{source_field.name.replace('`', '``')}`"]
            if isinstance(source_field.dataType, COMPATIBLE_TYPES.get(target_type, ())):
                # Cast floats via string; otherwise a single-precision 0.1 becomes 0.10000000149.
                cast_input = (
                    column.cast("string")
                    if source_field.dataType == FloatType()
                    else column
                )
                column = cast_input.cast(target_type)
            columns.append(column.alias(field.name))
    conformed_df = df.select(columns)
    check_schema(table, conformed_df.schema, target_schema)
    return conformed_df
