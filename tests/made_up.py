"""Build source tables for tests. All rows, including the malformed strings, are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from floorcost.sources.schemas import AMOUNT, COLUMNS, DATE, TIME, schema_of

PARSERS = {AMOUNT: Decimal, DATE: date.fromisoformat, TIME: datetime.fromisoformat}

CATEGORIES = [
    *["Site_Costs", "SITE COST", "Furniture"] * 4,
    *[
        "site__costs",
        "a___costs",
        "FURNITURE",
        "costss",
        "Décor",
        "other",
        "",
        " ",
        None,
    ],
    *["12.5", "...", "12\n", "１２", "#DIV/0!"],
]
BOOKED_CATEGORIES = [
    *["SITE COST", "FURNITURE"] * 4,
    "Site Cost",
    "OTHER",
    "DÉCOR",
    "",
    None,
]
ITEMS = [
    *["Task chair", "TASK CHAIR", "bench desk", "Delivery"] * 3,
    *[
        "task chairs",
        "tsak chair",
        " task  chair",
        "bench_desk",
        "bench dsk",
        "lamp",
        "lamps",
    ],
    *[
        "Café table",
        "cafe table",
        "会議室 🚧 sign",
        "会議室 sign",
        'a "b",\\ c\nd\t',
        "",
        None,
    ],
]
CURRENCY_LABELS = ["EUR", "€ EUR", "EUR", "USD", "GBP", "eur", "EUR ", "€", "", None]

# Midnight does not exist on this date in the session time zone (DST transition).
FIRST_DAY = datetime(2023, 3, 12)
DAY_OFFSETS = [0, 0, 1, 2, 9, 14, 15, 30, 31, 95, 320, -436]


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dict rows, parsing amounts and ISO dates and timestamps.

    Missing columns are null.
    """
    column_types = COLUMNS[table_name]

    def cast_value(name: str, value: object) -> object:
        parse = PARSERS.get(column_types[name])
        return parse(str(value)) if parse and value is not None else value

    typed_rows = [
        {name: cast_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema_of(table_name)))


def write_sources(output_dir: Path, **tables: list[dict]) -> str:
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small, low-cardinality tables so nulls, ties, duplicates and orphan keys co-occur."""
    rng = random.Random(seed)
    choice = rng.choice
    uuids = [f"p{n}" for n in range(16)]
    codes = [str(1000 + n) for n in range(12)]

    def random_amount() -> str | None:
        return choice(
            [None, "0", "-40.25", "100", "100", *(f"{rng.uniform(1, 900):.2f}",) * 5]
        )

    def random_timestamp() -> datetime:
        time_offset = timedelta(
            hours=choice([0, 0, 2, 23]), microseconds=choice([0, 0, 1])
        )
        return FIRST_DAY + timedelta(days=choice(DAY_OFFSETS)) + time_offset

    def maybe_null(value: object, keep_probability: float = 0.9) -> object:
        return value if rng.random() < keep_probability else None

    def random_project_code() -> str | None:
        return choice([*codes, *codes[:1] * 6, "1001 ", "9999", "", None])

    def random_deleted_flag() -> bool | None:
        return choice([False] * 8 + [True, None])

    def make_detail_fields() -> tuple:
        cost = random_amount()
        revision_uuid = f"r{rng.randrange(62)}"
        reporting_cost = choice([cost, cost, random_amount()])
        return (
            revision_uuid,
            choice(CURRENCY_LABELS),
            cost,
            reporting_cost,
            choice(CATEGORIES),
            choice(ITEMS),
            random_deleted_flag(),
        )

    def make_project(uuid: str) -> tuple:
        attributes = (
            maybe_null(choice(values))
            for values in (["n", "s"], ["x", "y", "z"], ["fit", "shell"])
        )
        parent_uuid = maybe_null(choice([*uuids, "unknown"]), 0.7)
        project_code = codes[uuids.index(uuid) % len(codes)]
        return (
            uuid,
            project_code,
            *attributes,
            parent_uuid,
            maybe_null(random_timestamp().date(), 0.8),
        )

    def make_submission_rows(submission_id: int) -> list[tuple]:
        project_code = random_project_code()
        submitted_at = random_timestamp()
        signed_off_date = maybe_null(random_timestamp().date(), 0.7)
        return [
            (
                submission_id,
                maybe_null(project_code) or random_project_code(),
                maybe_null(submitted_at, 0.98),
                choice([signed_off_date] * 5 + [None]),
                choice(CATEGORIES),
                choice(ITEMS),
                random_amount(),
                choice(["USD", "USD", "EUR", None]),
            )
            for _ in range(rng.randrange(1, 20))
        ]

    def make_revision(index: int) -> tuple:
        budget_uuid = f"b{rng.randrange(34)}"
        return (
            f"r{index}",
            budget_uuid,
            maybe_null(random_timestamp()),
            maybe_null(choice("ijkl")),
            random_deleted_flag(),
            random_timestamp(),
        )

    def make_job_cost() -> tuple:
        texts = (choice(ITEMS), choice(BOOKED_CATEGORIES))
        amounts = [random_amount() for _ in range(5)]
        return (
            random_project_code(),
            *texts,
            *amounts,
            maybe_null(choice([1, 1, 2, 3])),
            maybe_null(random_timestamp()),
            maybe_null(random_timestamp()),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 8 + 1)

    edge_case_floors = [
        ("p1", None, None, "L1"),
        ("p1", None, None, None),
        ("p2", 500, 0, "L1"),
        ("p3", 400, -4, "L1"),
        ("p4", 0, 10, "L1"),
        (None, 70, 1, "L1"),
    ]
    areas = [250, 1000.5, 300, None, -20]
    desks = [10, 7.5, 0, None]
    floors = [
        (uuid, choice(areas), choice(desks), choice(["L1", "L2", None]))
        for uuid in [uuids[0], *uuids[6:]] * 3
    ]
    rate_dates = [
        (FIRST_DAY + timedelta(days=offset)).date() for offset in DAY_OFFSETS[:-2]
    ]
    rates = [1.1, 1.25, 0.9, 1.0, 0.0, -2.0, None]
    tables = {
        "projects": [make_project(uuid) for uuid in uuids[:-1]],
        "floors": edge_case_floors + add_duplicates(floors),
        "a_budgets": add_duplicates(
            [row for n in range(40) for row in make_submission_rows(n)]
        ),
        "job_costs": add_duplicates([make_job_cost() for _ in range(900)]),
        "budgets": [
            (f"b{n}", maybe_null(choice([*uuids, *uuids[:4] * 3]))) for n in range(32)
        ],
        "revisions": [make_revision(n) for n in range(60)],
        "revision_details": [
            (n, *make_detail_fields(), random_timestamp()) for n in range(900)
        ],
        "detail_changes": add_duplicates(
            [
                (
                    n,
                    rng.randrange(885, 905),
                    *make_detail_fields(),
                    maybe_null(random_timestamp()),
                )
                for n in range(40)
            ]
        ),
        "budget_iterations": add_duplicates(
            [("i", "concept"), ("j", "tender"), ("k", None)]
        ),
        "fx": add_duplicates(
            [
                (choice(rate_dates), choice(["EUR", "USD"]), choice(rates))
                for _ in range(30)
            ]
        ),
    }
    return {
        name: [dict(zip(COLUMNS[name], row)) for row in rows]
        for name, rows in tables.items()
    }
