"""Small synthetic test tables covering the edge cases that the schemas allow."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ebbline.schema import ADD_ON_FIELDS, RECORD_FIELDS

HOT_CUSTOMER = "0000-HOUSE"
HEADER = ",".join(RECORD_FIELDS)

_NUMERIC = {
    "senior_citizen": pa.int32(),
    "tenure": pa.int32(),
    "monthly_charges": pa.float64(),
}
_RECORD = [(name, _NUMERIC.get(name, pa.string())) for name in RECORD_FIELDS]
_BOUNDS = ("monthly_low", "monthly_high", "total_low", "total_high")
SCHEMAS = {
    "subscribers": [("row_id", pa.int64()), *_RECORD],
    "open_accounts": [("row_id", pa.int64()), *_RECORD[:-1]],
    "subscriber_updates": [
        ("update_id", pa.int64()),
        ("as_of", pa.timestamp("us")),
        ("sent_at", pa.timestamp("us")),
        *_RECORD,
    ],
    "subscriber_lines": [
        ("line_id", pa.int64()),
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("raw_line", pa.string()),
    ],
    "model_leaves": [
        ("leaf_id", pa.int64()),
        ("tree_no", pa.int32()),
        *((name, pa.float64()) for name in _BOUNDS),
        ("leaf_value", pa.decimal128(9, 6)),
    ],
    "field_domains": [("field_name", pa.string()), ("allowed_value", pa.string())],
    "retention_offers": [
        ("offer_id", pa.int64()),
        ("customer_id", pa.string()),
        ("offered_at", pa.timestamp("us")),
        ("offer", pa.string()),
        ("cost", pa.decimal128(6, 2)),
        ("accepted", pa.bool_()),
    ],
}

DOMAINS = {
    "gender": ["Female", "Male"],
    "senior_citizen": [0, 1],
    **{name: ["No", "Yes"] for name in ("partner", "dependents", "phone_service")},
    "multiple_lines": ["No", "Yes", "No phone service"],
    "internet_service": ["DSL", "Fiber optic", "No"],
    **{name: ["No", "Yes", "No internet service"] for name in ADD_ON_FIELDS},
    "contract": ["Month-to-month", "One year", "Two year"],
    "paperless_billing": ["No", "Yes"],
    "payment_method": ["Electronic check", "Mailed check"],
    "churn": ["No", "Yes"],
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_DIRTY_TEXT = [
    None,
    "",
    " ",
    "null",
    "yes",
    "Yes ",
    "no internet service",
    "a,b",
    "back\\",
    "12",
    " 1e2 ",
    " ",
    "é",
    "é",
    "Ａ",
    "\U0001f600",
]
_DIRTY_TOTALS = [
    None,
    " ",
    " ",
    "  ",
    "",
    "N/A",
    "$740.00",
    "2,912.80",
    " 12.5 ",
    "-3.2",
    "1.005",
    "-1.005",
    "1.2E+3",
    "125e-3",
    "9999.99",
    "9999.995",
    "-9999.995",
    "12345.67",
    "1.",
    ".5",
    "+7",
    "-0.0",
    "NaN",
    "Infinity",
    "1d",
    "\t5",
    "٥",
    "0e50",
    "1e-20",
    "1e30",
    "0.004",
    "500",
    "1.500",
    "1.00000000000000000001",
]
_DIRTY_MONTHLY = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -5.0,
    -10.0,
    -1e-300,
    999.9,
    2e9,
]
_DIRTY_INTEGERS = [None, -1, 2, 999, 2**31 - 1, -(2**31)]
_DIRTY_NUMERIC_TEXT = [
    " 1",
    "1 ",
    "+1",
    "007",
    "1.0",
    "2147483648",
    "-2147483648",
    "99999999999999999999",
    "n/a",
    " ",
    "NaN",
    "1e2",
    "1f",
    "١",
    "1,5",
    "",
]


def record(**overrides) -> dict:
    """Build a valid default subscriber record with ``overrides`` applied."""
    defaults = {name: values[0] for name, values in DOMAINS.items()}
    amounts = {"tenure": 3, "monthly_charges": 30.0, "total_charges": "90.0"}
    return {"customer_id": "1111-AAAAA", **defaults, **amounts, **overrides}


def with_row_ids(records: Sequence[dict]) -> list[dict]:
    """Return the records with a sequential ``row_id`` starting at 1."""
    return [{"row_id": row_id, **row} for row_id, row in enumerate(records, start=1)]


def update(update_id: int, as_of: str, **overrides) -> dict:
    """Build an update feed row. ``sent_at`` equals ``as_of`` unless set in ``overrides``."""
    event_time = datetime.fromisoformat(as_of)
    return {
        "update_id": update_id,
        "as_of": event_time,
        "sent_at": event_time,
        **record(**overrides),
    }


def csv_line(row: Mapping, quote_all: bool = False) -> str:
    """Format a record as a CSV export line."""
    fields = ("" if row[name] is None else str(row[name]) for name in RECORD_FIELDS)
    return ",".join(
        f'"{field}"' if quote_all or "," in field else field for field in fields
    )


def generate_tables(seed: int = 7, size: int = 600) -> dict[str, list[dict]]:
    """Generate all tables with skewed data.

    One customer, one file and one pair of charges each account for about a third of the rows.
    """
    rng = random.Random(seed)
    return {
        "subscribers": _generate_loaded_table(rng, size),
        "open_accounts": _generate_loaded_table(
            rng, size // 2, internet_service=["DSL", "Fixed wireless"]
        ),
        "subscriber_updates": _generate_updates(rng, 2 * size),
        "subscriber_lines": _lines(rng, size),
        "model_leaves": _leaves(rng),
        "field_domains": [
            {"field_name": name, "allowed_value": str(value)}
            for name, values in {
                **DOMAINS,
                "tenure": range(-1, 9),
                "retired_field": "x",
            }.items()
            for value in values
            if name != "partner"
        ],
        "retention_offers": _generate_offers(rng, size // 2),
    }


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[dict]], files: int = 1
) -> str:
    """Write all tables as Parquet and return the data directory. Omitted tables are empty."""
    for name in SCHEMAS:
        for part in range(files):
            write_part(data_dir, name, tables.get(name, [])[part::files], part)
    return str(data_dir)


def write_part(
    data_dir: Path, table_name: str, rows: Sequence[dict], part: int
) -> None:
    """Write one Parquet part file to a table's directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))
    pq.write_table(table, table_dir / f"part-{part}.parquet")


def write_export(
    export_dir: Path, file_name: str, lines: Sequence[str], line_ending: str = "\n"
) -> None:
    """Write a CSV file with the standard header to the export directory."""
    export_dir.mkdir(parents=True, exist_ok=True)
    (export_dir / file_name).write_bytes(
        "".join(line + line_ending for line in [HEADER, *lines]).encode()
    )


def _random_record(rng: random.Random, customers: int, **domains) -> dict:
    def maybe_replace(replacements: Sequence, default, probability: float = 0.1):
        return rng.choice(replacements) if rng.random() < probability else default

    row = {
        name: maybe_replace(
            _DIRTY_INTEGERS if name in _NUMERIC else _DIRTY_TEXT, rng.choice(values)
        )
        for name, values in {**DOMAINS, **domains}.items()
    }
    tenure = rng.randrange(12)
    monthly = maybe_replace([70.0], rng.randrange(40, 240) / 2, 1 / 3)
    total = "500" if monthly == 70 else str(monthly * tenure)
    if row["churn"] in ("No", "Yes"):
        row["churn"] = "Yes" if rng.random() < monthly / 200 else "No"
    customer_id = maybe_replace(
        [HOT_CUSTOMER], f"{rng.randrange(customers + 1):04}-ABCDE", 1 / 3
    )
    return row | {
        "customer_id": maybe_replace(_DIRTY_TEXT, customer_id),
        "tenure": maybe_replace(_DIRTY_INTEGERS, tenure, 0.05),
        "monthly_charges": maybe_replace(_DIRTY_MONTHLY, monthly),
        "total_charges": maybe_replace(_DIRTY_TOTALS, total, 0.25),
    }


def _generate_loaded_table(rng: random.Random, size: int, **domains) -> list[dict]:
    records = [_random_record(rng, size, **domains) for _ in range(size)]
    records += rng.choices(records, k=size // 10)
    row_ids = rng.sample(range(-size, 10 * size), len(records))
    return [{"row_id": row_id, **row} for row_id, row in zip(row_ids, records)]


def _generate_updates(rng: random.Random, size: int) -> list[dict]:
    rows = []
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(45),
    ]
    for update_id in rng.sample(range(-size, 5 * size), size):
        # Cover month boundaries, a month with no rows, and an hour skipped by daylight saving time.
        day = rng.choice(
            ["2024-12-31", "2025-01-01", "2025-03-08", "2025-03-09", "2025-04-01"]
        )
        as_of = datetime.fromisoformat(day) + timedelta(minutes=30 * rng.randrange(48))
        as_of += timedelta(microseconds=rng.randrange(2))
        metadata = {
            "update_id": update_id,
            "as_of": as_of,
            "sent_at": as_of + rng.choice(delays),
        }
        rows.append(metadata | _random_record(rng, size // 6))
    rows += rng.choices(rows, k=size // 10) + rows[:1] * (size // 10)
    rng.shuffle(rows)
    return rows


def _generate_offers(rng: random.Random, size: int) -> list[dict]:
    """Generate offers that coincide with some updates and precede others by exactly 90 days."""
    days = [
        datetime.fromisoformat(day)
        for day in ("2024-12-09", "2025-01-01", "2025-04-01")
    ]
    return [
        {
            "offer_id": offer_id,
            "customer_id": _random_record(rng, size // 4)["customer_id"],
            "offered_at": rng.choice(days) + timedelta(hours=6 * rng.randrange(4)),
            "offer": rng.choice(
                ["Holdout", "Holdout", "holdout", "Free month", "", None]
            ),
            "cost": rng.choice(
                [None, Decimal("0"), Decimal("-15.00"), Decimal("9999.99")]
            ),
            "accepted": rng.choice([None, False, True]),
        }
        for offer_id in rng.sample(range(-size, 5 * size), size)
    ]


def _lines(rng: random.Random, size: int) -> list[dict]:
    def generate_line() -> str:
        row = _random_record(rng, size)
        if rng.random() < 0.2:
            row[rng.choice(list(_NUMERIC))] = rng.choice(_DIRTY_NUMERIC_TEXT)
        text = csv_line(row, quote_all=rng.random() < 0.3)
        malformed_lines = [
            "",
            "   ",
            "\t",
            HEADER,
            "END,5",
            text + ",",
            f"{text},{text}",
            "," * 20,
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.15 else text

    def generate_body(count: int) -> list[str]:
        return [generate_line() for _ in range(count)]

    duplicated_lines = [HEADER, *generate_body(size // 10)]
    files = {
        "big.csv": [HEADER, *generate_body(size // 3), "x," * 30_000],
        "first.csv": duplicated_lines,
        "first again+100%.csv": duplicated_lines,
        "upper.csv": [HEADER.upper(), *generate_body(size // 10)],
        "quoted.csv": [
            '"' + HEADER.replace(",", '","') + '"',
            *generate_body(size // 10),
        ],
        "_hidden/é.csv": [HEADER.replace("gender,", ""), *generate_body(size // 10)],
        "record-as-header.csv": [csv_line(record()), csv_line(record())],
        "empty-header.csv": ["", csv_line(record()), *generate_body(3)],
        "no-header.csv": [None, csv_line(record()), *generate_body(3)],
        "only-header.csv": [HEADER],
        "": [""],
        "types.csv": [
            "a,b,c,d,,a",
            "1,2147483648,1, ,,1",
            '-2,3," 2.5 ",4,,99999999999999999999',
        ],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "raw_line": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
    rng.shuffle(rows)
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]


def _leaves(rng: random.Random) -> list[dict]:
    """Generate leaves with overlapping, non-contiguous, empty and inverted ranges.

    The bounds coincide with common charge values.
    """
    monthly_bounds = [-math.inf, -1e9, -0.0, 0.0, 30.0, 50.5, 70.0, 90.0, 1e9, math.inf]
    total_bounds = [-math.inf, -1e9, 0.0, 1.01, 100.0, 250.5, 500.0, 9999.99, 1e9]
    rows = []
    for leaf_id in range(80):
        bounds = [
            *sorted(rng.choices(monthly_bounds, k=2)),
            *sorted(rng.choices(total_bounds, k=2)),
        ]
        if leaf_id % 20 == 0:
            bounds[:2] = bounds[1], bounds[0]
        value = Decimal(rng.randrange(-400_000, 400_000)).scaleb(-6)
        leaf = {"leaf_id": leaf_id, "tree_no": leaf_id % 5, "leaf_value": value}
        rows.append(leaf | dict(zip(_BOUNDS, bounds)))
    return rows
