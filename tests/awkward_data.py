"""Small synthetic test datasets made up mostly of edge cases, malformed values and boundary values."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table
from tillhouse.schemas import BASIC_FLAGS
from tillhouse.sources.datasets import DATASET_SCHEMAS

EDGE_CASE_IDS = [
    None,
    None,
    "",
    "t7",
    "T7 ",
    "T007",
    "T7\n",
    "X1",
    "T" + "9" * 18,
    "T" + "1" * 19,
    "📦" * 50,
    "T" * 51,
]
CUSTOMERS = [
    "C1",
    "C1",
    "C1",
    "C2",
    "C3",
    "C4",
    "c1",
    "C1 ",
    "O'Neil\\",
    "",
    "GUEST",
    "Unknown",
    None,
    None,
    "📦" * 50,
]
PRODUCT_IDS = [
    "P1",
    "P1",
    "P1",
    "P2",
    "P3",
    "P4",
    "P5",
    "P6",
    "P7",
    "P10",
    "p1",
    "P1 ",
    "",
    None,
]
NAMES = [
    "Kettle",
    " KETTLE ",
    "Crème Jug",
    "CRÈME JUG",
    '12" Lamp',
    "Rake",
    "Tent",
    "",
    " ",
    None,
]
CATEGORIES = ["Kitchen", "Kitchen", "Garden", "", None]
REGIONS = [
    "North",
    "North",
    "North",
    "north",
    "North ",
    "Côte",
    "Côte",
    "Cote",
    "霧ヶ浜",
    "￮",
    "📦",
    "",
    " ",
    None,
]
PRICES = [
    "9.50",
    "9.5",
    "950e-2",
    "10",
    "0.005",
    "0.01",
    "0.009",
    "100",
    "2.675",
    " 3.5 ",
    "+.5",
    "7.",
]
EDGE_CASE_PRICES = [
    "0",
    "-4.445",
    "99999999.994",
    "99999999.995",
    "999999999999.9999995",
    "1e15",
]
EDGE_CASE_PRICES += ["$9", "9,5", "NaN", "", None]
QUANTITIES = [1, 1, 2, 3, -1, -3, 0, 1000, 1001, -1001, None]
HUGE_QUANTITIES = [2**31 - 1, 2**31, -(2**31), 2**63 - 1, -(2**63)]
DATES = [
    *(
        "2023-03-12T02:30:00Z",
        "2023-01-31T23:30:00-05:00",
        "2023-04-09",
        "2022-12-31",
        " 2023-4-9\t",
        "20230409",
    ),
    *(
        "05/03/2023",
        "03-05-2023 7:05",
        "13/03/2023",
        "25/12/2022",
        "03/13/2023",
        "4/4/2023",
        "31/04/2023",
    ),
    *(
        "20 23-07-22",
        "05 03 2023",
        "2023 01 15",
        "may 5, 2023",
        "5 SEPTEMBER 2023",
        "1970-01-01",
        "1500-02-28",
    ),
    *(
        "9999-12-31",
        "2023-02-30",
        "0999-01-01",
        "01/05/23",
        "April 2023",
        "pending",
        "",
        None,
    ),
]
DAYS = [
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2022, 1, 7),
    date(2022, 1, 8),
    date(2022, 1, 28),
    date(2022, 1, 29),
]
DAYS += [
    date(2022, 3, 13),
    date(2022, 11, 30),
    date(2022, 12, 1),
    date(2022, 12, 31),
    date(1970, 1, 1),
    None,
]
AMOUNTS = [
    *map(Decimal, ("9.50", "9.50", "19.00", "-9.50", "0.00", "0.01", "250.00")),
    None,
]

# The first timestamp falls in New York's DST gap. The delays include values at and around the one-day threshold.
FIRST_RECEIVED_AT = datetime(2023, 3, 12, 2, 30)
DELAYS = [
    timedelta(days=days, microseconds=micros)
    for days in (0, 1, 2, 9, 238)
    for micros in (0, 0, 1, 500_000)
]

MALFORMED_JSON = [
    None,
    "",
    " \t",
    "[]",
    "{}",
    "null",
    "42",
    '"text"',
    "<html>",
    "[{}, ]",
    '[{"date": "2023',
    '{"a": 1,}',
]
MALFORMED_JSON += [
    "[{}] tail",
    "[{}]]",
    "[{}],[{}]",
    "{} {}",
    "{},{}",
    "[{'a': 1}]",
    '{"quantity": NaN}',
    '[{"a": 01}]',
]


def generate_feed_rows(seed: int = 1, count: int = 400) -> list[dict]:
    """Generate feed rows, many of which repeat an earlier row unchanged, corrected or with a new transaction ID."""
    rng = random.Random(seed)
    rows: list[dict] = []
    for record_id in rng.sample(range(-50, 10 * count), count):
        row = _generate_raw_record(rng)
        if rows and rng.random() < 0.3:
            changed_fields = rng.choice(
                [[], ["quantity"], ["transaction_id"], ["date", "region"]]
            )
            row = {**rng.choice(rows), **{name: row[name] for name in changed_fields}}
        received_at = FIRST_RECEIVED_AT + rng.choice(DELAYS)
        rows.append(
            {
                **row,
                "record_id": record_id,
                "batch_id": rng.choice([1, 1, 2, 3, 4, 5]),
                "received_at": received_at,
            }
        )
    return rows


def _generate_raw_record(rng: random.Random) -> dict:
    def sample_value(
        common_values: list, edge_cases: list, edge_case_rate: float = 0.05
    ):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else common_values
        )

    product_id = sample_value(PRODUCT_IDS, ["P" * 30, "P" * 31], 0.02)
    product = {
        "id": product_id,
        "name": sample_value([f"Article {product_id}"], NAMES, 0.04),
        "category": rng.choice(CATEGORIES),
        "price": sample_value(PRICES, EDGE_CASE_PRICES, 0.25),
    }
    return {
        "transaction_id": sample_value(
            [f"T{rng.randrange(300)}", f"T{4090 + rng.randrange(12)}", "T7"],
            EDGE_CASE_IDS,
            0.15,
        ),
        "customer_id": sample_value(CUSTOMERS, ["C" * 50 + " "], 0.01),
        "product": sample_value([product], [None, dict.fromkeys(product)]),
        "quantity": sample_value(QUANTITIES, HUGE_QUANTITIES),
        "date": sample_value(DATES, ["2023-04-09 1:00" + " " * 86], 0.01),
        "region": sample_value(REGIONS, ["r" * 101], 0.01),
    }


def _generate_json_record(rng: random.Random) -> dict:
    row = {
        name: value
        for name, value in _generate_raw_record(rng).items()
        if rng.random() < 0.95
    }
    schema_drift_cases = [
        {"quantity": rng.choice([2.0, 2.5, "3", "-4", "a dozen", 1e3, 2**63])},
        {"customer_id": 417},
        {
            "product": rng.choice(
                [
                    "Kettle",
                    ["P1", 2],
                    '{"id": "P1"}',
                    7,
                    {"ID": "P1", "price": 12.345678},
                ]
            )
        },
        {
            "Region": "North",
            "till": {"id": 1, "tags": [{"a": 1}], "owner": {"desk": {"open": True}}},
        },
        {"till.id": 2, "till": {"id": 3}, "note": "], [ nan"},
    ]
    return {**row, **rng.choice(schema_drift_cases)} if rng.random() < 0.4 else row


def generate_file_rows(seed: int = 2) -> list[dict]:
    rng = random.Random(seed)
    arrays = [
        [_generate_json_record(rng) for _ in range(size)]
        for size in (1, 1, 1, 1, 1, 2, 2, 3, 40, 90)
    ]
    arrays[-1][3:3] = [
        None,
        5,
        "text",
        [{"transaction_id": "T1"}],
        '{"transaction_id": "T1"}',
    ]
    bodies = [
        json.dumps(array, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5)
        for array in arrays
    ]
    return [
        {
            "file_id": file_id,
            "file_name": "../same name.json",
            "received_at": FIRST_RECEIVED_AT + rng.choice(DELAYS),
            "body": body,
        }
        for file_id, body in enumerate(
            [*bodies, f"\r\n {bodies[-2]}\n", *MALFORMED_JSON], start=-1
        )
    ]


def generate_line_rows(seed: int = 3) -> list[dict]:
    rng = random.Random(seed)
    payloads = [
        *(json.dumps(_generate_json_record(rng)) for _ in range(120)),
        *MALFORMED_JSON,
    ]
    lines = [
        {
            "line_id": line_id,
            "received_at": FIRST_RECEIVED_AT + rng.choice(DELAYS),
            "payload": payload,
        }
        for line_id, payload in enumerate(payloads)
    ]
    lines += rng.choices(lines, k=40) + [lines[0]] * 60
    return rng.sample(lines, len(lines))


def _generate_stored_sales(rng: random.Random) -> list[dict]:
    ids = {
        *(f"T{number}" for number in range(150, 420, 2)),
        *(value for value in EDGE_CASE_IDS if value is not None),
    }
    return [
        {
            "transaction_id": transaction_id,
            "customer_id": rng.choice([*CUSTOMERS, "C" * 51]),
            "product_id": rng.choice(PRODUCT_IDS),
            "product_name": rng.choice(NAMES),
            "category": rng.choice(CATEGORIES),
            "price": rng.choice(AMOUNTS),
            "quantity": rng.choice([1, 1, 2, 0, -(2**31), 2**31 - 1, None]),
            "date": rng.choice(DATES),
            "date_std": rng.choice(DAYS),
            "region": rng.choice(REGIONS),
            "total_value": rng.choice(AMOUNTS),
            **{flag: rng.random() < 0.2 for flag in BASIC_FLAGS},
            "has_suspicious_values": rng.choice([True, False, False, None]),
        }
        for transaction_id in sorted(ids)
    ]


def write_datasets(
    output_dir: Path, datasets: dict[str, list[dict]], num_files: int = 3
) -> None:
    """Write each dataset as a directory of Parquet part files."""
    for name, rows in datasets.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(num_files):
            pq.write_table(
                make_arrow_table(DATASET_SCHEMAS[name], rows[part::num_files]),
                output_dir / f"{name}.parquet/{part}.parquet",
            )


def write_edge_case_datasets(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    feed_rows = generate_feed_rows(seed)
    stored_sales = _generate_stored_sales(rng)
    duplicate_sale = {
        "customer_id": "C2",
        "quantity": 2,
        "date": None,
        "region": None,
        "transaction_id": "T9000",
    }
    stored_sales.append(
        {
            **stored_sales[0],
            **duplicate_sale,
            "product_id": "P2",
            "total_value": Decimal("19.00"),
        }
    )
    feed_rows.append(
        {
            **feed_rows[0],
            **duplicate_sale,
            "record_id": 10**12,
            "product": {"id": "P2", "price": "9.499"},
        }
    )
    products = [
        {
            "product_id": product_id,
            "product_name": name,
            "category": rng.choice(CATEGORIES),
            "price": rng.choice(AMOUNTS),
        }
        for product_id, name in zip(
            ["P1", "P2", "P3", "P4", "P5", "P1 ", "", "P10", "P15", "P99", "P6"],
            [*NAMES, "n" * 151],
        )
    ]
    customers = sorted({*CUSTOMERS, "C9", "C" * 51} - {None, "c1", "C4"})
    datasets = {
        "sale_feed": feed_rows,
        "feed_files": generate_file_rows(seed + 1),
        "feed_lines": generate_line_rows(seed + 2),
        "sales_wide": _generate_stored_sales(rng),
        "star_transactions": stored_sales,
        "star_customers": [{"customer_id": customer} for customer in customers],
        "star_products": products,
        "extra_products": [
            {
                "product_id": "P1",
                "product_name": "Kettle",
                "category": "Kitchen",
                "price": AMOUNTS[0],
            }
        ],
    }
    write_datasets(output_dir, datasets)
