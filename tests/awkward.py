"""Small synthetic source tables covering nulls, ties, duplicates, skewed keys and unparseable values."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support import make_date_rows, write_tables
from tillstar.schema import ATTRIBUTE_DIMENSIONS, RAW_COLUMNS, RAW_TYPES, Dimension

STRING_VALUES = [
    None,
    "",
    " ",
    "NULL",
    "ann",
    "Ann",
    "ann ",
    "anna",
    "é",
    "e\u0301",
    "\uff5e",
    "🐾",
    'a,"b"\\',
    "x\r\ny\r",
]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
VALUES_BY_TYPE = {
    "string": STRING_VALUES,
    "int": [None, -1, 0, 7, 12, 2**31 - 1],
    "double": [
        None,
        *NON_FINITE_VALUES,
        -0.0,
        0.0,
        1.005,
        2.675,
        4.5,
        19.99,
        1.0049999999999997,
        2e9,
        1e300,
    ],
    "date": [
        None,
        date(2023, 1, 1),
        date(2023, 12, 31),
        date(2024, 2, 29),
        date(1500, 3, 1),
    ],
}
NUMERIC_LOOKALIKES = ["\u0663", "7\x7f", "7\u00a0"]
PARSING_EDGE_CASES = {
    "int": [
        "",
        "-",
        ".",
        "-.5",
        " +7\t",
        "12.7",
        "00012",
        "1e3",
        "2147483648",
        "-2147483648",
        *NUMERIC_LOOKALIKES,
    ],
    "double": [
        "",
        "1,5",
        "$1.50",
        " 4.5d\n",
        "1e400",
        "-inf",
        "NAN",
        "45e-1",
        ".5",
        "5.",
        "1_0",
    ],
    "date": [
        "",
        "2/30/2024",
        "5/4/24",
        " 1/1/2023",
        "1/1/2023\n",
        "01/01/2023",
        "2024-05-14",
        "1/1/2023 10:00",
    ],
}
AMOUNTS = [
    None,
    math.nan,
    math.inf,
    1e16,
    -0.0,
    0.005,
    -1.005,
    2.675,
    0.1 + 0.2,
    1e-7,
    60000.01,
    4.5,
    -4.5,
    9.0,
    19.99,
]
QUANTITIES = [None, -2, -1, 0, 1, 1, 1, 2, 3]


def _to_raw_string(value) -> str | None:
    if isinstance(value, date):
        return f"{value.month}/{value.day}/{value.year}"
    return None if value is None else str(value)


def _generate_dimension_members(rng: random.Random, dimension: Dimension) -> list[dict]:
    """Generate dimension members: one all-null, one random, then variants of earlier ones with a few attributes changed."""
    members = [dict.fromkeys(dimension.attributes)]
    members.append(
        {
            name: rng.choice(VALUES_BY_TYPE[RAW_TYPES[name]][1:])
            for name in dimension.attributes
        }
    )
    for _ in range(38):
        changed = rng.sample(dimension.attributes, rng.choice([1, 1, 4]))
        members.append(
            rng.choice(members[1:])
            | {name: rng.choice(VALUES_BY_TYPE[RAW_TYPES[name]]) for name in changed}
        )
    return members


def _skewed_choice(rng: random.Random, choices: list):
    """Return a random element of `choices`, picking the first more than a third of the time."""
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _generate_raw_row(
    rng: random.Random, members: dict[Dimension, list[dict]], sale_dates: list[date]
) -> dict:
    row = {
        name: value
        for candidates in members.values()
        for name, value in _skewed_choice(rng, candidates).items()
    }
    row |= {
        "id": rng.randrange(5),
        "sale_date": rng.choice([None, *sale_dates]),
        "sale_customer_id": _skewed_choice(rng, [1, None, -1, 0, *range(2, 30)]),
        "sale_seller_id": rng.choice([None, 1, 2]),
        "sale_product_id": _skewed_choice(rng, [1, None, *range(2, 14)]),
        "sale_quantity": rng.choice(QUANTITIES),
        "sale_total_price": rng.choice(AMOUNTS),
    }
    if rng.random() < 0.1:
        row["customer_email"] = rng.choice(
            [" {}@shop.example", "{}@SHOP.example "]
        ).format(rng.randrange(25))
    raw_row = {name: _to_raw_string(value) for name, value in row.items()}
    for name in rng.sample(RAW_COLUMNS, 2):
        raw_row[name] = rng.choice(
            PARSING_EDGE_CASES.get(RAW_TYPES[name], [raw_row[name]])
        )
    return raw_row


def to_csv_text(
    header: list[str],
    records: list[list],
    line_end: str = "\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(
        [header, *records]
    )
    return buffer.getvalue()


def generate_edge_case_exports(rng: random.Random, rows: list[dict]) -> dict[str, str]:
    """Return CSV contents keyed by file name, with one file per header or record edge case."""

    def build_csv(header: list[str], **csv_options) -> str:
        records = [
            [row.get(name.strip(), "extra") for name in header]
            for row in rng.sample(rows, 8)
        ]
        return to_csv_text(
            header,
            [*records, records[0], records[1][:7], [*records[2], "surplus", ""]],
            **csv_options,
        )

    columns = list(RAW_COLUMNS)
    plain_csv = build_csv(columns)
    return {
        "plain.csv": plain_csv,
        "sent again (1) 100%+.csv": plain_csv,
        "windows.csv": "\ufeff" + build_csv(columns, line_end="\r\n"),
        "mixed line ends.csv": build_csv(columns, line_end="\r\n")
        + plain_csv.partition("\n")[2],
        "quoted.csv": "\ufeff"
        + build_csv(columns, quoting=csv.QUOTE_ALL).removesuffix("\n"),
        "blank lines.csv": "\ufeff\n\r\n"
        + plain_csv
        + "\r\n\n"
        + "," * 49
        + "\n \n"
        + '""\n',
        "shuffled.csv": build_csv(
            rng.sample([*columns, "note", "note", 'a "b",\nc', ""], 54)
        ),
        "padded [1].csv": build_csv([f" {name}\t" for name in columns]),
        "header only.csv": to_csv_text(columns, []),
        "lacking.csv": build_csv(columns[1:-1]),
        "wrong case.csv": build_csv(["ID", *columns[1:]]),
        "repeating.csv": build_csv([*columns, "sale_date"]),
        "empty.csv": "",
        "unfinished.csv.tmp": plain_csv,
    }


def _generate_sales(rng: random.Random, date_keys: list[int | None]) -> list[dict]:
    sales = []
    for _ in range(170):
        basket = {
            "sale_customer_id": _skewed_choice(rng, [1, None, -5, *range(2, 25)]),
            "store_key": _skewed_choice(rng, [3, 6, 9, 12, 15, 18, 21, 1]),
            "date_key": rng.choice(date_keys),
        }
        for _ in range(rng.choice([1, 2, 3, 9])):
            keys = {
                f"{entity}_key": _skewed_choice(rng, [*range(3, 100, 3), 1])
                for entity in ("customer", "seller", "supplier")
            }
            line_item = {
                "sale_key": 2**40 + 7 * len(sales),
                "product_key": _skewed_choice(rng, [6, *range(3, 100, 3)]),
                "sale_product_id": _skewed_choice(rng, [1, None, -70, 2, 9, 10, 2**35]),
                "sale_quantity": rng.choice(QUANTITIES),
                "sale_total_price": rng.choice(AMOUNTS),
            }
            sales.append(basket | keys | line_item)
    for i, amount in enumerate([None, None, 0.0, 5.0, 5.0], start=1):
        keys = {dimension.key: 1000 + i for dimension in ATTRIBUTE_DIMENSIONS}
        sales.append({"sale_key": -i, **keys, "sale_total_price": amount})
    return sales


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    members = {
        dimension: _generate_dimension_members(rng, dimension)
        for dimension in ATTRIBUTE_DIMENSIONS
    }
    dimension_tables = {
        f"mart_{dimension.entity}s": [
            {dimension.key: 3 * i, **member}
            for i, member in enumerate(rows[:27] + rows[:3], start=1)
        ]
        for dimension, rows in members.items()
    }

    date_rows = rng.sample(make_date_rows(date(2022, 11, 1), 500), 30)
    sale_dates = [row["sale_date"] for row in date_rows[:6]] + [
        date(2025, 1, 1),
        date(2025, 1, 2),
        date(2025, 4, 5),
    ]
    date_rows += [
        {},
        {"date_key": 20250101},
        date_rows[0] | {"date_key": 7, "day_of_week": "mon", "quarter": None},
    ]

    raw_rows = [_generate_raw_row(rng, members, sale_dates) for _ in range(400)]
    # Use 15-minute, one-day and two-week offsets so that messages land exactly on every time boundary.
    timestamps = [
        datetime(2025, 4, 5, 23, tzinfo=UTC)
        + timedelta(days=day, minutes=15 * quarter_hour, microseconds=offset_us)
        for day in (0, 1, 14, 15, 29)
        for quarter_hour in range(8)
        for offset_us in (0, 0, 1)
    ]
    feed = [
        {
            "message_id": n,
            "sent_at": rng.choice(timestamps),
            **_generate_raw_row(rng, members, sale_dates),
        }
        for n in range(400)
    ]
    return write_tables(
        output_dir,
        raw_sales=[*raw_rows, *raw_rows[:20], {}, {}],
        sales_feed=rng.sample([*feed, *feed[:30]], 430),
        csv_files=[
            {"file_name": name, "content": text}
            for name, text in generate_edge_case_exports(rng, raw_rows).items()
        ],
        mart_sales=_generate_sales(
            rng, [19990101, *(row.get("date_key") for row in date_rows)]
        ),
        mart_dates=date_rows,
        **dimension_tables,
    )
