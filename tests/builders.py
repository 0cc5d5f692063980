"""Test data builders. All names, phone numbers and addresses are synthetic."""

import csv
import io
import itertools
import json
import random
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.frames import create_local_dataframe
from ordermill.operators.staging import stg_order_items, stg_orders
from ordermill.schema import (
    FILES_SCHEMA,
    INPUT_SCHEMAS,
    LOADS_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
)
from ordermill.sources.csv_records import Deliveries, split_into_parts
from ordermill.sources.store import Draft

CSV_HEADER = ",".join(RAW_COLUMNS)
BASE_TIMESTAMP = datetime(2025, 7, 1, 12)


def item(product="A", quantity=1, price=10, name=None) -> dict:
    return {
        "product_id": product,
        "product_name": name or f"Product {product}",
        "quantity": quantity,
        "price": price,
    }


def make_order(
    order_id=1, *items: dict, day="2024-01-03", customer=1, **overrides
) -> dict:
    """Build a raw order row that passes every validation check, unless ``overrides`` replace its fields."""
    items = items or (item(),)
    return {
        "customer_id": str(customer),
        "customer_name": f"Customer {customer}",
        "customer_phone": f"+999-000-{customer}",
        "customer_email": f"c{customer}@shop.example",
        "order_id": None if order_id is None else str(order_id),
        "order_date": None if day is None else str(day),
        "order_total": (
            None
            if "order_total" in overrides
            else str(
                sum(
                    Decimal(str(i["quantity"])) * Decimal(str(i["price"]))
                    for i in items
                )
            )
        ),
        "order_items": json.dumps(items),
        **overrides,
    }


def make_message(
    feed_id: int,
    row: dict,
    change_type="upsert",
    minute=None,
    delay=timedelta(seconds=5),
) -> dict:
    changed_at = BASE_TIMESTAMP + timedelta(
        minutes=feed_id if minute is None else minute
    )
    return {
        "feed_id": feed_id,
        "changed_at": changed_at,
        "received_at": changed_at + delay,
        "change_type": change_type,
        **row,
    }


def make_raw_df(spark, *rows: dict):
    return create_local_dataframe(
        spark, [[row[name] for name in RAW_COLUMNS] for row in rows], RAW_SCHEMA
    )


def make_orders_df(spark, *rows: dict):
    return stg_orders(make_raw_df(spark, *rows))


def make_lines_df(spark, *rows: dict):
    return stg_order_items(make_orders_df(spark, *rows))


def make_csv_bytes(*rows: dict, **dialect) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, RAW_COLUMNS, **{"lineterminator": "\n", **dialect})
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


def make_delivery_rows(
    files_by_load: dict[int, list[bytes]], validate_only=()
) -> tuple[list[dict], list[dict]]:
    """Build rows for the two landing tables. ``requested_at`` increases in the order the loads are given."""
    loads = [
        {
            "load_id": load_id,
            "requested_at": BASE_TIMESTAMP + timedelta(days=load_index),
            "source_kind": "local",
            "source_url": None,
            "validate_only": load_id in validate_only,
        }
        for load_index, load_id in enumerate(files_by_load)
    ]
    files = [
        {
            "file_id": load_id * 1000 + file_index,
            "load_id": load_id,
            "file_name": f"{file_index}.csv",
            "content": content,
        }
        for load_id, contents in files_by_load.items()
        for file_index, content in enumerate(contents)
    ]
    return loads, files


def make_deliveries(
    spark, files_by_load: dict[int, list[bytes]], validate_only=(), **split_options: int
) -> Deliveries:
    loads, files = (
        [row.values() for row in rows]
        for rows in make_delivery_rows(files_by_load, validate_only)
    )
    return Deliveries(
        create_local_dataframe(spark, loads, LOADS_SCHEMA),
        split_into_parts(
            create_local_dataframe(spark, files, FILES_SCHEMA), **split_options
        ),
    )


def write_rows(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to an input table."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def collect_multiset(df, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, for order-independent comparison."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config values."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at_publish(number: int = 1, after: bool = False):
    """Inject a crash just before (or just ``after``) the ``number``-th publish, and expect the block to raise it."""
    original_publish = Draft.publish
    call_counter = itertools.count(1)

    def publish_or_crash(draft, **marks):
        should_crash = next(call_counter) == number
        if after or not should_crash:
            original_publish(draft, **marks)
        if should_crash:
            raise SimulatedCrash("stopped for the test")

    with patch.object(Draft, "publish", publish_or_crash), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


# Synthetic, deliberately corrupted values.
DIRTY_FIELD_VALUES = {
    "customer_id": [None, "", "007", " 3 ", "C4", "5.0", "1" + "0" * 30, "-2"],
    "customer_name": [
        None,
        "",
        "  ",
        " Padded ",
        "Line\nBreak",
        'Quo"te',
        "Zoë 😀",
        "\uff5e",
    ],
    "customer_phone": [
        None,
        "",
        '" n/a "',
        "123456",
        '"+999-000-1"',
        "\\N",
        "+999-000-2\t",
    ],
    "customer_email": [
        None,
        "",
        " C1@Shop.Example ",
        "c2@shop.example\n",
        "nobody@nowhere",
    ],
    "order_id": [None, "", "7", "007", "ORD-9", "11.0", "9" * 38, "9" * 39],
    "order_date": [
        None,
        "",
        "2024-02-30",
        "2024-6-1",
        "1970-01-01",
        "2024-05-28T10:00:00",
    ],
    "order_total": [
        None,
        "",
        "10.01",
        "9.98",
        "1,50",
        "-10",
        "10.005",
        "1" + "0" * 17,
        " 20",
    ],
    "order_items": [
        None,
        "",
        "[",
        "[]",
        "{}",
        "null",
        '"[1]"',
        "[1] x",
        "[1],[2]",
        "[5, null]",
        '[{"a": 1}]',
    ],
}
DIRTY_ITEM_OVERRIDES = [
    {"product_id": " A "},
    {"product_id": "a"},
    {"product_id": ""},
    {"product_id": 41},
    {"product_id": "é"},
    {"product_id": "è"},
    {"product_id": None},
    {"product_name": None},
    {"product_name": "Crème ☀"},
    {"quantity": 0},
    {"quantity": -3},
    {"quantity": 2.5},
    {"quantity": "2"},
    {"quantity": "two"},
    {"quantity": 10**20},
    {"price": "10.00"},
    {"price": "1.500"},
    {"price": 0},
    {"price": None},
    {"product_id": "UNPRICED", "price": "tbd"},
]


def make_random_order(rng: random.Random, order_id: int, damage: float = 0.08) -> dict:
    """Generate an order from low-cardinality dates, customers, products and prices, so ties and repeats are common."""
    items = [
        item(rng.choice("ABCDEF"), rng.randint(1, 2), rng.choice([10, 10, 10.1, 20]))
        for _ in range(rng.randint(1, 4))
    ]
    day = date(2024, 5, 26) + timedelta(
        days=rng.choice([0, 1, 2, 8, 9, 15, 30, 60, 90, 217, 218, 220, 365, 366])
    )
    row = make_order(
        order_id, *items, day=day, customer=rng.choice([1, 1, 1, *range(2, 25)])
    )
    row["order_items"] = json.dumps(
        [
            {**i, **rng.choice(DIRTY_ITEM_OVERRIDES)} if rng.random() < damage else i
            for i in items
        ]
    )
    return {
        name: rng.choice(DIRTY_FIELD_VALUES[name]) if rng.random() < damage else value
        for name, value in row.items()
    }


def make_random_feed(
    rng: random.Random, num_messages: int, order_ids: range
) -> list[dict]:
    """Generate shuffled upserts, deletes and invalid messages with tied timestamps, late arrivals and duplicates."""
    feed = [
        make_message(
            feed_id,
            make_random_order(rng, rng.choice(order_ids)),
            rng.choice(["upsert"] * 12 + ["delete"] * 4 + ["UPSERT", "", None]),
            minute=rng.randrange(12) * 360,
            delay=timedelta(hours=1, microseconds=rng.choice([-1, 0, 1])),
        )
        for feed_id in range(num_messages)
    ]
    feed += rng.choices(feed, k=num_messages // 5)
    rng.shuffle(feed)
    return feed


def write_dirty_tables(data_dir: Path, seed: int = 1, num_orders: int = 300) -> None:
    """Write small versions of all five input tables, covering every kind of data quality issue."""
    rng = random.Random(seed)
    prior = [make_random_order(rng, order_id) for order_id in range(num_orders)]
    prior += rng.choices(prior, k=8) + [
        make_order(9000, item("UNPRICED", 1, None), day="2023-01-02", order_total="1")
    ]
    current = [row for row in prior if row["order_date"] != "2024-06-25"]
    for position in rng.sample(range(len(current)), 25):
        current[position] = {
            **current[position],
            **dict(rng.sample(list(make_random_order(rng, position).items()), 3)),
        }
    prior.append(make_order(9001, item("A"), item("é"), item("é"), item("è")))
    current += [
        make_order(9001, item("é"), item("A"), item("è"), item("é")),
        current[0],
    ]
    current += [
        make_random_order(rng, order_id)
        for order_id in range(num_orders, num_orders + 30)
    ]

    clean = [make_random_order(rng, order_id, damage=0) for order_id in range(40)]
    loads, files = make_delivery_rows(
        {
            8: [
                make_csv_bytes(*clean[:20]),
                make_csv_bytes(
                    *clean[20:], lineterminator="\r\n", quoting=csv.QUOTE_ALL
                ),
            ],
            2: [
                make_csv_bytes(
                    *clean[20:], lineterminator="\r\n", quoting=csv.QUOTE_ALL
                ),
                make_csv_bytes(*clean[:20]),
            ],
            3: [
                make_csv_bytes(*current[:60]),
                b"",
                make_csv_bytes(),
                "é".encode("latin-1"),
                make_csv_bytes(clean[0]) + b'\n1,"2\n',
            ],
            4: [],
            5: [make_csv_bytes(*clean[:5], clean[0])],
            6: [make_csv_bytes(*clean[:3])],
        },
        validate_only=[6],
    )
    tables = {
        "raw_orders": current,
        "raw_orders_prior": prior,
        "order_feed": make_random_feed(
            rng, num_orders // 2, range(num_orders - 40, num_orders + 50)
        ),
        "snapshot_loads": loads,
        "snapshot_files": files,
    }
    for table, rows in tables.items():
        write_rows(data_dir, table, rows[::2])
        write_rows(data_dir, table, rows[1::2])
