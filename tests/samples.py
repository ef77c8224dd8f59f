"""Synthetic test data, including deliberately malformed text and corrupt archives."""

import csv
import datetime
import io
import random
import zipfile
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import with_amounts
from tillroll.sources.tables import LINE_COLUMNS, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}
HEADER = "Order Date,List Price,Discount Percent,Cost Price"
FEED_START = datetime.datetime(2024, 3, 10)


def day(iso_date: str) -> datetime.date:
    return datetime.date.fromisoformat(iso_date)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    return (
        day(value) if isinstance(value, str) and pa.types.is_date(data_type) else value
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    column_types = {
        column: _ARROW_TYPES[type_name]
        for column, type_name in map(str.split, SCHEMAS[table_name].split(", "))
    }
    typed_rows = [
        {
            column: _coerce_value(value, column_types[column])
            for column, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, pa.schema(column_types))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_order_line(price: object = 10, **overrides: object) -> dict:
    """Build a typed order line. Discount and cost default to zero, so sale price and profit equal ``price``."""
    return {
        "order_date": "2023-01-02",
        "list_price": price,
        "discount_percent": 0,
        "cost_price": 0,
        **overrides,
    }


def create_priced_lines_df(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    return with_amounts(frame(spark, "order_lines", lines))


def make_raw_record(record_id: int = 1, **overrides: object) -> dict:
    """Build a raw order record with valid string defaults."""
    defaults = {
        "order_date": "2023-01-02",
        "list_price": "10",
        "discount_percent": "20",
        "cost_price": "5",
    }
    return {"record_id": record_id, **defaults, **overrides}


def make_change_message(
    message_id: int,
    change_kind: str | None,
    line_id: int | None,
    minute: int | None,
    **overrides: object,
) -> dict:
    """Build a change message with event time ``minute`` minutes after ``FEED_START``.

    Messages arrive in ID order, one day apart.
    """
    return {
        "message_id": message_id,
        "received_at": FEED_START + datetime.timedelta(days=message_id),
        "changed_at": (
            None if minute is None else FEED_START + datetime.timedelta(minutes=minute)
        ),
        "change_kind": change_kind,
        "line_id": line_id,
        **({} if change_kind == "cancel" else make_order_line(**overrides)),
    }


def make_zip(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def _random_line(rng: random.Random, line_id: int) -> dict:
    def sample_skewed(hot_value: object, other_values: Sequence) -> object:
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    customer_id = sample_skewed(7, range(60))
    active_days = 900 if customer_id % 3 else 400
    random_date = day("2021-11-01") + datetime.timedelta(rng.randrange(active_days))
    saturday = day("2022-10-01") + datetime.timedelta(
        weeks=rng.randrange(10 if active_days < 900 else 20)
    )
    values = {
        "line_id": line_id,
        "order_id": sample_skewed(1, range(150)),
        "order_date": rng.choice([random_date, saturday]),
        "ship_mode": rng.choice(["Ground", "ground", "Ground ", "Unknown", ""]),
        "segment": rng.choice(["Trade", "Household"]),
        "city": rng.choice(
            [
                "Pré",
                "Pre\N{COMBINING ACUTE ACCENT}",
                " PRÉ",
                "Quay, Upper",
                "\tQuay, Upper",
            ]
        ),
        "postal_code": rng.choice(["007", "12345"]),
        "region": sample_skewed("North", ["South", "～", "\U0001f4e6"]),
        "category": rng.choice(["Garden", "Kitchen", "Gifts"]),
        "sub_category": rng.choice(["Seeds", "Jars", "Rugs"]),
        "product_id": sample_skewed(
            "P0", [f"P{i}" for i in range(12)] + ["～", "\U0001f4e6", f"R{line_id}"]
        ),
        "customer_id": customer_id,
        "note": rng.choice(
            ["", 'say "hi", then\nleave\r\n', "bay\\4", "\U0001f4e6" * 3, " padded "]
        ),
        "list_price": sample_skewed(
            "10.00", ["0.00", "-10.00", "30.00", "30.01", "3.33", "19.99", "100.00"]
        ),
        "discount_percent": sample_skewed(
            "0", ["0", "-2", "7.5", "33.33", "100", "150"]
        ),
        "cost_price": rng.choice(["0", "5.00", "10.00", "12.34"]),
    }
    if values["category"] == "Gifts":
        values["discount_percent"] = "100"
    return {
        name: None if rng.random() < 0.06 else value for name, value in values.items()
    }


def _random_record(rng: random.Random, line_id: int) -> dict:
    fields = {
        name: value and str(value) or None
        for name, value in _random_line(rng, line_id).items()
    }
    dirty_values = {
        "order_date": [
            "3/4/2023",
            "31/12/2022",
            "2023-2-30",
            "2022-1-5",
            " 2022-01-05",
            "5 Jan 2022",
            "0000-01-01",
        ],
        "list_price": [
            " 4.505 ",
            "+.5",
            "1.25e+01",
            "$4.50",
            "4,50",
            "99999999999.00",
            "٥",
            "7.",
        ],
        "discount_percent": ["20%", "1000", "999.994", "999.995", "-0.005"],
        "customer_id": ["007", "0007"],
    }
    for name in fields:
        if rng.random() < 0.15:
            fields[name] = rng.choice(
                [
                    *dirty_values.get(name, []),
                    "N/A",
                    "unknown",
                    "",
                    "NONE",
                    "none ",
                    " ",
                ]
            )
    return fields


def _random_export(rng: random.Random) -> str:
    columns = rng.sample(LINE_COLUMNS, len(LINE_COLUMNS) - rng.choice([0, 0, 1]))
    format_header = rng.choice(
        [
            str,
            str.upper,
            lambda name: f" {name.replace('_', ' ').title()} ",
            lambda name: f"{name}*",
        ]
    )
    header = [
        *map(format_header, columns),
        *rng.choice(
            [[], [], [], ["Carrier, Leg\n2"], ["ز"], ["Ship Mode"], ["Profit"]]
        ),
    ]
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}\r\n\n"]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(header)
    for line_id in range(rng.choice([0, 1, 5, 30])):
        fields = _random_record(rng, line_id)
        num_fields = len(header) + rng.choice([0, 0, 0, 0, 1, -3, -len(header)])
        writer.writerow([*(fields[name] for name in columns), "x", ""][:num_fields])
    return rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])


def _random_archive(rng: random.Random) -> bytes | None:
    csv_bytes = _random_export(rng).encode()
    valid_archive = make_zip(
        ("about.txt", b"weekly export"),
        ("orders.csv", csv_bytes),
        compression=zipfile.ZIP_STORED,
    )
    invalid_archives = [
        None,
        b"",
        valid_archive[:-30],
        valid_archive.replace(b"weekly", b"weakly"),
        make_zip(("old/orders.csv", csv_bytes)),
        make_zip(("orders.csv", csv_bytes + b"\xff")),
    ]
    return rng.choice(invalid_archives) if rng.random() < 0.4 else valid_archive


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = [
        _random_line(rng, rng.choice([line_id, line_id, 5, line_id // 2]))
        for line_id in range(900)
    ]

    def random_timestamp() -> datetime.datetime:
        return FEED_START + datetime.timedelta(
            days=rng.choice([0, 1, 30]), minutes=30 * rng.randrange(8)
        )

    changes = [
        {
            **_random_line(
                rng, rng.choice([5, rng.randrange(800, 1000), rng.randrange(880, 920)])
            ),
            "changed_at": rng.choice(
                [
                    None,
                    *[random_timestamp()] * 9,
                    random_timestamp() + datetime.timedelta(microseconds=1),
                ]
            ),
            "change_kind": rng.choice(
                ["new", "new", "new", "amend", "amend", "cancel", "AMEND", None]
            ),
        }
        for _ in range(400)
    ]

    def random_file_metadata() -> dict:
        return {
            "file_name": f"export_{rng.randrange(12)}",
            "received_at": random_timestamp(),
        }

    exports = [
        None,
        None,
        "",
        "\N{BYTE ORDER MARK}",
        "\n",
        '""',
        ",",
        *(_random_export(rng) for _ in range(40)),
    ]
    return {
        "order_lines": lines + rng.sample(lines, 60),
        "raw_orders": [
            {"record_id": record_id, **_random_record(rng, record_id)}
            for record_id in range(600)
        ],
        "order_files": [
            {"file_id": i - 3, **random_file_metadata(), "csv_text": text}
            for i, text in enumerate(exports * 2)
        ],
        "order_archives": [
            {
                "archive_id": i - 3,
                **random_file_metadata(),
                "zip_bytes": _random_archive(rng),
            }
            for i in range(50)
        ],
        "order_feed": [
            {"message_id": message_id, "received_at": random_timestamp(), **change}
            for message_id, change in zip(
                rng.sample(range(500), 500), changes + rng.sample(changes, 100)
            )
        ],
    }
