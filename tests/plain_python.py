"""Standard library reference implementation of the parsing rules, applied per file to verify the Spark jobs."""

import csv
import datetime
import hashlib
import io
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from tillroll.functions.text import NULL_MARKERS
from tillroll.sources.tables import LINE_COLUMNS, table_path

REQUIRED_COLUMNS = ("list_price", "discount_percent", "cost_price", "order_date")
NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
DATE_FORMATS = {
    "year-month-day": r"(?P<year>[0-9]{4})-(?P<month>[0-9]{1,2})-(?P<day>[0-9]{1,2})",
    "month/day/year": r"(?P<month>[0-9]{1,2})/(?P<day>[0-9]{1,2})/(?P<year>[0-9]{4})",
    "day/month/year": r"(?P<day>[0-9]{1,2})/(?P<month>[0-9]{1,2})/(?P<year>[0-9]{4})",
}


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def value(field: str | None) -> str | None:
    return None if field in NULL_MARKERS else field


def number(text: str | None, max_integer_digits: int) -> Decimal | None:
    if text is None or not NUMBER_PATTERN.fullmatch(text) or abs(float(text)) > 1e20:
        return None
    rounded = (Decimal(text) if float(text) else Decimal(0)).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    return rounded if abs(rounded) < 10**max_integer_digits else None


def parse_date(text: str | None, date_format: str) -> datetime.date | None:
    date_match = re.fullmatch(DATE_FORMATS[date_format], text or "")
    try:
        return date_match and datetime.date(
            **{name: int(part) for name, part in date_match.groupdict().items()}
        )
    except ValueError:
        return None


class ParsedExport:
    def __init__(self, text: str | None):
        rows = csv.reader(
            io.StringIO((text or "").removeprefix("\N{BYTE ORDER MARK}"), newline="")
        )
        self.header, *self.records = [row for row in rows if row] or [[]]
        header_tokens = (field.lower().strip().split(" ") for field in self.header)
        self.names = [
            re.sub(r"\W", "", "_".join(tokens), flags=re.ASCII)
            for tokens in header_tokens
        ]
        self.missing = [name for name in REQUIRED_COLUMNS if name not in self.names]
        self.accepted = not self.missing and len(set(self.names) - {""}) == len(
            self.names
        )
        num_columns = len(self.header)
        self.values = [
            [*map(value, record), *[None] * (num_columns - len(record))]
            for record in self.records
            if len(record) <= num_columns
        ]

    def orders(self) -> list[tuple]:
        return [
            self._order(dict(zip(self.names, values)))
            for values in self.values
            if self.accepted
        ]

    @staticmethod
    def _order(fields: dict) -> tuple:
        list_price = number(fields["list_price"], 10)
        cost_price = number(fields["cost_price"], 10)
        discount_percent = number(fields["discount_percent"], 3)
        discount = (
            None
            if None in (list_price, discount_percent)
            else list_price * discount_percent / 100
        )
        sale_price = None if discount is None else list_price - discount
        profit = None if None in (sale_price, cost_price) else sale_price - cost_price
        text = fields["order_date"]
        fields["order_date"] = parse_date(text, "year-month-day") or parse_date(
            text, "month/day/year"
        )
        amounts = (
            None if amount is None else amount + Decimal("0.000000")
            for amount in (discount, sale_price, profit)
        )
        return (*(fields.get(name) for name in LINE_COLUMNS[:-3]), *amounts)


def extract_archive(zip_bytes: bytes | None) -> tuple[str, bytes | None]:
    if zip_bytes is None:
        return "missing", None
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        members = {
            member.filename: archive.read(member) for member in archive.infolist()
        }
    except Exception:
        return "corrupt", None
    return (
        ("ok", members["orders.csv"]) if "orders.csv" in members else ("no_csv", None)
    )


def archive_status(zip_bytes: bytes | None) -> tuple:
    status, csv_bytes = extract_archive(zip_bytes)
    return (
        (status, None, None)
        if csv_bytes is None
        else (status, len(csv_bytes), hashlib.sha256(csv_bytes).hexdigest())
    )


def parse_archived_export(zip_bytes: bytes | None) -> ParsedExport:
    try:
        return ParsedExport((extract_archive(zip_bytes)[1] or b"").decode())
    except UnicodeDecodeError:
        return ParsedExport(None)
