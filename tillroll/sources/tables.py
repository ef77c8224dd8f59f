"""Schemas and readers for the five source tables of shop orders, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import PRICE_FIELDS
from tillroll.operators.cleaning import with_amounts

LINE_TYPES = {
    "line_id": "bigint",
    "order_id": "bigint",
    "order_date": "date",
    "ship_mode": "string",
    "segment": "string",
    "city": "string",
    "postal_code": "string",
    "region": "string",
    "category": "string",
    "sub_category": "string",
    "product_id": "string",
    "customer_id": "bigint",
    "note": "string",
    **PRICE_FIELDS,
}
LINE_COLUMNS = tuple(LINE_TYPES)

_LINE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LINE_TYPES.items()
)
SCHEMAS = {
    "order_lines": _LINE_SCHEMA,
    "raw_orders": "record_id bigint, "
    + ", ".join(f"{name} string" for name in LINE_COLUMNS),
    "order_files": "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "order_archives": "archive_id bigint, file_name string, received_at timestamp_ntz, zip_bytes binary",
    "order_feed": (
        f"message_id bigint, received_at timestamp_ntz, changed_at timestamp_ntz, change_kind string, {_LINE_SCHEMA}"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, so that jobs can detect missing or extra columns."""
    return spark.read.parquet(table_path(folder, name))


def read_priced_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``order_lines`` and add the derived discount, sale price and profit columns."""
    return with_amounts(read_table(spark, folder, "order_lines"))
