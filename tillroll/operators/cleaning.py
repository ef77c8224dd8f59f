"""Turning exported text records into typed orders with discount, sale price and profit."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StringType

from tillroll.config import DEFAULT_RULES, ReadingRules
from tillroll.errors import BadInputError, MissingColumnsError
from tillroll.functions.dates import parse_date
from tillroll.functions.money import PRICE_FIELDS, line_amounts
from tillroll.functions.text import (
    NULL_MARKERS,
    clean_column_name,
    named,
    parse_number,
    without_marker,
)

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (*PRICE_FIELDS, "order_date")
# A struct that keeps the text of the required fields beside their values, for the quality checks.
SOURCE_TEXT = "source text"


def require_columns(frame: DataFrame, columns: Iterable[str]) -> None:
    """Raise, without running a job, if the frame lacks any of the columns."""
    missing = [name for name in columns if name not in frame.columns]
    if missing:
        raise MissingColumnsError(missing)


def text_columns(frame: DataFrame) -> list[str]:
    return [
        field.name for field in frame.schema if isinstance(field.dataType, StringType)
    ]


def with_clean_names(frame: DataFrame) -> DataFrame:
    """Rename the columns to their clean names, refusing names that end up empty or equal."""
    names = [clean_column_name(header) for header in frame.columns]
    mapping = list(zip(frame.columns, names))
    unusable = [header for header, name in mapping if not name or names.count(name) > 1]
    if unusable:
        raise BadInputError(
            f"headers that are empty or collide once cleaned: {unusable}"
        )
    if names != frame.columns:
        log.info("header mapping: %s", dict(mapping))
    return frame.toDF(*names)


def replace_null_markers(
    frame: DataFrame, markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Turn the null markers of every text column into nulls."""
    literals = [lit(marker) for marker in markers]
    return frame.withColumns(
        {name: without_marker(named(name), literals) for name in text_columns(frame)}
    )


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add discount, sale price and profit to typed lines, keeping the price fields."""
    require_columns(lines, PRICE_FIELDS)
    return lines.withColumns(line_amounts())


def parse_records(raw: DataFrame, rules: ReadingRules = DEFAULT_RULES) -> DataFrame:
    """Type the required fields and derive the amounts, keeping all that the quality checks look at.

    Unreadable fields become null. Every other column stays text, so identifiers keep their leading zeros.
    """
    require_columns(raw, REQUIRED_COLUMNS)
    marked = replace_null_markers(raw, rules.null_markers)
    text = {name: col(name).cast("string") for name in REQUIRED_COLUMNS}
    typed = marked.withColumns(
        {
            SOURCE_TEXT: struct(*(field.alias(name) for name, field in text.items())),
            "order_date": parse_date(text["order_date"], rules.date_formats),
            **{
                name: parse_number(text[name], decimal_type)
                for name, decimal_type in PRICE_FIELDS.items()
            },
        }
    )
    return with_amounts(typed)


def drop_input_columns(records: DataFrame) -> DataFrame:
    """Drop what the amounts were derived from, as far as it is there."""
    return records.drop(SOURCE_TEXT, *PRICE_FIELDS)


def orders_from_text(raw: DataFrame, rules: ReadingRules = DEFAULT_RULES) -> DataFrame:
    """Text records as rows of the orders table. No record is dropped or merged."""
    return drop_input_columns(parse_records(raw, rules))


def orders_from_lines(lines: DataFrame) -> DataFrame:
    """Typed lines as rows of the orders table."""
    return drop_input_columns(with_amounts(lines))
