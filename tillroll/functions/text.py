"""Helpers for parsing null markers, numbers and column names in text exports."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    translate,
    when,
)

# Strings that represent null in exports: shop-specific markers first, then those of spreadsheets and data tools.
NULL_MARKERS = (
    "",
    "Not Available",
    "unknown",
    "N/A",
    "NA",
    "null",
    "none",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
)

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"(?:[eE][+-]?[0-9]++)"
_BOUNDED_EXPONENT = r"(?:[eE][+-]?0*[0-9]{1,5})"
_OUTER_WHITE_SPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
# Characters that are not allowed in a normalized column name.
_INVALID_NAME_CHARS = "[^a-z0-9_]"


def without_marker(
    text: Column, markers: Sequence[str | Column] = NULL_MARKERS
) -> Column:
    """Replace exact matches of a null marker with null, leaving other values unchanged."""
    return when(~text.isin(*markers), text)


def matches_null_marker(text: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Check whether the text matches a null marker, ignoring surrounding spaces and ASCII case."""
    marker_pattern = "|".join(re.escape(marker.strip(" ")) for marker in markers)
    return text.rlike(rf"\A *+(?i:{marker_pattern}) *+\z")


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number of any size in ASCII digits, with an optional exponent."""
    return text.rlike(rf"\A *+{_DECIMAL}{_EXPONENT}? *+\z")


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer that fits in 64 bits."""
    return text.rlike(r"\A *+[+-]?[0-9]++ *+\z") & text.try_cast("bigint").isNotNull()


def parse_number(text: Column, decimal_type: str) -> Column:
    """Parse text as ``decimal_type``, rounding half away from zero. Return null on invalid input or overflow."""
    parsed = when(
        text.rlike(rf"\A *+{_DECIMAL}{_BOUNDED_EXPONENT}? *+\z"),
        text.try_cast(decimal_type),
    )
    # Extreme exponents underflow or overflow. Use a double to tell which; a decimal would need a billion digits.
    zero_on_underflow = when(
        is_number(text) & (text.try_cast("double") == 0), lit(0).cast(decimal_type)
    )
    return coalesce(parsed, zero_on_underflow)


def clean_header(header: Column) -> Column:
    """A header as a column name: ``' Sub Category '`` gives ``sub_category``, ``Sub-Category`` ``subcategory``."""
    trimmed = regexp_replace(lower(header), _OUTER_WHITE_SPACE, "")
    return regexp_replace(translate(trimmed, " ", "_"), _INVALID_NAME_CHARS, "")


def clean_column_name(header: str) -> str:
    """Normalize a schema field name with the same rules as :func:`clean_header`."""
    return re.sub(_INVALID_NAME_CHARS, "", header.lower().strip().replace(" ", "_"))


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots and backticks are safe."""
    return col("`" + name.replace("`", "``") + "`")
