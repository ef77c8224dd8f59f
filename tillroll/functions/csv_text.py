"""Column expressions that split CSV text into records and fields.

Spark's CSV reader requires one schema for all files and cannot distinguish empty fields from missing ones. Each
export has its own header and may have ragged rows, so exports are parsed with expressions instead. Commas separate
fields, LF or CRLF ends a record, and a field that starts with a double quote extends to its closing quote.
All regex quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

_IN_QUOTES = '(?:[^"]++|"")*+'
_QUOTED = f'"{_IN_QUOTES}"'
_FIELD = f"(?:{_QUOTED})?+[^,]*+"
# Matches unquoted text, quoted fields, and literal quotes or carriage returns that do not act as delimiters.
_RECORD = rf'(?:{_QUOTED})?+(?:[^"\r\n]++|(?<=,){_QUOTED}|"|\r(?!\n))*+'
_BLANK_LINES = r"(?:\r?\n)*+"
_NEXT_RECORD = rf"{_BLANK_LINES}(?!\z)({_RECORD})"
_BYTE_ORDER_MARK = r"\x{FEFF}"
_HEADER = rf"\A{_BYTE_ORDER_MARK}?+{_BLANK_LINES}({_RECORD})"


def extract_header(text: Column) -> Column:
    """Return the header record from a file's full text, or null if there is none."""
    return nullif(regexp_extract(text, _HEADER, 1), lit(""))


def strip_header(text: Column) -> Column:
    """Return everything after the header record in a file's full text."""
    return substring(
        text, length(regexp_extract(text, _HEADER, 0)) + 1, octet_length(text)
    )


def split_chunks(body: Column, records_per_chunk: int) -> Column:
    """Split the text into chunks of at most ``records_per_chunk`` complete records."""
    return regexp_extract_all(
        body, lit(rf"\G(?:{_NEXT_RECORD}){{1,{records_per_chunk}}}+"), 0
    )


def split_records(body: Column) -> Column:
    """Split the text into records, dropping line terminators and blank lines."""
    return regexp_extract_all(body, lit(rf"\G{_NEXT_RECORD}"), 1)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_IN_QUOTES})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )
