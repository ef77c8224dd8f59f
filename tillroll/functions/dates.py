"""Date parsing and calendar helpers. All are independent of the session time zone."""

import datetime
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    hour,
    lit,
    lpad,
    month,
    regexp_replace,
    timestamp_add,
    when,
)

YEAR_FIRST = "year-month-day"
MONTH_FIRST = "month/day/year"
DAY_FIRST = "day/month/year"

_YEAR = "((?!0000)[0-9]{4})"
_SLASH_DATE = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR}\z"
# Maps each format to its regex and the replacement that reorders its groups to year-month-day.
_FORMATS = {
    YEAR_FIRST: (rf"\A{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}\z", None),
    MONTH_FIRST: (_SLASH_DATE, "$3-$1-$2"),
    DAY_FIRST: (_SLASH_DATE, "$3-$2-$1"),
}
# Spark SQL expressions over ``day`` for the strftime date directives. Weekdays start at Sunday = 0.
_STRFTIME_FIELDS = {
    "%Y": "lpad(year(day), 4, '0')",
    "%m": "lpad(month(day), 2, '0')",
    "%d": "lpad(dayofmonth(day), 2, '0')",
    "%j": "lpad(dayofyear(day), 3, '0')",
    "%w": "string(dayofweek(day) - 1)",
}


def parse_date_as(text: Column, date_format: str) -> Column:
    """Parse a date strictly in the given format, returning null if the text is invalid."""
    if date_format not in _FORMATS:
        raise ValueError(
            f"unknown date format {date_format!r}; choose from {', '.join(_FORMATS)}"
        )
    pattern, replacement = _FORMATS[date_format]
    normalized = regexp_replace(text, pattern, replacement) if replacement else text
    return when(text.rlike(pattern), normalized.try_cast("date"))


def parse_date(text: Column, date_formats: Sequence[str]) -> Column:
    """Parse a date with the first format that succeeds, returning null if none does."""
    return coalesce(*(parse_date_as(text, date_format) for date_format in date_formats))


def in_years(date_col: str, years: Iterable[int]) -> Column:
    """Check whether the date falls in any of the years, using date ranges to allow predicate pushdown."""
    predicates = (
        col(date_col).between(datetime.date(year, 1, 1), datetime.date(year, 12, 31))
        for year in years
    )
    return reduce(or_, predicates, lit(False))


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for cheap grouping and month arithmetic."""
    return F.year(date_col) * 12 + month(date_col) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` as ``yyyyMM``, e.g. ``202203``."""
    return lpad(
        (floor(month_index / 12) * 100 + month_index % 12 + 1).cast("string"), 6, "0"
    )


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would shift it at DST transitions."""
    return timestamp_add(
        "HOUR",
        hour(timestamp_col),
        col(timestamp_col).cast("date").cast("timestamp_ntz"),
    )


def register_strftime(spark: SparkSession) -> None:
    """Register a SQLite-style ``strftime(pattern, day)`` as a SQL function that Spark inlines."""
    body = "pattern"
    for directive, sql_expr in _STRFTIME_FIELDS.items():
        body = f"replace({body}, '{directive}', {sql_expr})"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION strftime(pattern STRING, day DATE) RETURNS STRING RETURN {body}"
    )
