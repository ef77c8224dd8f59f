"""Parse free-form dates in common notations, without an explicit format."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    translate,
    trim,
    try_element_at,
    when,
)

from tillroll.config import DEFAULT_RULES, ReadingRules
from tillroll.functions.dates import DAY_FIRST
from tillroll.functions.text import without_marker
from tillroll.operators.frames import with_columns_computed_once
from tillroll.operators.joins import KeyLookup
from tillroll.operators.quality import with_date_outcome

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
# Two-digit years at or above the pivot map to the 1900s, lower ones to the 2000s.
CENTURY_PIVOT = 69

_NON_ASCII_SCRIPTS = (
    "ARABIC-INDIC",
    "EXTENDED ARABIC-INDIC",
    "DEVANAGARI",
    "FULLWIDTH",
)
_NON_ASCII_DIGITS = "".join(
    chr(ord(unicodedata.lookup(f"{script} DIGIT ZERO")) + digit)
    for script in _NON_ASCII_SCRIPTS
    for digit in range(10)
)
_TIME_ZONE_PATTERN = (
    r"(?:\s*(?:z|utc|gmt|[a-z]{1,2}[sde]t)\b)?(?:\s*[+-]\d\d(?::?\d\d)?\b)?"
)
# Tokens that can be stripped without changing the date: times, weekdays, ordinal suffixes and filler words.
_IGNORED_TEXT_PATTERN = "|".join(
    (
        rf"(?:(?<=\d)t|(?<!\d))\d\d?:\d\d(?::\d\d(?:[.,]\d+)?)?(?:\s*[ap]\.?m\b)?{_TIME_ZONE_PATTERN}",
        rf"(?<=\d{{8}})[t _]?\d{{4}}(?:\d\d)?(?!\d){_TIME_ZONE_PATTERN}",
        r"\b\d\d?\s*[ap]\.?m\b",
        r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b",
        r"(?<=\d)(?:st|nd|rd|th)\b",
        r"\b(?:the|of|at|on)\b",
    )
)


def _month_number(token: Column) -> Column:
    spellings = {
        name[:length]: i + 1
        for i, name in enumerate(MONTH_NAMES)
        for length in (3, 4, len(name))
    }
    month_lookup = map_from_arrays(
        lit(list(spellings)), lit([str(number) for number in spellings.values()])
    )
    return coalesce(try_element_at(month_lookup, token), token)


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    century = (
        when(F.length(year) != 2, "")
        .when(year < str(CENTURY_PIVOT), "20")
        .otherwise("19")
    )
    text = concat_ws("-", concat(century, year), month, day)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"), text.try_cast("date"))


def with_free_form_date(
    frame: DataFrame,
    text: Column,
    *,
    day_first: Column | bool = False,
    short_year_first: bool = False,
) -> DataFrame:
    """Parse ``text`` into a ``date`` column and an ``ambiguous`` flag; both are null if parsing fails.

    Times, time zones, weekdays and ordinal suffixes are ignored. English month names, dates without separators and
    non-ASCII digits are supported. If several field orders give a valid date, it is flagged as ambiguous, and
    month-day-year takes precedence unless ``day_first`` is set or the separator is a dot. A leading number is a
    year only if it has four digits or ``short_year_first`` is set, so an invalid day is never mistaken for a year.
    """
    cleaned = trim(
        regexp_replace(
            lower(translate(text, _NON_ASCII_DIGITS, "0123456789" * 4)),
            _IGNORED_TEXT_PATTERN,
            " ",
        )
    )
    for compact_pattern in (
        r"\A((?:19|20)\d\d)([01]\d)(\d\d)\z",
        r"\A(\d\d)(\d\d)((?:19|20)?\d\d)\z",
    ):
        cleaned = regexp_replace(cleaned, compact_pattern, "$1 $2 $3")
    tokens = regexp_extract_all(cleaned, lit(r"\d+|[a-z]+"), 0)
    tokenised = with_columns_computed_once(
        frame, _parts=tokens, _day_first=text.rlike(r"\A\s*\d\d?\.") | lit(day_first)
    )

    first, second, third = (get("_parts", i) for i in range(3))
    may_be_year = (F.length(first) == 4) | lit(short_year_first)
    candidates = {
        "month-day-year": _try_make_date(third, _month_number(first), second),
        "day-month-year": _try_make_date(third, _month_number(second), first),
        "year-month-day": when(
            may_be_year, _try_make_date(first, _month_number(second), third)
        ),
    }
    parsed = with_columns_computed_once(
        tokenised,
        **{name: when(size("_parts") == 3, date) for name, date in candidates.items()},
    )

    resolved_date = coalesce(
        "year-month-day", when(col("_day_first"), col("day-month-year")), *candidates
    )
    is_ambiguous = least(*candidates) != greatest(*candidates)
    return parsed.select(
        *frame.columns, resolved_date.alias("date"), is_ambiguous.alias("ambiguous")
    )


def recover_dates(
    raw: DataFrame, rules: ReadingRules = DEFAULT_RULES, *, day_first: bool = False
) -> DataFrame:
    """Apply :func:`~tillroll.operators.quality.with_date_outcome` with a free-form fallback, marked ``recovered``."""
    validated = with_date_outcome(raw, rules)
    unparsed_text = when(col("outcome") == "unreadable", col("date_text"))
    parsed = with_free_form_date(
        with_columns_computed_once(validated, unreadable=unparsed_text),
        col("unreadable"),
        day_first=day_first,
    )
    recovered_columns = {
        "order_date": coalesce("order_date", "date"),
        "outcome": when(col("date").isNotNull(), "recovered").otherwise(col("outcome")),
    }
    return parsed.withColumns(recovered_columns).select(*validated.columns, "ambiguous")


def standardise_dates(
    records: DataFrame, export_key: str, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Rewrite the text of ``order_date`` as year-month-day, however each ``export`` writes it. Other text stays.

    An export is read day-first if more of its dates begin with a number above 12 than have one in second place.
    Where its dates do not tell, the rules decide.
    """

    def count_above_12(position: int) -> Column:
        return count_if(
            regexp_extract("order_date", r"\A\s*(\d\d?)\D(\d\d?)\D", position).try_cast(
                "int"
            )
            > 12
        )

    day_first_score = count_above_12(1) - count_above_12(2)
    day_first = (
        (day_first_score >= 0)
        if DAY_FIRST in rules.date_formats
        else (day_first_score > 0)
    )
    by_export = records.groupBy(col(export_key).alias("export"))
    export_formats = by_export.agg(
        day_first.alias("day_first"), count("*").alias("rows")
    )
    # Wrap the source columns in a struct to avoid name collisions with intermediate columns.
    rows = records.select(struct("*").alias("record"), col(export_key).alias("export"))
    text = col("record.order_date")
    parsed = with_free_form_date(
        KeyLookup(export_formats, ["export"], weight="rows").join_to(
            rows, keep_unmatched=True
        ),
        without_marker(text, rules.null_markers),
        day_first=col("day_first"),
    )
    updated_record = col("record").withField(
        "order_date", coalesce(col("date").cast("string"), text)
    )
    return parsed.select(updated_record.alias("record")).select("record.*")
