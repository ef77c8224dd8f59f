"""Tests for the money, number, date and header functions. All malformed input is synthetic."""

import datetime
import random
from collections.abc import Callable, Iterable
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col

from tests import plain_python as plain
from tests.samples import day, make_order_line, create_priced_lines_df
from tillroll.functions import dates, money, text
from tillroll.operators.free_dates import with_free_form_date


def apply_to_values(
    spark,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def create_amount_pairs_df(spark, pairs: Iterable[tuple[str, str]]):
    return spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(32,6), b decimal(32,6)",
    )


def test_line_sum_is_exact_for_extreme_amounts(spark):
    prices = [("9999999999.99", "-999.99")] * 200 + [
        ("0.01", "99.99"),
        ("-0.07", "33.33"),
        (None, "5"),
    ]
    lines_df = create_priced_lines_df(
        spark,
        [make_order_line(price, discount_percent=percent) for price, percent in prices],
    )
    expected = sum(
        Decimal(price) * (1 - Decimal(percent) / 100)
        for price, percent in prices
        if price
    )
    assert lines_df.agg(money.line_sum("sale_price")).first()[0] == expected


def test_sum_of_nulls_is_null_unless_defaulted_to_zero(spark):
    sums_df = create_priced_lines_df(spark, [make_order_line(None)]).agg(
        money.line_sum("sale_price"), money.line_sum_or_zero("sale_price")
    )
    assert tuple(sums_df.first()) == (None, 0)


def test_line_sum_converts_doubles_to_decimals(spark):
    amounts_df = spark.createDataFrame([(0.29,), (0.1,), (0.2,)], "sale_price double")
    assert amounts_df.agg(money.line_sum("sale_price")).first()[0] == Decimal("0.59")


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("1.005", "1"): 1.01,
        ("-2.675", "1"): -2.68,
        ("1", "-8"): -0.13,
        ("49999999", "1e10"): 0.0,
        ("1", "0"): None,
    }
    rounded_df = create_amount_pairs_df(spark, cases).select(
        money.rounded_ratio("a", "b", 2)
    )
    assert [row[0] for row in rounded_df.collect()] == list(cases.values())


def test_ratio_sort_key_orders_beyond_double_precision(spark):
    pairs = [
        ("1", "3"),
        ("33333333333333333.333333", "1e17"),
        ("33333333333333333.333334", "1e17"),
        ("-1", "7"),
    ]
    sorted_rows = (
        create_amount_pairs_df(spark, pairs)
        .orderBy(money.ratio_sort_key("a", "b"))
        .collect()
    )
    assert [Fraction(a) / Fraction(b) for a, b in sorted_rows] == sorted(
        Fraction(a) / Fraction(b) for a, b in pairs
    )


def test_only_exact_null_markers_become_null(spark):
    near_matches = ["Unknown", " unknown", "NONE", "none ", " "]
    actual = apply_to_values(
        spark, text.without_marker, [*text.NULL_MARKERS, *near_matches]
    )
    assert len(text.NULL_MARKERS) == 22
    assert actual == {
        **dict.fromkeys(text.NULL_MARKERS),
        **{value: value for value in near_matches},
    }


def test_parse_number_matches_python_decimal(spark):
    rng = random.Random(3)
    fuzz_cases = [
        "".join(rng.choices("0011599.e+- ", k=rng.randint(1, 9))) for _ in range(4000)
    ]
    boundary_cases = [
        "9999999999.994",
        "9999999999.995",
        "-0.005",
        "1e-99999999999",
        "1e99999999999",
        "0e99999999999",
    ]
    format_cases = [
        "0" * 60 + "7",
        "0." + "0" * 60 + "7e61",
        "1." + "4" * 70,
        "1\n",
        "\t1",
        "1d",
        "0x1",
        "٥",
        "inf",
        "1_0",
    ]
    actual = apply_to_values(
        spark,
        lambda value: text.parse_number(value, "decimal(12,2)"),
        fuzz_cases + boundary_cases + format_cases,
    )
    assert actual == {value: plain.number(value, 10) for value in actual}


@pytest.mark.parametrize("date_format", plain.DATE_FORMATS)
def test_date_parsing_matches_python_reference(spark, date_format):
    parts = [
        "0",
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        "001",
        "0000",
        "0001",
        "1900",
        "2024",
        "12024",
    ]
    values = [
        separator.join((a, b, c))
        for separator in "-/"
        for a in parts
        for b in parts
        for c in parts
    ]
    values += [
        "1582-10-10",
        "2023-01-02 ",
        "2023-01-02\n",
        "2023-01-02T00:00",
        "2023-01",
        "２０２３-01-02",
    ]
    actual = apply_to_values(
        spark, lambda value: dates.parse_date_as(value, date_format), values
    )
    assert actual == {value: plain.parse_date(value, date_format) for value in values}


def test_unknown_date_format_raises(spark):
    with pytest.raises(ValueError, match="year-month-day"):
        dates.parse_date_as(col("value"), "yyyy")


def test_headers_and_column_names_are_normalised_consistently(spark):
    expected = {
        "Order Id": "order_id",
        " Ship Mode\t": "ship_mode",
        "\N{NO-BREAK SPACE} LIST PRICE*": "list_price",
        "Sub-Category": "subcategory",
        "Discount %": "discount_",
        "A  B": "a__b",
        "a\tb": "ab",
        "é": "",
    }
    assert apply_to_values(spark, text.clean_header, expected) == expected
    assert {header: text.clean_column_name(header) for header in expected} == expected


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    timestamp = datetime.datetime(2024, 3, 10, 2, 45)
    actual = apply_to_values(
        spark, lambda _: dates.truncate_to_hour("value"), [timestamp], "timestamp_ntz"
    )
    assert actual == {timestamp: timestamp.replace(minute=0)}


def test_month_labels_have_six_digits(spark):
    expected = {day("0001-01-31"): "000101", day("2022-12-01"): "202212", None: None}
    assert (
        apply_to_values(
            spark,
            lambda value: dates.month_label(dates.month_number(value)),
            expected,
            "date",
        )
        == expected
    )


def parse_free_form_dates(spark, values: Iterable[str], **options: bool) -> dict:
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return {
        value: tuple(rest)
        for value, *rest in with_free_form_date(df, col("value"), **options).collect()
    }


def test_free_form_dates_round_trip_through_common_formats(spark):
    formats = [
        "%d %b %Y",
        "%B %d, %Y",
        "%d-%b-%y",
        "%d%b%Y",
        "%Y%m%d",
        "%Y%m%dT101500Z",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%y",
        "%m/%d/%Y 3:05 PM",
        "%Y-%m-%dT23:59:59.123+02:00",
        "%A, the %dth of %B %Y",
        "%a %b %d 10:15:00 UTC %Y",
    ]
    sample_dates = [
        day("2023-12-01") + datetime.timedelta(offset) for offset in range(400)
    ]
    expected = {
        date.strftime(date_format): date
        for date in sample_dates
        for date_format in formats
    }
    assert {
        value: parsed[0]
        for value, parsed in parse_free_form_dates(spark, expected).items()
    } == expected


def test_free_form_dates_are_flagged_if_ambiguous_and_null_if_invalid(spark):
    invalid_dates = [
        "2023-02-30",
        "13/13/2023",
        "March 2023",
        "soon",
        "12",
        "1-2-3-4",
        "",
    ]
    assert parse_free_form_dates(
        spark, ["03-04-2023", "31/12/2022", "٢٠٢٣-٠١-٠٢", *invalid_dates]
    ) == {
        "03-04-2023": (day("2023-03-04"), True),
        "31/12/2022": (day("2022-12-31"), False),
        "٢٠٢٣-٠١-٠٢": (day("2023-01-02"), False),
        **dict.fromkeys(invalid_dates, (None, None)),
    }
    assert parse_free_form_dates(spark, ["03-04-2023"], day_first=True) == {
        "03-04-2023": (day("2023-04-03"), True)
    }
