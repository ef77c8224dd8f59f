"""Tests for data quality audits and repairs, using handwritten rows and manually computed expected results."""

from tests.compare import assert_rows
from tests.samples import (
    day,
    make_order_line,
    make_change_message,
    make_raw_record,
    write_tables,
)
from tillroll.operators.free_dates import with_free_form_date
from tillroll.plans import quality, sales, updates
from tillroll.sources.store import Table

COMPOSED, DECOMPOSED = "D\u00e9cor", "De\u0301cor"


def test_deduplicates_lines_without_map_side_aggregation(
    spark, tmp_path, monkeypatch, capsys
):
    original_replace = Table.replace

    def explain_and_replace(table, df):
        df.explain()
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace", explain_and_replace)
    lines = [
        make_order_line(line_id=1),
        make_order_line(line_id=1),
        make_order_line(line_id=1, note="gift"),
        make_order_line(line_id=2),
        make_order_line(),
        make_order_line(),
    ]
    duplicates_df = quality.repeated_lines(
        spark, write_tables(tmp_path, order_lines=lines), str(tmp_path)
    )
    assert_rows(duplicates_df, [(1, 3, 2, "note")])
    stored_df = Table(spark, f"{tmp_path}/distinct_lines").read()
    assert_rows(
        stored_df.select("line_id", "note"),
        [(1, None), (1, "gift"), (2, None), (None, None)],
    )
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "FileScan" in pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan


def test_category_spelling_variants_are_grouped_and_not_flagged_as_misclassified(
    spark, tmp_path, either_join
):
    categories_by_product = {
        "vase": [COMPOSED, COMPOSED, DECOMPOSED],
        "rake": [
            "Garden",
            "Garden",
            "garden",
            "garden",
            "Garden ",
            "Garden ",
            "Kitchen",
            "Kitchen",
            "Kitchen",
        ],
    }
    lines = [
        make_order_line(product_id=product, category=category)
        for product, categories in categories_by_product.items()
        for category in categories
    ]
    misclassified_df = quality.misfiled_products(
        spark, write_tables(tmp_path, order_lines=lines)
    )
    assert_rows(misclassified_df, [("rake", "Kitchen", "Garden", 3, 30.0)])


def test_standardises_labels_to_most_common_spelling(spark, tmp_path, either_join):
    labels = [
        (DECOMPOSED, "west"),
        (COMPOSED, "West"),
        (COMPOSED, None),
        (f" {COMPOSED.upper()}", "East"),
    ]
    lines = [
        make_order_line(line_id=i, category=category, region=region)
        for i, (category, region) in enumerate(labels)
    ]
    standardised_df = quality.standardise_labels(
        spark, write_tables(tmp_path, order_lines=lines)
    )
    expected = [
        (0, COMPOSED, "West"),
        (1, COMPOSED, "West"),
        (2, COMPOSED, None),
        (3, COMPOSED, "East"),
    ]
    assert_rows(standardised_df.select("line_id", "category", "region"), expected)


def test_free_form_dates_cover_all_outcomes_and_do_not_parse_invalid_day_as_year(
    spark, tmp_path
):
    expected = {
        "2023-04-05": (day("2023-04-05"), "strict", None),
        "4/5/2023": (day("2023-04-05"), "fallback", None),
        "5 Apr 23": (day("2023-04-05"), "recovered", False),
        "04-05-23": (day("2023-04-05"), "recovered", True),
        "N/A": (None, "missing", None),
        **dict.fromkeys(
            ["31-Apr-23", "30/02/23", "29.02.23"], (None, "unreadable", None)
        ),
    }
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            make_raw_record(i, order_date=text) for i, text in enumerate(expected)
        ],
    )
    parsed_df = quality.parse_free_form_dates(spark, data_dir).orderBy("record_id")
    assert_rows(
        parsed_df.select("order_date", "outcome", "ambiguous"),
        expected.values(),
        ordered=True,
    )


def test_parses_leading_two_digit_year_when_enabled(spark):
    texts_df = spark.createDataFrame([("23-04-30",)], "text string")
    assert with_free_form_date(
        texts_df, texts_df["text"], short_year_first=True
    ).first().date == day("2023-04-30")


def test_refund_rate_is_relative_to_gross_sales(spark, tmp_path):
    lines = [
        make_order_line(100, discount_percent=20),
        make_order_line(120),
        make_order_line(-50),
        make_order_line(0),
        make_order_line(None),
    ]
    lines.append(make_order_line(-5, order_date="2022-05-01"))
    refund_rates_df = sales.refund_rates(
        spark, write_tables(tmp_path, order_lines=lines)
    )
    assert_rows(
        refund_rates_df,
        [(None, 2023, 2, 1, 200.0, 50.0, 25.0), (None, 2022, 0, 1, 0.0, 5.0, None)],
    )


def test_restatements_track_line_moved_to_another_month_then_cancelled(spark, tmp_path):
    april_offset_minutes = 30 * 24 * 60
    feed = [
        make_change_message(1, "amend", 1, minute=1, price=15, order_date="2023-02-01"),
        make_change_message(2, "cancel", 1, minute=april_offset_minutes),
        make_change_message(3, "amend", 2, minute=april_offset_minutes, price=27),
    ]
    data_dir = write_tables(
        tmp_path,
        order_lines=[make_order_line(10, line_id=1), make_order_line(20, line_id=2)],
        order_feed=feed,
    )
    expected = [
        ("202301", "202403", -1, -10.0, 1, 20.0),
        ("202301", "202404", 0, 7.0, 1, 27.0),
        ("202302", "202403", 1, 15.0, 1, 15.0),
        ("202302", "202404", -1, -15.0, 0, 0.0),
    ]
    assert_rows(updates.monthly_restatements(spark, data_dir), expected)
