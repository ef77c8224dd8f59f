"""Tests for the eight reports on small, hand-checkable inputs, and for the pipeline that writes them."""

import pytest

from tests.compare import assert_rows, collect_rows
from tests.samples import frame, make_order_line, create_priced_lines_df
from tillroll.analyses import reports
from tillroll.config import LoadConfig
from tillroll.errors import StageError
from tillroll.jobs import reporting
from tillroll.sources.store import Table
from tillroll.sources.tables import read_priced_lines


def test_top_products_counts_lines_and_sorts_unpriced_products_last(spark):
    lines = [
        *[make_order_line(10, product_id="sold", order_id=1, cost_price=4)] * 3,
        make_order_line(10, product_id="given away", discount_percent=100),
        make_order_line(-5, product_id="refunded"),
        make_order_line(None, product_id="never priced"),
    ]
    expected = [
        ("sold", 30.0, 3, 10.0, 18.0, 60.0),
        ("given away", 0.0, 1, 0.0, 0.0, None),
        ("refunded", -5.0, 1, -5.0, -5.0, 100.0),
        ("never priced", None, 1, None, None, None),
    ]
    assert_rows(
        reports.top_products(create_priced_lines_df(spark, lines)),
        expected,
        ordered=True,
    )


def test_equal_totals_share_rank_regardless_of_summation_order(spark):
    prices_by_product = {
        "a": [0.1, 0.2, 0.3],
        "b": [0.3, 0.2, 0.1],
        "c": [0.5],
        "d": [0.4],
    }
    lines_df = create_priced_lines_df(
        spark,
        [
            make_order_line(price, product_id=product_id)
            for product_id, prices in prices_by_product.items()
            for price in prices
        ],
    )
    top_products_df = reports.top_products_by_group(lines_df, ranks=2).select(
        "product_id", "sales_rank"
    )
    assert_rows(top_products_df, [("a", 1), ("b", 1), ("c", 2)], ordered=True)


def test_monthly_growth_treats_month_missing_from_one_year_as_zero(spark):
    order_dates = ["2019-01-31", "2021-02-01", "2020-03-01", None]
    lines_df = create_priced_lines_df(
        spark, [make_order_line(10, order_date=date) for date in order_dates]
    )
    growth_df = reports.monthly_growth(lines_df, base_year=2019, compare_year=2021)
    assert growth_df.columns[1:3] == ["sales_2019", "sales_2021"]
    assert_rows(
        growth_df,
        [(1, 10.0, 0.0, -10.0, -100.0), (2, 0.0, 10.0, 10.0, None)],
        ordered=True,
    )


def test_peak_month_allows_null_month_and_excludes_null_category(spark):
    lines = [
        make_order_line(10, category="Garden", order_date=None),
        make_order_line(10, category="Garden"),
        make_order_line(99),
    ]
    assert_rows(
        reports.peak_month(create_priced_lines_df(spark, lines)),
        [("Garden", None, 10.0, 10.0, 1, 50.0)],
    )


def test_profit_growth_is_positive_from_loss_to_profit(spark):
    lines_df = create_priced_lines_df(
        spark,
        [
            make_order_line(-100, order_date="2022-12-31"),
            make_order_line(200, order_date="2023-01-01"),
        ],
    )
    assert_rows(
        reports.profit_growth(lines_df),
        [(None, -100.0, 200.0, 300.0, 300.0, -100.0, 200.0)],
    )


def test_weekday_seasonality_accepts_custom_labels_and_breaks_ties_sunday_first(spark):
    lines_df = create_priced_lines_df(
        spark,
        [
            make_order_line(order_date=date)
            for date in ("2023-01-07", "2023-01-01", None)
        ],
    )
    weekdays_df = reports.weekday_seasonality(
        lines_df, labels="Sun Mon Tue Wed Thu Fri Sat".split()
    )
    assert_rows(
        weekdays_df.select("day_name"), [(None,), ("Sun",), ("Sat",)], ordered=True
    )


def test_top_customer_has_best_rfm_scores(spark):
    lines = [
        make_order_line(customer_id=customer_id, order_date=f"2023-01-0{customer_id}")
        for customer_id in range(1, 5)
        for _ in range(customer_id)
    ]
    (top_customer,) = collect_rows(
        reports.top_customers(create_priced_lines_df(spark, lines), count=1)
    )
    assert (top_customer[0], top_customer[-3:]) == (4, (1, 4, 4))


def test_reports_from_shared_aggregates_match_reports_from_order_lines(
    spark, awkward, tmp_path
):
    orders_df = read_priced_lines(spark, awkward)
    reporting.write_reports(orders_df, str(tmp_path))
    for name, report in reporting.standard_reports().items():
        assert_rows(
            reporting.read_report(spark, str(tmp_path), name),
            collect_rows(report.build(orders_df)),
            ordered=True,
        )


def test_pipeline_writes_nothing_when_required_column_is_missing(spark, tmp_path):
    with pytest.raises(StageError, match="check columns.*cost_price"):
        reporting.run_report_pipeline(
            frame(spark, "raw_orders", []).drop("cost_price"), LoadConfig(str(tmp_path))
        )
    assert not list(tmp_path.iterdir())
