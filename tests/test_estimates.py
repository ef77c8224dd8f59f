"""Approximate aggregates stay within their error bounds when compared with exact results."""

import pytest

from tests.compare import assert_rows, connect_duckdb
from tillroll.plans import customers, quality, sales, sql


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(folder):
    connection = connect_duckdb(folder)
    connection.execute(f"CREATE VIEW lines AS {sql.render_statement('priced_lines')}")
    connection.execute(
        "CREATE VIEW known AS FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"
    )
    return connection


def test_approximate_quartiles_are_within_one_percent_and_score_ties_equally(
    spark, folder, exact
):
    scores_df = customers.approx_rfm_quartiles(spark, folder)
    totals_query = "SELECT customer_id, max(order_date), count(*), coalesce(sum(sale_price), 0)::DOUBLE FROM known GROUP BY 1"
    assert_rows(
        scores_df.select(scores_df.columns[:4]), exact.execute(totals_query).fetchall()
    )

    scores_pdf = scores_df.toArrow().to_pandas(date_as_object=False)
    for metric_col, score_col in zip(scores_df.columns[1:4], scores_df.columns[4:]):
        ascending = metric_col != "last_order_date"
        lower_rank = (
            scores_pdf[metric_col].rank(method="min", ascending=ascending) - 1
        ) / len(scores_pdf)
        upper_rank = scores_pdf[metric_col].rank(
            method="max", ascending=ascending
        ) / len(scores_pdf)
        assert (lower_rank <= scores_pdf[score_col] / 4 + 0.01).all()
        assert (upper_rank >= (scores_pdf[score_col] - 1) / 4 - 0.01).all()
        assert scores_pdf.sort_values(
            [metric_col, score_col], ascending=[ascending, False]
        )[score_col].is_monotonic_increasing


def test_active_customers_are_within_five_percent(spark, folder, exact):
    expected_rows = exact.execute("""
        SELECT DISTINCT region, category, strftime(order_date, '%Y%m'),
               count(*) OVER (cell RANGE CURRENT ROW),
               count(DISTINCT customer_id) OVER (cell RANGE CURRENT ROW),
               count(DISTINCT customer_id) OVER (cell RANGE 11 PRECEDING)
        FROM known
        WINDOW cell AS (PARTITION BY region, category ORDER BY year(order_date) * 12 + month(order_date))
        """).fetchall()
    estimates = {
        tuple(row[:4]): row[4:]
        for row in customers.approx_active_customers(spark, folder).collect()
    }

    assert estimates.keys() == {row[:4] for row in expected_rows}
    for row in expected_rows:
        assert estimates[row[:4]] == pytest.approx(row[4:], rel=0.05, abs=2)


def test_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, folder, exact
):
    sales_query = "SELECT sub_category, year(order_date), list(sale_price) FROM lines WHERE sale_price NOTNULL GROUP BY ALL"
    sales_by_group = {
        (sub_category, year): list(map(float, values))
        for sub_category, year, values in exact.execute(sales_query).fetchall()
    }
    rows = sales.approx_sale_percentiles(spark, folder).collect()

    assert len(rows) == len(sales_by_group)
    for row in rows:
        values = sales_by_group[row.sub_category, row.order_year]
        assert (row.line_count, row.min_sale, row.max_sale) == (
            len(values),
            min(values),
            max(values),
        )
        assert row.p25 <= row.p50 <= row.p75 <= row.p99
        for percentile in (25, 50, 75, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / len(values)
                <= percentile / 100 + 0.005
            )
            assert (
                sum(value <= estimate for value in values) / len(values)
                >= percentile / 100 - 0.005
            )


def test_column_cardinalities_are_within_five_percent(spark, folder, exact):
    expected_rows = exact.execute(f"""
        SELECT column_name, count(*), count(DISTINCT field)
        FROM ({sql.render_statement("raw_fields")})
        WHERE field NOT IN ({sql.render_statement("null_markers")})
        GROUP BY column_name
        """).fetchall()
    counts_by_column = {column: counts for column, *counts in expected_rows}
    rows = quality.approx_column_cardinalities(spark, folder).collect()

    assert len(rows) == 16
    for row in rows:
        value_count, distinct_count = counts_by_column.get(row.column_name, (0, 0))
        assert row.value_count == value_count
        assert row.distinct_estimate == (
            pytest.approx(distinct_count, rel=0.05, abs=2) if value_count else 0
        )
