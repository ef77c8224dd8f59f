"""Test that the models beat naive baselines on held-out months, with no data leakage from those months."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.compare import assert_rows, connect_duckdb, collect_rows
from tests.samples import make_order_line, create_priced_lines_df
from tillroll.models import costs, forecast, offers, repurchase, segments
from tillroll.models.periods import Period
from tillroll.operators.cleaning import with_amounts
from tillroll.plans import predictions, sql
from tillroll.sources.tables import read_priced_lines


@pytest.fixture(params=["delivered", "large", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def truth(folder):
    """Return a DuckDB connection whose ``lines`` table flags the last three months as ``held_out``."""
    connection = connect_duckdb(folder)
    connection.execute(f"""
        CREATE TABLE lines AS
        SELECT *, (date_trunc('month', max(order_date) OVER ()) - INTERVAL 2 MONTHS)::DATE AS cut,
               order_date >= cut AS held_out
        FROM ({sql.render_statement("priced_lines")})
        """)
    return connection


def test_clusters_have_lower_inertia_than_spending_quartiles(
    spark, folder, truth, record_property
):
    result_df = predictions.customer_clusters(spark, folder)
    expected_sql = """
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date),
               count(*), coalesce(sum(sale_price), 0)::DOUBLE
        FROM lines WHERE customer_id NOTNULL AND order_date NOTNULL GROUP BY customer_id"""
    assert_rows(result_df.drop("cluster_id"), truth.execute(expected_sql).fetchall())

    pdf = result_df.toArrow().to_pandas().sort_values(["total_spent", "customer_id"])
    assert set(pdf.cluster_id) <= {0, 1, 2, 3}
    if len(pdf) >= 100:
        features = np.c_[
            pdf.recency_days,
            np.log(pdf.total_orders),
            np.log1p(pdf.total_spent.clip(lower=0)),
        ]
        features = (features - features.mean(axis=0)) / features.std(axis=0)

        def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    ((features - features[labels == label].mean(axis=0)) ** 2).sum(
                        axis=1
                    )
                    for label in range(4)
                ]
            )

        def compute_inertia(labels: np.ndarray) -> float:
            return labels.choose(compute_squared_distances(labels)).sum()

        cluster_labels = pdf.cluster_id.to_numpy()
        quartile_labels = np.arange(len(pdf)) * 4 // len(pdf)
        record_property(
            "scatter against quartiles",
            compute_inertia(cluster_labels) / compute_inertia(quartile_labels),
        )
        assert set(cluster_labels) == {0, 1, 2, 3}
        assert (
            compute_squared_distances(cluster_labels).argmin(axis=0) == cluster_labels
        ).mean() >= 0.95
        assert compute_inertia(cluster_labels) <= 0.85 * compute_inertia(
            quartile_labels
        )


def test_repurchase_scores_meet_auc_and_brier_score_thresholds(
    spark, folder, truth, record_property
):
    result_df = predictions.repurchase_scores(spark, folder)
    expected_sql = """
        SELECT customer_id, min(cut - order_date) FILTER (NOT held_out), bool_or(held_out)
        FROM lines WHERE customer_id NOTNULL GROUP BY customer_id HAVING bool_or(NOT held_out)"""
    assert_rows(result_df.drop("probability"), truth.execute(expected_sql).fetchall())

    pdf = result_df.toArrow().to_pandas()
    assert pdf.probability.between(0, 1).all()
    if len(pdf) >= 500:
        repurchased = pdf.repurchased

        def compute_auc(score) -> float:
            return (score.rank()[repurchased].mean() - (repurchased.sum() + 1) / 2) / (
                ~repurchased
            ).sum()

        relative_brier_score = (
            (pdf.probability - repurchased) ** 2
        ).mean() / repurchased.var(ddof=0)
        record_property("squared error against the base rate", relative_brier_score)
        record_property(
            "area gained", compute_auc(pdf.probability) - compute_auc(-pdf.recency_days)
        )
        assert compute_auc(pdf.probability) >= compute_auc(-pdf.recency_days) - 0.03
        assert relative_brier_score <= 0.85


def test_forecast_error_against_seasonal_naive_baseline(
    spark, folder, truth, record_property
):
    result_df = predictions.monthly_sales_forecast(spark, folder)
    expected_sql = """
        SELECT sub_category, strftime(month, '%Y%m'),
               coalesce(sum(sale_price) FILTER (date_diff('month', order_date, month) = 0), 0)::DOUBLE,
               coalesce(sum(sale_price) FILTER (date_diff('month', order_date, month) = 12), 0)::DOUBLE
        FROM (SELECT *, cut + to_months(unnest([0, 1, 2])) AS month FROM lines)
        GROUP BY sub_category, month HAVING bool_or(NOT held_out)"""
    assert_rows(
        result_df.drop("forecast_sales"), truth.execute(expected_sql).fetchall()
    )

    pdf = result_df.toArrow().to_pandas()
    assert np.isfinite(pdf.forecast_sales).all()
    (holdout_count,) = truth.execute(
        "SELECT count(*) FROM lines WHERE held_out"
    ).fetchone()
    if holdout_count >= 1000:
        error, baseline_error = (
            (pdf[name] - pdf.actual_sales).abs().sum()
            for name in ("forecast_sales", "year_ago_sales")
        )
        record_property("error against last year's", error / baseline_error)
        assert error <= (0.9 if holdout_count >= 10_000 else 1.25) * baseline_error


def test_imputed_costs_beat_global_cost_ratio_baseline(
    spark, folder, truth, record_property
):
    result_df = predictions.impute_cost_price(spark, folder)
    expected_sql = """
        SELECT line_id, product_id, if(cost_price IS NULL, 'missing', 'test'), list_price, cost_price
        FROM lines WHERE list_price > 0 AND (cost_price IS NULL OR (held_out AND cost_price > 0))"""
    assert_rows(
        result_df.drop("estimated_cost"), truth.execute(expected_sql).fetchall()
    )

    rows = result_df.collect()
    assert all(
        math.isfinite(row.estimated_cost) and row.estimated_cost >= 0 for row in rows
    )
    holdout_rows = [row for row in rows if row.reason == "test"]
    if len(holdout_rows) >= 200:
        cost_ratio_sql = """
            SELECT sum(cost_price) / sum(list_price)
            FROM lines WHERE list_price > 0 AND cost_price > 0 AND NOT held_out"""
        (cost_ratio,) = truth.execute(cost_ratio_sql).fetchone()
        error = sum(
            abs(row.estimated_cost - float(row.cost_price)) for row in holdout_rows
        )
        baseline_error = sum(
            abs(cost_ratio * float(row.list_price) - float(row.cost_price))
            for row in holdout_rows
        )
        record_property("error against one share's", error / baseline_error)
        assert error <= 0.75 * baseline_error


def test_recommendations_are_unpurchased_complete_and_meet_hit_rate_threshold(
    spark, folder, truth, record_property
):
    from_clause = "FROM lines WHERE customer_id NOTNULL AND product_id NOTNULL"
    popularity_sql = f"SELECT product_id {from_clause} AND NOT held_out GROUP BY 1 ORDER BY count(DISTINCT customer_id) DESC, 1"
    catalogue = [product for (product,) in truth.execute(popularity_sql).fetchall()]
    train_purchases, holdout_purchases = (
        {
            customer: set(products)
            for customer, products in truth.execute(query).fetchall()
        }
        for query in (
            f"SELECT customer_id, list(product_id) {from_clause} AND {predicate} GROUP BY 1"
            for predicate in ("NOT held_out", "held_out")
        )
    )
    recommendations = {customer: [] for customer in train_purchases}
    for row in sorted(predictions.recommend_products(spark, folder).collect()):
        recommendations[row.customer_id].append(row)

    catalogue_ids = set(catalogue)
    for customer, rows in recommendations.items():
        products = {row.product_id for row in rows}
        assert len(products) == min(10, len(catalogue) - len(train_purchases[customer]))
        assert [row.offer_rank for row in rows] == list(range(1, len(products) + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert products <= catalogue_ids and not products & train_purchases[customer]

    eval_customers = train_purchases.keys() & holdout_purchases.keys()
    if len(eval_customers) >= 200:
        hits = sum(
            any(
                row.product_id in holdout_purchases[customer_id]
                for row in recommendations[customer_id]
            )
            for customer_id in eval_customers
        )
        best_sellers = {
            customer_id: [
                product
                for product in catalogue[: len(train_purchases[customer_id]) + 10]
                if product not in train_purchases[customer_id]
            ][:10]
            for customer_id in eval_customers
        }
        baseline_hits = sum(
            not holdout_purchases[customer_id].isdisjoint(best_sellers[customer_id])
            for customer_id in eval_customers
        )
        record_property("hits against best sellers'", hits / baseline_hits)
        assert (
            hits > baseline_hits
            if len(eval_customers) >= 2000
            else hits >= 0.6 * baseline_hits
        )


@pytest.mark.parametrize(
    "model, predicted",
    [
        (repurchase.repurchase_scores, ["customer_id", "probability"]),
        (forecast.forecast_sales, ["sub_category", "year_month", "forecast_sales"]),
        (
            offers.recommend_products,
            ["customer_id", "offer_rank", "product_id", "score"],
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, delivered, model, predicted
):
    lines_df = read_priced_lines(spark, delivered)
    period = Period.latest(lines_df)
    without_holdout_df = model(lines_df.where(period.is_history()), period)
    assert_rows(
        model(lines_df, period).select(predicted),
        collect_rows(without_holdout_df.select(predicted)),
    )


@pytest.mark.parametrize(
    "job", [predictions.impute_cost_price, predictions.recommend_products]
)
def test_predictions_are_unchanged_when_catalogue_is_too_large_to_broadcast(
    spark, awkward, request, job
):
    expected = collect_rows(job(spark, awkward))
    request.getfixturevalue("large_joins")
    assert_rows(job(spark, awkward), expected)


def test_cost_imputation_ignores_holdout_and_undated_costs(spark, delivered):
    lines_df = read_priced_lines(spark, delivered)
    period = Period.latest(lines_df)
    perturbed_cost = when(period.is_history(), col("cost_price")).otherwise(
        col("cost_price") * 2
    )
    perturbed_df = costs.impute_costs(
        with_amounts(lines_df.withColumn("cost_price", perturbed_cost)), period
    )
    assert_rows(
        costs.impute_costs(lines_df, period).drop("cost_price"),
        collect_rows(perturbed_df.drop("cost_price")),
    )


def test_cost_falls_back_from_product_to_sub_category_to_global_and_is_robust_to_typos(
    spark,
):
    train_rows = [
        *[make_order_line(10, product_id="a", sub_category="x", cost_price=4)] * 3,
        make_order_line(100, product_id="a", sub_category="x", cost_price=4),
        make_order_line(10, product_id="b", sub_category="y", cost_price=6),
        make_order_line(10, product_id="c", sub_category="z", cost_price=9),
    ]
    rows_to_impute = [
        make_order_line(20, line_id=1, product_id="a"),
        make_order_line(100, line_id=2, product_id="a"),
        make_order_line(10, line_id=3, product_id="new", sub_category="z"),
        make_order_line(10, line_id=4),
    ]
    estimated_df = costs.with_estimated_cost(
        create_priced_lines_df(spark, rows_to_impute),
        create_priced_lines_df(spark, train_rows),
    )
    assert_rows(
        estimated_df.select("line_id", "estimated_cost"),
        [(1, 8.0), (2, 4.0), (3, 9.0), (4, 6.0)],
    )


def test_forecast_extrapolates_trend_and_seasonality(spark):
    def simulate_sales(year: int, month: int) -> float:
        return (300 if month == 2 else 100) * 2 ** (year - 2021 + month / 12)

    history = [
        make_order_line(
            round(simulate_sales(year, month), 2),
            order_date=f"{year}-{month:02d}-15",
            sub_category="steady",
        )
        for year in (2021, 2022, 2023)
        for month in range(1, 13)
    ]
    orders_df = create_priced_lines_df(
        spark,
        [
            *history,
            make_order_line(0.01, order_date="2021-06-01", sub_category="delisted"),
        ],
    )
    result_df = forecast.forecast_sales(orders_df, Period.latest(orders_df).shifted(1))
    forecasts = {
        (row.sub_category, row.year_month): row.forecast_sales
        for row in result_df.collect()
    }
    for month in (1, 2, 3):
        assert forecasts["steady", f"20240{month}"] == pytest.approx(
            simulate_sales(2024, month), rel=0.01
        )
        assert forecasts["delisted", f"20240{month}"] == 0


def test_recommends_tail_products_to_customer_who_bought_nearly_everything(spark):
    all_product_lines = [
        make_order_line(customer_id=1, product_id=f"p{i:04d}", sub_category="x")
        for i in range(700)
    ]
    lines_df = create_priced_lines_df(
        spark,
        all_product_lines
        + [{**row, "customer_id": 2} for row in all_product_lines[:-3]],
    )
    result_df = offers.recommend_products(lines_df, Period.latest(lines_df).shifted(1))
    assert_rows(
        result_df.drop("score"), [(2, 1, "p0697"), (2, 2, "p0698"), (2, 3, "p0699")]
    )


def test_tail_product_join_is_complete_and_avoids_partition_skew(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    depths_df = spark.createDataFrame(
        [("x", depth) for depth in (500, 501, 756, 757, 50_000)],
        "shelf string, depth long",
    )
    ranked_df = spark.range(1, 60_000).selectExpr(
        "if(id > 0, 'x', 'y') AS shelf", "id AS rank"
    )
    tail_df = offers._join_tail_products(depths_df, ranked_df, col("depth"))
    expected = [(depth, depth - 500, 501, depth) for depth in (501, 756, 757, 50_000)]
    assert_rows(
        tail_df.groupBy("depth").agg(count("*"), F.min("rank"), F.max("rank")), expected
    )
    assert (
        max(
            row_count
            for _, row_count in tail_df.groupBy(spark_partition_id()).count().collect()
        )
        < 12_500
    )


@pytest.mark.parametrize("customers", range(6))
def test_models_handle_insufficient_training_data(spark, customers):
    lines_df = create_priced_lines_df(
        spark, [make_order_line(10 + i, customer_id=i) for i in range(customers)]
    )
    assert (
        segments.customer_clusters(lines_df).where("cluster_id BETWEEN 0 AND 3").count()
        == customers
    )
    scores_df = repurchase.repurchase_scores(
        lines_df, Period.latest(lines_df).shifted(1)
    )
    assert scores_df.where("probability BETWEEN 0 AND 1").count() == customers


def test_single_outlier_does_not_collapse_clusters(spark):
    lines = [
        make_order_line(f"{100 + i / 100:.2f}", customer_id=i) for i in range(150)
    ] + [make_order_line(10**6, customer_id=150)]
    assert {
        row.cluster_id
        for row in segments.customer_clusters(
            create_priced_lines_df(spark, lines)
        ).collect()
    } == {0, 1, 2, 3}


@pytest.mark.parametrize("since", ["2023-10-01", "2023-07-01"])
def test_repurchase_scores_meet_auc_threshold_on_short_history(spark, large, since):
    lines_df = read_priced_lines(spark, large).where(col("order_date") >= since)
    pdf = (
        repurchase.repurchase_scores(lines_df, Period.latest(lines_df))
        .toArrow()
        .to_pandas()
    )
    mean_rank_gain = (pdf.probability.rank() - (-pdf.recency_days).rank())[
        pdf.repurchased
    ].mean()
    assert mean_rank_gain / (~pdf.repurchased).sum() >= -0.03


def test_forecast_uses_oldest_years_of_history(spark):
    def forecast_january(early_january_sales: int) -> float:
        history = [
            make_order_line(
                early_january_sales if month == 1 and year < 2016 else 100,
                order_date=f"{year}-{month:02d}-15",
            )
            for year in range(2012, 2024)
            for month in range(1, 13)
        ]
        orders_df = create_priced_lines_df(
            spark,
            [
                *history,
                make_order_line(order_date="0001-01-01", sub_category="mistyped"),
            ],
        )
        result_df = forecast.forecast_sales(
            orders_df, Period.latest(orders_df).shifted(1)
        )
        return (
            result_df.where("sub_category IS NULL AND year_month = '202401'")
            .first()
            .forecast_sales
        )

    assert forecast_january(100) == pytest.approx(100)
    assert 105 < forecast_january(500) < 200
