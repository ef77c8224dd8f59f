"""Exact statistics on the distribution of sales across lines, orders and dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lag,
    row_number,
)

from tillroll.analyses.measures import (
    amounts_as_doubles,
    filter_not_null,
    aggregate_lines,
    order_year,
)
from tillroll.functions.money import LINE_AMOUNT_TYPE, line_sum_or_zero, percent, ratio
from tillroll.operators.quantiles import exact_quantiles, weighted_ntile
from tillroll.workspace import checkpoint

ROLLUP_DIMENSIONS = ("order_year", "region", "category", "sub_category")


def line_value_ntiles(orders: DataFrame, *, tiles: int = 10) -> DataFrame:
    """Split priced lines into ntiles by sale price and return the revenue and profit of each."""
    amounts = [
        col(name).cast(LINE_AMOUNT_TYPE).alias(name)
        for name in ("sale_price", "profit")
    ]
    price_counts = (
        filter_not_null(orders, "sale_price")
        .groupBy(*amounts)
        .agg(count("*").alias("lines"))
    )
    ntiles = weighted_ntile(
        price_counts,
        "decile",
        weight="lines",
        order_by=["sale_price", "profit"],
        tiles=tiles,
    )
    ntile_totals = checkpoint(
        ntiles.groupBy("decile").agg(
            F.sum("lines").alias("line_count"),
            F.min("sale_price").alias("min_sale"),
            F.max("sale_price").alias("max_sale"),
            F.sum(col("sale_price") * col("lines")).alias("total_sales"),
            F.sum(col("profit") * col("lines")).alias("total_profit"),
        )
    )
    grand_total = ntile_totals.agg(F.sum("total_sales")).scalar()
    return ntile_totals.withColumn(
        "sales_pct", percent("total_sales", grand_total)
    ).transform(amounts_as_doubles)


def order_value_stats(orders: DataFrame, *, group: str = "segment") -> DataFrame:
    """Return lines per order and the mean, median and 90th percentile order value, by group and year."""
    value_counts = (
        filter_not_null(orders, "order_id")
        .groupBy(group, order_year(), "order_id")
        .agg(count("*").alias("lines"), line_sum_or_zero("sale_price").alias("value"))
        .groupBy(group, "order_year", "value")
        .agg(count("*").alias("orders"), F.sum("lines").alias("lines"))
    )
    return exact_quantiles(
        value_counts,
        {"median_value": 0.5, "p90_value": 0.9},
        value="value",
        weight="orders",
        group_by=[group, "order_year"],
        beside=[
            F.sum("orders").alias("order_count"),
            ratio(F.sum("lines"), F.sum("orders")).alias("lines_per_order"),
            ratio(F.sum(col("value") * col("orders")), F.sum("orders")).alias(
                "mean_value"
            ),
        ],
    ).transform(amounts_as_doubles)


def sales_rollup(
    orders: DataFrame, *, dimensions: Sequence[str] = ROLLUP_DIMENSIONS
) -> DataFrame:
    """Return sales, profit and exact distinct customer counts at every rollup depth.

    A distinct count in a rollup would shuffle each line once per depth. Instead, sort each customer's aggregated
    rows by the dimensions, flag the first row of each group at each depth, and sum the flags.
    """
    depths = range(len(dimensions) + 1)
    customer_totals = aggregate_lines(
        orders.withColumn("order_year", order_year()), "customer_id", *dimensions
    )
    customer_window = Window.partitionBy("customer_id").orderBy(*dimensions)

    def is_group_start(depth: int) -> Column:
        is_start = row_number().over(customer_window) == 1
        for name in dimensions[:depth]:
            is_start |= ~col(name).eqNullSafe(lag(name).over(customer_window))
        return is_start & col("customer_id").isNotNull()

    leaf_totals = (
        customer_totals.withColumns(
            {f"opens_{depth}": is_group_start(depth) for depth in depths}
        )
        .groupBy(*dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "sales", "profit")),
            *(
                count_if(f"opens_{depth}").alias(f"customers_{depth}")
                for depth in depths
            ),
        )
    )
    rollup_totals = leaf_totals.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        array(*(F.sum(f"customers_{depth}") for depth in depths)).alias("customers"),
        *(F.sum(name).alias(name) for name in ("lines", "sales", "profit")),
    )
    return rollup_totals.select(
        col("depth").cast("bigint"),
        *dimensions,
        col("lines").alias("line_count"),
        get("customers", "depth").alias("customer_count"),
        col("sales").alias("total_sales"),
        col("profit").alias("total_profit"),
        percent("profit", "sales").alias("margin_pct"),
    ).transform(amounts_as_doubles)
