"""Profit margin analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, when

from tillroll.analyses.measures import (
    amounts_as_doubles,
    filter_not_null,
    aggregate_lines,
    order_year,
)
from tillroll.functions.money import (
    as_double,
    ratio_sort_key,
    line_sum,
    line_sum_or_zero,
    percent,
    ratio,
)
from tillroll.operators.joins import KeyLookup
from tillroll.workspace import checkpoint


def thin_margin_bestsellers(orders: DataFrame) -> DataFrame:
    """Return products with sales above their category's average and a margin below the category's margin."""
    products = checkpoint(
        aggregate_lines(
            filter_not_null(orders, "category", "product_id", "profit"),
            "category",
            "product_id",
        )
    )
    categories = products.groupBy("category").agg(
        count("*").alias("products"),
        F.sum("sales").alias("category_sales"),
        F.sum("profit").alias("category_profit"),
    )
    categories = categories.filter(col("category_sales") > 0).withColumn(
        "category_margin", ratio_sort_key("category_profit", "category_sales")
    )
    return (
        KeyLookup(categories, ["category"], weight="products")
        .join_to(products)
        .filter(col("sales") * col("products") > col("category_sales"))
        .filter(ratio_sort_key("profit", "sales") < col("category_margin"))
        .select(
            "category",
            "product_id",
            as_double("sales").alias("total_revenue"),
            as_double("profit").alias("total_profit"),
            percent("profit", "sales").alias("margin_pct"),
            percent("category_profit", "category_sales").alias("category_margin_pct"),
        )
    )


def loss_leaders(lines: DataFrame) -> DataFrame:
    """For each product sold at a loss, report whether other products in the same orders offset the loss."""
    valid_lines = filter_not_null(lines, "order_id", "product_id", "profit")
    loss = when((col("list_price") > 0) & (col("profit") < 0), col("profit"))
    orders_with_loss = (
        valid_lines.groupBy("order_id")
        .agg(
            line_sum("profit").alias("order_profit"), count(loss).alias("order_losses")
        )
        .filter(col("order_losses") > 0)
    )
    product_losses = (
        valid_lines.groupBy("order_id", "product_id")
        .agg(
            count(loss).alias("loss_lines"),
            line_sum(loss).alias("loss"),
            line_sum("profit").alias("own_profit"),
        )
        .filter(col("loss_lines") > 0)
    )
    # Derive the other products' profit as order profit minus the product's own to avoid a self-join on lines.
    return (
        KeyLookup(orders_with_loss, ["order_id"], weight="order_losses")
        .join_to(product_losses)
        .groupBy("product_id")
        .agg(
            F.sum("loss_lines").alias("loss_lines"),
            count("*").alias("loss_orders"),
            F.sum("loss").alias("loss_total"),
            F.sum(col("order_profit") - col("own_profit")).alias("other_profit"),
        )
        .withColumn("pays_off", col("loss_total") + col("other_profit") > 0)
        .transform(amounts_as_doubles)
    )


def discount_band_margins(lines: DataFrame, *, band_width: int = 5) -> DataFrame:
    """Compute margins and loss counts by sub-category and discount band."""
    band_start = col("discount_percent") - pmod("discount_percent", lit(band_width))
    bands = (
        filter_not_null(lines, "profit")
        .groupBy("sub_category", band_start.cast("bigint").alias("band_start"))
        .agg(
            count("*").alias("line_count"),
            count_if(col("profit") < 0).alias("loss_lines"),
            line_sum("discount").alias("total_discount"),
            line_sum("sale_price").alias("total_sales"),
            line_sum("profit").alias("total_profit"),
        )
    )
    return bands.withColumn(
        "margin_pct", percent("total_profit", "total_sales")
    ).transform(amounts_as_doubles)


def ship_mode_margin_gap(orders: DataFrame) -> DataFrame:
    """Compare each ship mode's actual margin with the margin expected from its product mix."""
    valid_lines = filter_not_null(orders, "product_id", "profit").filter(
        col("sale_price") > 0
    )
    product_window = Window.partitionBy("product_id")
    product_margin = ratio(
        F.sum("profit").over(product_window), F.sum("sales").over(product_window)
    )
    return (
        aggregate_lines(valid_lines, "product_id", "ship_mode")
        .withColumn("expected_profit", as_double("sales") * product_margin)
        .groupBy("ship_mode")
        .agg(
            F.sum("lines").alias("line_count"),
            as_double(F.sum("sales")).alias("total_sales"),
            percent(F.sum("profit"), F.sum("sales")).alias("margin_pct"),
            percent(F.sum("expected_profit"), F.sum("sales")).alias(
                "expected_margin_pct"
            ),
        )
    )


def refund_rates(lines: DataFrame, *, group: str = "sub_category") -> DataFrame:
    """Compute refunds as a share of gross sales by group and year. A refund is a line with a negative list price."""
    is_sale = col("list_price") > 0
    is_refund = col("list_price") < 0
    yearly_totals = (
        filter_not_null(lines, "sale_price")
        .groupBy(group, order_year())
        .agg(
            count_if(is_sale).alias("sold_lines"),
            count_if(is_refund).alias("refund_lines"),
            line_sum_or_zero(when(is_sale, col("sale_price"))).alias("gross_sales"),
            line_sum_or_zero(when(is_refund, -col("sale_price"))).alias("refunds"),
        )
    )
    return yearly_totals.withColumn(
        "refund_pct", percent("refunds", "gross_sales")
    ).transform(amounts_as_doubles)
