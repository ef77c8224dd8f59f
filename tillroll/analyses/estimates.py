"""Analyses based on fixed-size sketches, for when exact aggregation would shuffle every customer, product or value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tillroll.analyses.customers import RFM_SCORES
from tillroll.analyses.measures import amounts_as_doubles, filter_not_null, order_year
from tillroll.functions.dates import month_label, month_number
from tillroll.functions.money import as_double, line_sum, line_sum_or_zero, sum_or_zero
from tillroll.functions.text import NULL_MARKERS, named
from tillroll.operators.cleaning import text_columns, replace_null_markers
from tillroll.workspace import checkpoint, checkpoint_with_metrics

# HyperLogLog sketches of 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 1000


def rfm_scores(orders: DataFrame, *, groups: int = 4) -> DataFrame:
    """Compute RFM scores from approximate quantiles. Ties get the same score, so groups may differ in size."""
    customers = checkpoint(
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count("*").alias("total_orders"),
            as_double(line_sum_or_zero("sale_price")).alias("total_spent"),
        )
    )
    metrics = dict(
        zip(
            RFM_SCORES,
            (
                -unix_date("last_order_date"),
                F.col("total_orders"),
                F.col("total_spent"),
            ),
        )
    )
    quantiles = [group / groups for group in range(1, groups)]
    cutoffs = [
        percentile_approx(col, quantiles, _PERCENTILE_ACCURACY).alias(name)
        for name, col in metrics.items()
    ]

    def compute_score(name: str) -> Column:
        exceeded_cutoffs = F.filter(
            F.col("cuts")[name], lambda cutoff: cutoff < metrics[name]
        )
        return (size(exceeded_cutoffs) + 1).cast("bigint").alias(name)

    with_cutoffs = customers.withColumn(
        "cuts", customers.agg(struct(*cutoffs)).scalar()
    )
    return with_cutoffs.select(*customers.columns, *map(compute_score, RFM_SCORES))


def active_customers(orders: DataFrame, *, months: int = 12) -> DataFrame:
    """Estimate distinct customers by region, category and month, merging HLL sketches for the trailing ``months``."""
    dimensions = ["region", "category"]
    monthly = (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy(*dimensions, month_number("order_date").alias("month"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    is_end_month = F.col("month") == F.col("ending")
    return (
        monthly.withColumn(
            "ending", explode(sequence("month", F.col("month") + (months - 1)))
        )
        .groupBy(*dimensions, "ending")
        .agg(
            F.max(when(is_end_month, F.col("lines"))).alias("line_count"),
            F.max(when(is_end_month, hll_sketch_estimate("sketch"))).alias(
                "month_customers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("trailing_customers"),
        )
        .filter(F.col("line_count").isNotNull())
        .withColumn("ending", month_label(F.col("ending")))
        .withColumnRenamed("ending", "year_month")
    )


def sale_percentiles(
    orders: DataFrame, *, percents: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate sale price percentiles by sub-category and year. Each is an observed price, never interpolated."""
    quantiles = [percent / 100 for percent in percents]
    price_stats = (
        filter_not_null(orders, "sale_price")
        .withColumn("sale", as_double("sale_price"))
        .groupBy("sub_category", order_year())
        .agg(
            count("*").alias("line_count"),
            F.min("sale").alias("min_sale"),
            F.max("sale").alias("max_sale"),
            percentile_approx("sale", quantiles, _PERCENTILE_ACCURACY).alias(
                "percentiles"
            ),
        )
    )
    percentile_cols = {
        f"p{percent}": F.col("percentiles")[i] for i, percent in enumerate(percents)
    }
    return price_stats.withColumns(percentile_cols).drop("percentiles")


def heavy_hitter_products(orders: DataFrame, *, min_share: float = 0.002) -> DataFrame:
    """Return products with at least ``min_share`` of all positive sales, without aggregating every product.

    Sales are first summed into a fixed number of hash buckets. If a product meets the threshold, so does its bucket,
    so per-product totals are computed only for qualifying buckets, which are at most 1% of all buckets.
    """
    bucket = pmod(xxhash64("product_id"), lit(round(100 / min_share)))
    sales = (
        filter_not_null(orders, "product_id")
        .filter(F.col("sale_price") > 0)
        .withColumn("bucket", bucket)
    )
    bucket_totals, metrics = checkpoint_with_metrics(
        sales.groupBy("bucket").agg(line_sum("sale_price").alias("revenue")),
        all_revenue=sum_or_zero("revenue"),
    )
    total_revenue = lit(metrics["all_revenue"])
    meets_threshold = F.col("revenue") >= total_revenue * lit(min_share).cast(
        "decimal(10,9)"
    )
    # Safe to broadcast: at most 1 / min_share buckets can meet the threshold.
    candidates = sales.join(
        broadcast(bucket_totals.filter(meets_threshold)), "bucket", "left_semi"
    )
    products = (
        candidates.groupBy("product_id")
        .agg(line_sum("sale_price").alias("revenue"))
        .filter(meets_threshold)
    )
    return products.select(
        "product_id",
        F.col("revenue").alias("estimated_revenue"),
        total_revenue.alias("all_revenue"),
    ).transform(amounts_as_doubles)


def column_cardinalities(
    raw_df: DataFrame, *, markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Return the non-null count and approximate distinct count of each string column in a single pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count(named(name)).alias("value_count"),
            hll_sketch_estimate(hll_sketch_agg(named(name), _SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )
        for name in text_columns(raw_df)
    ]
    return (
        replace_null_markers(raw_df, markers)
        .agg(array(*profiles).alias("profiles"))
        .select(inline("profiles"))
    )
