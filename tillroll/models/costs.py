"""Cost price imputation. Lines with a missing cost contribute no profit, which understates every margin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillroll.analyses.measures import filter_not_null
from tillroll.functions.money import as_double, ratio
from tillroll.models.periods import Period
from tillroll.operators.joins import KeyLookup, broadcast_if_small, checkpoint_with_size
from tillroll.workspace import checkpoint

# A list price that differs from the product's most common price by more than this factor is treated as a typo.
_PRICE_OUTLIER_FACTOR = 3


def _is_near_typical_price() -> Column:
    price = col("list_price")
    typical_price = col("usual.list_price")
    return (price <= typical_price * _PRICE_OUTLIER_FACTOR) & (
        price * _PRICE_OUTLIER_FACTOR >= typical_price
    )


def with_estimated_cost(lines: DataFrame, training_lines: DataFrame) -> DataFrame:
    """Add ``estimated_cost``: the list price times the cost-to-price ratio learned from ``training_lines``.

    Known products use their own ratio. Unseen products fall back to the sub-category median, then to the global
    median. Outlier list prices say nothing about cost, so they are excluded from training and replaced by the
    product's most common price, provided that price occurred more than once.
    """
    prices = checkpoint(
        training_lines.groupBy("product_id", "sub_category", "list_price").agg(
            count("*").alias("lines"), F.sum("cost_price").alias("cost")
        )
    )
    typical_prices = prices.groupBy("product_id").agg(
        F.max(struct("lines", "list_price", "sub_category")).alias("usual"),
        count("*").alias("prices"),
    )
    product_ratios = (
        KeyLookup(typical_prices, ["product_id"], weight="prices")
        .join_to(prices, keep_unmatched=True)
        .filter(col("product_id").isNull() | _is_near_typical_price())
        .groupBy("product_id", "usual")
        .agg(
            F.sum("lines").alias("lines_seen"),
            ratio(F.sum("cost"), F.sum(col("list_price") * col("lines"))).alias(
                "product_share"
            ),
        )
    )
    median = percentile_approx("product_share", 0.5)
    ratio_lookup = KeyLookup(
        product_ratios,
        ["product_id"],
        weight="lines_seen",
        share=coalesce(median, lit(1.0)),
    )
    group_ratios = ratio_lookup.rows.groupBy(
        col("usual.sub_category").alias("sub_category")
    ).agg(median.alias("group_share"))

    is_outlier = ~_is_near_typical_price() & (col("usual.lines") > 1)
    price = when(is_outlier, col("usual.list_price")).otherwise(col("list_price"))
    cost_ratio = coalesce(
        "product_share", "group_share", lit(ratio_lookup.measured["share"])
    )
    return (
        ratio_lookup.join_to(lines, keep_unmatched=True)
        .join(
            broadcast_if_small(
                *checkpoint_with_size(filter_not_null(group_ratios, "sub_category"))
            ),
            "sub_category",
            "left",
        )
        .select(*lines.columns, (as_double(price) * cost_ratio).alias("estimated_cost"))
    )


def impute_costs(lines: DataFrame, period: Period) -> DataFrame:
    """Estimate costs for lines without one (``missing``) and for the period's lines with a known cost (``test``)."""
    priced_lines = lines.filter(col("list_price") > 0)
    has_cost = col("cost_price") > 0
    is_missing = col("cost_price").isNull()
    estimates = with_estimated_cost(
        priced_lines.filter(is_missing | (has_cost & period.covers())),
        priced_lines.filter(has_cost & period.is_history()),
    )
    reason = when(is_missing, "missing").otherwise("test").alias("reason")
    return estimates.select(
        "line_id", "product_id", reason, "list_price", "cost_price", "estimated_cost"
    )
