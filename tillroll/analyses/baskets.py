"""Market basket analysis. A basket is the set of distinct products in one order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    size,
)

from tillroll.analyses.measures import filter_not_null
from tillroll.functions.money import as_double, zero_if_null, ratio
from tillroll.operators.components import find_component_roots
from tillroll.operators.itemsets import Baskets, frequent_itemsets
from tillroll.operators.joins import KeyLookup
from tillroll.workspace import checkpoint


def _select_basket_items(lines: DataFrame) -> DataFrame:
    valid_lines = filter_not_null(lines, "order_id", "product_id")
    return valid_lines.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )


def _with_product_counts(pairs: DataFrame, product_counts: DataFrame) -> DataFrame:
    """Add both products' order counts. Popular products have many pairs, so the counts also identify hot keys."""
    result = pairs.toDF("product_a", "product_b", "orders_together")
    for side in "ab":
        key_col = f"product_{side}"
        count_col = f"orders_{side}"
        result = KeyLookup(
            product_counts.toDF(key_col, count_col), [key_col], weight=count_col
        ).join_to(result)
    return result


def product_pairs(lines: DataFrame, *, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with confidence and lift."""
    baskets = Baskets(_select_basket_items(lines), min_orders)
    pairs = _with_product_counts(
        baskets.frequent_pairs(), checkpoint(baskets.item_counts())
    )
    pair_count = as_double("orders_together")
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        ratio(pair_count, "orders_a").alias("confidence_ab"),
        ratio(pair_count, "orders_b").alias("confidence_ba"),
        ratio(
            pair_count * baskets.count, as_double("orders_a") * col("orders_b")
        ).alias("lift"),
    )


def frequent_sets(
    lines: DataFrame,
    *,
    min_orders: int = 5,
    min_support: float = 0.0001,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` products that meet both ``min_orders`` and ``min_support``."""
    basket_items = _select_basket_items(lines)
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * basket_count))
    # Prune the catalogue's long tail: a product with fewer than min_count lines cannot be in a frequent itemset.
    candidate_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    basket_items = (
        KeyLookup(candidate_items, ["item"], weight="count")
        .join_to(basket_items)
        .drop("count")
    )
    return frequent_itemsets(basket_items, min_count, max_size=max_size).select(
        *(get("items", i).alias(f"product_{i + 1}") for i in range(max_size)),
        size("items").cast("bigint").alias("set_size"),
        col("baskets").alias("order_count"),
        ratio("baskets", lit(basket_count)).alias("support"),
    )


def bundle_groups(
    lines: DataFrame, *, min_orders: int = 3, min_percent: int = 5
) -> DataFrame:
    """Assign each product to its connected component in the co-purchase graph.

    An edge joins two products that share at least ``min_orders`` baskets and ``min_percent`` of each one's baskets.
    """
    baskets = Baskets(_select_basket_items(lines), min_orders, min_percent=min_percent)
    product_counts = checkpoint(baskets.item_counts())
    edges = checkpoint(
        _with_product_counts(baskets.frequent_pairs(), product_counts)
        .filter(
            col("orders_together") * 100
            >= greatest("orders_a", "orders_b") * min_percent
        )
        .select("product_a", "product_b")
    )
    roots = find_component_roots(edges, "product_a", "product_b").toDF(
        "product_id", "root"
    )
    endpoints = edges.select(
        explode(array("product_a", "product_b")).alias("product_id"),
        lit(1).alias("link"),
    )
    members = (
        product_counts.select(col("item").alias("product_id"))
        .unionByName(roots, allowMissingColumns=True)
        .unionByName(endpoints, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            coalesce(F.min("root"), "product_id").alias("group_id"),
            count("link").alias("link_count"),
        )
    )
    non_root_counts = roots.groupBy(col("root").alias("group_id")).agg(
        count("*").alias("followers")
    )
    return (
        KeyLookup(non_root_counts, ["group_id"], weight="followers")
        .join_to(members, keep_unmatched=True)
        .select(
            "product_id",
            "group_id",
            (zero_if_null("followers") + 1).alias("group_size"),
            "link_count",
        )
    )
