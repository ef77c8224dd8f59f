"""Product recommendations based on each customer's sub-category affinity and on product popularity.

A product's score is the probability that the customer's next purchase is from its group (``shelf``, the product's
primary sub-category), times its recent share of that group. Affinity starts at a global prior and moves toward the
customer's own history with each purchase.

Within a group, and across all groups that a customer has never bought from, scores are ordered by popularity. The
top recommendations therefore rank near the top of the customer's groups or of the full catalogue, no lower than
their purchase count there plus the number of offers. This gives the exact top k without a customer-product cross join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tillroll.analyses.measures import filter_not_null
from tillroll.functions.money import ratio
from tillroll.models.periods import Period
from tillroll.operators.joins import KeyLookup, broadcast_if_small, checkpoint_with_size
from tillroll.operators.ordering import RangeSlices
from tillroll.workspace import checkpoint

# Weight of the global prior, expressed as a number of the customer's own purchases.
_GLOBAL_PRIOR_WEIGHT = 5.0
# A buyer's contribution to a product's popularity is halved this many days after they last bought it.
_HALF_LIFE_DAYS = 90
# Nearly every customer joins to a group's top ranks, so those rows are broadcast rather than shuffled.
_HEAD_RANKS = 500
# Lower ranks are joined in pages of this size to spread a reseller's long candidate list across many tasks.
_RANKS_PER_PAGE = 256


def _product_groups() -> Column:
    """Explode each product into two groups: its sub-category and the full catalogue."""
    groups = ((col("sub_category"), False), (lit(None).cast("string"), True))
    return explode(
        array(
            *(
                struct(name.alias("name"), lit(is_global).alias("whole"))
                for name, is_global in groups
            )
        )
    )


def _build_catalogue(purchases: DataFrame, period: Period) -> KeyLookup:
    """Build a lookup of each product's primary ``sub_category`` and ``popularity`` (recency-weighted buyer count)."""
    recency_weight = 1 / (
        1 + datediff(period.first_day(), "last_bought") / _HALF_LIFE_DAYS
    )
    products = (
        purchases.groupBy("product_id", "sub_category")
        .agg(
            count("*").alias("purchases"),
            F.sum(recency_weight.cast("decimal(9,8)")).alias("buyers"),
        )
        .groupBy("product_id")
        .agg(
            F.max(struct("buyers", "sub_category"))["sub_category"].alias(
                "sub_category"
            ),
            F.sum("buyers").alias("popularity"),
            F.sum("purchases").alias("purchases"),
        )
    )
    return KeyLookup(
        products,
        ["product_id"],
        weight="purchases",
        count=count("*"),
        popularity=F.sum("popularity"),
    )


def _rank_by_popularity(catalogue: KeyLookup) -> DataFrame:
    """Rank products within each group and compute their shares of group and overall popularity."""
    group_products = catalogue.rows.select(
        _product_groups().alias("shelf"), "product_id", "popularity"
    )
    sort_keys = [-col("popularity"), "product_id"]
    slices = RangeSlices(
        group_products,
        2 * catalogue.measured["count"],
        group_by=["shelf"],
        order_by=sort_keys,
    )
    group_totals = group_products.groupBy("shelf").agg(
        F.sum("popularity").alias("shelf_popularity"), count("*").alias("products")
    )
    ranked = KeyLookup(group_totals, ["shelf"], weight="products").join_to(
        slices.with_running_totals({"rank": lit(1)})
    )
    return ranked.select(
        "shelf",
        "rank",
        "product_id",
        ratio("popularity", "shelf_popularity").alias("shelf_share"),
        ratio("popularity", lit(catalogue.measured["popularity"])).alias(
            "overall_share"
        ),
    )


def _aggregate_group_purchases(purchases: DataFrame, catalogue: KeyLookup) -> DataFrame:
    """Count each customer's purchases per group (``bought``) and in total (``bought_in_all``)."""
    return (
        catalogue.join_to(purchases.select("customer_id", "product_id"))
        .select("customer_id", _product_groups().alias("shelf"))
        .groupBy("customer_id", "shelf")
        .agg(count("*").alias("bought"))
        .withColumn(
            "bought_in_all", F.max("bought").over(Window.partitionBy("customer_id"))
        )
    )


def _join_tail_products(
    customer_groups: DataFrame, ranked: DataFrame, max_rank: Column
) -> DataFrame:
    """Join each customer-group pair to the group's products ranked after ``_HEAD_RANKS``, up to ``max_rank``."""

    def page_index(rank: Column) -> Column:
        return floor((rank - _HEAD_RANKS - 1) / _RANKS_PER_PAGE)

    required_pages = customer_groups.filter(max_rank > _HEAD_RANKS).withColumn(
        "page", explode(sequence(lit(0), page_index(max_rank)))
    )
    tail_products = ranked.filter(col("rank") > _HEAD_RANKS).withColumn(
        "page", page_index(col("rank"))
    )
    return (
        required_pages.join(tail_products, ["shelf", "page"])
        .filter(col("rank") <= max_rank)
        .drop("page")
    )


def _score_candidates(
    customer_groups: DataFrame, ranked: DataFrame, offers: int
) -> DataFrame:
    """Score enough top-ranked products in each of a customer's groups to include ``offers`` unpurchased ones."""
    in_head = col("rank") <= _HEAD_RANKS
    max_rank = col("bought") + offers
    required_ranks = customer_groups.withColumn(
        "rank", explode(sequence(lit(1), least(max_rank, lit(_HEAD_RANKS))))
    )
    head = required_ranks.join(
        broadcast_if_small(*checkpoint_with_size(ranked.filter(in_head))),
        ["shelf", "rank"],
    )
    tail = _join_tail_products(customer_groups, ranked, max_rank)

    customer_affinity = when(col("shelf.whole"), 0).otherwise(
        col("bought") * col("shelf_share")
    )
    global_prior = _GLOBAL_PRIOR_WEIGHT * col("overall_share")
    score = (customer_affinity + global_prior) / (
        col("bought_in_all") + _GLOBAL_PRIOR_WEIGHT
    )
    return (
        head.unionByName(tail)
        .groupBy("customer_id", "product_id")
        .agg(F.max(score).alias("score"))
    )


def recommend_products(
    lines: DataFrame, period: Period, *, offers: int = 10
) -> DataFrame:
    """Return the top ``offers`` unpurchased products for each existing customer, as of the start of the period."""
    purchases = checkpoint(
        filter_not_null(lines, "customer_id", "product_id")
        .filter(period.is_history())
        .groupBy("customer_id", "product_id", "sub_category")
        .agg(F.max("order_date").alias("last_bought"))
    )
    catalogue = _build_catalogue(purchases, period)
    customer_groups = checkpoint(_aggregate_group_purchases(purchases, catalogue))
    ranked = checkpoint(_rank_by_popularity(catalogue))
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        _score_candidates(customer_groups, ranked, offers)
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .withColumn("offer_rank", row_number().over(rank_window))
        .filter(col("offer_rank") <= offers)
        .select("customer_id", col("offer_rank").cast("bigint"), "product_id", "score")
    )
