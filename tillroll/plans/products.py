"""Product performance, pricing, margin and market basket analyses."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import baskets, estimates, margins, products
from tillroll.sources.tables import read_priced_lines


def product_peak_months(spark: SparkSession, data: str) -> DataFrame:
    """Return each product's peak month per year and its share of the annual total, for inventory planning."""
    return products.peak_months(read_priced_lines(spark, data))


def product_profit_movers(spark: SparkSession, data: str) -> DataFrame:
    """Return the five largest increases and decreases in product profit from 2022 to 2023 per sub-category."""
    return products.profit_movers(read_priced_lines(spark, data))


def regional_rank_shifts(spark: SparkSession, data: str) -> DataFrame:
    """Find products that entered, stayed in or left a region's top five between 2022 and 2023."""
    return products.regional_rank_shifts(read_priced_lines(spark, data))


def product_abc_classes(spark: SparkSession, data: str) -> DataFrame:
    """Rank products by revenue and classify by cumulative share: A up to 80%, B up to 95% and C for the rest."""
    return products.abc_classes(read_priced_lines(spark, data))


def product_price_periods(spark: SparkSession, data: str) -> DataFrame:
    """Derive each product's list price history from its order lines."""
    return products.price_history(read_priced_lines(spark, data))


def rolling_daily_sales(spark: SparkSession, data: str) -> DataFrame:
    """Return each product's daily sales with trailing 7-day, 28-day and year-to-date totals."""
    return products.rolling_sales(read_priced_lines(spark, data))


def thin_margin_bestsellers(spark: SparkSession, data: str) -> DataFrame:
    """Find products with above-average revenue and a margin below their category's."""
    return margins.thin_margin_bestsellers(read_priced_lines(spark, data))


def loss_leader_products(spark: SparkSession, data: str) -> DataFrame:
    """Find products sold at a loss and report whether the other lines in their orders offset it."""
    return margins.loss_leaders(read_priced_lines(spark, data))


def approx_top_revenue_products(spark: SparkSession, data: str) -> DataFrame:
    """Find products with at least 0.2% of revenue (heavy hitters) without aggregating the whole catalogue."""
    return estimates.heavy_hitter_products(read_priced_lines(spark, data))


def basket_pairs(spark: SparkSession, data: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift, for cross-selling."""
    return baskets.product_pairs(read_priced_lines(spark, data))


def frequent_product_sets(spark: SparkSession, data: str) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return baskets.frequent_sets(read_priced_lines(spark, data))


def product_bundle_groups(spark: SparkSession, data: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.bundle_groups(read_priced_lines(spark, data))
