"""Sales analyses over time and by region, category, discount and ship mode."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import distributions, estimates, margins, reports, trends
from tillroll.sources.tables import read_priced_lines


def category_month_shares(spark: SparkSession, data: str) -> DataFrame:
    """Compute each month's share of sales within each category."""
    return reports.monthly_sales_shares(read_priced_lines(spark, data))


def month_over_month_growth(spark: SparkSession, data: str) -> DataFrame:
    """Compute month-over-month and year-over-year sales growth by sub-category, including months with no sales."""
    return trends.month_over_month(read_priced_lines(spark, data))


def weekend_lift(spark: SparkSession, data: str) -> DataFrame:
    """Compare daily sales on weekends and weekdays by region and category, to inform staffing."""
    return trends.weekend_lift(read_priced_lines(spark, data))


def sales_growth_bridge(spark: SparkSession, data: str) -> DataFrame:
    """Decompose each category's growth from 2022 to 2023 into volume, price, new products and lost products."""
    return trends.growth_bridge(read_priced_lines(spark, data))


def daily_volume_anomalies(spark: SparkSession, data: str) -> DataFrame:
    """Find days when a region's line count is over twice or under half its baseline, e.g. after a bad data load."""
    return trends.volume_anomalies(read_priced_lines(spark, data))


def sales_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Roll up sales, profit, margin and customers by year, region, category and sub-category, with subtotals."""
    return distributions.sales_rollup(read_priced_lines(spark, data))


def line_value_deciles(spark: SparkSession, data: str) -> DataFrame:
    """Bucket order lines into sale price deciles to show the distribution of revenue and profit."""
    return distributions.line_value_ntiles(read_priced_lines(spark, data))


def order_value_by_segment(spark: SparkSession, data: str) -> DataFrame:
    """Compute order size and the mean, median and 90th percentile order value by segment and year."""
    return distributions.order_value_stats(read_priced_lines(spark, data))


def approx_sale_percentiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute approximate sale price percentiles by sub-category and year."""
    return estimates.sale_percentiles(read_priced_lines(spark, data))


def discount_band_margins(spark: SparkSession, data: str) -> DataFrame:
    """Compute margin and losses for each sub-category in discount bands of five percentage points."""
    return margins.discount_band_margins(read_priced_lines(spark, data))


def ship_mode_margin_gap(spark: SparkSession, data: str) -> DataFrame:
    """Compare each ship mode's actual margin with the margin expected from its product mix."""
    return margins.ship_mode_margin_gap(read_priced_lines(spark, data))


def refund_rates(spark: SparkSession, data: str) -> DataFrame:
    """Compute gross sales and refunds by sub-category and year. Other reports show only net sales."""
    return margins.refund_rates(read_priced_lines(spark, data))
