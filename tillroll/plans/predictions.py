"""Machine learning jobs. Predictions cover the table's last three months, which are held out from training."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import costs, discounts, forecast, offers, repurchase, segments
from tillroll.models.periods import Period
from tillroll.sources.tables import read_priced_lines


def customer_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and spend."""
    return segments.customer_clusters(read_priced_lines(spark, data))


def repurchase_scores(spark: SparkSession, data: str) -> DataFrame:
    """Predict each customer's probability of repurchasing within three months, to target retention campaigns."""
    lines_df = read_priced_lines(spark, data)
    return repurchase.repurchase_scores(lines_df, Period.latest(lines_df))


def monthly_sales_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Forecast each sub-category's sales three months ahead, alongside actuals, for inventory planning."""
    lines_df = read_priced_lines(spark, data)
    return forecast.forecast_sales(lines_df, Period.latest(lines_df))


def impute_cost_price(spark: SparkSession, data: str) -> DataFrame:
    """Impute missing cost prices, and predict the latest known ones to evaluate accuracy."""
    lines_df = read_priced_lines(spark, data)
    return costs.impute_costs(lines_df, Period.latest(lines_df))


def recommend_products(spark: SparkSession, data: str) -> DataFrame:
    """Recommend ten products to each customer, excluding past purchases."""
    lines_df = read_priced_lines(spark, data)
    return offers.recommend_products(lines_df, Period.latest(lines_df))


def discount_response(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the sensitivity of each sub-category's weekly volume to its discount."""
    return discounts.discount_response(read_priced_lines(spark, data))
