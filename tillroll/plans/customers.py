"""Customer scores, segments and retention."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import customers, estimates
from tillroll.analyses.measures import amounts_as_doubles
from tillroll.sources.store import Table
from tillroll.sources.tables import read_priced_lines
from tillroll.workspace import unique_folder_path


def rfm_all_customers(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write and return every customer's exact recency, frequency and monetary (RFM) quartiles."""
    scores_table = Table(
        spark, f"{output or unique_folder_path(spark, 'scores')}/customer_scores"
    )
    scores_table.replace(customers.rfm_scores(read_priced_lines(spark, data)))
    return amounts_as_doubles(scores_table.read())


def rfm_segment_summary(spark: SparkSession, data: str) -> DataFrame:
    """Return the size, spend and profit of each RFM segment (up to 64 quartile combinations)."""
    return customers.rfm_segments(read_priced_lines(spark, data))


def approx_rfm_quartiles(spark: SparkSession, data: str) -> DataFrame:
    """Assign RFM quartiles using approximate boundaries, so tied customers get the same score."""
    return estimates.rfm_scores(read_priced_lines(spark, data))


def spend_quartile_migration(spark: SparkSession, data: str) -> DataFrame:
    """Return migration between spend quartiles from 2022 to 2023, including new and churned customers."""
    return customers.spend_migration(read_priced_lines(spark, data))


def lapsed_top_customers(spark: SparkSession, data: str) -> DataFrame:
    """Find win-back targets: top-quartile spenders with no order for over 180 days, with their top sub-category."""
    return customers.churned_top_customers(read_priced_lines(spark, data))


def cohort_retention(spark: SparkSession, data: str) -> DataFrame:
    """Return customer retention and revenue by month of first order."""
    return customers.cohort_retention(read_priced_lines(spark, data))


def customer_order_history(spark: SparkSession, data: str) -> DataFrame:
    """Return each customer's point-in-time recency, frequency and spend at every order."""
    return customers.order_history(read_priced_lines(spark, data))


def approx_active_customers(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct customers by region and category, per month and over the trailing twelve months."""
    return estimates.active_customers(read_priced_lines(spark, data))
