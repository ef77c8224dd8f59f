"""The eight standard reports, run individually or as a batch."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import reports
from tillroll.config import DEFAULT_REPORTS, LoadConfig, ReportConfig
from tillroll.jobs import load, reporting
from tillroll.sources.tables import read_priced_lines, read_table
from tillroll.workspace import unique_folder_path


def top_products(spark: SparkSession, data: str) -> DataFrame:
    """Return the top ten products by revenue, with line count, average sale, profit and margin."""
    return reports.top_products(read_priced_lines(spark, data))


def top_products_by_region(spark: SparkSession, data: str) -> DataFrame:
    """Return the five best-selling products in each region, including ties."""
    return reports.top_products_by_group(read_priced_lines(spark, data))


def monthly_growth(spark: SparkSession, data: str) -> DataFrame:
    """Return each calendar month's sales in 2022 and 2023, with year-over-year growth."""
    return reports.monthly_growth(read_priced_lines(spark, data))


def peak_month_by_category(spark: SparkSession, data: str) -> DataFrame:
    """Return each category's peak month and that month's share of its sales."""
    return reports.peak_month(read_priced_lines(spark, data))


def profit_growth_by_sub_category(spark: SparkSession, data: str) -> DataFrame:
    """Return each sub-category's change in profit from 2022 to 2023, in descending order."""
    return reports.profit_growth(read_priced_lines(spark, data))


def weekday_seasonality(spark: SparkSession, data: str) -> DataFrame:
    """Return line count, average sale and profit by day of the week, busiest first."""
    return reports.weekday_seasonality(read_priced_lines(spark, data))


def ship_mode_performance(spark: SparkSession, data: str) -> DataFrame:
    """Return line count, average sale, profit and margin by ship mode, most profitable first."""
    return reports.ship_mode_performance(read_priced_lines(spark, data))


def rfm_top_customers(spark: SparkSession, data: str) -> DataFrame:
    """Return the top twenty customers by spend, with RFM quartiles computed over all customers."""
    return reports.top_customers(read_priced_lines(spark, data))


def analysis_batch(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    parameters: ReportConfig = DEFAULT_REPORTS,
) -> DataFrame:
    """Load the order lines into the orders table, write all eight reports from it, and return an overview."""
    config = LoadConfig(output or unique_folder_path(spark, "analysis"))
    orders_df = load.load_lines(read_table(spark, data, "order_lines"), config).read()
    reports_dir = f"{config.target}/{reporting.REPORTS_DIR}"
    reporting.write_reports(orders_df, reports_dir, parameters)
    return reporting.build_overview(spark, reports_dir)


def raw_orders_to_reports(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Clean and load the raw records, write all eight reports from them, and return an overview.

    Rerunning with the same ``output`` and ``run_id`` skips completed stages.
    """
    config = LoadConfig(output or unique_folder_path(spark, "run"))
    reports_dir = reporting.run_report_pipeline(
        read_table(spark, data, "raw_orders"), config, run_id=run_id
    )
    return reporting.build_overview(spark, reports_dir)
