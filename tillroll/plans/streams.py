"""Streaming jobs. Each replays a stored table in micro-batches and returns the output written so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillroll.functions.money import as_double, line_sum_or_zero
from tillroll.sources.tables import SCHEMAS, read_table, table_path
from tillroll.streaming.base import StreamJob, replay
from tillroll.streaming.boards import CustomerMetrics, DailySales, ProductBoard
from tillroll.streaming.changes import ChangeMerger, RedeliveryFilter
from tillroll.streaming.ingest import ExportLoader, QualityMonitor
from tillroll.workspace import unique_folder_path


def _backfill(job: StreamJob, spark: SparkSession, data: str) -> DataFrame:
    job.catch_up(
        replay(
            spark,
            table_path(data, job.source),
            SCHEMAS[job.source],
            f"{job.folder}/inbox",
        )
    )
    return job.read()


def stream_load_csv_files(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load each CSV export once as it arrives, and return the orders table's counts and totals per export."""
    job = ExportLoader(spark, output or unique_folder_path(spark, "stream"))
    by_export = _backfill(job, spark, data).groupBy("file_id")
    return by_export.agg(
        count("*").alias("row_count"),
        count("order_date").alias("dated_rows"),
        as_double(line_sum_or_zero("sale_price")).alias("total_sales"),
        as_double(line_sum_or_zero("profit")).alias("total_profit"),
    )


def stream_quality_monitor(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count invalid, late, incomplete and negative-valued feed messages by arrival hour."""
    return _backfill(
        QualityMonitor(spark, output or unique_folder_path(spark, "stream")),
        spark,
        data,
    )


def stream_drop_redeliveries(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the change feed into a log with one row per change."""
    return _backfill(
        RedeliveryFilter(spark, output or unique_folder_path(spark, "stream")),
        spark,
        data,
    )


def stream_merge_changes(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Merge each micro-batch of the change feed into the orders table, and return the table."""
    job = ChangeMerger(spark, output or unique_folder_path(spark, "stream"))
    job.start_from(read_table(spark, data, "order_lines"))
    return _backfill(job, spark, data)


def stream_daily_sales(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Aggregate booked sales and profit by region and booking date."""
    return _backfill(
        DailySales(spark, output or unique_folder_path(spark, "stream")), spark, data
    )


def stream_top_products_by_region(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of each region's five best-selling products, including ties."""
    return _backfill(
        ProductBoard(spark, output or unique_folder_path(spark, "stream")), spark, data
    )


def stream_customer_metrics(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Track recency, frequency and monetary value (RFM) per customer, retracting amended and cancelled lines."""
    return _backfill(
        CustomerMetrics(spark, output or unique_folder_path(spark, "stream")),
        spark,
        data,
    )
