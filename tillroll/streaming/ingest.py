"""Streaming ingestion of CSV exports and data quality monitoring for the change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, timestamp_add

from tillroll.config import DEFAULT_RULES, ORDERS_TABLE, ReadingRules
from tillroll.functions.dates import truncate_to_hour
from tillroll.jobs.load import LEFT_OUT, REJECTED
from tillroll.jobs.stages import run_concurrently
from tillroll.operators.changes import is_valid_change
from tillroll.operators.cleaning import orders_from_text, with_amounts
from tillroll.operators.exports import (
    validate_records,
    left_out,
    filter_loadable,
    rejected_files,
)
from tillroll.sources.exports import exports_in_column
from tillroll.sources.store import Batch, Table
from tillroll.sources.tables import LINE_COLUMNS
from tillroll.streaming.base import StreamJob
from tillroll.workspace import checkpoint


class ExportLoader(StreamJob):
    """Appends each ``order_files`` delivery to the orders table exactly once, and reports rejected files and records.

    The schema cannot evolve while the stream runs, so fields under extra headers go into a single map column.
    """

    source = "order_files"

    def __init__(
        self, spark: SparkSession, folder: str, *, rules: ReadingRules = DEFAULT_RULES
    ):
        super().__init__(folder)
        self._rules = rules
        self.orders = Table(spark, f"{folder}/{ORDERS_TABLE}")
        self.rejected = Table(spark, f"{folder}/{REJECTED}")
        self.left_out = Table(spark, f"{folder}/{LEFT_OUT}")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        exports = exports_in_column(batch_df)
        validated_df = checkpoint(
            validate_records(
                exports,
                LINE_COLUMNS,
                keep_others=True,
                markers=self._rules.null_markers,
            )
        )
        outputs = (
            (self.orders, orders_from_text(filter_loadable(validated_df), self._rules)),
            (self.rejected, rejected_files(exports)),
            (self.left_out, left_out(validated_df, exports.key)),
        )
        run_concurrently(
            batch_df.sparkSession,
            {table.path: partial(table.append, df, batch) for table, df in outputs},
        )

    def read(self) -> DataFrame:
        return self.orders.read()


class QualityMonitor(StreamJob):
    """Counts invalid, late, incomplete and negative-amount feed messages by arrival hour.

    The state is one row of counts per hour, so no watermark is needed and no messages are dropped.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str, *, late_after_minutes: int = 60
    ):
        super().__init__(folder)
        self._late_after_minutes = late_after_minutes
        self.hours = Table(spark, f"{folder}/hourly_quality")

    def prepare(self, stream: DataFrame) -> DataFrame:
        late_cutoff = timestamp_add(
            "MINUTE", lit(self._late_after_minutes), "changed_at"
        )
        is_upsert = col("change_kind").isin("new", "amend")
        is_incomplete = col("order_date").isNull() | col("profit").isNull()
        return (
            with_amounts(stream)
            .groupBy(truncate_to_hour("received_at").alias("hour_start"))
            .agg(
                count("*").alias("message_count"),
                count_if(~is_valid_change()).alias("unusable_count"),
                count_if(col("received_at") > late_cutoff).alias("late_count"),
                count_if(is_upsert & is_incomplete).alias("incomplete_count"),
                count_if(is_upsert & (col("sale_price") < 0)).alias(
                    "negative_sale_count"
                ),
                count_if(is_upsert & (col("profit") < 0)).alias(
                    "negative_profit_count"
                ),
            )
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.hours.replace(batch_df)

    def read(self) -> DataFrame:
        return self.hours.read()
