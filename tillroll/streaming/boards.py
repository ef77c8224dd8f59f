"""Streaming sales, product and customer metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    struct,
)

from tillroll.analyses.measures import (
    amounts_as_doubles,
    filter_not_null,
    aggregate_lines,
)
from tillroll.analyses.reports import top_products_per_group
from tillroll.functions.money import zero_if_null
from tillroll.jobs.ledger import (
    append_newer_changes,
    append_unseen_changes,
    change_log,
    compute_total_deltas,
    ledger_table,
)
from tillroll.operators.changes import (
    CHANGE_ORDER,
    sum_totals,
    to_total_deltas,
    is_valid_change,
)
from tillroll.operators.cleaning import with_amounts
from tillroll.operators.joins import broadcast_if_small, estimate_size_bytes
from tillroll.sources.store import Batch, Table
from tillroll.streaming.base import StreamJob
from tillroll.workspace import checkpoint_with_metrics


class DailySales(StreamJob):
    """Aggregates deduplicated bookings by region and booking date. Late bookings count toward their original date."""

    _KEYS = ("booking_date", "region")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.bookings = change_log(spark, f"{folder}/bookings")
        self.days = Table(spark, f"{folder}/daily_sales")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid_change() & (col("change_kind") == "new"))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.days.has(batch):
            return
        bookings_df = with_amounts(
            append_unseen_changes(self.bookings, batch_df, batch)
        )
        totals_df = to_total_deltas(
            bookings_df.withColumn("booking_date", col("changed_at").cast("date")),
            self._KEYS,
        )
        if self.days.exists():
            totals_df = totals_df.unionByName(self.days.read())
        self.days.replace(sum_totals(totals_df, self._KEYS), batch)

    def read(self) -> DataFrame:
        daily_df = self.days.read().select(
            *self._KEYS,
            col("lines").alias("line_count"),
            zero_if_null("sales").alias("total_sales"),
            zero_if_null("profit").alias("total_profit"),
        )
        return amounts_as_doubles(daily_df)


class ProductBoard(StreamJob):
    """Publishes each region's top-selling products after every batch of order lines.

    A refund can move a top product below any other, so the state holds totals for all products: one row per
    region and product, distributed across the cluster and bounded by the catalogue size.
    """

    source = "order_lines"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, *, ranks: int = 5):
        super().__init__(folder)
        self._ranks = ranks
        self.board = Table(spark, f"{folder}/top_products_by_region")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_lines(with_amounts(stream), "region", "product_id")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.board.replace(top_products_per_group(batch_df, ranks=self._ranks))

    def read(self) -> DataFrame:
        return self.board.read()


class CustomerMetrics(StreamJob):
    """Maintains recency, frequency and monetary (RFM) metrics per customer over the feed's active order lines.

    Each customer row stores daily totals, so that the last order date can be rolled back. A batch applies signed
    deltas to the affected customers and rewrites only their buckets. The bucket count doubles with the customer count.
    """

    _KEYS = ("customer_id", "order_date")

    def __init__(
        self, spark: SparkSession, folder: str, *, customers_per_bucket: int = 100_000
    ):
        super().__init__(folder)
        self._customers_per_bucket = customers_per_bucket
        self.ledger = ledger_table(spark, f"{folder}/ledger")
        self.customers = Table(
            spark, f"{folder}/customer_metrics", partition_by=["bucket"]
        )

    @staticmethod
    def _bucket(num_buckets: int) -> Column:
        """Return the hash bucket ID, offset by ``num_buckets`` (a power of two) so any ID encodes the bucket count."""
        return pmod(F.hash("customer_id"), lit(num_buckets)) + num_buckets

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_amounts(stream).select(
            "line_id", *CHANGE_ORDER, "change_kind", *self._KEYS, "sale_price", "profit"
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.customers.has(batch):
            return
        changes_df = append_newer_changes(
            self.ledger, batch_df, batch, remember=[*self._KEYS, "sale_price", "profit"]
        )
        deltas_df = filter_not_null(
            compute_total_deltas(changes_df, self._KEYS), "customer_id"
        )
        stored_count = 0
        num_buckets = 1
        unchanged_df = None
        if self.customers.exists():
            stored_count, max_bucket = (
                self.customers.read().agg(count("*"), F.max("bucket")).first()
            )
            num_buckets = 2 ** ((max_bucket or 1).bit_length() - 1)
        if stored_count > num_buckets * self._customers_per_bucket:
            num_buckets = 2 ** (stored_count // self._customers_per_bucket).bit_length()
            self.customers.replace(
                self.customers.read().withColumn("bucket", self._bucket(num_buckets))
            )

        affected_df = deltas_df.select("customer_id").distinct()
        bucket = self._bucket(num_buckets)
        affected_df, metrics = checkpoint_with_metrics(
            affected_df,
            size=estimate_size_bytes(affected_df),
            buckets=collect_set(bucket),
        )
        if stored_count:
            stored_df = self.customers.read_partitions(metrics["buckets"])
            affected_df = broadcast_if_small(affected_df, metrics["size"])
            unchanged_df = stored_df.join(affected_df, "customer_id", "left_anti")
            history_df = stored_df.join(affected_df, "customer_id", "left_semi").select(
                "customer_id", inline("days")
            )
            deltas_df = deltas_df.unionByName(history_df)

        daily_df = sum_totals(deltas_df, self._KEYS)
        daily_totals = collect_list(struct(*daily_df.columns[1:])).alias("days")
        customers_df = sum_totals(
            daily_df,
            ["customer_id"],
            F.max("order_date").alias("last_order_date"),
            daily_totals,
        ).select(
            "customer_id",
            "last_order_date",
            col("lines").alias("total_orders"),
            col("sales").alias("total_spent"),
            col("profit").alias("total_profit"),
            "days",
            bucket.alias("bucket"),
        )
        self.customers.replace_partitions(
            metrics["buckets"], customers_df, batch, staying=unchanged_df
        )

    def read(self) -> DataFrame:
        return amounts_as_doubles(self.customers.read().drop("days", "bucket"))
