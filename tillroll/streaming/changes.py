"""Change feed consumers that handle late, duplicate and out-of-order messages."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import ORDERS_TABLE
from tillroll.jobs.ledger import (
    CHANGE_MONTH,
    append_newer_changes,
    append_unseen_changes,
    change_log,
    ledger_table,
)
from tillroll.jobs.updates import (
    MONTH,
    apply_changes,
    monthly_table,
    write_monthly_table,
)
from tillroll.operators.changes import MESSAGE_COLUMNS, is_valid_change
from tillroll.operators.cleaning import orders_from_lines
from tillroll.sources.store import Batch
from tillroll.streaming.base import StreamJob

log = logging.getLogger(__name__)


class RedeliveryFilter(StreamJob):
    """Deduplicates the feed into a change log, regardless of how often or how late a change is delivered."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.log = change_log(spark, f"{folder}/change_log")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        append_unseen_changes(self.log, batch_df, batch)

    def read(self) -> DataFrame:
        return self.log.read().drop(CHANGE_MONTH)


class ChangeMerger(StreamJob):
    """Merges the change feed into an orders table, which starts empty unless seeded with :meth:`start_from`.

    The ledger keeps cancellations as tombstones, so an older change that arrives late cannot restore a deleted line.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.orders = monthly_table(spark, f"{folder}/{ORDERS_TABLE}")
        self.ledger = ledger_table(spark, f"{folder}/ledger")

    def start_from(self, lines_df: DataFrame) -> None:
        """Seed the orders table from typed order lines, unless it already exists."""
        if not self.orders.exists():
            write_monthly_table(orders_from_lines(lines_df), self.orders.path)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return orders_from_lines(stream)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        if not self.orders.exists():
            write_monthly_table(
                batch_df.drop(*MESSAGE_COLUMNS).limit(0), self.orders.path
            )
        if not self.orders.has(batch):
            result = apply_changes(
                self.orders, append_newer_changes(self.ledger, batch_df, batch), batch
            )
            result = replace(
                result, ignored_messages=batch_df.filter(~is_valid_change()).count()
            )
            log.info("batch %d: %s", batch.number, result)

    def read(self) -> DataFrame:
        return self.orders.read().drop(MONTH)
