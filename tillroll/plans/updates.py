"""Batch jobs that apply the change feed to stored tables.

If the target table already exists under ``output``, it is updated; otherwise it is initialised from ``order_lines``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import restatements
from tillroll.jobs import updates
from tillroll.operators.changes import build_version_history
from tillroll.sources.store import Table
from tillroll.sources.tables import read_priced_lines, read_table
from tillroll.workspace import unique_folder_path


def _get_or_create_monthly_table(
    spark: SparkSession, data: str, output: str | None
) -> Table:
    table = updates.monthly_table(
        spark, f"{output or unique_folder_path(spark, 'merge')}/lines_by_month"
    )
    return (
        table
        if table.exists()
        else updates.write_monthly_table(
            read_table(spark, data, "order_lines"), table.path
        )
    )


def append_new_lines(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Append new order lines from the feed that are not yet in the stored table, and return the table."""
    table = Table(spark, f"{output or unique_folder_path(spark, 'append')}/lines")
    if not table.exists():
        table.replace(read_table(spark, data, "order_lines"))
    updates.append_new_lines(table, read_table(spark, data, "order_feed"))
    return table.read()


def merge_order_changes(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Merge new, amended and cancelled lines into the stored table, and return the table."""
    table = _get_or_create_monthly_table(spark, data, output)
    updates.merge_changes(table, read_table(spark, data, "order_feed"))
    return table.read().drop(updates.MONTH)


def refresh_changed_months(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Rewrite only the month partitions the feed affects, and return their line counts and sales before and after."""
    return updates.restate_months(
        _get_or_create_monthly_table(spark, data, output),
        read_table(spark, data, "order_feed"),
    )


def monthly_restatements(spark: SparkSession, data: str) -> DataFrame:
    """Report how each month's changes restated monthly line counts and sales, to show when figures are final."""
    return restatements.monthly_restatements(
        read_priced_lines(spark, data), read_table(spark, data, "order_feed")
    )


def incremental_product_totals(
    spark: SparkSession, data: str, output: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Store per-product totals, update them incrementally from the feed in batches of whole days, and return them."""
    totals = updates.IncrementalTotals(
        read_table(spark, data, "order_lines"),
        output or unique_folder_path(spark, "totals"),
    )
    for batch_df in updates.split_by_arrival_day(
        read_table(spark, data, "order_feed"), batches
    ):
        totals.apply(batch_df)
    return totals.read()


def line_version_history(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Store and return every version of each changed line with its validity period (SCD Type 2)."""
    history_table = Table(
        spark, f"{output or unique_folder_path(spark, 'history')}/line_versions"
    )
    history_table.replace(build_version_history(read_table(spark, data, "order_feed")))
    return history_table.read()
