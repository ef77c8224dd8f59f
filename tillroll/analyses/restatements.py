"""Restatements of previously reported monthly totals caused by later changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from tillroll.analyses.measures import (
    amounts_as_doubles,
    filter_not_null,
    aggregate_lines,
)
from tillroll.functions.dates import month_label, month_number
from tillroll.functions.money import sum_or_zero
from tillroll.operators.changes import (
    LineKeyFilter,
    is_valid_change,
    latest_per_line,
    is_upsert,
)
from tillroll.operators.cleaning import with_amounts
from tillroll.workspace import checkpoint


def _month_end_versions(change_feed: DataFrame) -> DataFrame:
    """Return the latest change per line and month, with the months of the line's previous and next versions."""
    changes = with_amounts(change_feed.filter(is_valid_change())).withColumn(
        "made", month_number("changed_at")
    )
    line_window = Window.partitionBy("line_id").orderBy("made")
    return latest_per_line(changes, "made").select(
        "line_id",
        "change_kind",
        "order_date",
        "sale_price",
        "profit",
        "made",
        lag("made").over(line_window).alias("preceded"),
        lead("made").over(line_window).alias("superseded"),
    )


def _signed_deltas(totals: DataFrame, change_month_col: str, sign: int) -> DataFrame:
    deltas = ((col(name) * sign).alias(name) for name in ("lines", "sales"))
    return filter_not_null(totals, change_month_col).select(
        "month", col(change_month_col).alias("entered"), *deltas
    )


def monthly_restatements(orders: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Compute line count and sales deltas, and the restated totals, by order month and change month.

    Historical snapshots are not rebuilt. Each version of a line contributes a positive delta in the month it was
    created and a negative delta in the month it was superseded, and these deltas are summed.
    """
    month = month_number("order_date").alias("month")
    versions = checkpoint(_month_end_versions(change_feed))
    upsert_totals = aggregate_lines(
        versions.filter(is_upsert()), month, "made", "superseded"
    )
    first_changes = versions.filter(col("preceded").isNull()).select(
        "line_id", col("made").alias("superseded")
    )
    original_totals = aggregate_lines(
        LineKeyFilter(first_changes).among(orders), "line_id", month
    ).join(first_changes, "line_id")

    deltas = (
        _signed_deltas(upsert_totals, "made", 1)
        .unionByName(_signed_deltas(upsert_totals, "superseded", -1))
        .unionByName(_signed_deltas(original_totals, "superseded", -1))
        .unionByName(aggregate_lines(orders, month), allowMissingColumns=True)
        .groupBy("month", "entered")
        .agg(
            F.sum("lines").alias("line_change"),
            sum_or_zero("sales").alias("sales_change"),
        )
    )
    # The baseline totals have a null "entered" month, so they sort first.
    cumulative_window = Window.partitionBy("month").orderBy("entered")
    restated_totals = deltas.select(
        month_label(col("month")).alias("year_month"),
        month_label(col("entered")).alias("change_month"),
        "line_change",
        "sales_change",
        F.sum("line_change").over(cumulative_window).alias("line_count"),
        F.sum("sales_change").over(cumulative_window).alias("total_sales"),
    )
    has_changed = (col("line_change") != 0) | (col("sales_change") != 0)
    return amounts_as_doubles(
        filter_not_null(restated_totals, "change_month").filter(has_changed)
    )
