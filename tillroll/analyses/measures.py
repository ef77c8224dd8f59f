"""Aggregations, filters and output conversions shared by the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import DecimalType

from tillroll.functions.money import as_double, line_sum


def aggregate_lines(orders: DataFrame, *group_by: Column | str) -> DataFrame:
    """Aggregate ``lines``, ``priced_lines``, ``sales`` and ``profit`` by group. Spark prunes unused measures.

    ``orders`` may be raw lines or these totals pre-aggregated at a finer grain, so that analyses can share a scan.
    """
    if "sale_price" not in orders.columns and "priced_lines" in orders.columns:
        measures = ("lines", "priced_lines", "sales", "profit")
        return orders.groupBy(*group_by).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
    return orders.groupBy(*group_by).agg(
        count("*").alias("lines"),
        count("sale_price").alias("priced_lines"),
        line_sum("sale_price").alias("sales"),
        line_sum("profit").alias("profit"),
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike ``dropna``, this is pushed down to the file scan."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def order_year() -> Column:
    return F.year("order_date").cast("bigint").alias("order_year")


def amount_in_year(year: int, amount_col: str) -> Column:
    """Return ``amount_col`` for lines ordered in ``year``, and null otherwise."""
    return when(F.year("order_date") == year, col(amount_col))


def amounts_as_doubles(result: DataFrame) -> DataFrame:
    """Convert decimal columns to doubles. Apply only after all aggregation, comparison and sorting."""
    decimal_cols = [
        field.name for field in result.schema if isinstance(field.dataType, DecimalType)
    ]
    return result.withColumns({name: as_double(name) for name in decimal_cols})
