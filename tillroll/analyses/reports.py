"""The eight standard reports on the orders table. Each is sorted, with ties broken by its grouping columns.

All but the customer report use ``aggregate_lines``, so they also accept totals pre-aggregated by their columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, desc, get, lit, month, when

from tillroll.analyses.customers import customer_totals, rfm_orderings
from tillroll.analyses.measures import amounts_as_doubles, aggregate_lines, order_year
from tillroll.config import BASE_YEAR, COMPARE_YEAR
from tillroll.functions.dates import in_years, month_label, month_number
from tillroll.functions.money import rounded_percent, rounded_ratio, sum_or_zero
from tillroll.operators.quantiles import top_n_with_ntiles
from tillroll.operators.ranking import first_per_group, top_ranks_per_group

# Weekday labels used in the reports: Sunday to Saturday in Arabic.
WEEKDAY_LABELS = (
    "الأحد",
    "الإثنين",
    "الثلاثاء",
    "الأربعاء",
    "الخميس",
    "الجمعة",
    "السبت",
)


def top_products(orders: DataFrame, *, count: int = 10) -> DataFrame:
    """Return the top products by revenue, with their volume, average sale and margin."""
    top_sellers = (
        aggregate_lines(orders, "product_id")
        .orderBy(desc("sales"), "product_id")
        .limit(count)
    )
    return top_sellers.select(
        "product_id",
        col("sales").alias("total_revenue"),
        col("lines").alias("total_orders"),
        rounded_ratio("sales", "priced_lines", 2).alias("avg_order_value"),
        col("profit").alias("total_profit"),
        rounded_percent("profit", "sales").alias("profit_margin_pct"),
    ).transform(amounts_as_doubles)


def top_products_per_group(
    totals: DataFrame, *, group: str = "region", ranks: int = 5
) -> DataFrame:
    """Return each group's top sellers, unsorted, given :func:`aggregate_lines` totals by group and product."""
    top_sellers = top_ranks_per_group(
        totals,
        "sales_rank",
        group_by=[group],
        member="product_id",
        greatest=col("sales"),
        ranks=ranks,
    )
    return top_sellers.select(
        group,
        "product_id",
        col("sales").alias("total_sales"),
        col("profit").alias("total_profit"),
        col("lines").alias("order_count"),
        "sales_rank",
    ).transform(amounts_as_doubles)


def top_products_by_group(
    orders: DataFrame, *, group: str = "region", ranks: int = 5
) -> DataFrame:
    """Return each group's top sellers. Ties share a rank, so a group may have more than ``ranks`` rows."""
    top_sellers = top_products_per_group(
        aggregate_lines(orders, group, "product_id"), group=group, ranks=ranks
    )
    return top_sellers.orderBy(group, "sales_rank", "product_id")


def _pivot_by_year(orders: DataFrame, group: str, years: Sequence[int]) -> DataFrame:
    """Pivot each group's totals into ``sales_<year>`` and ``profit_<year>``, filling missing years with 0."""
    yearly_totals = aggregate_lines(
        orders.filter(in_years("order_date", years)), group, order_year()
    )
    return yearly_totals.groupBy(group).agg(
        *(
            sum_or_zero(when(col("order_year") == year, col(measure))).alias(
                f"{measure}_{year}"
            )
            for measure in ("sales", "profit")
            for year in years
        )
    )


def monthly_growth(
    orders: DataFrame, *, base_year: int = BASE_YEAR, compare_year: int = COMPARE_YEAR
) -> DataFrame:
    """Compare each calendar month's sales between ``base_year`` and ``compare_year``."""
    orders_with_month = orders.withColumn(
        "order_month", month("order_date").cast("bigint")
    )
    base_sales = col(f"sales_{base_year}")
    compare_sales = col(f"sales_{compare_year}")
    report = _pivot_by_year(
        orders_with_month, "order_month", (base_year, compare_year)
    ).select(
        "order_month",
        base_sales,
        compare_sales,
        (compare_sales - base_sales).alias("growth_absolute"),
        rounded_percent(compare_sales - base_sales, base_sales).alias("growth_pct"),
    )
    return report.orderBy("order_month").transform(amounts_as_doubles)


def _monthly_group_totals(orders: DataFrame, group: str) -> DataFrame:
    """Aggregate by non-null group and month, then add group sales. The window processes only one row per month."""
    totals = aggregate_lines(
        orders.filter(col(group).isNotNull()),
        group,
        month_number("order_date").alias("month"),
    )
    return totals.withColumn(
        "group_sales", F.sum("sales").over(Window.partitionBy(group))
    )


def monthly_sales_shares(orders: DataFrame, *, group: str = "category") -> DataFrame:
    """Compute each month's share of its group's sales, the full seasonal profile underlying :func:`peak_month`."""
    shares = _monthly_group_totals(orders, group).select(
        group,
        month_label(col("month")).alias("year_month"),
        col("sales").alias("monthly_sales"),
        col("profit").alias("monthly_profit"),
        col("lines").alias("order_count"),
        col("group_sales").alias(f"{group}_total_sales"),
        rounded_percent("sales", "group_sales").alias(f"pct_of_{group}_total"),
    )
    return amounts_as_doubles(shares)


def peak_month(orders: DataFrame, *, group: str = "category") -> DataFrame:
    """Return each group's peak month and its share of group sales. Null dates are treated as a separate month."""
    peaks = first_per_group(
        _monthly_group_totals(orders, group),
        group_by=[group],
        order_by=[desc("sales"), "month"],
    )
    report = peaks.orderBy(desc("sales"), group).select(
        group,
        month_label(col("month")).alias("peak_month"),
        col("sales").alias("peak_sales"),
        col("profit").alias("peak_profit"),
        col("lines").alias("peak_orders"),
        rounded_percent("sales", "group_sales").alias(f"pct_of_{group}_total"),
    )
    return amounts_as_doubles(report)


def profit_growth(
    orders: DataFrame,
    *,
    group: str = "sub_category",
    base_year: int = BASE_YEAR,
    compare_year: int = COMPARE_YEAR,
) -> DataFrame:
    """Compute each group's profit growth relative to the absolute base profit, so a smaller loss counts as growth."""
    years = (base_year, compare_year)
    base_profit, compare_profit = (col(f"profit_{year}") for year in years)
    report = _pivot_by_year(orders, group, years).select(
        group,
        base_profit,
        compare_profit,
        (compare_profit - base_profit).alias("profit_growth_absolute"),
        rounded_percent(compare_profit - base_profit, F.abs(base_profit)).alias(
            "profit_growth_pct"
        ),
        *(f"sales_{year}" for year in years),
    )
    return report.orderBy(desc("profit_growth_absolute"), group).transform(
        amounts_as_doubles
    )


def weekday_seasonality(
    orders: DataFrame, *, labels: Sequence[str] = WEEKDAY_LABELS
) -> DataFrame:
    """Compute volume, average sale and profit by day of the week. ``labels`` run from Sunday to Saturday."""
    if len(labels) != 7:
        raise ValueError(f"a week needs seven labels, not {len(labels)}")
    totals = aggregate_lines(orders, dayofweek("order_date").alias("weekday")).orderBy(
        desc("lines"), "weekday"
    )
    return totals.select(
        get(lit(list(labels)), col("weekday") - 1).alias("day_name"),
        col("lines").alias("total_orders"),
        rounded_ratio("sales", "priced_lines", 2).alias("avg_sale"),
        col("profit").alias("total_profit"),
    ).transform(amounts_as_doubles)


def ship_mode_performance(orders: DataFrame) -> DataFrame:
    """Compute volume, average sale, profit and margin by ship mode."""
    totals = aggregate_lines(orders, "ship_mode").orderBy(desc("profit"), "ship_mode")
    return totals.select(
        "ship_mode",
        col("lines").alias("order_count"),
        rounded_ratio("sales", "priced_lines", 2).alias("avg_sale"),
        col("profit").alias("total_profit"),
        rounded_percent("profit", "sales").alias("profit_margin_pct"),
    ).transform(amounts_as_doubles)


def top_customers(orders: DataFrame, *, count: int = 20, groups: int = 4) -> DataFrame:
    """Return the top customers by spending, with RFM scores computed across all customers."""
    by_spending = [desc("total_spent"), "customer_id"]
    top_spenders = top_n_with_ntiles(
        customer_totals(orders),
        rfm_orderings(),
        groups,
        order_by=by_spending,
        count=count,
    )
    return amounts_as_doubles(top_spenders)
