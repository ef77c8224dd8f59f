"""Customer segmentation and behaviour over time.

A single customer, such as a reseller, may account for a large share of all lines. To handle this skew, windows run
either over a customer's days or months, which are bounded in number, or through :mod:`~tillroll.operators.ordering`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    first,
    floor,
    lag,
    lit,
    min_by,
    sequence,
    unix_date,
    when,
)

from tillroll.analyses.measures import (
    amounts_as_doubles,
    filter_not_null,
    amount_in_year,
)
from tillroll.config import BASE_YEAR, COMPARE_YEAR
from tillroll.functions.dates import in_years, month_label, month_number
from tillroll.functions.money import (
    line_sum,
    line_sum_or_zero,
    zero_if_null,
    percent,
    ratio,
    sum_or_zero,
)
from tillroll.operators.cleaning import require_columns
from tillroll.operators.ordering import descending, slice_by_range, sort_key
from tillroll.operators.quantiles import with_ntiles
from tillroll.workspace import checkpoint

RFM_SCORES = ("recency_quartile", "frequency_quartile", "monetary_quartile")
# Join each customer's daily orders in chunks of this size to spread a skewed day across many tasks.
_ORDERS_PER_RUN = 10_000


def customer_totals(orders: DataFrame) -> DataFrame:
    """Return last order date, line count, spend and profit per customer. Null customer ids form one group."""
    require_columns(orders, ["customer_id"])
    return orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        count("*").alias("total_orders"),
        line_sum("sale_price").alias("total_spent"),
        line_sum("profit").alias("total_profit"),
    )


def rfm_orderings() -> dict[str, Column]:
    """Return each RFM score's sort key for splitting :func:`customer_totals` into ntiles, with ties broken by id.

    Recent customers sort first while frequent and high-spending ones sort last, so the best customers score 1, 4, 4.
    """
    sort_keys = (
        sort_key(*descending(unix_date("last_order_date")), "customer_id"),
        sort_key("total_orders", "customer_id"),
        sort_key("total_spent", "customer_id"),
    )
    return dict(zip(RFM_SCORES, sort_keys))


def rfm_scores(orders: DataFrame, *, groups: int = 4) -> DataFrame:
    """Return each customer's recency, frequency and monetary values and scores, keeping amounts as exact decimals."""
    return with_ntiles(customer_totals(orders), rfm_orderings(), groups)


def rfm_segments(orders: DataFrame, *, groups: int = 4) -> DataFrame:
    """Return the customer count, spend and profit for each combination of RFM scores."""
    segments = checkpoint(
        rfm_scores(orders, groups=groups)
        .groupBy(*RFM_SCORES)
        .agg(
            count("*").alias("customer_count"),
            F.sum("total_orders").alias("segment_orders"),
            F.sum("total_spent").alias("segment_spent"),
            F.sum("total_profit").alias("segment_profit"),
        )
    )
    grand_total = segments.agg(F.sum("segment_spent")).scalar()
    return segments.withColumn(
        "spent_pct", percent("segment_spent", grand_total)
    ).transform(amounts_as_doubles)


def spend_migration(
    orders: DataFrame,
    *,
    base_year: int = BASE_YEAR,
    compare_year: int = COMPARE_YEAR,
    groups: int = 4,
) -> DataFrame:
    """Summarize customer movement between spend ntiles across two years; ntile 0 means no orders in that year."""
    years = (base_year, compare_year)
    spending = (
        filter_not_null(orders, "customer_id")
        .filter(in_years("order_date", years))
        .withColumn("spent", zero_if_null("sale_price"))
        .groupBy("customer_id")
        .agg(
            *(
                line_sum(amount_in_year(year, "spent")).alias(f"spent_{year}")
                for year in years
            )
        )
    )
    sort_keys = {
        f"quartile_{year}": when(
            col(f"spent_{year}").isNotNull(), sort_key(f"spent_{year}", "customer_id")
        )
        for year in years
    }
    return (
        with_ntiles(spending, sort_keys, groups)
        .groupBy(*(zero_if_null(name).alias(name) for name in sort_keys))
        .agg(
            count("*").alias("customer_count"),
            *(sum_or_zero(f"spent_{year}").alias(f"spent_{year}") for year in years),
        )
        .transform(amounts_as_doubles)
    )


def churned_top_customers(
    orders: DataFrame, *, inactive_days: int = 180, groups: int = 4
) -> DataFrame:
    """Return churned customers in the top spend ntile, each with their highest-spend sub-category."""
    sub_category_spend = orders.groupBy("customer_id", "sub_category").agg(
        F.max("order_date").alias("last_order_date"),
        line_sum_or_zero("sale_price").alias("spent"),
    )
    preference_key = when(
        col("sub_category").isNotNull(), sort_key(-col("spent"), "sub_category")
    )
    customers = sub_category_spend.groupBy("customer_id").agg(
        F.max("last_order_date").alias("last_order_date"),
        F.sum("spent").alias("total_spent"),
        min_by("sub_category", preference_key).alias("favourite_sub_category"),
    )
    # Guests (null customer_id) get no ntile, but keep their row: it may hold the table's latest order date.
    spend_key = when(
        col("customer_id").isNotNull(), sort_key(-col("total_spent"), "customer_id")
    )
    ranked = with_ntiles(customers, {"spending_group": spend_key}, groups)
    latest_date = ranked.agg(F.max("last_order_date")).scalar()
    return (
        ranked.withColumn(
            "days_inactive", datediff(latest_date, "last_order_date").cast("bigint")
        )
        .filter((col("spending_group") == 1) & (col("days_inactive") > inactive_days))
        .select(
            "customer_id",
            "last_order_date",
            "days_inactive",
            "total_spent",
            "favourite_sub_category",
        )
        .transform(amounts_as_doubles)
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Return monthly retention and sales for each customer cohort, defined by first order month."""
    cohort_activity = (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("customer_id", month_number("order_date").alias("month"))
        .agg(line_sum("sale_price").alias("sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy(
            "cohort",
            (col("month") - col("cohort")).cast("bigint").alias("month_offset"),
        )
        .agg(
            count("*").alias("active_customers"),
            sum_or_zero("sales").alias("month_sales"),
        )
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month_offset")
    cohort_size = first("active_customers").over(cohort_window)
    return cohort_activity.select(
        month_label(col("cohort")).alias("cohort_month"),
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        percent("active_customers", cohort_size).alias("retention_pct"),
        "month_sales",
        ratio(F.sum("month_sales").over(cohort_window), cohort_size).alias(
            "cumulative_sales_per_customer"
        ),
    ).transform(amounts_as_doubles)


def order_history(orders: DataFrame, *, lookback_days: int = 365) -> DataFrame:
    """Return each customer's point-in-time recency, frequency and spend as of each of their orders."""
    customer_orders = (
        filter_not_null(orders, "customer_id", "order_id", "order_date")
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            line_sum_or_zero("sale_price").alias("order_value"),
        )
    )
    range_slices = slice_by_range(
        customer_orders, group_by=["customer_id"], order_by=["order_date", "order_id"]
    )
    numbered = range_slices.with_running_totals(
        {"order_no": lit(1), "spent_to_date": col("order_value")}
    )
    day_window = Window.partitionBy("customer_id").orderBy(unix_date("order_date"))
    prior_orders_col = f"orders_prior_{lookback_days}d"

    def get_chunk_id(order_no_col: str) -> Column:
        return floor(col(order_no_col) / _ORDERS_PER_RUN)

    daily_stats = (
        range_slices.stored.groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders"))
        .withColumn("gap", datediff("order_date", lag("order_date").over(day_window)))
        .withColumn(
            prior_orders_col,
            zero_if_null(
                F.sum("orders").over(day_window.rangeBetween(-lookback_days, -1))
            ),
        )
        .withColumn("last_no", F.sum("orders").over(day_window))
        .withColumn("first_no", col("last_no") - col("orders") + 1)
        .withColumn(
            "run", explode(sequence(get_chunk_id("first_no"), get_chunk_id("last_no")))
        )
    )
    joined = numbered.withColumn("run", get_chunk_id("order_no")).join(
        daily_stats, ["customer_id", "order_date", "run"]
    )
    gap_days = when(col("order_no") == col("first_no"), col("gap")).otherwise(0)
    history = joined.select(
        "customer_id",
        "order_id",
        "order_date",
        "order_value",
        "order_no",
        gap_days.cast("bigint").alias("days_since_previous"),
        "spent_to_date",
        prior_orders_col,
    )
    return amounts_as_doubles(history)
