"""Sales trends over time. Days and months without lines are treated as zero rather than missing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    lag,
    lit,
    sequence,
    sort_array,
    unix_date,
    weekday,
    when,
)

from tillroll.analyses.measures import (
    amounts_as_doubles,
    filter_not_null,
    amount_in_year,
    aggregate_lines,
)
from tillroll.config import BASE_YEAR, COMPARE_YEAR
from tillroll.functions.dates import in_years, month_label, month_number
from tillroll.functions.money import (
    as_double,
    line_sum,
    line_sum_or_zero,
    zero_if_null,
    percent,
    ratio,
    sum_or_zero,
)
from tillroll.workspace import checkpoint_with_metrics

# Saturday and Sunday, counting from Monday as 0.
WEEKEND = (5, 6)


def _dense_monthly_sales(orders: DataFrame, group: str) -> DataFrame:
    """Return sales for every group and month in the table's date range, filling gaps with zero."""
    totals = aggregate_lines(
        filter_not_null(orders, "order_date"),
        group,
        month_number("order_date").alias("month"),
    )
    sales, bounds = checkpoint_with_metrics(
        totals.select(group, "month", "sales"),
        first=F.min("month"),
        last=F.max("month"),
    )
    months = sequence(lit(bounds["first"]).cast("int"), lit(bounds["last"]).cast("int"))
    month_spine = sales.select(group).distinct().withColumn("month", explode(months))
    padded = sales.unionByName(month_spine, allowMissingColumns=True)
    return padded.groupBy(group, "month").agg(
        sum_or_zero("sales").alias("monthly_sales")
    )


def month_over_month(orders: DataFrame, *, group: str = "sub_category") -> DataFrame:
    """Compute month-over-month and year-over-year growth in each group's monthly sales."""
    group_window = Window.partitionBy(group).orderBy("month")
    lagged_sales = _dense_monthly_sales(orders, group).select(
        group,
        month_label(col("month")).alias("year_month"),
        "monthly_sales",
        lag("monthly_sales", 1).over(group_window).alias("previous_sales"),
        lag("monthly_sales", 12).over(group_window).alias("year_ago_sales"),
    )
    growth_cols = {
        name: percent(col("monthly_sales") - col(baseline_col), F.abs(baseline_col))
        for name, baseline_col in (
            ("mom_pct", "previous_sales"),
            ("yoy_pct", "year_ago_sales"),
        )
    }
    return amounts_as_doubles(lagged_sales.withColumns(growth_cols))


def volume_anomalies(
    orders: DataFrame,
    *,
    group: str = "region",
    weeks: int = 8,
    factor: int = 2,
    min_baseline: int = 2,
) -> DataFrame:
    """Find days whose line count is far above or below the median for the same weekday in the preceding weeks.

    Each daily count is exploded to the dates whose lookback window includes it, so empty date ranges cost nothing.
    """
    daily_counts, bounds = checkpoint_with_metrics(
        filter_not_null(orders, "order_date")
        .groupBy(group, "order_date")
        .agg(F.count("*").alias("lines")),
        first=unix_date(F.min("order_date")) + 7 * weeks,
        last=unix_date(F.max("order_date")),
    )
    is_same_day = col("days_later") == 0
    counts_with_history = (
        daily_counts.withColumn(
            "days_later", explode(lit(list(range(0, 7 * weeks + 1, 7))))
        )
        .groupBy(group, date_add("order_date", "days_later").alias("order_date"))
        .agg(
            sum_or_zero(when(is_same_day, col("lines"))).alias("line_count"),
            sort_array(collect_list(when(~is_same_day, col("lines"))), asc=False).alias(
                "earlier"
            ),
        )
        .filter(unix_date("order_date").between(bounds["first"], bounds["last"]))
    )
    middle_pair_sum = zero_if_null(get("earlier", (weeks - 1) // 2)) + zero_if_null(
        get("earlier", weeks // 2)
    )
    count = col("line_count")
    baseline = col("usual_count")
    return (
        counts_with_history.select(
            group, "order_date", count, (middle_pair_sum / 2).alias("usual_count")
        )
        .withColumn(
            "anomaly",
            when(count > baseline * factor, "high").when(
                count * factor < baseline, "low"
            ),
        )
        .filter((baseline >= min_baseline) & col("anomaly").isNotNull())
    )


def weekend_lift(orders: DataFrame, *, weekend: tuple[int, ...] = WEEKEND) -> DataFrame:
    """Compare weekend and weekday lines and sales per day over the table's date range, by region and category."""
    is_weekend = weekday("order_date").isin(*weekend)
    day_types = {"weekend": is_weekend, "weekday": ~is_weekend}
    totals, date_range = checkpoint_with_metrics(
        filter_not_null(orders, "order_date")
        .groupBy("region", "category")
        .agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            *(
                count_if(condition).alias(f"{day_type}_lines")
                for day_type, condition in day_types.items()
            ),
            *(
                line_sum_or_zero(when(condition, col("sale_price"))).alias(
                    f"{day_type}_sales"
                )
                for day_type, condition in day_types.items()
            ),
        ),
        first_weekday=weekday(F.min("first_day")),
        length=coalesce(datediff(F.max("last_day"), F.min("first_day")) + 1, lit(0)),
    )
    weeks, remaining_days = divmod(date_range["length"], 7)
    weekend_days = weeks * len(weekend) + sum(
        (date_range["first_weekday"] + day) % 7 in weekend
        for day in range(remaining_days)
    )
    day_counts = {
        "weekend": weekend_days,
        "weekday": date_range["length"] - weekend_days,
    }
    rates = totals.select(
        "region",
        "category",
        *(
            ratio(f"{day_type}_{measure}", lit(day_counts[day_type])).alias(
                f"{day_type}_{measure}_per_day"
            )
            for measure in ("lines", "sales")
            for day_type in day_types
        ),
    )
    return rates.withColumn(
        "sales_lift", ratio("weekend_sales_per_day", "weekday_sales_per_day")
    )


def growth_bridge(
    orders: DataFrame, *, base_year: int = BASE_YEAR, compare_year: int = COMPARE_YEAR
) -> DataFrame:
    """Decompose each category's sales growth into volume, price, new-product and lost-product effects."""
    products = (
        orders.filter(in_years("order_date", [base_year, compare_year]))
        .groupBy("category", "product_id")
        .agg(
            F.count(amount_in_year(base_year, "sale_price")).alias("lines_before"),
            line_sum(amount_in_year(base_year, "sale_price")).alias("before"),
            F.count(amount_in_year(compare_year, "sale_price")).alias("lines_after"),
            line_sum(amount_in_year(compare_year, "sale_price")).alias("after"),
        )
    )
    sales_before, sales_after, lines_before, lines_after = map(
        col, ("before", "after", "lines_before", "lines_after")
    )
    volume_effect = ratio(sales_before * (lines_after - lines_before), lines_before)
    price_effect = ratio(
        sales_after * lines_before - sales_before * lines_after, lines_before
    )
    return (
        products.filter(lines_before + lines_after > 0)
        .groupBy("category")
        .agg(
            as_double(sum_or_zero(sales_before)).alias(f"sales_{base_year}"),
            as_double(sum_or_zero(sales_after)).alias(f"sales_{compare_year}"),
            sum_or_zero(when(lines_after > 0, volume_effect)).alias("volume_effect"),
            sum_or_zero(price_effect).alias("price_effect"),
            as_double(sum_or_zero(when(lines_before == 0, sales_after))).alias(
                "new_effect"
            ),
            as_double(sum_or_zero(when(lines_after == 0, -sales_before))).alias(
                "lost_effect"
            ),
        )
    )
