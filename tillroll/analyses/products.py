"""Product-level sales, ranking and pricing analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    min_by,
    month,
    struct,
    trunc,
    unix_date,
    when,
)

from tillroll.analyses.measures import (
    amounts_as_doubles,
    filter_not_null,
    amount_in_year,
    aggregate_lines,
    order_year,
)
from tillroll.config import BASE_YEAR, COMPARE_YEAR
from tillroll.functions.dates import in_years
from tillroll.functions.money import line_sum_or_zero, percent
from tillroll.operators.joins import KeyLookup
from tillroll.operators.ordering import slice_by_range, sort_key
from tillroll.operators.ranking import top_ranks_per_group
from tillroll.workspace import checkpoint


def peak_months(orders: DataFrame) -> DataFrame:
    """Return each product's peak sales month per year and that month's share of annual sales."""
    valid_lines = filter_not_null(orders, "product_id", "order_date", "sale_price")
    monthly_totals = aggregate_lines(
        valid_lines, "product_id", order_year(), month("order_date").alias("month")
    )
    yearly_peaks = monthly_totals.groupBy("product_id", "order_year").agg(
        count("*").alias("active_months"),
        min_by("month", sort_key(-col("sales"), "month"))
        .cast("bigint")
        .alias("peak_month"),
        F.max("sales").alias("peak_sales"),
        F.sum("sales").alias("year_sales"),
    )
    return yearly_peaks.withColumn(
        "peak_share_pct", percent("peak_sales", "year_sales")
    ).transform(amounts_as_doubles)


def profit_movers(
    orders: DataFrame,
    *,
    base_year: int = BASE_YEAR,
    compare_year: int = COMPARE_YEAR,
    ranks: int = 5,
) -> DataFrame:
    """Return the products with the largest profit increases and decreases in each sub-category."""
    years = (base_year, compare_year)
    changes = (
        orders.filter(in_years("order_date", years))
        .groupBy("sub_category", "product_id")
        .agg(
            *(
                line_sum_or_zero(amount_in_year(year, "profit")).alias(f"profit_{year}")
                for year in years
            )
        )
        .withColumn(
            "profit_change", col(f"profit_{compare_year}") - col(f"profit_{base_year}")
        )
        .filter(col("profit_change") != 0)
        .withColumn("direction", when(col("profit_change") > 0, "up").otherwise("down"))
    )
    movers = top_ranks_per_group(
        changes,
        "change_rank",
        group_by=["sub_category", "direction"],
        member="product_id",
        greatest=F.abs("profit_change"),
        ranks=ranks,
    )
    return amounts_as_doubles(movers)


def regional_rank_shifts(
    orders: DataFrame,
    *,
    base_year: int = BASE_YEAR,
    compare_year: int = COMPARE_YEAR,
    ranks: int = 5,
) -> DataFrame:
    """Return products that entered, stayed in or left a region's top ranks, with their uncapped rank in both years."""
    years = (base_year, compare_year)
    valid_lines = filter_not_null(orders, "sale_price").filter(
        in_years("order_date", years)
    )
    # A struct key makes the join null-safe, so rows with a null region still match.
    leaderboard_key = struct(order_year(), "region").alias("board")
    totals = checkpoint(
        aggregate_lines(
            valid_lines,
            "region",
            "product_id",
            trunc("order_date", "year").alias("order_date"),
        ).select(leaderboard_key, "product_id", "sales")
    )
    distinct_sales = slice_by_range(
        totals.groupBy("board", "sales").count(),
        group_by=["board"],
        order_by=[-col("sales")],
    )
    yearly_ranks = (
        KeyLookup(
            distinct_sales.with_running_totals({"rank": lit(1)}),
            ["board", "sales"],
            weight="count",
        )
        .join_to(totals)
        .groupBy(col("board.region").alias("region"), "product_id")
        .agg(
            *(
                F.max(when(col("board.order_year") == year, col(measure))).alias(
                    f"{measure}_{year}"
                )
                for measure in ("sales", "rank")
                for year in years
            )
        )
    )
    was_top, is_top = (col(f"rank_{year}") <= ranks for year in years)
    movement = (
        when(was_top & is_top, "stayed").when(is_top, "entered").otherwise("left")
    )
    return (
        yearly_ranks.filter(was_top | is_top)
        .withColumn("movement", movement)
        .transform(amounts_as_doubles)
    )


def abc_classes(
    orders: DataFrame, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    revenues = aggregate_lines(
        filter_not_null(orders, "product_id"), "product_id"
    ).filter(col("sales") > 0)
    sorted_revenues = slice_by_range(
        revenues.select("product_id", "sales"), order_by=[-col("sales"), "product_id"]
    )
    ranked = sorted_revenues.with_running_totals(
        {"revenue_rank": lit(1), "cumulative": col("sales")}
    )
    ranked = ranked.withColumn(
        "all_sales", sorted_revenues.stored.agg(F.sum("sales")).scalar()
    )
    preceding_sales_x100 = (col("cumulative") - col("sales")) * 100
    return ranked.select(
        "product_id",
        col("sales").alias("total_revenue"),
        "revenue_rank",
        percent("cumulative", "all_sales").alias("cumulative_pct"),
        when(preceding_sales_x100 < col("all_sales") * a_percent, "A")
        .when(preceding_sales_x100 < col("all_sales") * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    ).transform(amounts_as_doubles)


def price_history(lines: DataFrame) -> DataFrame:
    """Build each product's list price history by merging consecutive selling days with the same modal price."""
    daily_prices = (
        filter_not_null(lines, "product_id", "order_date")
        .filter(col("list_price") > 0)
        .groupBy("product_id", "order_date", "list_price")
        .agg(count("*").alias("lines"))
        .groupBy("product_id", "order_date")
        .agg(
            min_by("list_price", sort_key(-col("lines"), "list_price")).alias(
                "list_price"
            ),
            F.sum("lines").alias("lines"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("order_date")
    return (
        daily_prices.withColumn("price_before", lag("list_price").over(product_window))
        .withColumn(
            "period",
            count_if(col("list_price") != col("price_before")).over(product_window),
        )
        .groupBy("product_id", "period")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.min("list_price").alias("list_price"),
            F.sum("lines").alias("line_count"),
            min_by("price_before", "order_date").alias("previous_price"),
        )
        .drop("period")
    )


def rolling_sales(
    orders: DataFrame, *, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute rolling and year-to-date sales per product and selling day. ``window_sizes`` are in calendar days."""
    daily_sales = (
        filter_not_null(orders, "product_id", "order_date")
        .groupBy("product_id", "order_date")
        .agg(
            count("*").alias("line_count"),
            line_sum_or_zero("sale_price").alias("day_sales"),
        )
        .withColumn("day", unix_date("order_date"))
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    ytd_window = Window.partitionBy("product_id", F.year("order_date")).orderBy("day")
    rolling_sums = {
        f"sales_{size}d": F.sum("day_sales").over(
            product_window.rangeBetween(1 - size, 0)
        )
        for size in window_sizes
    }
    result = daily_sales.withColumns(
        {**rolling_sums, "sales_ytd": F.sum("day_sales").over(ytd_window)}
    )
    return amounts_as_doubles(result.drop("day"))
