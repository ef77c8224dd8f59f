"""Monthly sales forecasting with a multiplicative model: level * trend * seasonality.

A single group's monthly sales are too noisy to estimate growth, and a new group has no seasonal history. Growth is
therefore pooled across all groups, and each group's seasonal profile is shrunk toward the global profile.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from tillroll.functions.dates import month_label, month_number
from tillroll.functions.money import as_double, line_sum, zero_if_null, ratio
from tillroll.models.periods import Period
from tillroll.workspace import checkpoint

# Exponential decay per year when estimating growth and seasonality. The full history is used.
_YEARLY_DECAY = 0.8
# Keeps the trend finite when a mistyped date extends the series back by centuries.
_TREND_LIMITS = (1e-50, 1e50)
# Prior weight of the global seasonal profile, in years of a group's own history.
_GLOBAL_SEASONALITY_WEIGHT = 0.5
# Exponential decay per month when estimating the level.
_LEVEL_DECAY = 0.9


def _build_monthly_series(orders: DataFrame, period: Period, group: str) -> DataFrame:
    """Build a zero-filled monthly ``sales`` series per group. ``step`` is the month offset from the period's start."""
    monthly_sales = (
        orders.filter(period.shifted(1).is_history())
        .groupBy(group, (month_number("order_date") - period.first_month).alias("step"))
        .agg(as_double(line_sum("sale_price")).alias("sales"))
    )
    sales_by_group = monthly_sales.groupBy(group).agg(
        F.min("step").alias("first_step"),
        map_from_entries(collect_list(struct("step", "sales"))).alias("by_step"),
    )
    return (
        sales_by_group.filter(col("first_step") < 0)
        .withColumn("step", explode(sequence("first_step", lit(period.months - 1))))
        .select(
            group,
            "step",
            pmod("step", lit(12)).alias("season"),
            F.pow(lit(_YEARLY_DECAY), -1 - floor(col("step") / 12)).alias("weight"),
            zero_if_null(try_element_at("by_step", "step")).alias("sales"),
            zero_if_null(try_element_at("by_step", col("step") - 12)).alias("year_ago"),
        )
    )


def _weighed(column: str) -> Column:
    return F.sum(col("weight") * col(column))


def _yearly_growth(series: DataFrame) -> Column:
    """Estimate year-over-year growth from past months with sales in both years, to exclude launches and delistings."""
    comparable = series.filter(
        (col("step") < 0) & (col("sales") > 0) & (col("year_ago") > 0)
    )
    return comparable.agg(
        coalesce(ratio(_weighed("sales"), _weighed("year_ago")), lit(1.0))
    ).scalar()


def forecast_sales(
    orders: DataFrame, period: Period, *, group: str = "sub_category"
) -> DataFrame:
    """Return forecast, actual and prior-year sales for each group and month of the period."""
    series = checkpoint(_build_monthly_series(orders, period, group))
    year_window = Window.partitionBy(group, floor(col("step") / 12))
    min_trend, max_trend = map(lit, _TREND_LIMITS)
    trend = F.pow(_yearly_growth(series), col("step") / 12)
    detrended = checkpoint(
        series.withColumn("trend", least(greatest(trend, min_trend), max_trend))
        .withColumn(
            "flat", when(col("step") < 0, greatest("sales", lit(0.0)) / col("trend"))
        )
        .withColumn(
            "year_mean",
            when(count("flat").over(year_window) == 12, avg("flat").over(year_window)),
        )
        .withColumn("year_sales", F.sum(greatest("sales", lit(0.0))).over(year_window))
        .withColumn("own_index", ratio("flat", "year_mean"))
    )
    global_seasonality = (
        detrended.filter(col("own_index").isNotNull())
        .withColumn("weight", col("weight") * col("year_sales"))
        .groupBy("season")
        .agg(ratio(_weighed("own_index"), F.sum("weight")).alias("common_index"))
    )

    season_window = Window.partitionBy(group, "season")
    group_weight = F.sum(when(col("own_index").isNotNull(), col("weight")))
    global_index = coalesce("common_index", lit(1.0))
    seasonal_index = ratio(
        zero_if_null(_weighed("own_index").over(season_window))
        + global_index * _GLOBAL_SEASONALITY_WEIGHT,
        zero_if_null(group_weight.over(season_window)) + _GLOBAL_SEASONALITY_WEIGHT,
    )
    weight = when(col("step").between(-12, -1), F.pow(lit(_LEVEL_DECAY), -col("step")))
    group_window = Window.partitionBy(group)
    level = zero_if_null(
        ratio(
            F.sum(weight * col("flat")).over(group_window),
            F.sum(weight * col("index")).over(group_window),
        )
    )
    return (
        # Safe to broadcast: the global profile has one row per calendar month.
        detrended.join(broadcast(global_seasonality), "season", "left")
        .repartition(group)
        .withColumn("index", seasonal_index)
        .withColumn("forecast_sales", level * col("trend") * col("index"))
        .filter(col("step") >= 0)
        .select(
            group,
            month_label(col("step") + period.first_month).alias("year_month"),
            col("sales").alias("actual_sales"),
            col("year_ago").alias("year_ago_sales"),
            "forecast_sales",
        )
    )
