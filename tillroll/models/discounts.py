"""Sensitivity of order volume to discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    trunc,
    when,
)

from tillroll.analyses.measures import filter_not_null
from tillroll.functions.money import as_double


def discount_response(
    lines: DataFrame, *, group: str = "sub_category", min_weeks: int = 10
) -> DataFrame:
    """Fit a linear regression of log weekly line count on mean weekly discount for each group.

    A slope of 0.03 means about 3% more lines per additional percentage point of discount. Surcharges (negative
    discounts) and giveaways (100% or more) are excluded.
    """
    discount = col("discount_percent")
    weekly_stats = (
        filter_not_null(lines, group, "order_date")
        .filter((discount >= 0) & (discount < 100))
        .groupBy(group, trunc("order_date", "week"))
        # Use decimal division so that equal means compare equal and a constant discount can be detected.
        .agg(
            as_double(F.sum(discount) / count("*")).alias("x"),
            log(count("*")).alias("y"),
        )
    )
    x_varies, y_varies = (F.min(name) < F.max(name) for name in "xy")
    regressions = weekly_stats.groupBy(group).agg(
        count("*").alias("week_count"),
        when(x_varies, regr_slope("y", "x")).alias("slope"),
        when(x_varies, regr_intercept("y", "x")).alias("intercept"),
        when(x_varies & y_varies, regr_r2("y", "x")).alias("r_squared"),
    )
    return regressions.filter(col("week_count") >= min_weeks)
