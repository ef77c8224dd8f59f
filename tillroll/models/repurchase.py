"""Customer repurchase probability, predicted by logistic regression trained on outcomes from earlier periods."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    inline,
    least,
    lit,
    log1p,
    struct,
    when,
)

from tillroll.analyses.measures import filter_not_null
from tillroll.functions.dates import month_number
from tillroll.models.periods import Period
from tillroll.workspace import checkpoint, checkpoint_with_metrics

# The baseline used without training data assumes a customer's order rate halves after this many inactive days.
_IDLE_DAYS = 60


def _build_customer_snapshots(
    order_dates: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Build point-in-time features and a ``repurchased`` label for each period and customer with earlier orders."""

    def build_snapshot(period: Period) -> Column:
        age_days = when(period.is_history(), datediff(period.first_day(), "order_date"))
        return struct(
            lit(period.first_month).alias("first_month"),
            F.min(age_days).cast("bigint").alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count(age_days).alias("order_days"),
            count_if(age_days <= 365).alias("order_days_last_year"),
            bool_or(period.covers()).alias("repurchased"),
        )

    customers = order_dates.groupBy("customer_id").agg(
        array(*map(build_snapshot, periods)).alias("standings")
    )
    return customers.select("customer_id", inline("standings")).filter(
        col("order_days") > 0
    )


def _features() -> list[Column]:
    log_recency = log1p("recency_days")
    # Expected number of orders since the customer's last one, at their historical order rate.
    expected_orders = (
        col("recency_days")
        * (col("order_days") - 1)
        / (col("tenure_days") - col("recency_days") + 30)
    )
    log_counts = (
        log1p(name) for name in ("tenure_days", "order_days", "order_days_last_year")
    )
    return [
        log_recency,
        log_recency * log_recency / 10,
        log1p(expected_orders),
        *log_counts,
    ]


def _baseline_probability(period: Period) -> Column:
    """Estimate repurchase probability from the customer's historical order rate, decayed by inactivity."""
    order_rate = (
        (col("order_days") - 0.5)
        / (col("tenure_days") + 30)
        / (1 + col("recency_days") / _IDLE_DAYS)
    )
    return 1 - exp(-order_rate * 30 * period.months)


def _fit(examples: DataFrame, period: Period) -> Column:
    """Fit the model and return its predicted probability as an expression over the snapshot columns.

    Snapshots with identical features are aggregated into one weighted example.
    """
    features = _features()
    training_df, metrics = checkpoint_with_metrics(
        examples.groupBy(array(*features).alias("features")).agg(
            avg(col("repurchased").cast("double")).alias("label"),
            F.count("*").alias("weight"),
        ),
        varies=F.min("label") < F.max("label"),
    )
    if not metrics["varies"]:
        return _baseline_probability(period)
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-3
    )
    model = regression.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    log_odds = sum(
        (feature * float(coef) for feature, coef in zip(features, model.coefficients)),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-log_odds))


def _training_periods(period: Period, history_months: int, count: int) -> list[Period]:
    """Return up to ``count`` earlier periods, each preceded by some history. They overlap if the history is short."""
    available_months = history_months - period.months
    stride = max(min(period.months, available_months // count), 1)
    latest_start = period.first_month - period.months
    return [
        Period(latest_start - offset, period.months)
        for offset in range(0, available_months, stride)[:count]
    ]


def repurchase_scores(
    lines: DataFrame, period: Period, *, training_periods: int = 4
) -> DataFrame:
    """Return each existing customer's ``probability`` of ordering in the period, along with the actual outcome.

    The model trains on every customer's outcome in the previous ``training_periods`` periods; using four quarters
    avoids seasonal bias. Features use the full history. If the history is no longer than one period or the labels
    are constant, no model can be fitted, and the probability falls back to each customer's order-rate baseline.
    """
    order_dates, metrics = checkpoint_with_metrics(
        filter_not_null(lines, "customer_id", "order_date")
        .select("customer_id", "order_date")
        .distinct(),
        first_month=least(month_number(F.min("order_date")), lit(period.first_month)),
    )
    earlier_periods = _training_periods(
        period, period.first_month - metrics["first_month"], training_periods
    )
    snapshots = checkpoint(
        _build_customer_snapshots(order_dates, [period, *earlier_periods])
    )
    is_target_period = col("first_month") == period.first_month
    probability = _fit(snapshots.filter(~is_target_period), period).alias("probability")
    return snapshots.filter(is_target_period).select(
        "customer_id", "recency_days", "repurchased", probability
    )
