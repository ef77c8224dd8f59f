"""Profiling, data quality checks and run summaries for raw records. Each takes a single pass."""

import datetime
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillroll.config import DEFAULT_RULES, ReadingRules
from tillroll.errors import BadInputError
from tillroll.functions.dates import parse_date, parse_date_as
from tillroll.functions.money import as_double, rounded_percent, sum_or_zero
from tillroll.functions.text import (
    NULL_MARKERS,
    named,
    matches_null_marker,
    without_marker,
)
from tillroll.operators.cleaning import (
    REQUIRED_COLUMNS,
    SOURCE_TEXT,
    parse_records,
    require_columns,
    text_columns,
    replace_null_markers,
    drop_input_columns,
)
from tillroll.operators.frames import with_columns_computed_once

log = logging.getLogger(__name__)

_DATE_OUTCOME = "date outcome"
_WARNING_TEMPLATES = {
    "negative_sale_rows": "{negative_sale_rows} rows have a negative sale price",
    "negative_profit_rows": "{negative_profit_rows} rows ({negative_profit_pct}%) have a negative profit",
    "fallback_date_rows": "{fallback_date_rows} order dates are not in the expected form and were read by a fallback",
    "unreadable_date_rows": "{unreadable_date_rows} order dates are unreadable",
}


def format_warnings(counts: Mapping) -> list[str]:
    """Return a warning message for each non-zero issue count."""
    return [
        template.format_map(counts)
        for name, template in _WARNING_TEMPLATES.items()
        if counts.get(name)
    ]


def _log_warnings(counts: Mapping) -> None:
    for message in format_warnings(counts):
        log.warning("%s", message)


def _date_outcome(date_text: Column, rules: ReadingRules) -> Column:
    """Classify the result of parsing ``order_date`` as missing, unreadable, strict or fallback."""
    return (
        when(date_text.isNull(), "missing")
        .when(col("order_date").isNull(), "unreadable")
        .when(parse_date_as(date_text, rules.date_formats[0]).isNotNull(), "strict")
        .otherwise("fallback")
    )


def _parse_with_date_outcome(raw_df: DataFrame, rules: ReadingRules) -> DataFrame:
    return parse_records(raw_df, rules).withColumn(
        _DATE_OUTCOME, _date_outcome(col(SOURCE_TEXT)["order_date"], rules)
    )


def _total_metrics() -> list[Column]:
    return [
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        sum_or_zero("sale_price").alias("total_sales"),
        sum_or_zero("profit").alias("total_profit"),
    ]


def _quality_metrics() -> list[Column]:
    return [
        count_if(col("sale_price") < 0).alias("negative_sale_rows"),
        count_if(col("profit") < 0).alias("negative_profit_rows"),
        count_if(col(_DATE_OUTCOME) == "fallback").alias("fallback_date_rows"),
        count_if(col(_DATE_OUTCOME) == "unreadable").alias("unreadable_date_rows"),
    ]


def _percent(part: Decimal | int, total: Decimal | int) -> float | None:
    return (
        float((Decimal(100) * part / total).quantize(Decimal("0.1"), ROUND_HALF_UP))
        if total
        else None
    )


@dataclass(frozen=True)
class RunSummary:
    """Input and output metrics for a transform. ``null_counts`` omits columns with no nulls."""

    input_columns: list[str]
    columns: list[str]
    null_counts: dict[str, int]
    row_count: int
    first_order_date: datetime.date | None
    last_order_date: datetime.date | None
    total_sales: Decimal
    total_profit: Decimal
    profit_margin_pct: float | None
    negative_sale_rows: int
    negative_profit_rows: int
    negative_profit_pct: float | None
    fallback_date_rows: int
    unreadable_date_rows: int

    @property
    def warnings(self) -> list[str]:
        return format_warnings(vars(self))

    def log(self) -> None:
        log.info(
            "%d rows of %d columns became the columns %s",
            self.row_count,
            len(self.input_columns),
            self.columns,
        )
        log.info("missing values: %s", self.null_counts)
        log.info(
            "order dates run from %s to %s", self.first_order_date, self.last_order_date
        )
        log.info(
            "sales %.2f, profit %.2f, margin %s%%",
            self.total_sales,
            self.total_profit,
            self.profit_margin_pct,
        )
        _log_warnings(vars(self))


class ObservedTransform:
    """Transforms raw records into orders, collecting summary metrics when ``orders`` is first written."""

    def __init__(self, raw_df: DataFrame, rules: ReadingRules = DEFAULT_RULES):
        self._input_columns = raw_df.columns
        self._seen = Observation()
        fields = [
            col(SOURCE_TEXT)[name] if name in REQUIRED_COLUMNS else named(name)
            for name in raw_df.columns
        ]
        # Observed aggregates are interpreted row by row, so keep them simple and combine them afterwards.
        observed_df = _parse_with_date_outcome(raw_df, rules).observe(
            self._seen,
            array(*map(F.count, fields)).alias("value_counts"),
            F.count("*").alias("row_count"),
            *_total_metrics(),
            *_quality_metrics(),
        )
        self.orders = drop_input_columns(observed_df).drop(_DATE_OUTCOME)

    def summary(self) -> RunSummary:
        metrics = self._seen.get
        row_count = metrics["row_count"]
        non_null_counts = zip(self._input_columns, metrics.pop("value_counts"))
        return RunSummary(
            input_columns=self._input_columns,
            columns=self.orders.columns,
            null_counts={
                name: row_count - count
                for name, count in non_null_counts
                if count < row_count
            },
            profit_margin_pct=_percent(metrics["total_profit"], metrics["total_sales"]),
            negative_profit_pct=_percent(metrics["negative_profit_rows"], row_count),
            **metrics,
        )


def compute_run_totals(
    raw_df: DataFrame, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the record count, date range, sales, profit and margin."""
    orders_df = drop_input_columns(parse_records(raw_df, rules))
    log.info(
        "%d input columns become the columns %s", len(raw_df.columns), orders_df.columns
    )
    return orders_df.agg(
        F.count("*").alias("row_count"), *_total_metrics()
    ).withColumns(
        {
            "total_sales": as_double("total_sales"),
            "total_profit": as_double("total_profit"),
            "profit_margin_pct": rounded_percent("total_profit", "total_sales"),
        }
    )


def check_quality(raw_df: DataFrame, rules: ReadingRules = DEFAULT_RULES) -> DataFrame:
    """Eagerly count negative amounts and irregular dates, log a warning per issue type, and return a one-row report."""
    counts_df = _parse_with_date_outcome(raw_df, rules).agg(
        F.count("*").alias("row_count"), *_quality_metrics()
    )
    report_df = counts_df.select(
        "row_count",
        "negative_sale_rows",
        "negative_profit_rows",
        rounded_percent(
            col("negative_profit_rows").cast("decimal(20,0)"), "row_count"
        ).alias("negative_profit_pct"),
        "fallback_date_rows",
        "unreadable_date_rows",
    )
    arrow_table = report_df.toArrow()
    _log_warnings(arrow_table.to_pylist()[0])
    return raw_df.sparkSession.createDataFrame(arrow_table)


def with_date_outcome(
    raw_df: DataFrame, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Parse ``order_date``, adding the source string as ``date_text`` and the parse status as ``outcome``."""
    require_columns(raw_df, ["order_date"])
    date_text = col("date_text")
    return (
        raw_df.withColumn(
            "date_text",
            without_marker(col("order_date").cast("string"), rules.null_markers),
        )
        .withColumn("order_date", parse_date(date_text, rules.date_formats))
        .withColumn("outcome", _date_outcome(date_text, rules))
    )


def check_dates(
    raw_df: DataFrame, rules: ReadingRules = DEFAULT_RULES, *, fail_fast: bool = False
) -> None:
    """Log warnings for fallback-format and unparseable dates; with ``fail_fast``, raise if any is unparseable."""
    is_unparseable = col("outcome") == "unreadable"
    counts_df = with_date_outcome(raw_df, rules).agg(
        count_if(col("outcome") == "fallback").alias("fallback_date_rows"),
        count_if(is_unparseable).alias("unreadable_date_rows"),
        F.min(when(is_unparseable, col("date_text"))).alias("example"),
    )
    metrics = counts_df.first()
    _log_warnings(metrics.asDict())
    if fail_fast and metrics.unreadable_date_rows:
        raise BadInputError(
            f"{metrics.unreadable_date_rows} order dates are unreadable, such as {metrics.example!r}"
        )


def null_profile(raw_df: DataFrame, markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
    """Count nulls, including null markers, per string column, omitting columns with none."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(named(name).isNull()).alias("null_count"),
        )
        for name in text_columns(raw_df)
    ]
    profile_df = (
        replace_null_markers(raw_df, markers)
        .agg(array(*null_counts).alias("counts"))
        .select(inline("counts"))
    )
    return profile_df.filter(col("null_count") > 0)


def count_null_markers(
    raw_df: DataFrame, markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Count the null markers in each string column, including variants that cleaning would not replace."""
    unpivoted_df = raw_df.unpivot(
        [], [named(name) for name in text_columns(raw_df)], "column_name", "spelling"
    )
    spelling = col("spelling")
    return (
        unpivoted_df.filter(matches_null_marker(spelling, markers))
        .groupBy("column_name", "spelling", spelling.isin(*markers).alias("is_marker"))
        .agg(F.count("*").alias("record_count"))
    )


def split_valid_invalid(
    raw_df: DataFrame, rules: ReadingRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return valid records as orders, and invalid records unchanged with their errors in a ``faults`` array.

    A record is invalid if a required field is missing or unparseable, or its sale price is negative.
    Negative profit is allowed.
    """
    raw_record = col("as received")

    def build_error(column_name: str, reason: Column, raw_value: Column) -> Column:
        return struct(
            lit(column_name).alias("column_name"),
            reason.alias("reason"),
            raw_value.alias("raw_value"),
        )

    def validate_field(name: str) -> Column:
        reason = when(col(SOURCE_TEXT)[name].isNull(), "missing").otherwise(
            "unreadable"
        )
        return when(
            col(name).isNull(),
            build_error(name, reason, raw_record[name].cast("string")),
        )

    price_error = when(
        col("sale_price") < 0,
        build_error("sale_price", lit("negative"), lit(None).cast("string")),
    )
    parsed_df = parse_records(
        raw_df.withColumn("as received", struct(*map(named, raw_df.columns))), rules
    )
    errors = array_compact(array(*map(validate_field, REQUIRED_COLUMNS), price_error))
    # Profit is non-null only if all three price fields were parsed.
    is_valid = (
        col("order_date").isNotNull()
        & col("profit").isNotNull()
        & (col("sale_price") >= 0)
    )
    flagged_df = with_columns_computed_once(parsed_df, **{"is sound": is_valid})
    valid_df = drop_input_columns(flagged_df.filter(col("is sound"))).drop(
        "as received", "is sound"
    )
    return valid_df, flagged_df.filter(~col("is sound")).select(
        "`as received`.*", errors.alias("faults")
    )
