"""Data quality checks and profiling for delivered files, raw records and typed order lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit

from tillroll.analyses import audits, estimates
from tillroll.functions.dates import YEAR_FIRST
from tillroll.operators import exports, quality
from tillroll.operators.free_dates import recover_dates
from tillroll.operators.repeats import distinct_rows
from tillroll.sources.exports import Exports, exports_in_column
from tillroll.sources.store import Table
from tillroll.sources.tables import read_priced_lines, read_table
from tillroll.workspace import checkpoint, unique_folder_path

log = logging.getLogger(__name__)

_MAX_LOGGED_WARNINGS = 10


def _read_delivered_exports(spark: SparkSession, data: str) -> Exports:
    return exports_in_column(read_table(spark, data, "order_files"))


def normalise_headers(spark: SparkSession, data: str) -> DataFrame:
    """List each export's headers with their normalised names, flagging empty or colliding names."""
    return exports.describe_headers(_read_delivered_exports(spark, data)).drop(
        "accepted"
    )


def export_layouts(spark: SparkSession, data: str) -> DataFrame:
    """List header layouts, when each first appeared and whether it loads, to track schema drift in shop exports."""
    return exports.header_layouts(read_table(spark, data, "order_files"))


def validate_csv_files(spark: SparkSession, data: str) -> DataFrame:
    """Report each export's shape, ragged records and missing columns, and whether a load would accept it."""
    return exports.validate_exports(_read_delivered_exports(spark, data))


def infer_column_types(spark: SparkSession, data: str) -> DataFrame:
    """Infer each export column's type from all its values, and report leading zeros a numeric cast would drop."""
    return exports.infer_export_column_types(_read_delivered_exports(spark, data))


def infer_file_date_format(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Infer one date format per export from its first date, so that day-first files are recognised.

    Every export with a date not in year-month-day format gets a warning in the ``date_warnings`` table.
    """
    formats_df = checkpoint(exports.date_formats(_read_delivered_exports(spark, data)))
    irregular_df = formats_df.filter(
        (col("date_format") != YEAR_FIRST) | (col("unreadable_count") > 0)
    )
    warning = format_string(
        "export %d has dates in %s, and %d of its %d cannot be read that way",
        "file_id",
        coalesce("date_format", lit("no known format")),
        "unreadable_count",
        "value_count",
    )
    warnings_table = Table(
        spark, f"{output or unique_folder_path(spark, 'dates')}/date_warnings"
    )
    if warning_count := warnings_table.replace(
        irregular_df.select("file_id", warning.alias("warning"))
    ):
        preview = "; ".join(
            row.warning for row in warnings_table.read().take(_MAX_LOGGED_WARNINGS)
        )
        log.warning(
            "%d exports have irregular dates, all listed in %s: %s",
            warning_count,
            warnings_table.path,
            preview,
        )
    return formats_df


def latest_file_deliveries(spark: SparkSession, data: str) -> DataFrame:
    """Identify which delivery of each export to load, so that redeliveries do not duplicate orders."""
    return exports.classify_deliveries(read_table(spark, data, "order_files"))


def run_report(spark: SparkSession, data: str) -> DataFrame:
    """Summarise a transform of the raw records: row count, date range, sales, profit and margin."""
    return quality.compute_run_totals(read_table(spark, data, "raw_orders"))


def quality_checks(spark: SparkSession, data: str) -> DataFrame:
    """Count and log warnings for negative sale prices, negative profits and irregular dates in the raw records."""
    return quality.check_quality(read_table(spark, data, "raw_orders"))


def null_profile(spark: SparkSession, data: str) -> DataFrame:
    """Count the missing values in each column of the raw records."""
    return quality.null_profile(read_table(spark, data, "raw_orders"))


def null_marker_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count the null markers in each column, including variants that cleaning would not replace."""
    return quality.count_null_markers(read_table(spark, data, "raw_orders"))


def approx_column_cardinalities(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the cardinality of each raw column, to distinguish keys from categorical columns."""
    return estimates.column_cardinalities(read_table(spark, data, "raw_orders"))


def parse_order_dates(
    spark: SparkSession, data: str, *, fail_fast: bool = False
) -> DataFrame:
    """Parse each raw record's order date and report whether the expected format or a fallback matched."""
    raw_df = read_table(spark, data, "raw_orders")
    quality.check_dates(raw_df, fail_fast=fail_fast)
    return quality.with_date_outcome(raw_df).select(
        "record_id", "order_date", "outcome"
    )


def parse_free_form_dates(spark: SparkSession, data: str) -> DataFrame:
    """Parse each raw record's order date, allowing month names, short years, missing separators and times."""
    dates_df = recover_dates(
        read_table(spark, data, "raw_orders").select("record_id", "order_date")
    )
    return dates_df.select(
        "record_id", "date_text", "order_date", "outcome", "ambiguous"
    )


def repeated_lines(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the order lines without exact duplicates, and report duplicate line ids and where their rows differ."""
    lines_df = read_table(spark, data, "order_lines")
    deduplicated_table = Table(
        spark, f"{output or unique_folder_path(spark, 'repeats')}/distinct_lines"
    )
    deduplicated_table.replace(distinct_rows(lines_df))
    return audits.repeated_lines(lines_df, deduplicated_table.read())


def label_spelling_variants(spark: SparkSession, data: str) -> DataFrame:
    """Find labels that split report groups by case, padding or Unicode form, with their canonical spelling."""
    return audits.find_spelling_variants(read_table(spark, data, "order_lines"))


def standardise_labels(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write and return the order lines with canonical label spellings, so that report groups no longer split."""
    standardised_table = Table(
        spark, f"{output or unique_folder_path(spark, 'labels')}/standardised_lines"
    )
    standardised_table.replace(
        audits.with_preferred_spellings(read_table(spark, data, "order_lines"))
    )
    return standardised_table.read()


def misfiled_products(spark: SparkSession, data: str) -> DataFrame:
    """Find sales recorded outside the product's usual category, which distort the category reports."""
    return audits.find_misclassified_products(read_priced_lines(spark, data))


def price_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Find order lines priced at more than three times, or less than a third of, their product's median."""
    return audits.price_outliers(read_table(spark, data, "order_lines"))
