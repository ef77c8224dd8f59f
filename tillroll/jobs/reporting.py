"""Jobs that write the eight standard reports from the orders table, and the end-to-end reporting pipeline."""

import logging
from collections import defaultdict
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from tillroll.analyses import reports
from tillroll.analyses.measures import aggregate_lines
from tillroll.config import DEFAULT_REPORTS, LoadConfig, ReportConfig
from tillroll.jobs.load import SUMMARY, load_records, orders_table, side_table
from tillroll.jobs.stages import run_concurrently, stage
from tillroll.operators.cleaning import (
    REQUIRED_COLUMNS,
    require_columns,
    with_clean_names,
)
from tillroll.sources.store import Batch, Table
from tillroll.workspace import checkpoint

log = logging.getLogger(__name__)

# Subdirectory of the load target that holds the reports.
REPORTS_DIR = "reports"
# Row order is not preserved across files, so each row stores its position. Sort by this column when reading.
POSITION = "position"
# ``monotonically_increasing_id`` uses this many low bits for the row counter and the upper bits for the partition id.
_COUNTER_BITS = 33
_PRODUCT_GRAIN = ("region", "product_id")
_DAILY_GRAIN = ("order_date", "category", "sub_category", "ship_mode")


class Report(NamedTuple):
    """A report definition: its build function and the label and amount columns shown in the overview.

    Reports with the same ``grain`` share one pre-aggregated input. Those without a grain read the order lines.
    """

    build: Callable[[DataFrame], DataFrame]
    label: str
    amount: str
    grain: tuple[str, ...] = ()


def standard_reports(config: ReportConfig = DEFAULT_REPORTS) -> dict[str, Report]:
    """Return the eight standard reports, keyed by table name."""
    years = {"base_year": config.base_year, "compare_year": config.compare_year}
    top_products = partial(reports.top_products, count=config.top_products)
    top_by_region = partial(reports.top_products_by_group, ranks=config.top_per_region)
    monthly_growth = partial(reports.monthly_growth, **years)
    profit_growth = partial(reports.profit_growth, **years)
    top_customers = partial(
        reports.top_customers, count=config.top_customers, groups=config.score_groups
    )
    return {
        "top_products": Report(
            top_products, "product_id", "total_revenue", _PRODUCT_GRAIN
        ),
        "top_products_by_region": Report(
            top_by_region, "product_id", "total_sales", _PRODUCT_GRAIN
        ),
        "monthly_growth": Report(
            monthly_growth, "order_month", "growth_absolute", _DAILY_GRAIN
        ),
        "peak_month_by_category": Report(
            reports.peak_month, "category", "peak_sales", _DAILY_GRAIN
        ),
        "profit_growth_by_sub_category": Report(
            profit_growth, "sub_category", "profit_growth_absolute", _DAILY_GRAIN
        ),
        "weekday_seasonality": Report(
            reports.weekday_seasonality, "day_name", "total_profit", _DAILY_GRAIN
        ),
        "ship_mode_performance": Report(
            reports.ship_mode_performance, "ship_mode", "total_profit", _DAILY_GRAIN
        ),
        "rfm_top_customers": Report(top_customers, "customer_id", "total_spent"),
    }


def write_report(
    report_df: DataFrame, reports_dir: str, name: str, batch: Batch | None = None
) -> None:
    """Overwrite one report in ``reports_dir``, preserving its row order."""
    Table(report_df.sparkSession, f"{reports_dir}/{name}").replace(
        report_df.withColumn(POSITION, monotonically_increasing_id()), batch
    )


def write_reports(
    orders: DataFrame,
    reports_dir: str,
    config: ReportConfig = DEFAULT_REPORTS,
    batch: Batch | None = None,
) -> None:
    """Overwrite all eight reports in ``reports_dir`` using three scans of ``orders``.

    ``Table.read`` returns an immutable snapshot, so all reports see the same rows. A report that fails, e.g. on a
    missing column, does not block the others. On a restart, reports already written for ``batch`` are skipped.
    """
    spark = orders.sparkSession
    pending = defaultdict(dict)
    for name, report in standard_reports(config).items():
        if not Table(spark, f"{reports_dir}/{name}").has(batch):
            pending[report.grain][name] = report

    def write(name: str, report: Report, df: DataFrame) -> None:
        with stage(f"report {name}"):
            write_report(report.build(df), reports_dir, name, batch)

    def write_grain_reports(grain: tuple[str, ...]) -> None:
        df = orders
        if group_cols := [name for name in grain if name in orders.columns]:
            with stage(f"totals by {', '.join(group_cols)}"):
                df = checkpoint(aggregate_lines(orders, *group_cols))
        run_concurrently(
            spark,
            {
                name: partial(write, name, report, df)
                for name, report in pending[grain].items()
            },
        )

    run_concurrently(
        spark, {grain: partial(write_grain_reports, grain) for grain in pending}
    )


def read_report(spark: SparkSession, reports_dir: str, name: str) -> DataFrame:
    """Read a stored report in its original row order."""
    return Table(spark, f"{reports_dir}/{name}").read().orderBy(POSITION).drop(POSITION)


def build_overview(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Union the label and main amount columns of all stored reports, with row numbers per report.

    Ties can make a report as large as the product catalogue, so row numbers are derived from the row counts of the
    sorted partitions it was written from. This avoids re-sorting it in a single task.
    """
    report_dfs = (
        Table(spark, f"{reports_dir}/{name}")
        .read()
        .select(
            lit(name).alias("report"),
            shiftright(POSITION, _COUNTER_BITS).alias("part"),
            (col(POSITION) % 2**_COUNTER_BITS).alias("within_part"),
            col(report.label).cast("string").alias("label"),
            col(report.amount).alias("amount"),
        )
        for name, report in standard_reports().items()
    )
    combined = reduce(DataFrame.unionByName, report_dfs)
    running_count = F.sum("count").over(Window.partitionBy("report").orderBy("part"))
    offsets = (
        combined.groupBy("report", "part")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    row_no = col("before") + col("within_part") + 1
    return combined.join(offsets, ["report", "part"]).select(
        "report", row_no.alias("row_no"), "label", "amount"
    )


def run_report_pipeline(
    raw_df: DataFrame,
    config: LoadConfig,
    report_config: ReportConfig = DEFAULT_REPORTS,
    *,
    run_id: str | None = None,
) -> str:
    """Load raw text records, write the reports and return their directory. Stop at the first failed stage.

    Rerunning with the same ``run_id`` resumes the run. Without a ``run_id``, it starts from scratch.
    """
    spark = raw_df.sparkSession
    batch = Batch(run_id, 0) if run_id else None
    with stage("check columns"):
        require_columns(with_clean_names(raw_df), REQUIRED_COLUMNS)
    if side_table(spark, config, SUMMARY).has(batch):
        log.info("run %s has loaded the orders already", run_id)
    else:
        with stage("transform and load"):
            load_records(raw_df, config, batch)
    reports_dir = f"{config.target}/{REPORTS_DIR}"
    write_reports(orders_table(spark, config).read(), reports_dir, report_config, batch)
    return reports_dir
