"""Job parameters."""

from dataclasses import dataclass

from tillroll.functions.dates import MONTH_FIRST, YEAR_FIRST
from tillroll.functions.text import NULL_MARKERS

ORDERS_TABLE = "df_orders"
INSERT_BATCH_ROWS = 1000
BASE_YEAR = 2022
COMPARE_YEAR = 2023


@dataclass(frozen=True)
class ReadingRules:
    """Rules for parsing text into typed values. The first date format is the primary one; the rest are fallbacks."""

    null_markers: tuple[str, ...] = NULL_MARKERS
    date_formats: tuple[str, ...] = (YEAR_FIRST, MONTH_FIRST)


DEFAULT_RULES = ReadingRules()


@dataclass(frozen=True)
class LoadConfig:
    """Output location and input handling options for a load.

    ``target`` is a directory with one subdirectory for the orders table and one for each other output. With
    ``fail_fast``, bad input aborts the load before any table is modified; otherwise it is reported. With
    ``never_empty``, the load aborts in the same way if no export can be loaded. With ``infer_dates``, the date
    format is inferred separately for each export.
    """

    target: str
    table_name: str = ORDERS_TABLE
    table_format: str = "parquet"
    csv_member: str = "orders.csv"
    rules: ReadingRules = DEFAULT_RULES
    fail_fast: bool = False
    never_empty: bool = False
    infer_dates: bool = False


@dataclass(frozen=True)
class ReportConfig:
    """Comparison years, top-N limits and number of RFM score buckets for the eight standard reports."""

    base_year: int = BASE_YEAR
    compare_year: int = COMPARE_YEAR
    top_products: int = 10
    top_per_region: int = 5
    top_customers: int = 20
    score_groups: int = 4

    def __post_init__(self) -> None:
        if self.base_year == self.compare_year:
            raise ValueError(
                f"growth needs two different years, not {self.base_year} twice"
            )


DEFAULT_REPORTS = ReportConfig()
