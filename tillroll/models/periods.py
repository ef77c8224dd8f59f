"""Prediction periods. Models train only on order lines dated before the period they predict."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, date_from_unix_date, lit

from tillroll.functions.dates import month_number

_EPOCH_MONTH = 1970 * 12


@dataclass(frozen=True)
class Period:
    """``months`` calendar months starting at ``first_month``, a :func:`~tillroll.functions.dates.month_number`."""

    first_month: int
    months: int = 3

    @classmethod
    def latest(cls, lines: DataFrame, months: int = 3) -> "Period":
        """Return the table's last ``months`` months as a holdout period for evaluating predictions against actuals."""
        last_month = lines.agg(
            coalesce(month_number(F.max("order_date")), lit(_EPOCH_MONTH))
        ).first()[0]
        return cls(last_month + 1 - months, months)

    def shifted(self, periods: int) -> "Period":
        """Shift forward or back by whole periods; ``Period.latest(lines).shifted(1)`` is the first future period."""
        return Period(self.first_month + periods * self.months, self.months)

    def first_day(self) -> Column:
        return add_months(date_from_unix_date(lit(0)), self.first_month - _EPOCH_MONTH)

    def is_history(self) -> Column:
        return col("order_date") < self.first_day()

    def covers(self) -> Column:
        return ~self.is_history() & self.shifted(1).is_history()
