"""Exact arithmetic on monetary amounts. Division by zero always returns null instead of raising."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    try_divide,
    try_mod,
    when,
)

# Source columns for the derived amounts, and the types they are parsed as.
PRICE_FIELDS = {
    "list_price": "decimal(12,2)",
    "discount_percent": "decimal(5,2)",
    "cost_price": "decimal(12,2)",
}
# Wide enough for any line amount derived from these columns, yet narrow enough for Spark to store in 64 bits.
LINE_AMOUNT_TYPE = "decimal(18,6)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def line_amounts() -> dict[str, Column]:
    """Return expressions for a line's discount, sale price and profit. A ``discount_percent`` of 20 means 20%."""
    discount = "list_price * discount_percent * 0.01"
    sale_price = f"list_price - {discount}"
    profit = f"{sale_price} - cost_price"
    return {
        "discount": expr(discount),
        "sale_price": expr(sale_price),
        "profit": expr(profit),
    }


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    return zero_if_null(F.sum(value))


def line_sum(amount: Column | str) -> Column:
    """Sum a line-level amount exactly, returning null if there are no values.

    Spark sums decimals of this precision as objects, which is slow, so whole tenths and the remaining millionths
    are summed as integers instead. This supports 9e13 lines and a total of 9e17 per group. For pre-aggregated
    amounts, use a plain sum.
    """
    micros = (_to_column(amount).cast(LINE_AMOUNT_TYPE) * 1_000_000).cast("bigint")
    tenths = F.sum(call_function("div", micros, lit(100_000)))
    remainder = F.sum(micros % 100_000)
    return tenths * Decimal("0.1") + remainder * Decimal("0.000001")


def line_sum_or_zero(amount: Column | str) -> Column:
    return zero_if_null(line_sum(amount))


def as_double(value: Column | str) -> Column:
    return _to_column(value).cast("double")


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(as_double(dividend), as_double(divisor))


def percent(part: Column | str, total: Column | str) -> Column:
    return ratio(part, total) * 100


def rounded_ratio(dividend: Column | str, divisor: Column | str, places: int) -> Column:
    """Return the decimal quotient, rounded half away from zero.

    Decimal division also rounds, and double rounding would turn 0.2499996 into 0.3. To avoid this, the quotient
    is first truncated exactly to ``places + 1`` decimal places.
    """
    scale = 10 ** (places + 1)
    scaled = _to_column(dividend) * scale
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return as_double(F.round(truncated / scale, places))


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return the percentage, rounded half away from zero to one decimal place."""
    return rounded_ratio(_to_column(part) * 100, total, 1)


def ratio_sort_key(dividend: Column | str, divisor: Column | str) -> Column:
    """Return an exact sort key for the ratio of two amounts, or null unless the divisor is positive.

    The key is the quotient computed by long division to 48 decimal places, enough to distinguish any two ratios
    of amounts below 1e18. Cross-multiplying such amounts would overflow.
    """
    current_dividend = _to_column(dividend)
    divisor = _to_column(divisor)
    digit_groups = []
    for _ in range(5):
        remainder = pmod(current_dividend, divisor)
        digit_groups.append(
            ((current_dividend - remainder) / divisor).cast("decimal(32,0)")
        )
        current_dividend = remainder * 10**12
    return when(divisor > 0, array(*digit_groups))
