"""Validation rules and arithmetic for estimated amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendermill.schema import MONEY_TOTAL_TYPE

# Currencies used in the source data.
CURRENCIES = ("DOP", "USD", "EUR", "GBP", "COP", "MXN")

# Amounts are never summed across currencies; monetary metrics use Dominican pesos only.
DOP = "DOP"

# Amounts at or above this threshold, in any currency, are treated as data entry errors.
AMOUNT_LIMIT = 100_000_000_000

NULL_AMOUNT = "Null amount"
NEGATIVE_AMOUNT = "Negative amount"


def limit_label(limit: float) -> str:
    """Format the limit for reports, e.g. ``>=100B``."""
    return f">={limit / 1e9:g}B" if limit >= 1e9 else f">={limit:.15g}"


def extreme_amount_reason(limit: float) -> str:
    """Return the removal reason for amounts at or above the limit."""
    return f"Extreme amount ({limit_label(limit)})"


def removal_reason(amount: Column, limit: float = AMOUNT_LIMIT) -> Column:
    """Return the removal reason for an unrounded amount, or null if it is valid. Zero is valid."""
    return (
        F.when(amount.isNull(), NULL_AMOUNT)
        .when(amount < 0, NEGATIVE_AMOUNT)
        .when(amount >= float(limit), extreme_amount_reason(limit))
    )


def dop_amount(
    amount_col: str = "estimated_amount", currency_col: str = "currency"
) -> Column:
    """Return the amount if the currency is DOP, otherwise null."""
    return F.when(F.col(currency_col) == DOP, F.col(amount_col))


def total(amount: Column | str) -> Column:
    """Return the exact decimal sum, independent of partitioning; null if there are no amounts."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def mean(amount: Column | str) -> Column:
    """Compute the mean as a double from the exact sum; decimal ``avg`` keeps only six places."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def zero_if_null(amount: Column | str) -> Column:
    """Coalesce a null monetary total to zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage from two counts, as a decimal so that rounding ties are exact."""
    return F.try_divide(
        (numerator * 100).cast("decimal(19,0)"), denominator.cast("decimal(17,0)")
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide using integer arithmetic to avoid floating-point precision loss."""
    return F.call_function("div", dividend, F.lit(divisor))
