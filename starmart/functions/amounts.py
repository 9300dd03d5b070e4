"""Exact money totals and safe ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from starmart.schemas import MONEY_TOTAL


def coalesce_amount(amount: Column | str) -> Column:
    """Cast the amount to ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum, or 0 if there are none."""
    return coalesce_amount(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0 or null.

    Operands are cast to double first, because decimal division keeps only six decimal places.
    """
    operands = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return try_divide(*(col.cast("double") for col in operands))
