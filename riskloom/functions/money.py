"""Monetary aggregations that are independent of row order.

Amounts are doubles, so summing them directly introduces floating-point error that varies between
runs and can push a total across a threshold. Whole cents sum exactly as doubles (up to 2**53
cents) at the speed of a plain sum and, unlike integers or decimals, raise no overflow error on
extreme amounts. They only overflow to infinity for amounts above about 1e306.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.basic import ColumnOrName, as_column, zero_if_null


def to_cents(amount: ColumnOrName) -> Column:
    """Convert to cents. Whole cents are exact; fractional cents keep four decimal places."""
    amount = as_column(amount)
    return F.when(F.abs(amount) < 1e300, F.rint(amount * 1e6) / 1e4).otherwise(
        amount * 100.0
    )


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to an amount, rounding to whole cents (half away from zero)."""
    return F.round(cents) / 100


def money_sum(amount: ColumnOrName) -> Column:
    """Return the unrounded sum, or null if there are no non-null amounts."""
    return F.sum(to_cents(amount)) / 100


def rounded_sum(amount: ColumnOrName) -> Column:
    """Return the sum rounded to cents, or null if there are no non-null amounts."""
    return from_cents(F.sum(to_cents(amount)))


def rounded_sum_or_zero(amount: ColumnOrName) -> Column:
    """Return the sum rounded to cents, or 0 if there are no non-null amounts."""
    return zero_if_null(rounded_sum(amount))
