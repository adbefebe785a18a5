"""Arithmetic on monetary amounts and counts. Amounts remain exact decimals until division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_amount(amount_col: str) -> Column:
    """Return the unrounded mean of a decimal column; ``avg`` would round to six decimal places."""
    return safe_divide(F.sum(amount_col), F.count(amount_col))


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a decimal percentage of ``total``, rounded half up to two places."""
    return F.round(F.try_divide(count.cast("decimal(18,0)") * 100, total), 2)
