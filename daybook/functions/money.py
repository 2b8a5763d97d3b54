"""Exact money arithmetic.

Amounts are stored as doubles, so a double sum depends on summation order
and engines round doubles differently (1.005 is 1.00499... in binary).
Totals are therefore taken to 4 decimals, summed as decimals, and rounded
half away from zero to 2 decimals before returning to double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_DECIMAL = "decimal(28,4)"


def exact_amount(amount) -> Column:
    """The amount as a 4-decimal exact value; NULL for NULL or NaN."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return a.try_cast(AMOUNT_DECIMAL)


def round_money(decimal_total) -> Column:
    """Round an exact total half away from zero to cents, as a double."""
    return F.round(decimal_total, 2).cast("double")


def infinite_amount(amount) -> Column:
    """The amount if it is infinite, which no exact value can be; else NULL."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(F.abs(a) == float("inf"), a)


def whole_total(decimal_total, infinite_total) -> Column:
    """The rounded total of exact amounts, or the infinity that infinite ones add up to; NULL if these have both signs."""
    return F.when(infinite_total.isNull(), round_money(decimal_total)).when(~F.isnan(infinite_total), infinite_total)


def money_total(amount) -> Column:
    """Aggregate: exact sum of non-NULL amounts rounded to cents; NULL if none."""
    return whole_total(F.sum(exact_amount(amount)), F.sum(infinite_amount(amount)))


# Scale at which unrounded totals are summed: exact for amounts with up to ten decimals.
UNROUNDED_DECIMAL = "decimal(38,10)"


def exact_sum(amount) -> Column:
    """Aggregate: unrounded sum of non-NULL amounts, computed exactly and returned as a double.

    A double sum depends on the order rows are added in; this one does not,
    so the result is the same under any partitioning. NULL when no amount is
    present; NaN if any amount is NaN, as a double sum would give.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    total = F.sum(a.try_cast(UNROUNDED_DECIMAL)).cast("double")
    return F.when(F.count_if(F.isnan(a)) > 0, F.lit(float("nan"))).otherwise(total)


def exact_mean(amount) -> Column:
    """Aggregate: exact_sum divided by the number of non-NULL amounts."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return exact_sum(a) / F.count(a)
