"""Salary midpoints, the quantity every pay report averages.

A contract entry counts when its key is exactly ``b2b`` or ``permanent`` and its
``from``, ``to`` and ``currency`` are all present.  Whole bounds use floor
division of their sum by two (10000 and 15001 give 12500); fractional bounds
round the half-sum half away from zero.  Decimal arithmetic keeps it exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTED_TYPES = ("b2b", "permanent")


def is_whole(x: Column) -> Column:
    return F.floor(x) == x


def midpoint(pay_from: Column, pay_to: Column) -> Column:
    """Midpoint of a range as an exact decimal with no fraction."""
    total = pay_from + pay_to
    return F.when(
        is_whole(pay_from) & is_whole(pay_to), F.floor(total / F.lit(2))
    ).otherwise(F.round(total / F.lit(2), 0))


def counted(range_struct: Column) -> Column:
    """True when a range has both bounds and a currency."""
    return (
        range_struct["from"].isNotNull()
        & range_struct["to"].isNotNull()
        & range_struct["currency"].isNotNull()
    )


def rounded_mean(x: Column) -> Column:
    """Mean of whole numbers rounded half away from zero to a whole number, as a double.

    Rounds once, from the exact sum: the quotient of ``2 |sum| + count`` by ``2 count``.
    """
    total, count = F.sum(x), F.count(x)
    doubled = F.abs(total) * 2 + count
    quotient = (doubled - doubled % (count * 2)).cast("double") / (count * 2)
    return F.when(count > 0, F.signum(total.cast("double")) * quotient)
