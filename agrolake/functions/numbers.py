"""Numeric helpers that keep ANSI mode on and still give NULL for bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional minus sign, digits, optionally a point and more digits. The
# last group demands the very end of the text; ``$`` would also match before a final line break.
PLAIN_NUMERAL = r"^-?[0-9]+(\.[0-9]+)?(?![\s\S])"


def plain_number(text: Column) -> Column:
    """The numeral in ``text`` as a double; NULL for empty cells, ``nd``, ``-``, decimal commas..."""
    return F.when(text.rlike(PLAIN_NUMERAL), text.try_cast("double"))


def comma_number(text: Column) -> Column:
    """As ``plain_number``, but the decimal point may also be written as a comma."""
    return plain_number(F.regexp_replace(text, r"^(-?[0-9]+),([0-9]+)(?![\s\S])", "$1.$2"))


def as_double(c: Column) -> Column:
    return c.cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean_2dp(c: Column) -> Column:
    """Mean of a double column, rounded half away from zero to 2 places.

    The values are summed as decimals, which makes the mean independent of the order in which
    tasks combine partial sums; a double sum could land on either side of a rounding tie.
    """
    return F.round(F.avg(c.cast("decimal(28,8)")), 2).cast("double")
