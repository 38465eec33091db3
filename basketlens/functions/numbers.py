"""Parsing exported numbers and rounding money.

All money stays in decimals.  Spark's ``round`` on decimals rounds half away
from zero, which is the rounding every report uses.  Division by zero is never
evaluated: ratios are guarded so ANSI mode cannot raise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading and trailing white space, including tabs and line breaks.
EDGE_BLANKS = r"^\s+|\s+$"


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def strip_blanks(col: Column | str) -> Column:
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, EDGE_BLANKS, "")


def parse_decimal(col: Column | str, precision: int, scale: int, default) -> Column:
    """Text to decimal after trimming blanks; empty, null, 'NaN' or junk gives ``default``."""
    dtype = dec(precision, scale)
    parsed = strip_blanks(col).try_cast(dtype)
    return F.coalesce(parsed, F.lit(Decimal(str(default))).cast(dtype))


def round_to(col: Column, scale: int, precision: int = 18) -> Column:
    """Round half away from zero and fix the result type; null where a number has too many digits for it."""
    return F.round(col, scale).try_cast(dec(precision, scale))


def percent(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``round(numerator / denominator * 100, scale)``; null when the denominator is 0 or null.

    Both are narrowed first: on the wide decimals of sums, Spark keeps only six digits
    of a quotient, and rounding that once more can give a wrong last digit.
    """
    ratio = numerator.cast(dec(22, 6)) * F.lit(100) / denominator.cast(dec(22, 6))
    return F.when(denominator != 0, round_to(ratio, scale, 10))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator != 0, numerator / denominator)


def lit_dec(value, precision: int = 18, scale: int = 6) -> Column:
    return F.lit(Decimal(str(value))).cast(dec(precision, scale))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` to 2 places, half away from zero; the denominator is above 0.

    Rounds once, on whole numbers: a decimal quotient is rounded already when it is rounded again.
    Both may have up to 7 decimal places and 24 digits before them.
    """
    whole = lambda col: (col * F.lit(10_000_000)).cast(dec(34, 0))
    up, down = F.abs(whole(numerator)), whole(denominator)
    cents = F.call_function("div", (up * F.lit(200)).cast(dec(38, 0)) + down, (down * F.lit(2)).cast(dec(38, 0)))
    return (F.sign(numerator).cast("int") * cents.cast(dec(20, 0)) * F.lit(Decimal("0.01"))).cast(dec(18, 2))
