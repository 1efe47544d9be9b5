"""Null-safe scalar expressions.

Accounting data mark a missing value with SQL NULL only. NaN and
infinities produced by arithmetic or found in the input are turned into
NULL where the rules call for it, and division never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written year-month-day with one- or two-digit month and day.
_NUMBER = r"(?i)^\s*[+-]?([0-9]+\.?[0-9]*(e[+-]?[0-9]+)?|\.[0-9]+(e[+-]?[0-9]+)?|nan|inf(inity)?)\s*$"
_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den; NULL when den is 0 or either side is NULL."""
    return F.try_divide(col(num), col(den))


def safe_log(x: str | Column) -> Column:
    """Natural log where x > 0, else NULL."""
    x = col(x)
    return F.when(x > 0, F.log(x))


def coalesce_zero(x: str | Column) -> Column:
    return F.coalesce(col(x), F.lit(0.0))


def nan_to_null(x: str | Column) -> Column:
    """NaN becomes NULL; infinities stay."""
    x = col(x)
    return F.when(~F.isnan(x), x)


def finite_or_null(x: str | Column) -> Column:
    """NaN and +/-infinity become NULL."""
    x = col(x)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def is_missing(x: str | Column) -> Column:
    """True for NULL or NaN."""
    x = col(x)
    return x.isNull() | F.isnan(x)


def lenient_date(x: str | Column) -> Column:
    """Parse year-month-day text with 1-2 digit month/day; anything else,
    including impossible days, becomes NULL."""
    x = col(x)
    return F.when(x.rlike(_YMD), F.try_to_date(x, "yyyy-M-d"))


def number(x: str | Column) -> Column:
    """Text to double if it is a decimal number, NaN or an infinity; anything
    else becomes NULL, also forms a plain cast accepts, such as ``12d``."""
    x = col(x)
    return F.when(x.rlike(_NUMBER), x.try_cast("double"))


def decimal_comma_double(x: str | Column) -> Column:
    """Price text to double: every comma becomes a point, unparseable text
    becomes NULL, NaN becomes NULL."""
    parsed = number(F.replace(col(x), F.lit(","), F.lit(".")))
    return nan_to_null(parsed)
