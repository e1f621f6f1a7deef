"""Lenient typing of raw text columns.

Raw extracts carry numbers and dates as text.  These helpers type them
without ever failing a job: text that is not a value of the target type
becomes NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.text import col_of

DEFAULT_DATE = "0001-01-01"

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
NEGATIVE_OR_DIGITS = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def lenient_integer(c: Column | str, type_name: str = "int", allow_plus: bool = False) -> Column:
    """Integer text to ``type_name``; anything else, or out of range, to NULL."""
    c = col_of(c)
    pattern = SIGNED_DIGITS if allow_plus else NEGATIVE_OR_DIGITS
    return F.when(c.rlike(pattern), c.try_cast(type_name))


def lenient_date(c: Column | str, fmt: str) -> Column:
    """Parse a date with ``fmt``; impossible or malformed dates become NULL."""
    return F.try_to_date(col_of(c), fmt)


def date_or_default(c: Column | str, fmt: str, default: str = DEFAULT_DATE) -> Column:
    """Missing (NULL or empty) gives the default date, malformed gives NULL."""
    c = col_of(c)
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit(default).cast("date"))
        .when(c == F.lit(default), F.lit(default).cast("date"))
        .otherwise(lenient_date(c, fmt))
    )


def rounded_decimal(c: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Decimal text rounded half-up to ``scale`` places; non-numbers give NULL."""
    c = col_of(c)
    exact = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("decimal(38,18)"))
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def year_start(c: Column | str) -> Column:
    """1 January of a year given as text or integer."""
    y = col_of(c).cast("string")
    return F.when(
        y.rlike(r"^[0-9]{4}\z"),
        F.try_to_date(F.concat(y, F.lit("-01-01")), "yyyy-MM-dd"),
    )
