"""Reading numbers out of raw text fields.

Phone CSV exports and news archives deliver numbers as text with junk mixed
in (``""``, ``NaN``, ``null``, ``-``, header lines, ``12a``).  A value counts
only when, trimmed, it is a plain decimal or exponent number; everything else
becomes null.  A regular expression decides this rather than a bare cast,
because Spark's cast accepts ``NaN``, ``Infinity`` and Java suffixes such as
``1d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional exponent: 12, -3.5, .5, 1.36e9, 1.2e+09.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A decimal number without exponent: 4, 3.7, -2.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Trimmed text read as a double when it is a decimal or exponent number, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_number(c: Column | str) -> Column:
    """True when the trimmed text reads as a decimal or exponent number (false for null)."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMBER_PATTERN), F.lit(False))


def decimal_or_int(c: Column | str) -> Column:
    """Trimmed text as an int, decimals truncated toward zero; no exponent form; else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double").try_cast("int"))


def truncated_long(c: Column | str) -> Column:
    """Parsed number truncated toward zero to a long; null when absent or out of range."""
    return parse_number(c).try_cast("bigint")


def number_or_zero(c: Column | str) -> Column:
    """Parsed double, with null, NaN or unreadable text as 0.0."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def whole_or_zero(c: Column | str) -> Column:
    """Parsed whole number (truncated toward zero) as a long, bad text as 0."""
    return F.coalesce(truncated_long(c), F.lit(0).cast("bigint"))
