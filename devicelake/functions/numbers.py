"""Reading numbers out of text values.

Values are stored as text.  A value counts as a number when, with surrounding
white space removed, it is written in decimal or exponent notation and its
value is finite.  "NaN", "Infinity", hexadecimal and empty text are not
numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent notation, optional sign, surrounded by optional white space.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# An optionally signed integer, surrounded by optional white space.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"

_MAX_DOUBLE = 1.7976931348623157e308


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_number(c) -> Column:
    """The value as a double when it is a finite number, else null."""
    parsed = F.regexp_extract(_as_col(c), NUMBER_PATTERN, 1).try_cast("double")
    return F.when(F.abs(parsed) <= F.lit(_MAX_DOUBLE), parsed)


def is_finite_number(c) -> Column:
    """True when the value is a finite number, false otherwise (never null)."""
    return finite_number(c).isNotNull()


def signed_integer(c) -> Column:
    """The text as a bigint when it is an optionally signed integer in range, else null."""
    return F.regexp_extract(_as_col(c), INTEGER_PATTERN, 1).try_cast("bigint")
