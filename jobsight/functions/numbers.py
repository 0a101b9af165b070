"""Reading numbers out of text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsight.functions.text import strip_ws

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_decimal(col: Column) -> Column:
    """True when the trimmed text reads as a decimal number."""
    return strip_ws(col).rlike(DECIMAL_PATTERN)


def decimal_value(col: Column) -> Column:
    """The number in a text cell as a double, or null when it is not one."""
    text = strip_ws(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_blank(col: Column) -> Column:
    """True for null or text that is empty after trimming."""
    return F.coalesce(strip_ws(col) == F.lit(""), F.lit(True))
