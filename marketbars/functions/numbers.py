"""Reading numbers from cell text and rounding them the way the bars store them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.functions.csvtext import strip_ws

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.  Text like 'NaN', 'inf' or '1,234' is not a number here.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Digits alone that fit a BIGINT, as most whole numbers are written.
_DIGITS = r"^[0-9]{1,18}$"


def parse_double(text: Column) -> Column:
    """The cell read as a decimal number, white space around it aside; null when empty or not a number."""
    return F.when(text.rlike(_DECIMAL), text.cast("double"))


def parse_whole(text: Column) -> Column:
    """The trimmed cell as a whole number; '1234.0' reads as 1234, '12.5' as null."""
    t = strip_ws(text)
    d = F.when(t.rlike(_DECIMAL), t.try_cast("decimal(38,8)"))
    return F.when(text.rlike(_DIGITS), text.cast("bigint")).otherwise(F.when(d == F.floor(d), d.try_cast("bigint")))


def round2(x: Column) -> Column:
    """Round to 2 decimals, halves to even, with -0 written as 0.

    ``rint`` rounds half to even on the scaled value, which is what the bars
    were stored with; adding 0.0 turns a negative zero into zero.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def zero_to_null(x: Column) -> Column:
    """Treat a zero price as missing in a formula (the stored column keeps its 0)."""
    return F.nullif(x, F.lit(0.0))
