"""Number parsing and small math helpers used by the flow and report operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracehound.functions.text import strip_blanks

# A decimal or scientific number, or NaN / Infinity in any letter case.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_TEXT = r"^(?i)(nan|[+-]?infinity)$"


def parse_double(text: Column) -> Column:
    """Trimmed text to double. Plain and scientific numbers, NaN and +-Infinity are read;
    anything else (empty, 'n/a', '-', '1d', 'inf') becomes NULL."""
    t = strip_blanks(text)
    readable = t.rlike(NUMBER_TEXT) | t.rlike(SPECIAL_TEXT)
    return F.when(readable, t.try_cast("double"))


def finite_or_zero(x: Column) -> Column:
    """0.0 for NULL, NaN and infinities; the value otherwise."""
    return F.when(F.abs(x) < F.lit(float("inf")), x).otherwise(F.lit(0.0))


def symlog(x: Column) -> Column:
    """Symmetric log: sign(x) * ln(1 + |x|)."""
    return F.signum(x) * F.log1p(F.abs(x))


def parse_int(text: Column) -> Column:
    """Trimmed text to int when it is an optionally signed run of digits, else NULL."""
    t = strip_blanks(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
