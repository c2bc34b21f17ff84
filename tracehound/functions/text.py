"""Text expressions: per-line decoding and the blank character class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII blanks as a Java regex class body: space, tab, LF, VT, FF, CR.
BLANK_CLASS = " \\t\\n\\x0B\\f\\r"
NON_BLANK = f"[^{BLANK_CLASS}]"


def decode_line(raw: Column) -> Column:
    """Bytes to text: UTF-8 when the bytes are valid UTF-8, else Latin-1 (one char per byte).

    The decision is per value, so a single bad line never changes its neighbours.
    """
    as_utf8 = raw.cast("string")
    return F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(raw, "ISO-8859-1"))


def line_encoding(raw: Column) -> Column:
    """'utf-8' or 'latin-1', matching :func:`decode_line`."""
    return F.when(F.is_valid_utf8(raw.cast("string")), F.lit("utf-8")).otherwise(F.lit("latin-1"))


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing ASCII blanks."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))
