"""Column functions for text: numbers in text, pipe lists, null markers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A finite decimal number, with an exponent where Spark writes a double with
# one; None, nan, inf and empty text are not numbers, nor is one too large for a double.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# How published text files write a missing value.
NULL_TEXT = "None"

# Separator of the per-leg lists in published text.
LIST_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_value(c: Column | str) -> Column:
    """The number a text holds, as a double; null when it is not a finite decimal."""
    text = _col(c)
    number = text.cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def non_empty(c: Column | str) -> Column:
    """True when a text is neither null nor empty (a blank counts as text)."""
    text = _col(c)
    return text.isNotNull() & (text != "")


def split_list(c: Column | str) -> Column:
    """Split a pipe-joined list on the literal separator, keeping empty pieces."""
    return F.split(_col(c), r"\|", -1)


def join_list(c: Column | str) -> Column:
    """Join a list with the separator; a null element becomes an empty piece."""
    return F.array_join(_col(c), LIST_SEPARATOR, "")


def as_text(c: Column | str, null_text: str = NULL_TEXT) -> Column:
    """Plain text form of any value, with a null written as ``null_text``."""
    return F.coalesce(_col(c).cast("string"), F.lit(null_text))


def stringify(df: DataFrame, null_text: str = NULL_TEXT) -> DataFrame:
    """Every column as text, nulls written as ``null_text``; names and order kept."""
    return df.select([as_text(F.col(f"`{c}`"), null_text).alias(c) for c in df.columns])


def xml_escape(c: Column | str) -> Column:
    """Escape text for an XML attribute value or element body."""
    text = _col(c)
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text
