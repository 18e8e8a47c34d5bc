"""Lenient readers for exported text cells.

Export cells arrive as text in many shapes (padded, blank, ``n/a``, ``2,048``).
These helpers turn them into typed columns with built-in expressions only, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends of a cell: space and tab.
TRIM_CHARS = " \t"

# A plain decimal: optional sign, digits, at most one decimal point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def trimmed(c: Column | str) -> Column:
    """Cell with spaces and tabs removed at both ends."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(TRIM_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed cell, null when nothing is left."""
    t = trimmed(c)
    return F.when(t != "", t)


def is_blank(c: Column | str) -> Column:
    """True when the cell is null or empty after trimming."""
    return F.coalesce(trimmed(c) == "", F.lit(True))


def plain_decimal(c: Column | str) -> Column:
    """The trimmed cell read as a plain decimal, else null.

    ``NaN``, ``12d``, ``2,048`` and empty cells are not plain decimals.
    """
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def is_plain_decimal(c: Column | str) -> Column:
    return F.coalesce(trimmed(c).rlike(PLAIN_DECIMAL), F.lit(False))


def lower_trim(c: Column | str) -> Column:
    return F.lower(trimmed(c))


def contains_ci(c: Column, term: str) -> Column:
    """Literal, case-insensitive containment; null cells never match."""
    return F.coalesce(F.contains(F.lower(c), F.lit(term.lower())), F.lit(False))
