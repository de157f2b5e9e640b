"""Typing of spreadsheet cells that arrive as text.

A cell is blank when it is null, empty or only white space.  Quantities must
be whole numbers: an optional sign, digits, and optionally a point followed
only by zeros (``6.0`` is 6).  Prices must be plain decimal numbers: an
optional sign, digits, an optional fraction and an optional exponent; ``NaN``
in any case stands for a missing price.  Everything here is a built-in Spark
expression, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings, matched after trimming white space.
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+(\.0*)?$"
PLAIN_DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"
NAN_PATTERN = r"^(?i)nan$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The text without leading and trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True for null, empty or white-space-only text."""
    col = _col(c)
    return col.isNull() | col.rlike(r"^\s*$")


def text_cell(c: str | Column) -> Column:
    """Blank text becomes null; other text is kept exactly (no trimming, no case change)."""
    col = _col(c)
    return F.when(~is_blank(col), col)


def whole_number(c: str | Column) -> Column:
    """The whole number a cell spells, as bigint; null for anything else."""
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), F.regexp_extract(t, r"^([+-]?\d+)", 1).try_cast("bigint"))


def is_nan_text(c: str | Column) -> Column:
    return F.coalesce(trimmed(c).rlike(NAN_PATTERN), F.lit(False))


def plain_decimal(c: str | Column) -> Column:
    """The double a cell spells as a plain decimal number; null for NaN and anything else."""
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def quantity_ok(c: str | Column) -> Column:
    """Strict quantity check: non-blank and a whole number."""
    return F.coalesce(whole_number(c).isNotNull(), F.lit(False))


def price_ok(c: str | Column) -> Column:
    """Strict price check: blank and NaN are allowed (they mean no price); other text must parse."""
    return is_blank(c) | is_nan_text(c) | F.coalesce(plain_decimal(c).isNotNull(), F.lit(False))
