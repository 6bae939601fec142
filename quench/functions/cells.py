"""Column expressions for dirty text cells and numbers: missing tests, plain numbers, NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number: optional sign, ASCII digits with at most one decimal point, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_cell(c: str | Column, zero_is_missing: bool = False) -> Column:
    """True for NULL, '' or exactly '-' (and exactly '0' when ``zero_is_missing``)."""
    c = col_of(c)
    tokens = ["", "-", "0"] if zero_is_missing else ["", "-"]
    return c.isNull() | c.isin(*tokens)


def is_plain_number(c: str | Column) -> Column:
    """True when the text is a plain decimal number; NULL text gives NULL."""
    return col_of(c).rlike(PLAIN_NUMBER)


def plain_number(c: str | Column) -> Column:
    """The text read as a double when it is a plain number, else NULL ('NaN', '-', '0.2%')."""
    c = col_of(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.cast("double"))


def clean_cell(c: str | Column) -> Column:
    """The sheet's missing-value convention: NULL, '' and '-' become '0', all else unchanged."""
    c = col_of(c)
    return F.when(is_missing_cell(c), F.lit("0")).otherwise(c)


def number_or_zero(c: str | Column) -> Column:
    """A sheet number cell: missing gives 0, a plain number its value, anything else NULL."""
    c = col_of(c)
    return F.when(is_missing_cell(c), F.lit(0.0)).otherwise(plain_number(c))


def is_present(c: str | Column) -> Column:
    """A double that is neither NULL nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_zero(c: str | Column) -> Column:
    """0.0 and -0.0 alike (NaN and NULL are not zero)."""
    return col_of(c) == F.lit(0.0)


def to_double(c: str | Column, strict: bool = True) -> Column:
    """Text to double. ``strict`` casts under ANSI rules, so unreadable text fails the job;
    otherwise unreadable text gives NULL."""
    c = col_of(c)
    return c.cast("double") if strict else c.try_cast("double")
