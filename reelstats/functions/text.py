"""Strict parsing of ``::`` delimited text fields.

A field converts only when its whole text is a literal of the target type, with
no blanks around it. Patterns use ``\\A`` and ``\\z``: in Java regular
expressions ``$`` also matches before a final carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "::"

# Whole-text literals: an optionally signed integer; a decimal or exponent number, or NaN.
INTEGER_LITERAL = r"\A[+-]?[0-9]+\z"
FLOAT_LITERAL = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def drop_trailing_cr(col: str | Column) -> Column:
    """Remove exactly one carriage return at the end of a line, if present."""
    c = _c(col)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(col: str | Column) -> Column:
    """Split a line on ``::`` from the left, keeping empty trailing fields."""
    return F.split(_c(col), SEPARATOR, -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th field, NULL when the line has fewer fields."""
    return F.get(fields, position - 1)


def to_bigint(text: Column) -> Column:
    """BIGINT from an integer literal; NULL for anything else or out of range."""
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast("bigint"))


def to_float(text: Column) -> Column:
    """FLOAT from a decimal literal or ``NaN``; NULL otherwise or out of range."""
    value = text.try_cast("float")
    return F.when(text.rlike(FLOAT_LITERAL) & ~(F.abs(value) == F.lit(float("inf"))), value)


def format_rating(col: str | Column) -> Column:
    """Rating as text: whole numbers without a fraction, others in shortest form, NaN as 'NaN'."""
    r = _c(col)
    return (
        F.when(F.isnan(r), F.lit("NaN"))
        .when((r == F.floor(r)) & (F.abs(r) < 1e15), r.cast("bigint").cast("string"))
        .otherwise(r.cast("string"))
    )
