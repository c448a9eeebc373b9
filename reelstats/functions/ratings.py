"""Predicates and calendar arithmetic for rating rows.

Calendar values are derived from epoch seconds with integer arithmetic, so they
are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rating history span: 2015-01-01 00:00:00 UTC (inclusive) to 2022-01-01 00:00:00 UTC (exclusive).
SPAN_START = 1420070400
SPAN_END = 1640995200
SECONDS_PER_DAY = 86400


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_rating(col: str | Column = "rating") -> Column:
    """A rating that is a number from 1 to 5. NaN is not (Spark orders NaN above 5)."""
    r = _c(col)
    return r.isNotNull() & ~F.isnan(r) & (r >= 1) & (r <= 5)


def whole_star(col: str | Column = "rating") -> Column:
    """A valid rating that is a whole number of stars."""
    r = _c(col)
    return valid_rating(r) & (r == F.floor(r))


def in_span(col: str | Column = "timestamp") -> Column:
    """A timestamp inside the rating history span."""
    t = _c(col)
    return t.isNotNull() & (t >= SPAN_START) & (t < SPAN_END)


def usable(df: DataFrame) -> DataFrame:
    """Rows with both ids and a valid rating; repeats are kept."""
    return df.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull() & valid_rating())


def timed_usable(df: DataFrame) -> DataFrame:
    """Usable rows whose timestamp lies inside the history span."""
    return usable(df).where(in_span())


def current_candidates(df: DataFrame) -> DataFrame:
    """Rows eligible to be a pair's current rating: ids and timestamp set, valid rating."""
    return usable(df).where(F.col("timestamp").isNotNull())


def epoch_day(col: str | Column = "timestamp") -> Column:
    return F.floor(_c(col) / SECONDS_PER_DAY)


def utc_date(col: str | Column = "timestamp") -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(epoch_day(col).cast("int"))


def utc_month(col: str | Column = "timestamp") -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(utc_date(col), "month")


def utc_hour(col: str | Column = "timestamp") -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return (F.pmod(_c(col), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def iso_weekday(col: str | Column = "timestamp") -> Column:
    """Day of week in UTC, 1 = Monday to 7 = Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(epoch_day(col) + 3, F.lit(7)) + 1).cast("int")


def utc_timestamp(col: str | Column = "timestamp") -> Column:
    """Epoch seconds as a timestamp (an instant, rendered in UTC by UTC sessions)."""
    return F.timestamp_seconds(_c(col))
