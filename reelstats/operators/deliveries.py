"""Validation of delivered rating lines and first-arrival deduplication.

Every delivered line gets exactly one status. A line is *accepted* when it has
exactly four ``::`` fields: user and movie ids of 1 to 18 ASCII digits, a whole
star rating 1 to 5 (optionally written ``N.0``), and an epoch-second timestamp
between the start of the history span and the line's arrival. Otherwise it is
*rejected* with the first failing check as the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.ratings import SPAN_START
from reelstats.functions.text import drop_trailing_cr, field, split_fields

# Checks in the order they are applied; the first failing one is the reason.
REJECT_REASONS = ("blank", "header", "field_count", "bad_user", "bad_movie", "bad_rating", "bad_timestamp")

_ID = r"\A[0-9]{1,18}\z"
_STARS = r"\A[1-5](?:\.0)?\z"
_DIGITS = r"\A[0-9]+\z"
_BLANK = r"\A\s*\z"

TRIPLE = ("userId", "movieId", "timestamp")


def rejection_reason(text: Column, f: Column, received_at: Column) -> Column:
    """The first failing check of a line (carriage return already dropped) with fields ``f``, or NULL."""
    ts = field(f, 4)
    ts_value = ts.try_cast("bigint")
    return (
        F.when(text.rlike(_BLANK), F.lit("blank"))
        .when(F.lower(field(f, 1)) == "userid", F.lit("header"))
        .when(F.size(f) != 4, F.lit("field_count"))
        .when(~field(f, 1).rlike(_ID), F.lit("bad_user"))
        .when(~field(f, 2).rlike(_ID), F.lit("bad_movie"))
        .when(~field(f, 3).rlike(_STARS), F.lit("bad_rating"))
        .when(
            ~ts.rlike(_DIGITS)
            | ts_value.isNull()
            | (ts_value < SPAN_START)
            | (ts_value > F.unix_seconds(received_at)),
            F.lit("bad_timestamp"),
        )
    )


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """line_id, file, line_no, received_at, text, status, reason and parsed values of every line.

    Parsed values are set only on accepted lines. A map-only projection in steps, so that a line
    is split and checked once for all columns.
    """
    text = drop_trailing_cr("line")
    staged = lines.select("line_id", "file", "line_no", "received_at", text.alias("text"))
    f, reason = F.col("fields"), F.col("reason")
    split = staged.select("*", split_fields(F.col("text")).alias("fields"))
    checked = split.select("*", rejection_reason(F.col("text"), f, F.col("received_at")).alias("reason"))
    accepted = reason.isNull()
    return checked.select(
        "line_id",
        "file",
        "line_no",
        "received_at",
        "text",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason,
        F.when(accepted, field(f, 1).cast("bigint")).alias("userId"),
        F.when(accepted, field(f, 2).cast("bigint")).alias("movieId"),
        F.when(accepted, field(f, 3).cast("float")).alias("rating"),
        F.when(accepted, field(f, 4).cast("bigint")).alias("timestamp"),
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines only, with their parsed values."""
    return classify_rating_lines(lines).where(F.col("status") == "accepted")


def arrival_order() -> list[Column]:
    """Earlier arrival first; lines arriving at the same instant in line_id order."""
    return [F.col("received_at").asc(), F.col("line_id").asc()]


def first_arrivals(accepted: DataFrame) -> DataFrame:
    """One row per (userId, movieId, timestamp): the earliest-arriving accepted line.

    Keyed by the triple with a partial aggregation on the map side, so re-sent
    files and repeated lines collapse before the shuffle.
    """
    first = F.min_by(F.struct("rating", "line_id", "received_at", "file"), F.struct("received_at", "line_id"))
    return (
        accepted.groupBy(*TRIPLE)
        .agg(first.alias("_first"))
        .select(*TRIPLE, "_first.rating", "_first.line_id", "_first.received_at", "_first.file")
    )


def repeat_flags(accepted: DataFrame) -> DataFrame:
    """Accepted lines with ``is_repeat``: the triple was on an accepted line that arrived earlier.

    The window is partitioned by the triple, so each partition holds only the
    few copies of one rating.
    """
    w = Window.partitionBy(*TRIPLE).orderBy(*arrival_order())
    return accepted.withColumn("is_repeat", F.row_number().over(w) > 1)
