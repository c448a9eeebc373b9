"""``::`` delimited text: the loader's CSV scan, strict line parsers and the text sink.

Two readers are offered. ``read_delimited`` is Spark's CSV source with a fixed
schema, the classic loader for headerless ``::`` files. The line parsers work on
text already in a table (delivered lines with their file and arrival time) and
apply one strict rule per field instead of the CSV reader's lenient defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import (
    drop_trailing_cr,
    field,
    format_rating,
    split_fields,
    to_bigint,
    to_float,
)
from reelstats.sources.tables import refuse_overwriting_inputs


def read_delimited(
    spark: SparkSession, path: str, schema: str, sep: str = "::", **options: str
) -> DataFrame:
    """Read headerless delimited text with a fixed schema, fields bound by position.

    Parsing is permissive: a bad or missing field becomes NULL and extra fields
    are dropped. Pass ``encoding="ISO-8859-1"`` and ``quote=""`` for Latin-1
    catalogue files whose titles may start with a double quote.
    """
    return spark.read.schema(schema).options(sep=sep, header="false", **options).csv(path)


def parse_rating_lines(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse ``userId::movieId::rating::timestamp`` lines with the fixed ratings schema.

    One row per line that is not empty after dropping one trailing carriage
    return. A field converts only if its whole text is a literal of its type;
    otherwise, or if missing, it is NULL. Extra fields are ignored, and header
    or comma-separated lines give all NULLs. Nothing is deduplicated.
    """
    text = drop_trailing_cr(text_col)
    staged = lines.select(*keep, text.alias("_text")).where(F.col("_text") != "")
    f = split_fields(F.col("_text"))
    return staged.select(
        *keep,
        to_bigint(field(f, 1)).alias("userId"),
        to_bigint(field(f, 2)).alias("movieId"),
        to_float(field(f, 3)).alias("rating"),
        to_bigint(field(f, 4)).alias("timestamp"),
    )


def decode_latin1(raw_col: str = "raw") -> F.Column:
    """Decode bytes as ISO-8859-1: every byte becomes the character with its code."""
    return F.decode(F.col(raw_col), "ISO-8859-1")


def movie_line_fields(lines: DataFrame, raw_col: str = "raw", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Decoded, split catalogue lines: ``keep`` columns, ``text`` and ``fields``; empty lines skipped."""
    text = drop_trailing_cr(decode_latin1(raw_col))
    return (
        lines.select(*keep, text.alias("text"))
        .where(F.col("text") != "")
        .withColumn("fields", split_fields(F.col("text")))
    )


def parse_movie_lines(lines: DataFrame, raw_col: str = "raw", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse ``movieId::title::genres`` catalogue lines delivered as Latin-1 bytes.

    Split on ``::`` from the left; movieId is NULL unless the whole field is an
    integer; title and genres are kept as text, untrimmed; double quotes are
    ordinary characters. A missing field is NULL, later fields are ignored.
    """
    staged = movie_line_fields(lines, raw_col, keep)
    f = F.col("fields")
    return staged.select(
        *keep,
        to_bigint(field(f, 1)).alias("movieId"),
        field(f, 2).alias("title"),
        field(f, 3).alias("genres"),
    )


def parse_movie_text(lines: DataFrame) -> DataFrame:
    """Parse catalogue lines that are text already (column ``value``); empty fields are NULL."""
    split = lines.select(drop_trailing_cr("value").alias("text")).where("text <> ''").select(split_fields(F.col("text")).alias("f"))
    given = lambda i: F.nullif(field(F.col("f"), i), F.lit(""))
    return split.select(to_bigint(field(F.col("f"), 1)).alias("movieId"), given(2).alias("title"), given(3).alias("genres"))


def rating_text(df: DataFrame) -> DataFrame:
    """One ``value`` line per ratings row; NULL fields are written empty."""
    def as_text(col):
        return F.coalesce(col, F.lit(""))

    return df.select(
        F.concat(
            as_text(F.col("userId").cast("string")), F.lit("::"),
            as_text(F.col("movieId").cast("string")), F.lit("::"),
            as_text(format_rating("rating")), F.lit("::"),
            as_text(F.col("timestamp").cast("string")),
        ).alias("value")
    )


def write_delimited_ratings(df: DataFrame, path: str, max_files: int | None = None) -> None:
    """Write ratings as headerless ``::`` text, one line per row, replacing earlier output."""
    refuse_overwriting_inputs(df, path)
    out = rating_text(df)
    if max_files is not None:
        out = out.repartition(max_files)
    out.write.mode("overwrite").text(path)


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``::`` rating text written by :func:`write_delimited_ratings` back into typed rows."""
    return parse_rating_lines(spark.read.text(path), text_col="value", keep=())
