"""Loading delivered ``::`` text, exporting it, and publishing from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators.ranking import hash_sample
from reelstats.plans.publish import publish, published_sizes
from reelstats.plans.sql_fragments import PARSED_RATING_LINES_CTE
from reelstats.runtime import join_uri, work_dir
from reelstats.sources.delimited import (
    parse_movie_lines,
    parse_movie_text,
    parse_rating_lines,
    read_rating_text,
    write_delimited_ratings,
)
from reelstats.sources.tables import read_parquet, read_table, table_path


def load_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """Delivered rating lines parsed with the fixed ratings schema, keyed by line_id."""
    return parse_rating_lines(read_table(spark, base, "rating_lines"))


def load_movie_lines(spark: SparkSession, base: str) -> DataFrame:
    """Delivered catalogue lines (Latin-1 bytes) parsed with the fixed movies schema."""
    return parse_movie_lines(read_table(spark, base, "movie_lines"))


def publish_from_deliveries_to(spark: SparkSession, base: str, output: str, max_files: int | None = None) -> DataFrame:
    """The batch job on delivered text: parse both inputs, derive, publish, report sizes.

    Nothing is cleaned or deduplicated: header lines become rows of NULLs and
    re-sent files count twice, as they would when loading the files directly.
    """
    ratings = load_rating_lines(spark, base).drop("line_id")
    movies = load_movie_lines(spark, base).drop("line_id")
    inputs = (table_path(base, "rating_lines"), table_path(base, "movie_lines"))
    publish(ratings, movies, output, max_files, inputs)
    return published_sizes(spark, output)


def publish_from_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Publish from delivered text into a fresh folder under the checkpoint root."""
    return publish_from_deliveries_to(spark, base, work_dir(spark, "publish-deliveries"), max_files=2)


def publish_text_folder_to(spark: SparkSession, folder: str, output: str, max_files: int | None = None) -> DataFrame:
    """The batch job on a folder with ``ratings.dat`` and ``movies.dat``; returns the published catalogue.

    Both files are headerless ``::`` text in UTF-8, read with fixed schemas and split into lines
    at line feeds only. An empty title or genres field is NULL. Nothing is cleaned.
    """
    sources = join_uri(folder, "ratings.dat"), join_uri(folder, "movies.dat")
    lines = [spark.read.text(path, lineSep="\n") for path in sources]
    ratings = parse_rating_lines(lines[0], text_col="value", keep=())
    publish(ratings, parse_movie_text(lines[1]), output, max_files, sources)
    published_sizes(spark, output)
    return read_parquet(spark, join_uri(output, "movies_with_stats"))


def export_delimited_to(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Write the rating history as headerless ``::`` text and return it read back by the loader."""
    path = join_uri(output, "ratings_text")
    write_delimited_ratings(read_table(spark, base, "ratings"), path)
    return read_rating_text(spark, path)


def export_delimited(spark: SparkSession, base: str) -> DataFrame:
    """Round trip of the rating history through ``::`` text in a fresh folder."""
    return export_delimited_to(spark, base, work_dir(spark, "export"))


def sample_rows(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample of about ``fraction`` of the rating rows, independent of partitioning."""
    return hash_sample(read_table(spark, base, "ratings"), fraction, seed)


# SQL (DuckDB dialect) stating the result of each job above; the tests compare the jobs with it.

LOAD_RATING_LINES_SQL = f"WITH {PARSED_RATING_LINES_CTE} SELECT * FROM parsed_lines"

EXPORT_DELIMITED_SQL = "SELECT * FROM ratings"

PUBLISH_FROM_DELIVERIES_SQL = f"""
WITH {PARSED_RATING_LINES_CTE},
movie_rows AS (SELECT count(*) AS n FROM movie_lines WHERE octet_length(raw) > 0 AND raw <> '\\x0D'::BLOB),
top AS (
  SELECT count(*) AS n FROM (
    SELECT row_number() OVER (PARTITION BY userId
      ORDER BY rating DESC NULLS LAST, movieId ASC NULLS LAST, timestamp ASC NULLS LAST) AS rank
    FROM parsed_lines
  ) WHERE rank <= 3
)
SELECT 'ratings' AS table_name, (SELECT count(*) FROM parsed_lines) AS n_rows
UNION ALL SELECT 'movies', (SELECT n FROM movie_rows)
UNION ALL SELECT 'movies_with_stats', (SELECT n FROM movie_rows)
UNION ALL SELECT 'top_movies_per_user', (SELECT n FROM top)
"""
