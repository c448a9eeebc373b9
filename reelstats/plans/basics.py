"""Single-operator jobs over the rating tables.

Each function exercises one building block of the batch job end to end on the
real tables: a scan, a sink, SQL over named views, a shared cached input, a
projection, the enrichment join, a grouped aggregate, counts, the row-number
window, a per-group top N, an ordered limit and a random sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.indexing import number_within_groups
from reelstats.operators.ranking import (
    first_n,
    hash_order_sample,
    rating_order,
    top_n_per_group,
)
from reelstats.operators.stats import enrich, group_stats
from reelstats.plans.publish import (
    movies_with_stats_of,
    top_movies_per_user_of,
    with_own_stats,
)
from reelstats.runtime import join_uri, work_dir
from reelstats.sources.delimited import read_delimited, write_delimited_ratings
from reelstats.sources.tables import (
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    read_parquet,
    read_table,
    register_views,
    write_table,
)


def scan_delimited(spark: SparkSession, base: str) -> DataFrame:
    """Write the ratings as ``::`` text, then scan it with the CSV loader and the fixed schema."""
    path = join_uri(work_dir(spark, "scan-delimited"), "ratings")
    write_delimited_ratings(read_table(spark, base, "ratings"), path)
    return read_delimited(spark, path, RATINGS_SCHEMA)


def scan_parquet(spark: SparkSession, base: str) -> DataFrame:
    """Publish the catalogue as a Parquet folder and scan it with its stored schema."""
    path = join_uri(work_dir(spark, "scan-parquet"), "movies")
    write_table(read_table(spark, base, "movies"), path)
    return read_parquet(spark, path)


def sink_parquet(spark: SparkSession, base: str, max_files: int = 2) -> DataFrame:
    """Write the catalogue to a folder, then replace it with the top-three table in at most ``max_files`` files."""
    path = join_uri(work_dir(spark, "sink-parquet"), "top_movies_per_user")
    write_table(read_table(spark, base, "movies"), path)
    write_table(top_movies_per_user_of(read_table(spark, base, "ratings")), path, max_files=max_files)
    return read_parquet(spark, path)


def storage_uri(spark: SparkSession, base: str) -> DataFrame:
    """Round trip of the catalogue through a ``file://`` base URI that ends in a slash."""
    root = work_dir(spark, "storage-uri")
    uri = (root if "://" in root else "file://" + root.removeprefix("file:")) + "/"
    write_table(read_table(spark, base, "movies"), uri + "movies/")
    return read_parquet(spark, uri + "movies", MOVIES_SCHEMA)


def sql_over_views(spark: SparkSession, base: str) -> DataFrame:
    """Name the four tables as views and count top-three users with a lower-case column name."""
    ratings = read_table(spark, base, "ratings")
    movies = read_table(spark, base, "movies")
    register_views(
        {
            "ratings": ratings,
            "movies": movies,
            "movies_with_stats": movies_with_stats_of(ratings, movies),
            "top_movies_per_user": top_movies_per_user_of(ratings),
        }
    )
    return spark.sql(
        "SELECT count(DISTINCT userid) AS n_users, count(*) AS n_rows FROM top_movies_per_user"
    )


def cache_reuse(spark: SparkSession, base: str) -> DataFrame:
    """Two aggregates over one persisted ratings table; the cache is released afterwards."""
    ratings = read_table(spark, base, "ratings").persist()
    try:
        n_rated = group_stats(ratings, "movieId").count()
        n_top = top_movies_per_user_of(ratings).count()
    finally:
        ratings.unpersist()
    return spark.createDataFrame([(n_rated, n_top)], "n_rated bigint, n_top bigint")


def project_columns(spark: SparkSession, base: str) -> DataFrame:
    """The base catalogue columns of the enriched catalogue, in order."""
    return movies_with_stats_of(read_table(spark, base, "ratings"), read_table(spark, base, "movies")).select(
        "movieId", "title", "genres"
    )


def left_join(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue left-joined to per-movie averages; unrated movies keep a NULL average."""
    stats = group_stats(read_table(spark, base, "ratings"), "movieId")
    return enrich(read_table(spark, base, "movies"), stats, "movieId").select("movieId", "title", "avg_rating")


def group_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Max, min and average rating per rated movieId."""
    return group_stats(read_table(spark, base, "ratings"), "movieId")


def count_rows(spark: SparkSession, base: str) -> DataFrame:
    """Number of rating rows; 0 for an empty table."""
    return read_table(spark, base, "ratings").agg(F.count(F.lit(1)).alias("n_rows"))


def count_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct non-NULL userId in the ratings."""
    return read_table(spark, base, "ratings").agg(F.count_distinct("userId").alias("n_users"))


def window_row_number(spark: SparkSession, base: str) -> DataFrame:
    """Every rating row numbered within its user by the top-three order."""
    return number_within_groups(read_table(spark, base, "ratings"), ["userId"], rating_order(), "rank")


def top_n_per_group_job(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Each user's first ``n`` rows (default five) by the top-three order."""
    return top_n_per_group(read_table(spark, base, "ratings"), "userId", rating_order(), n)


def order_limit(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` enriched catalogue rows with the smallest movieId."""
    order = [F.col("movieId").asc_nulls_last(), "title", "genres"]
    few = first_n(read_table(spark, base, "movies"), order, n)
    return first_n(with_own_stats(read_table(spark, base, "ratings"), few), order, n)


def random_sample(spark: SparkSession, base: str, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` catalogue rows in a seeded hash order of movieId, the same on every run."""
    return hash_order_sample(read_table(spark, base, "movies"), n, seed, ["movieId"], ["title", "genres"])


# SQL (DuckDB dialect) stating the result of each job above that has a fixed result;
# the tests compare the jobs with it.

SCAN_DELIMITED_SQL = "SELECT * FROM ratings"
SCAN_PARQUET_SQL = "SELECT * FROM movies"
STORAGE_URI_SQL = "SELECT * FROM movies"
COUNT_ROWS_SQL = "SELECT count(*) AS n_rows FROM ratings"
COUNT_DISTINCT_SQL = "SELECT count(DISTINCT userId) AS n_users FROM ratings"
GROUP_STATS_SQL = """
SELECT movieId, max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating
FROM ratings GROUP BY movieId
"""
LEFT_JOIN_SQL = """
SELECT m.movieId, m.title, s.avg_rating
FROM movies m LEFT JOIN (SELECT movieId, avg(rating) AS avg_rating FROM ratings GROUP BY movieId) s
  ON m.movieId = s.movieId
"""
PROJECT_COLUMNS_SQL = "SELECT movieId, title, genres FROM movies"
WINDOW_ROW_NUMBER_SQL = """
SELECT *, CAST(row_number() OVER (
  PARTITION BY userId
  ORDER BY rating DESC NULLS LAST, movieId ASC NULLS LAST, timestamp ASC NULLS LAST) AS INTEGER) AS rank
FROM ratings
"""
TOP_N_PER_GROUP_SQL = f"SELECT * FROM ({WINDOW_ROW_NUMBER_SQL}) WHERE rank <= 5"
SQL_OVER_VIEWS_SQL = f"""
SELECT count(DISTINCT userId) AS n_users, count(*) AS n_rows FROM ({WINDOW_ROW_NUMBER_SQL}) WHERE rank <= 3
"""
CACHE_REUSE_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT movieId FROM ratings GROUP BY movieId)) AS n_rated,
       (SELECT count(*) FROM ({WINDOW_ROW_NUMBER_SQL}) WHERE rank <= 3) AS n_top
"""
SINK_PARQUET_SQL = f"SELECT * FROM ({WINDOW_ROW_NUMBER_SQL}) WHERE rank <= 3"
ORDER_LIMIT_SQL = """
SELECT m.movieId, m.title, m.genres, s.max_rating, s.min_rating, s.avg_rating
FROM movies m LEFT JOIN (
  SELECT movieId, max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating
  FROM ratings GROUP BY movieId) s ON m.movieId = s.movieId
ORDER BY m.movieId NULLS LAST, m.title, m.genres LIMIT 10
"""
RANDOM_SAMPLE_SQL = """
SELECT * FROM movies
ORDER BY md5('42|' || CAST(movieId AS VARCHAR)), movieId NULLS LAST, title NULLS LAST, genres NULLS LAST
LIMIT 10
"""
