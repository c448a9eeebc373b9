"""Catalogue jobs: parsed titles, canonical genres, duplicates and coverage."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelstats.functions.ratings import valid_rating
from reelstats.operators.catalogue import first_title, movie_genres_of, parsed_titles
from reelstats.plans.sql_fragments import MOVIE_GENRES_CTE, PARSED_TITLES_CTE
from reelstats.sources.tables import read_table


def _movies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movies")


def parse_movie_titles(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogue row with clean name, lower-case sort name and release year."""
    return parsed_titles(_movies(spark, base))


def movie_genres(spark: SparkSession, base: str) -> DataFrame:
    """One row per movie and canonical genre."""
    return movie_genres_of(_movies(spark, base))


def catalogue_duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue ids entered more than once, and whether all copies agree exactly."""
    variants = F.count_distinct(F.struct("title", "genres"))
    return (
        _movies(spark, base)
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("n_rows"), variants.alias("n_variants"))
        .where(F.col("n_rows") > 1)
        .withColumn("identical", F.col("n_variants") == 1)
    )


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normal form (Spark has no built-in for it)."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def catalogue_title_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of different catalogue ids that share a normalised title and release year."""
    keyed = (
        parsed_titles(_movies(spark, base))
        .where(F.col("title").isNotNull())
        .select(nfc("sort_name").alias("sort_name"), "release_year", "movieId")
    )
    return (
        keyed.groupBy("sort_name", "release_year")
        .agg(F.array_sort(F.collect_set("movieId")).alias("movie_ids"))
        .withColumn("n_ids", F.size("movie_ids").cast("bigint"))
        .where(F.col("n_ids") >= 2)
    )


def unrated_movies(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue movies without a single valid rating, with their smallest title."""
    rated = read_table(spark, base, "ratings").where(F.col("movieId").isNotNull() & valid_rating()).select("movieId").distinct()
    return first_title(_movies(spark, base)).join(rated, "movieId", "left_anti")


def genre_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """How many movies carry both genres of each genre pair, and the pair's Jaccard index.

    Pairs are formed within one movie's genres, at most 18 per movie, so the
    self-join emits at most 153 rows per movie.
    """
    genres = movie_genres_of(_movies(spark, base))
    per_genre = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    a, b = genres.alias("a"), genres.alias("b")
    pairs = (
        a.join(b, (F.col("a.movieId") == F.col("b.movieId")) & (F.col("a.genre") < F.col("b.genre")))
        .groupBy(F.col("a.genre").alias("genre_a"), F.col("b.genre").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )
    na = per_genre.select(F.col("genre").alias("genre_a"), F.col("n").alias("na"))
    nb = per_genre.select(F.col("genre").alias("genre_b"), F.col("n").alias("nb"))
    return (
        pairs.join(na, "genre_a")
        .join(nb, "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "n_movies",
            (F.col("n_movies") / (F.col("na") + F.col("nb") - F.col("n_movies"))).alias("jaccard"),
        )
    )


def orphan_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Per movie id missing from the catalogue: ratings, raters, first and last timestamp."""
    ids = _movies(spark, base).select("movieId")
    orphans = read_table(spark, base, "ratings").where(F.col("movieId").isNotNull()).join(ids, "movieId", "left_anti")
    return orphans.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("userId").alias("n_users"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


# SQL (DuckDB dialect) stating the result of each job above; the tests compare the jobs with it.

PARSE_MOVIE_TITLES_SQL = f"""
WITH {PARSED_TITLES_CTE}
SELECT movieId, title, name, lower(name) AS sort_name, release_year FROM parsed_titles
"""

MOVIE_GENRES_SQL = f"WITH {MOVIE_GENRES_CTE} SELECT movieId, genre FROM movie_genres"

CATALOGUE_DUPLICATE_IDS_SQL = """
SELECT movieId, count(*) AS n_rows, count(DISTINCT struct_pack(t := title, g := genres)) AS n_variants,
       count(DISTINCT struct_pack(t := title, g := genres)) = 1 AS identical
FROM movies GROUP BY movieId HAVING count(*) > 1
"""

CATALOGUE_TITLE_DUPLICATES_SQL = f"""
WITH {PARSED_TITLES_CTE}
SELECT nfc_normalize(lower(name)) AS sort_name, release_year, list_sort(list(DISTINCT movieId)) AS movie_ids,
       count(DISTINCT movieId) AS n_ids
FROM parsed_titles WHERE title IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT movieId) >= 2
"""

UNRATED_MOVIES_SQL = """
SELECT movieId, min(title) AS title FROM movies
WHERE movieId NOT IN (
  SELECT movieId FROM ratings
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
GROUP BY movieId
"""

GENRE_COOCCURRENCE_SQL = f"""
WITH {MOVIE_GENRES_CTE},
per_genre AS (SELECT genre, count(*) AS n FROM movie_genres GROUP BY genre),
pairs AS (
  SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
  FROM movie_genres a JOIN movie_genres b ON a.movieId = b.movieId AND a.genre < b.genre
  GROUP BY 1, 2
)
SELECT genre_a, genre_b, n_movies, n_movies / (pa.n + pb.n - n_movies) AS jaccard
FROM pairs JOIN per_genre pa ON pa.genre = genre_a JOIN per_genre pb ON pb.genre = genre_b
"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS n_ratings, count(DISTINCT userId) AS n_users,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ratings WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies)
GROUP BY movieId
"""
