"""Catalogue-side operators: genres per movie, one title per movie id, parsed titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.catalogue import canonical_genres, display_name, release_year


def movie_genres_of(movies: DataFrame) -> DataFrame:
    """One row per distinct (movieId, genre) over all catalogue rows, canonical names only."""
    return (
        movies.select("movieId", F.explode(canonical_genres("genres")).alias("genre"))
        .distinct()
    )


def genre_sets(movies: DataFrame) -> DataFrame:
    """Per catalogue movieId, its sorted distinct canonical genres (empty when none)."""
    exploded = movies.select("movieId", canonical_genres("genres").alias("g"))
    return exploded.groupBy("movieId").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("g")))).alias("genres")
    )


def first_title(movies: DataFrame) -> DataFrame:
    """Per movieId, the smallest title in code-point order (one row per id)."""
    return movies.groupBy("movieId").agg(F.min("title").alias("title"))


def chosen_rows(movies: DataFrame) -> DataFrame:
    """Per movieId, the catalogue row with the smallest title, then smallest genres, NULLs last."""
    best = F.min_by(
        F.struct("title", "genres"),
        F.struct(F.col("title").isNull(), "title", F.col("genres").isNull(), "genres"),
    )
    return movies.groupBy("movieId").agg(best.alias("row")).select("movieId", "row.title", "row.genres")


def parsed_titles(movies: DataFrame) -> DataFrame:
    """movieId, title, name, sort_name and release_year of every catalogue row."""
    name = display_name("title")
    return movies.select(
        "movieId",
        "title",
        name.alias("name"),
        F.lower(name).alias("sort_name"),
        release_year("title").alias("release_year"),
    )
