"""Backtest of recommenders: lists made as of a past date against what the same users liked afterwards."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.ratings import timed_usable
from reelstats.plans.models import TRAIN_BEFORE
from reelstats.plans.recommend import popular_unseen
from reelstats.plans.sql_fragments import TIMED
from reelstats.runtime import written
from reelstats.sources.tables import read_table

log = logging.getLogger(__name__)

# Takes known ratings, catalogue movieIds, userIds and a list length; returns userId, movieId and rank (from 1).
Recommender = Callable[[DataFrame, DataFrame, DataFrame, int], DataFrame]


def popularity(known: DataFrame, catalogue: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """Recommend the catalogue movies with most raters that a user has not rated."""
    return popular_unseen(known, known.select("userId", "movieId").distinct(), catalogue, users, n)


def backtest(
    ratings: DataFrame, movies: DataFrame, recommender: Recommender, since: int = TRAIN_BEFORE, n: int = 10, liked_from: float = 4.0
) -> DataFrame:
    """How many of the movies that users liked from ``since`` on were in their list made before.

    The recommender sees ratings before ``since`` only. Relevant to a user are catalogue movies
    first rated from then on, with ``liked_from`` or more at least once. One row per user with an earlier
    rating and a relevant movie: ``n_relevant``, ``n_hits`` and ``first_hit_rank`` (NULL without a
    hit). A movie listed twice counts at its better rank; a user without a list has no hits.
    """
    rows = timed_usable(ratings)
    known = rows.where(F.col("timestamp") < since)
    liked = rows.where((F.col("timestamp") >= since) & (F.col("rating") >= liked_from)).select("userId", "movieId").distinct()
    catalogue = movies.select("movieId").where(F.col("movieId").isNotNull()).distinct()
    relevant = written(
        liked.join(catalogue, "movieId", "left_semi")
        .join(known.select("userId").distinct(), "userId", "left_semi")
        .join(known, ["userId", "movieId"], "left_anti")
        .select("userId", "movieId"),
        "relevant-movies",
    )
    listed = recommender(known, catalogue, relevant.select("userId").distinct(), n).where(F.col("rank") <= n)
    best = listed.groupBy("userId", "movieId").agg(F.min("rank").cast("int").alias("rank"))
    return (
        relevant.join(best, ["userId", "movieId"], "left")
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("n_relevant"), F.count("rank").alias("n_hits"), F.min("rank").alias("first_hit_rank"))
    )


def hit_share(tested: DataFrame) -> float | None:
    """Share of tested users with at least one hit; None if nobody was tested."""
    return tested.agg(F.avg((F.col("n_hits") > 0).cast("int"))).first()[0]


def recommendation_backtest(spark: SparkSession, base: str, recommender: Recommender = popularity) -> DataFrame:
    """Backtest a recommender, by default popularity, on the rating history; logs the share of users with a hit."""
    tested = written(backtest(read_table(spark, base, "ratings"), read_table(spark, base, "movies"), recommender), "backtest")
    log.info("share of tested users with a hit: %s", hit_share(tested))
    return tested


# SQL (DuckDB dialect) stating the result of the job above with its defaults; the tests compare the job with it.

RECOMMENDATION_BACKTEST_SQL = f"""
WITH timed AS (SELECT * FROM ratings WHERE {TIMED}),
known AS (SELECT DISTINCT userId, movieId FROM timed WHERE timestamp < 1609459200),
catalogue AS (SELECT DISTINCT movieId FROM movies),
relevant AS (
  SELECT DISTINCT userId, movieId FROM timed
  WHERE timestamp >= 1609459200 AND rating >= 4 AND movieId IN (SELECT movieId FROM catalogue)
    AND userId IN (SELECT userId FROM known) AND (userId, movieId) NOT IN (SELECT (userId, movieId) FROM known)
),
popular AS (SELECT c.movieId, count(k.userId) AS n FROM catalogue c LEFT JOIN known k USING (movieId) GROUP BY c.movieId),
listed AS (
  SELECT u.userId, p.movieId, row_number() OVER (PARTITION BY u.userId ORDER BY p.n DESC, p.movieId) AS rank
  FROM (SELECT DISTINCT userId FROM relevant) u CROSS JOIN popular p
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.userId = u.userId AND k.movieId = p.movieId)
)
SELECT r.userId, count(*) AS n_relevant, count(l.rank) AS n_hits, CAST(min(l.rank) AS INTEGER) AS first_hit_rank
FROM relevant r LEFT JOIN listed l ON l.userId = r.userId AND l.movieId = r.movieId AND l.rank <= 10
GROUP BY r.userId
"""
