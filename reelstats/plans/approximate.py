"""Approximate statistics that stay cheap on the full history, and repeatable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions import profiles
from reelstats.functions.ratings import timed_usable, usable, utc_date
from reelstats.operators.ranking import uniform_hash
from reelstats.operators.sketches import distinct_sketch, estimate, heavy_hitters
from reelstats.sources.tables import read_table


def approx_distinct_raters_per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct raters per movie from HLL sketches; exact row counts."""
    return (
        usable(read_table(spark, base, "ratings"))
        .groupBy("movieId")
        .agg(estimate(distinct_sketch("userId")).alias("n_users_est"), F.count(F.lit(1)).alias("n_ratings"))
    )


def approx_median_rating_per_movie(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each movie's ratings, each a value that occurs among them.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1 / accuracy of the group size) and merges summaries across partitions.
    """
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (
        usable(read_table(spark, base, "ratings"))
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q"))
        .select("movieId", "n_ratings", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def approx_daily_active_users(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Estimated distinct users per UTC day and over the ``days`` days ending on it.

    One HLL sketch per day; each day's sketch is sent to the ``days`` windows it
    belongs to and merged there, so the rolling figure never re-reads ratings.
    """
    rows = timed_usable(read_table(spark, base, "ratings")).select(utc_date("timestamp").alias("day"), "userId")
    daily = rows.groupBy("day").agg(distinct_sketch("userId").alias("sketch"), F.count(F.lit(1)).alias("n_ratings"))
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("day"), "sketch"
    )
    rolling = spread.groupBy("day").agg(estimate(F.hll_union_agg("sketch")).alias("mau_est"))
    return daily.join(rolling, "day").select(
        "day", estimate("sketch").alias("dau_est"), "mau_est", "n_ratings"
    )


def approx_top_movies(spark: SparkSession, base: str, n: int = 20, counters: int = 2000) -> DataFrame:
    """The ``n`` most rated movies from bounded per-task summaries, with estimated counts."""
    ratings = read_table(spark, base, "ratings").where(F.col("movieId").isNotNull())
    merged = heavy_hitters(ratings, "movieId", counters)
    top = merged.orderBy(F.desc("n"), F.asc("movieId")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("movieId"))).cast("int")
    return top.select(rank.alias("rank"), "movieId", F.col("n").alias("n_est"))


def stratified_user_sample(spark: SparkSession, base: str, k: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``k`` users per normalised age band, the ones with the smallest seeded hash.

    The per-band row number with a literal limit runs as a per-task limit before
    the shuffle, so a band holding most users still moves only ``k`` rows per task.
    """
    users = read_table(spark, base, "users").select("userId", profiles.age_band().alias("age_band"))
    w = Window.partitionBy("age_band").orderBy(uniform_hash(seed, "userId"), "userId")
    return users.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select("age_band", "userId")
