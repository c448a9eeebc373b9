"""Descriptive analytics over the rating history.

Conventions shared by these jobs:

* *usable* rows have both ids and a rating that is a number from 1 to 5 (NaN
  is not); repeats count each time;
* *timed usable* rows are usable rows whose timestamp lies in the history span;
* genres are the canonical genres of a movie over all its catalogue rows;
* calendar fields are UTC.

Aggregations are arranged so that heavy keys (the most rated movie, automated
accounts) are absorbed by partial aggregation before any shuffle, and raw
ratings are only joined to bounded dimension tables (movie genres, per-movie
statistics), never to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions import profiles
from reelstats.functions.ratings import (
    SECONDS_PER_DAY,
    in_span,
    iso_weekday,
    timed_usable,
    usable,
    utc_date,
    utc_hour,
    utc_month,
    utc_timestamp,
)
from reelstats.operators.bursts import busiest_spans
from reelstats.operators.catalogue import first_title, movie_genres_of, parsed_titles
from reelstats.operators.joins import join_counted
from reelstats.operators.sessions import sessionize
from reelstats.plans.sql_fragments import DAY, MONTH, MOVIE_GENRES_CTE, PARSED_TITLES_CTE, PROFILES_CTE, TIMED, USABLE
from reelstats.sources.tables import read_table


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ratings")


def _ratio(num, den):
    return F.when(den != 0, num / den)


def genre_stats(spark: SparkSession, base: str) -> DataFrame:
    """Ratings, raters, rated movies and average rating per canonical genre."""
    rated = usable(_ratings(spark, base)).select("userId", "movieId", "rating")
    genres = movie_genres_of(read_table(spark, base, "movies"))
    per_user_genre = (
        rated.join(genres, "movieId")
        .groupBy("genre", "userId")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    by_users = per_user_genre.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"), F.sum("s").alias("s")
    )
    by_movies = (
        rated.select("movieId").distinct().join(genres, "movieId").groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))
    )
    return by_users.join(by_movies, "genre").select(
        "genre", "n_ratings", "n_users", "n_movies", (F.col("s") / F.col("n_ratings")).alias("avg_rating")
    )


def rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per distinct rating value (NULL and NaN included) and their share of all rows."""
    counts = _ratings(spark, base).groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    total = F.sum("n_ratings").over(Window.partitionBy())
    return counts.select("rating", "n_ratings", (F.col("n_ratings") / total).alias("share"))


def user_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per user: ratings, distinct movies, average and spread, first and last in-span rating time."""
    # Moved to their user first: rows are smaller than the aggregates that distinct counting would move.
    rated = usable(_ratings(spark, base)).repartition("userId")
    span_ts = F.when(in_span("timestamp"), F.col("timestamp"))
    return rated.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movieId").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        utc_timestamp(F.min(span_ts)).alias("first_ts"),
        utc_timestamp(F.max(span_ts)).alias("last_ts"),
    )


def monthly_rating_volume(spark: SparkSession, base: str) -> DataFrame:
    """Ratings, active users, rated movies and average rating per UTC calendar month."""
    rows = timed_usable(_ratings(spark, base)).withColumn("month", utc_month("timestamp"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("userId").alias("n_users"),
        F.count_distinct("movieId").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
    )


def genre_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Ratings, raters and average rating per canonical genre and UTC calendar month."""
    rated = timed_usable(_ratings(spark, base)).select("userId", "movieId", "rating", utc_month("timestamp").alias("month"))
    by_user = rated.join(movie_genres_of(read_table(spark, base, "movies")), "movieId").groupBy("genre", "month", "userId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    return by_user.groupBy("genre", "month").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    )


def movies_by_release_year(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue movies, their usable ratings and average rating per release year in the titles."""
    years = parsed_titles(read_table(spark, base, "movies")).groupBy("movieId").agg(
        F.min("release_year").alias("release_year")
    )
    per_movie = usable(_ratings(spark, base)).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    return (
        years.join(per_movie, "movieId", "left")
        .groupBy("release_year")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
            (F.sum("s") / F.sum("n")).alias("avg_rating"),
        )
    )


def _known_user_profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "users").select("userId", *profiles.normalised_profile_columns())


def demographic_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Raters, ratings and average rating per normalised gender and age band; unknown users left out."""
    per_user = usable(_ratings(spark, base)).groupBy("userId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    return (
        per_user.join(_known_user_profiles(spark, base).select("userId", "gender", "age_band"), "userId")
        .groupBy("gender", "age_band")
        .agg(
            F.count(F.lit(1)).alias("n_users"),
            F.sum("n").alias("n_ratings"),
            (F.sum("s") / F.sum("n")).alias("avg_rating"),
        )
    )


def occupation_genre_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Per occupation and genre: ratings, share of the occupation's genre ratings, lift over all users."""
    genres = movie_genres_of(read_table(spark, base, "movies"))
    per_user_genre = (
        usable(_ratings(spark, base))
        .select("userId", "movieId", "rating")
        .join(genres, "movieId")
        .groupBy("userId", "genre")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    occ = _known_user_profiles(spark, base).select("userId", "occupation")
    cells = (
        per_user_genre.join(occ, "userId")
        .groupBy("occupation", "genre")
        .agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("s"))
    )
    occ_total = F.sum("n_ratings").over(Window.partitionBy("occupation"))
    genre_total = F.sum("n_ratings").over(Window.partitionBy("genre"))
    grand_total = F.sum("n_ratings").over(Window.partitionBy())
    share = F.col("n_ratings") / occ_total
    return cells.select(
        "occupation",
        "genre",
        "n_ratings",
        share.alias("share"),
        (share / (genre_total / grand_total)).alias("lift"),
        (F.col("s") / F.col("n_ratings")).alias("avg_rating"),
    )


def _ranked(df: DataFrame, order, n: int, keys=()) -> DataFrame:
    """First ``n`` rows per key group (or overall) in ``order``, numbered from 1.

    Overall lists take a top-k first (a per-partition limit, then a merge of at
    most n rows per partition), so only ``n`` rows meet in the final numbering.
    """
    if not keys:
        df = df.orderBy(*order).limit(n)
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def top_rated_movies(spark: SparkSession, base: str, n: int = 100, min_ratings: int = 50, prior: int = 50) -> DataFrame:
    """The best catalogue movies by damped average: the mean pulled toward the global mean by ``prior`` ratings."""
    movies = read_table(spark, base, "movies")
    titles = first_title(movies)
    per_movie = (
        usable(_ratings(spark, base))
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("s"))
        .join(titles, "movieId", "left_semi")
    )
    global_mean = per_movie.select(F.sum("s") / F.sum("n_ratings")).scalar()
    scored = (
        per_movie.withColumn("c", global_mean)
        .where(F.col("n_ratings") >= min_ratings)
        .withColumn("avg_rating", F.col("s") / F.col("n_ratings"))
        .withColumn("score", (F.col("s") + prior * F.col("c")) / (F.col("n_ratings") + prior))
    )
    top = _ranked(scored, [F.desc("score"), F.desc("n_ratings"), F.asc("movieId")], n)
    return top.join(titles, "movieId", "left").select("rank", "movieId", "title", "n_ratings", "avg_rating", "score")


def most_rated_movies(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The movies with the most distinct raters, unknown movies included (title NULL)."""
    per_movie = usable(_ratings(spark, base)).groupBy("movieId").agg(
        F.count_distinct("userId").alias("n_users"), F.count(F.lit(1)).alias("n_ratings")
    )
    top = _ranked(per_movie, [F.desc("n_users"), F.desc("n_ratings"), F.asc("movieId")], n)
    titles = first_title(read_table(spark, base, "movies"))
    return top.join(titles, "movieId", "left").select("rank", "movieId", "title", "n_users", "n_ratings")


def polarizing_movies(spark: SparkSession, base: str, n: int = 100, min_ratings: int = 30) -> DataFrame:
    """Movies with the largest rating standard deviation among those with enough ratings.

    Usable ratings are whole stars, so the variance is one division of exact integers and
    equal deviations tie exactly.
    """
    stars, n_rows = F.col("rating").cast("bigint"), F.col("n_ratings")
    per_movie = (
        usable(_ratings(spark, base))
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.sum(stars).alias("s"),
            F.sum(stars * stars).alias("ss"),
            F.avg(F.col("rating").isin(1.0, 5.0).cast("double")).alias("share_extreme"),
        )
        .where(F.col("n_ratings") >= min_ratings)
        .withColumn("variance", (n_rows * F.col("ss") - F.col("s") * F.col("s")) / (n_rows * (n_rows - 1)))
        .withColumn("stddev_rating", F.sqrt("variance"))
    )
    top = _ranked(per_movie, [F.desc("variance"), F.asc("movieId")], n)
    return top.select("rank", "movieId", "n_ratings", "avg_rating", "stddev_rating", "share_extreme")


def genre_top_movies(spark: SparkSession, base: str, n: int = 5, min_ratings: int = 20) -> DataFrame:
    """Per genre, the best-rated movies among those with at least ``min_ratings`` ratings."""
    per_movie = (
        usable(_ratings(spark, base))
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
        .where(F.col("n_ratings") >= min_ratings)
    )
    cells = per_movie.join(movie_genres_of(read_table(spark, base, "movies")), "movieId")
    top = _ranked(cells, [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movieId")], n, keys=["genre"])
    return top.select("genre", "rank", "movieId", "n_ratings", "avg_rating")


def median_rating_per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Exact median rating per movie (mean of the middle two for an even count).

    The exact percentile keeps a count per distinct value, and star ratings have
    few distinct values, so even the most rated movie aggregates in little memory.
    """
    return usable(_ratings(spark, base)).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.median("rating").cast("double").alias("median")
    )


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users and ratings per UTC day."""
    rows = timed_usable(_ratings(spark, base)).withColumn("day", utc_date("timestamp"))
    return rows.groupBy("day").agg(
        F.count_distinct("userId").alias("n_users"), F.count(F.lit(1)).alias("n_ratings")
    )


def movie_rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Per movie, how many ratings gave each whole star value."""
    rows = _ratings(spark, base).where(F.col("movieId").isNotNull() & F.col("rating").isin(1.0, 2.0, 3.0, 4.0, 5.0))
    counts = [F.count(F.when(F.col("rating") == float(v), 1)).alias(f"n{v}") for v in range(1, 6)]
    return rows.groupBy("movieId").agg(*counts, F.count(F.lit(1)).alias("n_total"))


def user_genre_preference(spark: SparkSession, base: str) -> DataFrame:
    """Each user's most rated genre, ties by higher average then genre name, with genre count."""
    per_user_genre = (
        usable(_ratings(spark, base))
        .select("userId", "movieId", "rating")
        .join(movie_genres_of(read_table(spark, base, "movies")), "movieId")
        .groupBy("userId", "genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )
    w = Window.partitionBy("userId").orderBy(F.desc("n_ratings"), F.desc("avg_rating"), F.asc("genre"))
    ranked = per_user_genre.withColumn("_r", F.row_number().over(w)).withColumn(
        "n_genres", F.count(F.lit(1)).over(Window.partitionBy("userId"))
    )
    return ranked.where(F.col("_r") == 1).select("userId", "genre", "n_ratings", "avg_rating", "n_genres")


def rating_time_profile(spark: SparkSession, base: str) -> DataFrame:
    """Ratings, raters and average rating per UTC weekday (1 = Monday) and hour."""
    rows = timed_usable(_ratings(spark, base)).select(
        iso_weekday("timestamp").alias("weekday"), utc_hour("timestamp").alias("hour"), "userId", "rating"
    )
    return rows.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("userId").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )


def suspicious_raters(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    """Users with more than ``limit`` ratings within some 24 hours, as automated accounts have.

    Exact repeats count once. ``peak_start`` is when the first of the busiest spans starts.
    """
    rows = timed_usable(read_table(spark, base, "ratings")).distinct()
    peaks = busiest_spans(rows, SECONDS_PER_DAY).where(F.col("peak_ratings") > limit)
    return peaks.withColumn("peak_start", utc_timestamp("peak_start"))


def sessionize_ratings(spark: SparkSession, base: str, gap: int = 1800) -> DataFrame:
    """Each user's rating sessions: runs of ratings with gaps under ``gap`` seconds."""
    rows = timed_usable(_ratings(spark, base)).select("userId", "movieId", "rating", "timestamp")
    sessions = sessionize(rows, "userId", "timestamp", gap)
    return sessions.groupBy("userId", "session_no").agg(
        utc_timestamp(F.min("timestamp")).alias("session_start"),
        utc_timestamp(F.max("timestamp")).alias("session_end"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.size(F.collect_set("movieId")).cast("bigint").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
    )


def user_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Monthly first-rating cohorts and the share of each cohort active k months later."""
    active = timed_usable(_ratings(spark, base)).select("userId", utc_month("timestamp").alias("month")).distinct()
    cohorts = active.groupBy("userId").agg(F.min("month").alias("cohort_month"))
    offset = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    cells = (
        active.join(cohorts, "userId")
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month",
        "month_offset",
        size.alias("cohort_size"),
        "n_users",
        (F.col("n_users") / size).alias("retention"),
    )


def movie_rating_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per movie and month: ratings and average, plus the running count and average to date."""
    monthly = (
        timed_usable(_ratings(spark, base))
        .groupBy("movieId", utc_month("timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("s"))
    )
    to_date = Window.partitionBy("movieId").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cum_n = F.sum("n_ratings").over(to_date)
    return monthly.select(
        "movieId",
        "month",
        "n_ratings",
        (F.col("s") / F.col("n_ratings")).alias("avg_rating"),
        cum_n.alias("cum_ratings"),
        (F.sum("s").over(to_date) / cum_n).alias("cum_avg_rating"),
    )


def user_rating_bias(spark: SparkSession, base: str) -> DataFrame:
    """Each user's average rating and mean deviation from the movies' overall averages."""
    rated = usable(_ratings(spark, base)).select("userId", "movieId", "rating")
    movie_mean = rated.groupBy("movieId").agg(F.avg("rating").alias("m"), F.count(F.lit(1)).alias("n"))
    return (
        join_counted(rated, movie_mean, "movieId", "n")
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.avg(F.col("rating") - F.col("m")).alias("bias"),
        )
    )


__all__ = [
    "genre_stats", "rating_distribution", "user_stats", "monthly_rating_volume", "genre_monthly_trend",
    "movies_by_release_year", "demographic_rating_stats", "occupation_genre_affinity",
    "top_rated_movies", "most_rated_movies", "polarizing_movies", "genre_top_movies",
    "median_rating_per_movie", "daily_active_users", "movie_rating_histogram",
    "user_genre_preference", "rating_time_profile", "sessionize_ratings",
    "user_cohort_retention", "movie_rating_trend", "user_rating_bias",
]


# SQL (DuckDB dialect) stating the result of each job above; the tests compare the jobs with it.

GENRE_STATS_SQL = f"""
WITH {MOVIE_GENRES_CTE}
SELECT g.genre, count(*) AS n_ratings, count(DISTINCT r.userId) AS n_users,
       count(DISTINCT r.movieId) AS n_movies, avg(r.rating) AS avg_rating
FROM (SELECT * FROM ratings WHERE {USABLE}) r JOIN movie_genres g ON g.movieId = r.movieId
GROUP BY g.genre
"""

GENRE_MONTHLY_TREND_SQL = f"""
WITH {MOVIE_GENRES_CTE}
SELECT g.genre, {MONTH} AS month, count(*) AS n_ratings, count(DISTINCT r.userId) AS n_users, avg(CAST(r.rating AS DOUBLE)) AS avg_rating
FROM (SELECT * FROM ratings WHERE {TIMED}) r JOIN movie_genres g ON g.movieId = r.movieId
GROUP BY ALL
"""

RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""

USER_STATS_SQL = f"""
SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies, avg(rating) AS avg_rating,
       stddev_samp(rating) AS stddev_rating,
       to_timestamp(min(CASE WHEN timestamp >= 1420070400 AND timestamp < 1640995200 THEN timestamp END)) AS first_ts,
       to_timestamp(max(CASE WHEN timestamp >= 1420070400 AND timestamp < 1640995200 THEN timestamp END)) AS last_ts
FROM ratings WHERE {USABLE} GROUP BY userId
"""

MONTHLY_RATING_VOLUME_SQL = f"""
SELECT {MONTH} AS month, count(*) AS n_ratings, count(DISTINCT userId) AS n_users,
       count(DISTINCT movieId) AS n_movies, avg(rating) AS avg_rating
FROM ratings WHERE {TIMED} GROUP BY 1
"""

MOVIES_BY_RELEASE_YEAR_SQL = f"""
WITH {PARSED_TITLES_CTE},
years AS (SELECT movieId, min(release_year) AS release_year FROM parsed_titles GROUP BY movieId),
per_movie AS (SELECT movieId, count(*) AS n, sum(rating) AS s FROM ratings WHERE {USABLE} GROUP BY movieId)
SELECT release_year, count(*) AS n_movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings,
       sum(s) / sum(n) AS avg_rating
FROM years LEFT JOIN per_movie USING (movieId) GROUP BY release_year
"""

DEMOGRAPHIC_RATING_STATS_SQL = f"""
WITH {PROFILES_CTE}
SELECT p.gender, p.age_band, count(DISTINCT r.userId) AS n_users, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM (SELECT * FROM ratings WHERE {USABLE}) r JOIN profiles p ON p.userId = r.userId
GROUP BY p.gender, p.age_band
"""

OCCUPATION_GENRE_AFFINITY_SQL = f"""
WITH {MOVIE_GENRES_CTE}, {PROFILES_CTE},
cells AS (
  SELECT p.occupation, g.genre, count(*) AS n, avg(r.rating) AS a
  FROM (SELECT * FROM ratings WHERE {USABLE}) r
  JOIN profiles p ON p.userId = r.userId JOIN movie_genres g ON g.movieId = r.movieId
  GROUP BY p.occupation, g.genre
)
SELECT occupation, genre, n AS n_ratings,
       n / sum(n) OVER (PARTITION BY occupation) AS share,
       (n / sum(n) OVER (PARTITION BY occupation)) / (sum(n) OVER (PARTITION BY genre) / sum(n) OVER ()) AS lift,
       a AS avg_rating
FROM cells
"""

TOP_RATED_MOVIES_SQL = f"""
WITH r AS (SELECT * FROM ratings WHERE {USABLE} AND movieId IN (SELECT movieId FROM movies)),
c AS (SELECT sum(rating) / count(*) AS c FROM r),
pm AS (SELECT movieId, count(*) AS n, sum(rating) AS s FROM r GROUP BY movieId HAVING count(*) >= 50),
scored AS (SELECT pm.*, (s + 50 * c.c) / (n + 50) AS score FROM pm, c),
t AS (SELECT movieId, min(title) AS title FROM movies GROUP BY movieId)
SELECT CAST(row_number() OVER (ORDER BY score DESC, n DESC, movieId) AS INTEGER) AS rank,
       scored.movieId, t.title, n AS n_ratings, s / n AS avg_rating, score
FROM scored LEFT JOIN t USING (movieId)
ORDER BY score DESC, n DESC, movieId LIMIT 100
"""

MOST_RATED_MOVIES_SQL = f"""
WITH pm AS (SELECT movieId, count(DISTINCT userId) AS n_users, count(*) AS n_ratings FROM ratings WHERE {USABLE} GROUP BY movieId),
t AS (SELECT movieId, min(title) AS title FROM movies GROUP BY movieId)
SELECT CAST(row_number() OVER (ORDER BY n_users DESC, n_ratings DESC, movieId) AS INTEGER) AS rank,
       pm.movieId, t.title, n_users, n_ratings
FROM pm LEFT JOIN t USING (movieId)
ORDER BY n_users DESC, n_ratings DESC, movieId LIMIT 100
"""

POLARIZING_MOVIES_SQL = f"""
WITH pm AS (
  SELECT movieId, count(*) AS n_ratings, avg(rating) AS avg_rating, stddev_samp(rating) AS stddev_rating,
         avg(CASE WHEN rating IN (1, 5) THEN 1.0 ELSE 0.0 END) AS share_extreme
  FROM ratings WHERE {USABLE} GROUP BY movieId HAVING count(*) >= 30
)
SELECT CAST(row_number() OVER (ORDER BY stddev_rating DESC, movieId) AS INTEGER) AS rank, *
FROM pm ORDER BY stddev_rating DESC, movieId LIMIT 100
"""

GENRE_TOP_MOVIES_SQL = f"""
WITH {MOVIE_GENRES_CTE},
pm AS (SELECT movieId, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings WHERE {USABLE}
       GROUP BY movieId HAVING count(*) >= 20),
ranked AS (
  SELECT g.genre, CAST(row_number() OVER (PARTITION BY g.genre ORDER BY avg_rating DESC, n_ratings DESC, pm.movieId)
         AS INTEGER) AS rank, pm.movieId, n_ratings, avg_rating
  FROM pm JOIN movie_genres g ON g.movieId = pm.movieId
)
SELECT * FROM ranked WHERE rank <= 5
"""

MEDIAN_RATING_PER_MOVIE_SQL = f"""
SELECT movieId, count(*) AS n_ratings, CAST(quantile_cont(CAST(rating AS DOUBLE), 0.5) AS DOUBLE) AS median
FROM ratings WHERE {USABLE} GROUP BY movieId
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {DAY} AS day, count(DISTINCT userId) AS n_users, count(*) AS n_ratings
FROM ratings WHERE {TIMED} GROUP BY 1
"""

MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movieId,
       count(*) FILTER (WHERE rating = 1) AS n1, count(*) FILTER (WHERE rating = 2) AS n2,
       count(*) FILTER (WHERE rating = 3) AS n3, count(*) FILTER (WHERE rating = 4) AS n4,
       count(*) FILTER (WHERE rating = 5) AS n5, count(*) AS n_total
FROM ratings WHERE movieId IS NOT NULL AND rating IN (1, 2, 3, 4, 5) GROUP BY movieId
"""

USER_GENRE_PREFERENCE_SQL = f"""
WITH {MOVIE_GENRES_CTE},
cells AS (
  SELECT r.userId, g.genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating
  FROM (SELECT * FROM ratings WHERE {USABLE}) r JOIN movie_genres g ON g.movieId = r.movieId
  GROUP BY r.userId, g.genre
)
SELECT userId, genre, n_ratings, avg_rating, n_genres FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY n_ratings DESC, avg_rating DESC, genre) AS rn,
         count(*) OVER (PARTITION BY userId) AS n_genres
  FROM cells
) WHERE rn = 1
"""

RATING_TIME_PROFILE_SQL = f"""
SELECT CAST((CAST(floor(timestamp / 86400) AS BIGINT) + 3) % 7 + 1 AS INTEGER) AS weekday,
       CAST((timestamp % 86400) // 3600 AS INTEGER) AS hour,
       count(*) AS n_ratings, count(DISTINCT userId) AS n_users, avg(rating) AS avg_rating
FROM ratings WHERE {TIMED} GROUP BY 1, 2
"""

SESSIONIZE_RATINGS_SQL = f"""
WITH r AS (SELECT * FROM ratings WHERE {TIMED}),
t AS (SELECT DISTINCT userId, timestamp FROM r),
o AS (SELECT *, lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) AS prev FROM t),
s AS (
  SELECT userId, timestamp,
         sum(CASE WHEN prev IS NULL OR timestamp - prev >= 1800 THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session_no
  FROM o
)
SELECT userId, CAST(session_no AS INTEGER) AS session_no, to_timestamp(min(timestamp)) AS session_start,
       to_timestamp(max(timestamp)) AS session_end, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies,
       avg(rating) AS avg_rating
FROM r JOIN s USING (userId, timestamp) GROUP BY userId, session_no
"""

USER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT userId, {MONTH} AS month FROM ratings WHERE {TIMED}),
c AS (SELECT userId, min(month) AS cohort_month FROM a GROUP BY userId),
cells AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset, count(*) AS n_users
  FROM a JOIN c USING (userId) GROUP BY 1, 2
),
sized AS (SELECT *, max(CASE WHEN month_offset = 0 THEN n_users END) OVER (PARTITION BY cohort_month) AS cohort_size FROM cells)
SELECT cohort_month, month_offset, cohort_size, n_users, n_users / cohort_size AS retention FROM sized
"""

MOVIE_RATING_TREND_SQL = f"""
WITH m AS (SELECT movieId, {MONTH} AS month, count(*) AS n, sum(rating) AS s FROM ratings WHERE {TIMED} GROUP BY 1, 2)
SELECT movieId, month, n AS n_ratings, s / n AS avg_rating,
       sum(n) OVER w AS cum_ratings, sum(s) OVER w / sum(n) OVER w AS cum_avg_rating
FROM m WINDOW w AS (PARTITION BY movieId ORDER BY month ROWS UNBOUNDED PRECEDING)
"""

USER_RATING_BIAS_SQL = f"""
WITH r AS (SELECT * FROM ratings WHERE {USABLE}),
mm AS (SELECT movieId, avg(rating) AS m FROM r GROUP BY movieId)
SELECT userId, count(*) AS n_ratings, avg(rating) AS avg_rating, avg(rating - m) AS bias
FROM r JOIN mm USING (movieId) GROUP BY userId
"""

SUSPICIOUS_RATERS_SQL = f"""
WITH rows AS (SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings WHERE {TIMED}),
spans AS (
  SELECT userId, timestamp, count(*) OVER (
    PARTITION BY userId ORDER BY timestamp RANGE BETWEEN CURRENT ROW AND 86399 FOLLOWING) AS held
  FROM rows
)
SELECT userId, peak AS peak_ratings, make_timestamp(1000000 * min(timestamp) FILTER (held = peak)) AS peak_start, count(*) AS n_ratings
FROM (SELECT *, max(held) OVER (PARTITION BY userId) AS peak FROM spans) GROUP BY userId, peak HAVING peak > 100
"""
