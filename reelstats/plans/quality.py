"""Data quality jobs over the rating history: defects, quarantine, deduplication,
current ratings per pair, user profile checks, a wide analyst table and a
time-partitioned copy of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions import profiles
from reelstats.functions.catalogue import display_name, release_year
from reelstats.functions.ratings import (
    SPAN_END,
    SPAN_START,
    current_candidates,
    in_span,
    valid_rating,
    whole_star,
)
from reelstats.operators.catalogue import chosen_rows, genre_sets
from reelstats.plans.sql_fragments import DAY, LATEST_CTE, MOVIE_GENRES_CTE, PARSED_TITLES_CTE, PROFILES_CTE
from reelstats.runtime import join_uri, work_dir
from reelstats.sources.tables import RATINGS_SCHEMA, read_parquet, read_table, write_table

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ratings")


def with_lookup_flags(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``known_user`` and ``known_movie`` (NULL when the id itself is NULL).

    Lookups are left joins to the distinct ids. The movie ids are bounded by the
    catalogue; the user ids grow with the data, so that join shuffles on userId
    and adaptive execution splits the partition of an unusually heavy user.
    """
    user_ids = users.select("userId").distinct().withColumn("_u", F.lit(True))
    movie_ids = movies.select("movieId").distinct().withColumn("_m", F.lit(True))
    flagged = ratings.join(user_ids, "userId", "left").join(movie_ids, "movieId", "left")
    known_user = F.when(F.col("userId").isNotNull(), F.coalesce("_u", F.lit(False)))
    known_movie = F.when(F.col("movieId").isNotNull(), F.coalesce("_m", F.lit(False)))
    return flagged.select(*RATING_COLUMNS, known_user.alias("known_user"), known_movie.alias("known_movie"))


def quarantine_reason(flagged: DataFrame) -> DataFrame:
    """Label every ratings row ``clean`` or ``quarantined`` with the first failing check."""
    reason = (
        F.when(F.col("userId").isNull() | F.col("movieId").isNull(), F.lit("null_key"))
        .when(~whole_star("rating") | F.col("rating").isNull(), F.lit("bad_rating"))
        .when(~in_span("timestamp"), F.lit("bad_timestamp"))
        .when(~F.col("known_user"), F.lit("unknown_user"))
        .when(~F.col("known_movie"), F.lit("unknown_movie"))
    )
    return flagged.select(
        *RATING_COLUMNS,
        F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
    )


def clean_ratings_to(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Split the history into a clean table and a quarantine table with reasons; return both."""
    flagged = with_lookup_flags(_ratings(spark, base), read_table(spark, base, "users"), read_table(spark, base, "movies"))
    labelled = quarantine_reason(flagged)
    staged = join_uri(output, "labelled")
    write_table(labelled, staged)
    labelled = read_parquet(spark, staged)
    clean_path, quarantine_path = join_uri(output, "clean"), join_uri(output, "quarantine")
    write_table(labelled.where(F.col("status") == "clean").select(*RATING_COLUMNS), clean_path)
    write_table(labelled.where(F.col("status") == "quarantined").drop("status"), quarantine_path)
    clean = read_parquet(spark, clean_path).select(*RATING_COLUMNS, F.lit("clean").alias("status"), F.lit(None).cast("string").alias("reason"))
    quarantined = read_parquet(spark, quarantine_path).select(*RATING_COLUMNS, F.lit("quarantined").alias("status"), "reason")
    return clean.unionByName(quarantined)


def clean_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Clean and quarantined rating rows, written under a fresh folder."""
    return clean_ratings_to(spark, base, work_dir(spark, "clean-ratings"))


QUALITY_CHECKS = (
    "null_user", "null_movie", "null_rating", "null_timestamp", "nan_rating",
    "rating_out_of_range", "rating_not_whole", "timestamp_out_of_span",
    "unknown_user", "unknown_movie", "repeated_row", "rerated_pair",
)


def rating_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows failing each of the twelve checks of the rating history, and their share."""
    ratings = _ratings(spark, base)
    flagged = with_lookup_flags(ratings, read_table(spark, base, "users"), read_table(spark, base, "movies"))
    r, t = F.col("rating"), F.col("timestamp")
    number = r.isNotNull() & ~F.isnan(r)
    conditions = {
        "null_user": F.col("userId").isNull(),
        "null_movie": F.col("movieId").isNull(),
        "null_rating": r.isNull(),
        "null_timestamp": t.isNull(),
        "nan_rating": F.isnan(r),
        "rating_out_of_range": number & ((r < 1) | (r > 5)),
        "rating_not_whole": valid_rating() & (r != F.floor(r)),
        "timestamp_out_of_span": t.isNotNull() & ((t < SPAN_START) | (t >= SPAN_END)),
        "unknown_user": F.col("known_user") == F.lit(False),
        "unknown_movie": F.col("known_movie") == F.lit(False),
    }
    sums = [F.count(F.when(c, 1)).alias(name) for name, c in conditions.items()]
    main = flagged.agg(F.count(F.lit(1)).alias("_total"), *sums)
    repeated = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_row")
    )
    rerated = (
        ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
        .groupBy("userId", "movieId")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("rerated_pair"))
    )

    def unpivot(df: DataFrame, names) -> DataFrame:
        pairs = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
        return df.selectExpr(f"stack({len(names)}, {pairs}) AS (check_name, n_rows)")

    rows = (
        unpivot(main, ["_total", *conditions])
        .unionByName(unpivot(repeated, ["repeated_row"]))
        .unionByName(unpivot(rerated, ["rerated_pair"]))
    )
    total = F.max(F.when(F.col("check_name") == "_total", F.col("n_rows"))).over(Window.partitionBy())
    return (
        rows.withColumn("share", F.when(total > 0, F.col("n_rows") / total))
        .where(F.col("check_name") != "_total")
    )


def dedupe_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct rating row once; NULL equals NULL and NaN equals NaN."""
    return _ratings(spark, base).distinct()


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each (userId, movieId) pair's current rating: latest timestamp, then higher rating.

    One aggregation keyed by the pair with a partial step on the map side; no
    window, so no group is ever sorted as a whole.
    """
    latest = F.max(F.struct("timestamp", "rating"))
    return (
        current_candidates(ratings)
        .groupBy("userId", "movieId")
        .agg(latest.alias("_best"), F.count(F.lit(1)).alias("n_records"))
        .select("userId", "movieId", "_best.rating", "_best.timestamp", "n_records")
    )


def latest_rating_per_pair(spark: SparkSession, base: str) -> DataFrame:
    """Each user's current rating of each movie, with the number of usable records of the pair."""
    return latest_ratings(_ratings(spark, base))


def normalized_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Current ratings centred by the user's mean and scaled by the user's population spread."""
    current = latest_ratings(_ratings(spark, base)).select("userId", "movieId", "rating")
    per_user = current.groupBy("userId").agg(F.avg("rating").alias("mean"), F.stddev_pop("rating").alias("std"))
    centered = F.col("rating") - F.col("mean")
    return current.join(per_user, "userId").select(
        "userId",
        "movieId",
        "rating",
        centered.alias("centered"),
        F.when(F.col("std") != 0, centered / F.col("std")).alias("z"),
    )


def validate_users(spark: SparkSession, base: str) -> DataFrame:
    """Each user's normalised profile and the names of fields that failed normalisation."""
    return read_table(spark, base, "users").select("userId", *profiles.normalised_profile_columns())


def enriched_table(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with the rater's normalised profile and the movie's name, year and genres."""
    profile = users.select("userId", *profiles.normalised_profile_columns()).drop("bad_fields")
    chosen = chosen_rows(movies)
    movie_side = chosen.select(
        "movieId", display_name("title").alias("name"), release_year("title").alias("release_year")
    ).join(genre_sets(movies), "movieId")
    return (
        ratings.join(profile, "userId", "left")
        .join(movie_side, "movieId", "left")
        .select(*RATING_COLUMNS, "gender", "age_band", "occupation", "zip5", "name", "release_year", "genres")
    )


def enriched_ratings_to(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Write the wide analyst table as Parquet and return it read back."""
    wide = enriched_table(_ratings(spark, base), read_table(spark, base, "users"), read_table(spark, base, "movies"))
    path = join_uri(output, "enriched_ratings")
    write_table(wide, path)
    return read_parquet(spark, path)


def enriched_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The wide analyst table, written under a fresh folder."""
    return enriched_ratings_to(spark, base, work_dir(spark, "enriched"))


def with_year_month(ratings: DataFrame) -> DataFrame:
    """Add UTC ``year`` and ``month`` of in-span timestamps; NULL for the rest."""
    date = F.when(in_span("timestamp"), F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")))
    return ratings.withColumn("year", F.year(date)).withColumn("month", F.month(date))


def write_partitioned(ratings: DataFrame, path: str) -> None:
    """Write ratings partitioned by year and month, replacing only the partitions present.

    A range repartition on (year, month, userId) gives balanced tasks that each
    cover a contiguous slice of months, so each month folder gets few files
    even when one month is much larger than the others.
    """
    staged = with_year_month(ratings)
    (
        staged.repartitionByRange("year", "month", "userId")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )


def write_ratings_partitioned_to(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Publish the history partitioned by year and month; return the table read back."""
    path = join_uri(output, "ratings_by_month")
    write_partitioned(_ratings(spark, base), path)
    return spark.read.schema(RATINGS_SCHEMA + ", year INT, month INT").parquet(path)


def write_ratings_partitioned(spark: SparkSession, base: str) -> DataFrame:
    """The partitioned copy of the history, under a fresh folder."""
    return write_ratings_partitioned_to(spark, base, work_dir(spark, "partitioned"))


# SQL (DuckDB dialect) stating the result of each job above; the tests compare the jobs with it.

CLEAN_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp,
       CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantined' END AS status, reason
FROM (
  SELECT *, CASE
    WHEN userId IS NULL OR movieId IS NULL THEN 'null_key'
    WHEN rating IS NULL OR isnan(rating) OR rating < 1 OR rating > 5 OR rating <> floor(rating) THEN 'bad_rating'
    WHEN timestamp IS NULL OR timestamp < 1420070400 OR timestamp >= 1640995200 THEN 'bad_timestamp'
    WHEN userId NOT IN (SELECT userId FROM users) THEN 'unknown_user'
    WHEN movieId NOT IN (SELECT movieId FROM movies) THEN 'unknown_movie'
  END AS reason
  FROM ratings
)
"""

RATING_QUALITY_REPORT_SQL = """
WITH checks AS (
  SELECT 'null_user' AS check_name, count(*) FILTER (WHERE userId IS NULL) AS n_rows FROM ratings
  UNION ALL SELECT 'null_movie', count(*) FILTER (WHERE movieId IS NULL) FROM ratings
  UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
  UNION ALL SELECT 'null_timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM ratings
  UNION ALL SELECT 'nan_rating', count(*) FILTER (WHERE isnan(rating)) FROM ratings
  UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE NOT isnan(rating) AND (rating < 1 OR rating > 5)) FROM ratings
  UNION ALL SELECT 'rating_not_whole',
    count(*) FILTER (WHERE NOT isnan(rating) AND rating BETWEEN 1 AND 5 AND rating <> floor(rating)) FROM ratings
  UNION ALL SELECT 'timestamp_out_of_span',
    count(*) FILTER (WHERE timestamp < 1420070400 OR timestamp >= 1640995200) FROM ratings
  UNION ALL SELECT 'unknown_user',
    count(*) FILTER (WHERE userId IS NOT NULL AND userId NOT IN (SELECT userId FROM users)) FROM ratings
  UNION ALL SELECT 'unknown_movie',
    count(*) FILTER (WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies)) FROM ratings
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
  UNION ALL SELECT 'rerated_pair',
    (SELECT count(*) FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL))
)
SELECT check_name, CAST(n_rows AS BIGINT) AS n_rows,
       CASE WHEN (SELECT count(*) FROM ratings) > 0 THEN n_rows / (SELECT count(*) FROM ratings) END AS share
FROM checks
"""

DEDUPE_RATINGS_SQL = "SELECT DISTINCT * FROM ratings"

LATEST_RATING_PER_PAIR_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

NORMALIZED_RATINGS_SQL = f"""
WITH {LATEST_CTE},
u AS (SELECT userId, avg(rating) AS mean, stddev_pop(rating) AS std FROM latest GROUP BY userId)
SELECT userId, movieId, rating, rating - mean AS centered,
       CASE WHEN std <> 0 THEN (rating - mean) / std END AS z
FROM latest JOIN u USING (userId)
"""

VALIDATE_USERS_SQL = f"""
WITH {PROFILES_CTE}
SELECT userId, gender, age_band, occupation, zip5,
       list_filter([CASE WHEN gender IS NULL THEN 'gender' END, CASE WHEN age_band IS NULL THEN 'age' END,
                    CASE WHEN occupation IS NULL THEN 'occupation' END, CASE WHEN zip5 IS NULL THEN 'zip' END],
                   lambda x: x IS NOT NULL) AS bad_fields
FROM profiles
"""

ENRICHED_RATINGS_SQL = f"""
WITH {PROFILES_CTE}, {MOVIE_GENRES_CTE}, {PARSED_TITLES_CTE},
chosen AS (
  SELECT movieId, name, release_year FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY title NULLS LAST) AS rn FROM parsed_titles
  ) WHERE rn = 1
),
genre_lists AS (
  SELECT m.movieId, coalesce(list_sort(list(g.genre) FILTER (WHERE g.genre IS NOT NULL)), []) AS genres
  FROM (SELECT DISTINCT movieId FROM movies) m LEFT JOIN movie_genres g ON g.movieId = m.movieId
  GROUP BY m.movieId
)
SELECT r.userId, r.movieId, r.rating, r.timestamp, p.gender, p.age_band, p.occupation, p.zip5,
       c.name, c.release_year, gl.genres
FROM ratings r
LEFT JOIN profiles p ON p.userId = r.userId
LEFT JOIN chosen c ON c.movieId = r.movieId
LEFT JOIN genre_lists gl ON gl.movieId = r.movieId
"""

WRITE_RATINGS_PARTITIONED_SQL = f"""
SELECT userId, movieId, rating, timestamp,
       CASE WHEN timestamp >= 1420070400 AND timestamp < 1640995200 THEN CAST(year({DAY}) AS INTEGER) END AS year,
       CASE WHEN timestamp >= 1420070400 AND timestamp < 1640995200 THEN CAST(month({DAY}) AS INTEGER) END AS month
FROM ratings
"""
