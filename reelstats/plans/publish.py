"""The batch publishing job and its checks.

The job reads ratings and the movie catalogue with fixed schemas, adds each
movie's maximum, minimum and average rating to the catalogue, picks each user's
three highest rating rows, and publishes the two inputs and two results as
Parquet. The checks read the published folders back and reconcile them with
their inputs.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from reelstats.operators.ranking import random_rows, rating_order, top_n_per_group
from reelstats.operators.stats import enrich, group_stats
from reelstats.runtime import join_uri, work_dir
from reelstats.sources.tables import (
    MOVIES_SCHEMA,
    PUBLISHED_TABLES,
    RATINGS_SCHEMA,
    read_table,
    read_tables,
    refuse_overwriting_inputs,
    register_views,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)

STATS_COLUMNS = (("max_rating", "float"), ("min_rating", "float"), ("avg_rating", "double"))
BASE_MOVIE_COLUMNS = ("movieId", "title", "genres")


def movies_with_stats_of(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every catalogue row with its movie's max, min and average rating.

    Statistics are computed first and joined second, so repeated catalogue rows
    keep their multiplicity and each gets the same statistics. Unrated movies
    get NULLs; ratings of movies missing from the catalogue do not appear.
    """
    stats = group_stats(ratings.select("movieId", "rating"), "movieId", "rating")
    return enrich(movies, stats, "movieId")


def top_movies_per_user_of(ratings: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n`` highest rating rows, numbered 1 to ``n``.

    All NULL users form one group. Rows are ordered by rating (NaN first, NULL
    last), then movieId, then timestamp; repeated rows are numbered separately.
    """
    return top_n_per_group(ratings, "userId", rating_order(), n)


def with_own_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Statistics for a few catalogue rows: only the ratings of their movies are aggregated."""
    wanted = movies.select("movieId").distinct()
    return movies_with_stats_of(ratings.join(F.broadcast(wanted), "movieId", "left_semi"), movies)


def movies_with_stats(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue with rating statistics, over the ratings and movies tables under ``base``."""
    return movies_with_stats_of(read_table(spark, base, "ratings"), read_table(spark, base, "movies"))


def top_movies_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Each user's three highest rating rows."""
    return top_movies_per_user_of(read_table(spark, base, "ratings"), 3)


def top_n_per_user(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Each user's ``n`` highest rating rows (default five)."""
    return top_movies_per_user_of(read_table(spark, base, "ratings"), n)


def catalogue_preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` catalogue rows with the smallest movieId, with statistics and a position."""
    first = read_table(spark, base, "movies").orderBy(F.col("movieId").asc_nulls_last()).limit(n)
    head = with_own_stats(read_table(spark, base, "ratings"), first)
    position = F.row_number().over(Window.orderBy(F.col("movieId").asc_nulls_last())).cast("int")
    return head.select(position.alias("position"), *head.columns)


def derived_tables(ratings: DataFrame, movies: DataFrame, n: int = 3) -> dict[str, DataFrame]:
    """The four published tables keyed by name, in publishing order."""
    return {
        "movies_with_stats": movies_with_stats_of(ratings, movies),
        "top_movies_per_user": top_movies_per_user_of(ratings, n),
        "ratings": ratings,
        "movies": movies,
    }


def log_table(name: str, df: DataFrame, sample_size: int = 10) -> tuple[int, int]:
    """Log a table's row count and a random sample of its rows; return both sizes."""
    n_rows = df.count()
    sample = random_rows(df, sample_size).collect()
    log.info("table %s: %d rows", name, n_rows)
    for row in sample:
        log.info("  %s sample: %s", name, row.asDict())
    return n_rows, len(sample)


def publish(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    max_files: int | None = None,
    input_paths: tuple[str, ...] = (),
    n: int = 3,
) -> dict[str, str]:
    """Publish the two inputs and the two derived tables as Parquet folders under ``output``.

    The inputs are written first and the derived tables are computed from the
    published ratings, so every published table comes from one read of the
    input and the expensive parse runs once; the written folder also cuts the
    lineage, so a lost executor re-reads Parquet instead of re-parsing text.
    Each write replaces its folder, so rerunning after a failure leaves all four
    tables complete. An output folder that holds an input is refused before
    anything is written.
    """
    paths = {name: join_uri(output, name) for name in PUBLISHED_TABLES}
    for df in (ratings, movies):
        refuse_overwriting_inputs(df, output, input_paths)
    _concurrently(
        lambda: write_table(ratings, paths["ratings"], max_files, inputs=input_paths),
        lambda: write_table(movies, paths["movies"], max_files, inputs=input_paths),
    )
    spark = ratings.sparkSession
    published_ratings = spark.read.schema(RATINGS_SCHEMA).parquet(paths["ratings"])
    published_movies = spark.read.schema(MOVIES_SCHEMA).parquet(paths["movies"])
    derived = derived_tables(published_ratings, published_movies, n)
    _concurrently(
        lambda: write_table(derived["movies_with_stats"], paths["movies_with_stats"], max_files),
        lambda: write_table(derived["top_movies_per_user"], paths["top_movies_per_user"], max_files),
    )
    return paths


def _concurrently(*actions):
    """Run independent Spark actions from parallel threads of this application; re-raise the first error.

    With a small file cap each write keeps only a few cores busy, so
    independent writes share the cluster instead of queueing.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        return [f.result() for f in [pool.submit(a) for a in actions]]


def published_sizes(spark: SparkSession, output: str, sample_size: int = 10) -> DataFrame:
    """Read the four published tables back, log count and sample of each, return their sizes."""
    tables = read_tables(spark, output, PUBLISHED_TABLES)
    logged = _concurrently(*[(lambda n=name, d=df: log_table(n, d, sample_size)) for name, df in tables.items()])
    rows = [(name, n_rows) for name, (n_rows, _) in zip(tables, logged)]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def publish_tables_to(spark: SparkSession, base: str, output: str, max_files: int | None = None) -> DataFrame:
    """Run the whole batch job from the typed tables under ``base`` into ``output``."""
    ratings = read_table(spark, base, "ratings", RATINGS_SCHEMA)
    movies = read_table(spark, base, "movies", MOVIES_SCHEMA)
    inputs = (table_path(base, "ratings"), table_path(base, "movies"))
    publish(ratings, movies, output, max_files, inputs)
    return published_sizes(spark, output)


def publish_tables(spark: SparkSession, base: str) -> DataFrame:
    """The whole batch job into a fresh folder under the checkpoint root; rows per published table."""
    return publish_tables_to(spark, base, work_dir(spark, "publish"), max_files=2)


def run_summary(spark: SparkSession, base: str, sample_size: int = 10) -> DataFrame:
    """Row count and sample size of each of the four tables the job derives, as its run log reports.

    Nothing is cached: counts over Parquet read no columns, and each sample is
    a per-partition top-k by a random key.
    """
    ratings = read_table(spark, base, "ratings")
    movies = read_table(spark, base, "movies")
    rows = []
    for name, df in derived_tables(ratings, movies).items():
        n_rows, n_sampled = log_table(name, df, sample_size)
        rows.append((name, n_rows, n_sampled))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_sampled bigint")


# Reconciliation of published tables with their inputs, over the four named views.
RECONCILE_SQL = """
SELECT check_name, expected, actual,
       CASE WHEN check_name = 'top_rows_bounded' THEN actual <= expected
            ELSE actual = expected END AS passed
FROM (
  SELECT 'users_preserved' AS check_name,
         (SELECT count(DISTINCT userid) FROM ratings) AS expected,
         (SELECT count(DISTINCT userid) FROM top_movies_per_user) AS actual
  UNION ALL
  SELECT 'top_rows_bounded',
         (SELECT 3 * count(DISTINCT userid) FROM ratings),
         (SELECT count(*) FROM top_movies_per_user)
  UNION ALL
  SELECT 'movies_preserved',
         (SELECT count(*) FROM movies),
         (SELECT count(*) FROM movies_with_stats)
) AS checks
"""


def reconcile(spark: SparkSession, output: str) -> DataFrame:
    """Check published tables: no user lost, top rows at most 3 per user, movie count unchanged.

    Reads the published Parquet folders back, names them as SQL views and
    queries them by name; identifiers resolve case-insensitively.
    """
    register_views(read_tables(spark, output, PUBLISHED_TABLES))
    return spark.sql(RECONCILE_SQL).select(
        "check_name",
        F.col("expected").cast("bigint"),
        F.col("actual").cast("bigint"),
        "passed",
    )


def reconcile_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Publish from ``base`` into a fresh folder and reconcile the result with its inputs."""
    output = work_dir(spark, "publish")
    publish_tables_to(spark, base, output).collect()
    return reconcile(spark, output)


def check_enrichment(base_table: DataFrame, enriched: DataFrame) -> DataFrame:
    """Multiset difference of the catalogue and the enriched catalogue on the base columns.

    Raises ``ValueError`` when the enriched table lacks one of the three
    statistics columns right after the base columns, or has it mistyped.
    """
    fields = enriched.schema.fields
    names = [f.name for f in fields]
    expected_names = list(BASE_MOVIE_COLUMNS) + [n for n, _ in STATS_COLUMNS]
    if names[: len(expected_names)] != expected_names:
        raise ValueError(f"enriched columns {names} do not start with {expected_names}")
    for f, (name, type_name) in zip(fields[len(BASE_MOVIE_COLUMNS):], STATS_COLUMNS):
        if f.dataType.simpleString() != type_name:
            raise ValueError(f"column {name} is {f.dataType.simpleString()}, expected {type_name}")
    left = base_table.select(*BASE_MOVIE_COLUMNS)
    right = enriched.select(*BASE_MOVIE_COLUMNS)
    missing = left.exceptAll(right).select(F.lit(1).alias("m"), F.lit(0).alias("e"))
    extra = right.exceptAll(left).select(F.lit(0).alias("m"), F.lit(1).alias("e"))
    both = missing.unionByName(extra)
    return both.agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("n_missing"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("n_extra"),
    )


def enrichment_check(spark: SparkSession, base: str) -> DataFrame:
    """Publish from ``base`` and check the enriched catalogue against the published catalogue."""
    output = work_dir(spark, "publish")
    publish_tables_to(spark, base, output).collect()
    tables = read_tables(spark, output, ("movies", "movies_with_stats"))
    return check_enrichment(tables["movies"], tables["movies_with_stats"])


# SQL (DuckDB dialect, tables as views under their names) stating the result of each job above;
# the tests compare the jobs with it.

MOVIES_WITH_STATS_SQL = """
SELECT m.movieId, m.title, m.genres, s.max_rating, s.min_rating, s.avg_rating
FROM movies m LEFT JOIN (
  SELECT movieId, max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating
  FROM ratings GROUP BY movieId
) s ON m.movieId = s.movieId
"""

TOP_N_PER_USER_SQL = """
SELECT userId, movieId, rating, timestamp, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (
    PARTITION BY userId
    ORDER BY rating DESC NULLS LAST, movieId ASC NULLS LAST, timestamp ASC NULLS LAST) AS rank
  FROM ratings
) WHERE rank <= {n}
"""

TOP_MOVIES_PER_USER_SQL = TOP_N_PER_USER_SQL.format(n=3)
TOP_FIVE_PER_USER_SQL = TOP_N_PER_USER_SQL.format(n=5)

TABLE_SIZES_SQL = f"""
SELECT 'ratings' AS table_name, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'movies_with_stats', count(*) FROM ({MOVIES_WITH_STATS_SQL})
UNION ALL SELECT 'top_movies_per_user', count(*) FROM ({TOP_MOVIES_PER_USER_SQL})
"""

RUN_SUMMARY_SQL = f"""
SELECT table_name, n_rows, least(n_rows, 10) AS n_sampled FROM ({TABLE_SIZES_SQL})
"""

RECONCILE_OUTPUTS_SQL = f"""
SELECT check_name, expected, actual,
       CASE WHEN check_name = 'top_rows_bounded' THEN actual <= expected ELSE actual = expected END AS passed
FROM (
  SELECT 'users_preserved' AS check_name,
         (SELECT count(DISTINCT userId) FROM ratings) AS expected,
         (SELECT count(DISTINCT userId) FROM ({TOP_MOVIES_PER_USER_SQL})) AS actual
  UNION ALL SELECT 'top_rows_bounded',
         (SELECT 3 * count(DISTINCT userId) FROM ratings),
         (SELECT count(*) FROM ({TOP_MOVIES_PER_USER_SQL}))
  UNION ALL SELECT 'movies_preserved',
         (SELECT count(*) FROM movies),
         (SELECT count(*) FROM ({MOVIES_WITH_STATS_SQL}))
)
"""

ENRICHMENT_CHECK_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT movieId, title, genres FROM movies
          EXCEPT ALL SELECT movieId, title, genres FROM ({MOVIES_WITH_STATS_SQL}))) AS n_missing,
       (SELECT count(*) FROM (SELECT movieId, title, genres FROM ({MOVIES_WITH_STATS_SQL})
          EXCEPT ALL SELECT movieId, title, genres FROM movies)) AS n_extra
"""

CATALOGUE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY movieId) AS INTEGER) AS position, *
FROM (SELECT * FROM ({MOVIES_WITH_STATS_SQL}) ORDER BY movieId LIMIT 10)
"""
