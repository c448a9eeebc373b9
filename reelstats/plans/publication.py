"""Jobs that keep the published tables up to date: the daily refresh and users' deletion requests.

A publication is one folder with all four tables, and a commit log names the current one.
So readers always get four tables that belong together, and a run that stops half way
changes nothing. Repeating it is all that is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import versioned
from reelstats.operators.deliveries import classify_rating_lines
from reelstats.plans.deliveries import delivered_catalogue_entries, merge_catalogue, merge_current_ratings
from reelstats.plans.publish import BASE_MOVIE_COLUMNS, publish
from reelstats.runtime import join_uri, work_dir, written
from reelstats.sources.tables import PUBLISHED_TABLES, read_table, write_table

# Delivered lines that a refresh could not use, kept beside the tables.
QUARANTINES = ("rejected_rating_lines", "rejected_movie_lines")
# Names of the delivery files that were taken back, also kept beside the tables.
WITHDRAWN = "withdrawn_files"
INPUTS = ("ratings", "movies", "rating_lines", "movie_lines")


def published_table(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """Table ``name`` of the current publication, or None before the first one."""
    return versioned.read_current(spark, store, sub=name)


def withdrawn_files(spark: SparkSession, store: str) -> DataFrame:
    """Names (``file``) of the delivery files withdrawn from the publication at ``store``."""
    if versioned.current_version(spark, store) is None:
        return spark.createDataFrame([], "file string")
    return published_table(spark, store, WITHDRAWN)


def _commit(spark: SparkSession, store: str, version: str, withdrawn: DataFrame) -> None:
    """Make ``version`` current, together with the list of files that later refreshes leave out."""
    withdrawn.coalesce(1).write.parquet(join_uri(version, WITHDRAWN))
    versioned.commit(spark, store, version)


def _publish_merged(store: str, tables: dict[str, DataFrame], withdrawn: DataFrame, until: str | None = None) -> DataFrame:
    """Merge delivered lines into ratings and movies, publish all tables and return the catalogue with statistics."""
    spark = withdrawn.sparkSession
    used = lambda name: tables[name].join(withdrawn, "file", "left_anti").where(F.lit(True) if until is None else F.col("received_at") < F.lit(until).cast("timestamp"))
    lines = written(classify_rating_lines(used("rating_lines")), "classified-lines")
    entries = written(delivered_catalogue_entries(used("movie_lines")), "catalogue-entries")

    version = versioned.new_version(store)
    rejected = lines.where("status = 'rejected'").select("line_id", "file", "line_no", "received_at", "text", "reason")
    write_table(rejected, join_uri(version, QUARANTINES[0]), mode="errorifexists")
    unread = entries.where("NOT valid").select("line_id", "file", "line_no", "received_at", "text")
    write_table(unread, join_uri(version, QUARANTINES[1]), mode="errorifexists")
    publish(
        merge_current_ratings(tables["ratings"], lines.where("status = 'accepted'")).drop("source"),
        merge_catalogue(tables["movies"], entries).select(*BASE_MOVIE_COLUMNS),
        version,
    )
    _commit(spark, store, version, withdrawn)
    return published_table(spark, store, "movies_with_stats")


def refresh_publication_into(spark: SparkSession, base: str, store: str, until: str | None = None) -> DataFrame:
    """Merge the deliveries under ``base`` into the publication at ``store`` and publish all tables anew.

    The first run starts from the ratings and movies under ``base``. Ratings keep the current one
    of every user and movie, the catalogue one entry per movie. A rerun with the same deliveries
    gives the same tables. Withdrawn files are left out, as are lines received at ``until`` or
    later, a time with its zone. Returns the published catalogue with statistics.
    """
    tables = {name: read_table(spark, base, name) for name in INPUTS}
    if versioned.current_version(spark, store) is not None:
        tables |= {name: published_table(spark, store, name) for name in ("ratings", "movies")}
    return _publish_merged(store, tables, withdrawn_files(spark, store), until)


def refresh_publication(spark: SparkSession, base: str) -> DataFrame:
    """The daily refresh into a fresh store: the merged catalogue with statistics of the merged ratings."""
    return refresh_publication_into(spark, base, work_dir(spark, "publication"))


def erase_users_from(store: str, requests: DataFrame) -> DataFrame:
    """Take the users in ``requests`` (``userId``) out of the publication at ``store``.

    Publishes the remaining ratings with fresh statistics, then empties all earlier publications,
    so that no data file holds a requested user. Other rows stay as they are, repeats and rows
    without a user included. Nothing is emptied before the new tables are complete. A run that
    stops on the way is repeated; requests already carried out, repeated or of unknown users
    change nothing. Returns the published catalogue with statistics.
    """
    spark = requests.sparkSession
    asked = requests.select("userId").distinct()
    if not published_table(spark, store, "ratings").join(asked, "userId", "left_semi").isEmpty():
        kept = published_table(spark, store, "ratings").join(asked, "userId", "left_anti")
        version = versioned.new_version(store)
        publish(kept.select("userId", "movieId", "rating", "timestamp"), published_table(spark, store, "movies"), version)
        _commit(spark, store, version, withdrawn_files(spark, store))
    for earlier in versioned.committed_versions(spark, store)[:-1]:
        for name in PUBLISHED_TABLES:
            shape = published_table(spark, store, name).schema
            write_table(spark.createDataFrame([], shape), join_uri(earlier, name))
        for name in QUARANTINES:  # their lines may name anyone
            write_table(spark.createDataFrame([], "text string"), join_uri(earlier, name))
    return published_table(spark, store, "movies_with_stats")


def publish_into(spark: SparkSession, base: str, store: str) -> None:
    """Publish the tables under ``base`` as they are, as the current publication of ``store``."""
    version = versioned.new_version(store)
    publish(read_table(spark, base, "ratings"), read_table(spark, base, "movies"), version)
    _commit(spark, store, version, withdrawn_files(spark, store))


def erase_users(spark: SparkSession, base: str) -> DataFrame:
    """Publish, then carry out the deletion requests: those of every user whose id is divisible by 100."""
    store = work_dir(spark, "publication")
    publish_into(spark, base, store)
    return erase_users_from(store, read_table(spark, base, "users").where(F.col("userId") % 100 == 0))


def withdraw_deliveries_from(base: str, store: str, requests: DataFrame) -> DataFrame:
    """Take all that the delivery files in ``requests`` (``file``) brought out of the publication at ``store``.

    The tables are merged anew from the ratings and movies under ``base`` and the files that remain,
    so ratings and titles that a withdrawn file had replaced are back. What was erased from the
    publication has to be gone from ``base`` as well, or it returns. The new tables and the list
    of withdrawn files become current in one step; a run that stops before changes nothing.
    Unknown, repeated and earlier requests change nothing. Returns the catalogue with statistics.
    """
    spark = requests.sparkSession
    known = withdrawn_files(spark, store)
    asked = requests.select("file").where("file IS NOT NULL").union(known).distinct()
    tables = {name: read_table(spark, base, name) for name in INPUTS}
    delivered = tables["rating_lines"].select("file").union(tables["movie_lines"].select("file")).distinct()
    new = written(asked.join(known, "file", "left_anti").join(delivered, "file", "left_semi"), "withdrawn-files")
    if new.isEmpty():
        return published_table(spark, store, "movies_with_stats")
    return _publish_merged(store, tables, known.union(new))


def withdraw_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Publish with all deliveries, then withdraw the files of December 2021 that were not sent again."""
    store = work_dir(spark, "publication")
    refresh_publication_into(spark, base, store)
    files = read_table(spark, base, "rating_lines").select("file").union(read_table(spark, base, "movie_lines").select("file"))
    wrong = F.col("file").contains("202112") & ~F.col("file").endswith("-resend.dat")
    return withdraw_deliveries_from(base, store, files.where(wrong).distinct())


def changed_movies(old: DataFrame, new: DataFrame) -> DataFrame:
    """The movies that differ between two published catalogues with statistics, and in which columns.

    ``change`` is ``added``, ``removed`` or ``changed``. NULL equals only NULL; text and numbers
    are compared as they are. Each catalogue has one row per movie.
    """
    columns = ("title", "genres", "max_rating", "min_rating", "avg_rating")
    side = lambda df, name: df.select("movieId", *[F.struct(*columns).alias(n) if n == name else F.lit(None).alias(n) for n in ("old", "new")])
    both = side(old, "old").unionByName(side(new, "new")).groupBy("movieId").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    differ = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differ) > 0, "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "movieId",
        "change",
        F.when(F.col("change") == "changed", differ).alias("changed_columns"),
        F.col("old.avg_rating").alias("old_avg_rating"),
        F.col("new.avg_rating").alias("new_avg_rating"),
    )


def compare_publications_at(spark: SparkSession, old: str, new: str) -> DataFrame:
    """What the publication in folder ``new`` changes against that in ``old``, movie by movie."""
    return changed_movies(*[spark.read.parquet(join_uri(folder, "movies_with_stats")) for folder in (old, new)])


def compare_publications(spark: SparkSession, base: str) -> DataFrame:
    """What the deliveries from 15 December 2021 on change in the published catalogue."""
    stores = [work_dir(spark, "publication") for _ in range(2)]
    for store, until in zip(stores, ("2021-12-15 00:00:00 UTC", None), strict=True):
        refresh_publication_into(spark, base, store, until)
    return compare_publications_at(spark, *[versioned.current_version(spark, store) for store in stores])


# SQL (DuckDB dialect) stating what is published after the deletion requests; the tests compare the job with it.
ERASE_USERS_SQL = """
SELECT m.movieId, m.title, m.genres, s.max_rating, s.min_rating, s.avg_rating
FROM movies m LEFT JOIN (
  SELECT movieId, max(rating) AS max_rating, min(rating) AS min_rating, avg(CAST(rating AS DOUBLE)) AS avg_rating
  FROM ratings WHERE userId IS NULL OR userId NOT IN (SELECT userId FROM users WHERE userId % 100 = 0)
  GROUP BY movieId
) s ON m.movieId = s.movieId
"""
