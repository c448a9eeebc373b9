"""Jobs over delivered rating and catalogue files: validation with quarantine,
per-file audit, late arrivals, merges into the history and the catalogue, and
incremental per-movie statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.ratings import current_candidates, utc_date, valid_rating
from reelstats.operators import versioned
from reelstats.operators.catalogue import chosen_rows
from reelstats.operators.compaction import add_rows, merge_small_files, read_rows
from reelstats.operators.history import entry_versions
from reelstats.operators.deliveries import (
    TRIPLE,
    accepted_lines,
    classify_rating_lines,
    first_arrivals,
    repeat_flags,
)
from reelstats.plans.quality import with_year_month
from reelstats.plans.sql_fragments import CLASSIFIED_LINES_CTE, DAY, USABLE
from reelstats.runtime import join_uri, work_dir
from reelstats.sources.delimited import movie_line_fields, parse_movie_lines
from reelstats.sources.tables import RATINGS_SCHEMA, read_parquet, read_table, write_table

CLASSIFIED_COLUMNS = ("line_id", "file", "line_no", "status", "reason", "userId", "movieId", "rating", "timestamp")


def validate_rating_lines_to(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Classify every delivered rating line; write a quarantine table and a clean table.

    The quarantine holds file, line number, text and reason of rejected lines;
    the clean table holds the parsed accepted rows. Returns every line's
    classification, read back from the two tables.
    """
    classified = classify_rating_lines(read_table(spark, base, "rating_lines"))
    staged = join_uri(output, "classified")
    write_table(classified, staged)
    classified = read_parquet(spark, staged)
    quarantine, clean = join_uri(output, "quarantine"), join_uri(output, "clean")
    write_table(
        classified.where(F.col("status") == "rejected").select("line_id", "file", "line_no", "received_at", "text", "reason"),
        quarantine,
    )
    write_table(
        classified.where(F.col("status") == "accepted").select(
            "line_id", "file", "line_no", "received_at", "userId", "movieId", "rating", "timestamp"
        ),
        clean,
    )
    nulls = [F.lit(None).cast(t).alias(c) for c, t in
             (("userId", "bigint"), ("movieId", "bigint"), ("rating", "float"), ("timestamp", "bigint"))]
    rejected = read_parquet(spark, quarantine).select(
        "line_id", "file", "line_no", F.lit("rejected").alias("status"), "reason", *nulls
    )
    accepted = read_parquet(spark, clean).select(
        "line_id", "file", "line_no", F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("reason"),
        "userId", "movieId", "rating", "timestamp",
    )
    return accepted.unionByName(rejected)


def validate_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line classification with quarantine and clean tables under a fresh folder."""
    return validate_rating_lines_to(spark, base, work_dir(spark, "validate-lines"))


def delivery_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: lines, blanks, headers, accepted, rejected, repeats and arrival span."""
    classified = classify_rating_lines(read_table(spark, base, "rating_lines"))
    accepted = repeat_flags(classified.where(F.col("status") == "accepted"))
    repeats = accepted.where("is_repeat").groupBy(F.col("file").alias("of_file")).agg(F.count(F.lit(1)).alias("repeats"))
    reason = F.col("reason")
    files = classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(reason == "blank", 1)).alias("n_blank"),
        F.count(F.when(reason == "header", 1)).alias("n_header"),
        F.count(F.when(F.col("status") == "accepted", 1)).alias("n_accepted"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("n_rejected"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return files.join(repeats, F.col("file").eqNullSafe(F.col("of_file")), "left").select(
        "file", "n_lines", "n_blank", "n_header", "n_accepted", "n_rejected",
        F.coalesce("repeats", F.lit(0)).alias("n_repeats"),
        "first_received_at", "last_received_at",
    )


def late_rating_lines(spark: SparkSession, base: str, threshold: int = 86400) -> DataFrame:
    """Accepted lines that arrived more than ``threshold`` seconds after their rating time."""
    accepted = accepted_lines(read_table(spark, base, "rating_lines"))
    delay = F.unix_seconds("received_at") - F.col("timestamp")
    return accepted.where(delay > threshold).select(
        "line_id", "file", "userId", "movieId", "timestamp",
        delay.alias("delay_seconds"), F.floor(delay / 86400).cast("bigint").alias("delay_days"),
    )


def feed_health_report(spark: SparkSession, base: str, late_after: int = 86400) -> DataFrame:
    """Per feed and UTC day of arrival: lines, and how many of them were rejected, repeated or late.

    A feed is the first folder of the file name. A line is repeated if an accepted line with the same
    user, movie and time arrived before it, from whatever feed, and late if it arrived more
    than ``late_after`` seconds after its rating time.
    """
    day = utc_date(F.unix_seconds("received_at")).alias("day")
    arrival = F.struct("received_at", "line_id")
    lines = classify_rating_lines(read_table(spark, base, "rating_lines")).select(
        "*", F.substring_index("file", "/", 1).alias("feed"), day, arrival.alias("arrival")
    )
    accepted = lines.where("status = 'accepted'")
    first = accepted.groupBy(*TRIPLE).agg(F.min("arrival").alias("first"))
    late = F.unix_seconds("received_at") - F.col("timestamp") > late_after
    checked = accepted.join(first, list(TRIPLE)).select(
        "feed", "day", F.lit(False).alias("rejected"), (F.col("arrival") > F.col("first")).alias("repeated"), late.alias("late")
    )
    no = F.lit(False)
    rejected = lines.where("status = 'rejected'").select("feed", "day", F.lit(True).alias("rejected"), no.alias("repeated"), no.alias("late"))
    kinds = ("rejected", "repeated", "late")
    counts = checked.union(rejected).groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("n_lines"), *[F.count_if(F.col(k)).alias(f"n_{k}") for k in kinds]
    )
    return counts.select("*", *[(F.col(f"n_{k}") / F.col("n_lines")).alias(f"{k}_share") for k in kinds])


def merge_current_ratings(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One current rating per (userId, movieId) from history rows and accepted delivered rows.

    Latest timestamp wins; on equal timestamps a delivery beats history, then the
    higher rating. Candidates lacking ids, timestamp or a valid rating drop out.
    It is idempotent: merging the same deliveries into its own output changes nothing.
    Few pairs occur twice, so rows move as they are, to their user. What is stored then has
    a user's ratings side by side, which takes less room and moves less in later steps.
    """
    source = F.col("source") if "source" in history.columns else F.lit("history")
    cand_history = current_candidates(history).select(
        "userId", "movieId", "rating", "timestamp", source.alias("source")
    )
    cand_delivery = deliveries.select("userId", "movieId", "rating", "timestamp", F.lit("delivery").alias("source"))
    best = F.max(F.struct("timestamp", (F.col("source") == "delivery").alias("_d"), "rating", "source"))
    return (
        cand_history.unionByName(cand_delivery)
        .repartition("userId")
        .groupBy("userId", "movieId")
        .agg(best.alias("_b"))
        .select("userId", "movieId", "_b.rating", "_b.timestamp", "_b.source")
    )


def upsert_ratings_into(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Merge accepted deliveries into the current history stored at ``store`` (seeded from ``base``)."""
    history = versioned.read_current(spark, store)
    if history is None:
        history = read_table(spark, base, "ratings")
    deliveries = accepted_lines(read_table(spark, base, "rating_lines"))
    versioned.replace(merge_current_ratings(history, deliveries), store)
    return versioned.read_current(spark, store)


def upsert_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The merged rating history, stored as a versioned table under a fresh folder."""
    return upsert_ratings_into(spark, base, work_dir(spark, "history"))


def delivered_catalogue_entries(movie_lines: DataFrame) -> DataFrame:
    """Catalogue lines with ``valid``: a numeric id, exactly three fields and a non-blank title."""
    staged = movie_line_fields(movie_lines, keep=("line_id", "file", "line_no", "received_at"))
    parsed = parse_movie_lines(movie_lines, keep=("line_id",))
    valid = F.col("movieId").isNotNull() & (F.size("fields") == 3) & (F.trim(F.col("title")) != "")
    return staged.join(parsed, "line_id").withColumn("valid", F.coalesce(valid, F.lit(False)))


def merge_catalogue(movies: DataFrame, entries: DataFrame) -> DataFrame:
    """Latest valid delivered entry per movieId, else the catalogue's first row for the id."""
    latest = F.max_by(F.struct("title", "genres", "line_id"), F.struct("received_at", "line_id"))
    delivered = (
        entries.where("valid")
        .groupBy("movieId")
        .agg(latest.alias("_e"))
        .select("movieId", "_e.title", "_e.genres", F.lit("delivery").alias("source"), "_e.line_id")
    )
    catalogue = chosen_rows(movies).select(
        "movieId", "title", "genres", F.lit("catalogue").alias("source"), F.lit(None).cast("bigint").alias("line_id")
    )
    return catalogue.join(delivered.select("movieId"), "movieId", "left_anti").unionByName(delivered)


def upsert_movies_into(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Apply delivered catalogue lines; quarantine unparsable lines; write the merged catalogue."""
    entries = delivered_catalogue_entries(read_table(spark, base, "movie_lines"))
    write_table(
        entries.where(~F.col("valid")).select("line_id", "file", "line_no", "received_at", "text"),
        join_uri(output, "quarantine"),
    )
    merged = merge_catalogue(read_table(spark, base, "movies"), entries)
    path = join_uri(output, "movies")
    write_table(merged, path)
    return read_parquet(spark, path)


def upsert_movies(spark: SparkSession, base: str) -> DataFrame:
    """The merged catalogue, written under a fresh folder."""
    return upsert_movies_into(spark, base, work_dir(spark, "catalogue"))


def catalogue_history_into(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Add delivered catalogue entries to the history stored at ``store`` (seeded from the catalogue).

    The history has one row per version of a movie's entry, with the time it was valid. Deliveries
    may come again or late: every entry takes its place by arrival.
    """
    known = versioned.read_current(spark, store)
    if known is None:
        known = chosen_rows(read_table(spark, base, "movies")).select(
            "movieId", "title", "genres",
            F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("bigint").alias("line_id"),
        )
    columns = ("movieId", "title", "genres", "valid_from", "line_id")
    entries = delivered_catalogue_entries(read_table(spark, base, "movie_lines")).where("valid")
    delivered = entries.withColumnRenamed("received_at", "valid_from").select(*columns)
    versioned.replace(entry_versions(known.select(*columns).unionByName(delivered)), store)
    return versioned.read_current(spark, store)


def catalogue_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each catalogue entry, stored as a versioned table under a fresh folder."""
    return catalogue_history_into(spark, base, work_dir(spark, "catalogue-history"))


def store_ratings_by_month(spark: SparkSession, base: str, store: str) -> None:
    """Store the history by month and add the accepted deliveries, each day's in files of its own."""
    add_rows(with_year_month(read_table(spark, base, "ratings")).repartitionByRange("year", "month", "userId").withColumn("load", F.lit("history")), store)
    day = utc_date(F.unix_seconds("received_at")).cast("string").alias("load")
    accepted = accepted_lines(read_table(spark, base, "rating_lines")).select("userId", "movieId", "rating", "timestamp", day)
    add_rows(with_year_month(accepted).repartition("load"), store)


def compact_ratings_table(spark: SparkSession, base: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the many small files that daily deliveries leave in the ratings table; return the table."""
    store = work_dir(spark, "ratings-by-month")
    store_ratings_by_month(spark, base, store)
    write_table(merge_small_files(spark, store, RATINGS_SCHEMA, target_bytes), join_uri(store, "merge_report"))
    return read_rows(spark, store, RATINGS_SCHEMA)


TOTALS_SCHEMA = "movieId bigint, n_ratings bigint, sum_rating double, max_rating float, min_rating float"


def movie_totals(rows: DataFrame) -> DataFrame:
    """Per-movie running totals: count, sum, max and min of the ratings."""
    return rows.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum(F.col("rating").cast("double")).alias("sum_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
    )


def fold_totals(totals: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine two total tables movie by movie (full outer join on movieId)."""
    a, b = totals.alias("a"), delta.alias("b")
    joined = a.join(b, "movieId", "full")

    def add(c):
        return F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))

    return joined.select(
        "movieId",
        add("n_ratings").cast("bigint").alias("n_ratings"),
        add("sum_rating").cast("double").alias("sum_rating"),
        F.greatest("a.max_rating", "b.max_rating").alias("max_rating"),
        F.least("a.min_rating", "b.min_rating").alias("min_rating"),
    )


def with_average(totals: DataFrame) -> DataFrame:
    return totals.select(
        "movieId", "n_ratings", "sum_rating", "max_rating", "min_rating",
        (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"),
    )


TRIPLES_SCHEMA = "userId bigint, movieId bigint, timestamp bigint, day date"


def incremental_movie_stats_into(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Fold delivered ratings into stored per-movie totals, each delivery file exactly once.

    The totals start from the rating history. Each fold reads only the delivery
    files missing from the ledger of folded files, keeps the first arrival of
    each (userId, movieId, timestamp) among them, and skips ratings folded from
    earlier files, looked up in the folded-triple folders of earlier versions
    (partitioned by rating day; only the days of the new ratings are read).
    The new totals, the new ledger and this fold's triples are written into one
    version folder and committed with a single append to the commit log, so a
    failed fold leaves the previous state intact and a rerun is exact.
    """
    versions = versioned.committed_versions(spark, store)
    if versions:
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(join_uri(versions[-1], "totals"))
        ledger = spark.read.schema("file string").parquet(join_uri(versions[-1], "ledger"))
    else:
        history = read_table(spark, base, "ratings").where(F.col("movieId").isNotNull() & valid_rating())
        totals = movie_totals(history)
        ledger = spark.createDataFrame([], "file string")
    version = versioned.new_version(store)
    lines = read_table(spark, base, "rating_lines").join(ledger, "file", "left_anti")
    firsts = first_arrivals(accepted_lines(lines)).withColumn(
        "day", F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    )
    staged = join_uri(version, "arrivals")
    write_table(firsts, staged)
    firsts = read_parquet(spark, staged)
    new = firsts
    folded_paths = [join_uri(v, "folded") for v in versions]
    if folded_paths:
        days = [r.day for r in firsts.select("day").distinct().collect()]
        folded = spark.read.schema(TRIPLES_SCHEMA).parquet(*folded_paths).where(F.col("day").isin(days))
        new = firsts.join(folded.select("userId", "movieId", "timestamp"), ["userId", "movieId", "timestamp"], "left_anti")
    new.select("userId", "movieId", "timestamp", "day").write.partitionBy("day").parquet(join_uri(version, "folded"))
    new = spark.read.schema(TRIPLES_SCHEMA).parquet(join_uri(version, "folded"))
    delta = new.join(firsts, ["userId", "movieId", "timestamp", "day"]).select("movieId", "rating")
    write_table(fold_totals(totals, movie_totals(delta)), join_uri(version, "totals"))
    write_table(ledger.unionByName(lines.select("file").distinct()), join_uri(version, "ledger"))
    versioned.commit(spark, store, version)
    return with_average(spark.read.schema(TOTALS_SCHEMA).parquet(join_uri(version, "totals")))


def incremental_movie_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-movie statistics over history and deliveries, kept as running totals under a fresh folder."""
    return incremental_movie_stats_into(spark, base, work_dir(spark, "movie-totals"))


# SQL (DuckDB dialect) stating the result of each job above; the tests compare the jobs with it.

VALIDATE_RATING_LINES_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT c.line_id, c.file, c.line_no, CASE WHEN c.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       c.reason, a.userId, a.movieId, a.rating, a.timestamp
FROM classified c LEFT JOIN accepted a ON a.line_id = c.line_id
"""

DELIVERY_FILE_AUDIT_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
repeats AS (
  SELECT line_id, row_number() OVER (PARTITION BY userId, movieId, timestamp ORDER BY received_at, line_id) > 1 AS is_repeat
  FROM accepted
)
SELECT file, count(*) AS n_lines, count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'header') AS n_header,
       count(*) FILTER (WHERE reason IS NULL) AS n_accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
       count(*) FILTER (WHERE is_repeat) AS n_repeats,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM classified LEFT JOIN repeats USING (line_id) GROUP BY file
"""

LATE_RATING_LINES_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT line_id, file, userId, movieId, timestamp,
       CAST(floor(epoch(received_at)) AS BIGINT) - timestamp AS delay_seconds,
       (CAST(floor(epoch(received_at)) AS BIGINT) - timestamp) // 86400 AS delay_days
FROM accepted WHERE CAST(floor(epoch(received_at)) AS BIGINT) - timestamp > 86400
"""

FEED_HEALTH_REPORT_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
checked AS (
  SELECT split_part(c.file, '/', 1) AS feed, CAST(c.received_at AS DATE) AS day, c.reason IS NOT NULL AS rejected,
         a.line_id IS NOT NULL AND EXISTS (
           SELECT 1 FROM accepted b WHERE b.userId = a.userId AND b.movieId = a.movieId AND b.timestamp = a.timestamp
           AND (b.received_at < a.received_at OR (b.received_at = a.received_at AND b.line_id < a.line_id))
         ) AS repeated,
         coalesce(floor(epoch(a.received_at)) - a.timestamp > 86400, false) AS late
  FROM classified c LEFT JOIN (SELECT DISTINCT * FROM accepted) a ON a.line_id = c.line_id AND c.reason IS NULL
)
SELECT feed, day, count(*) AS n_lines, count(*) FILTER (WHERE rejected) AS n_rejected,
       count(*) FILTER (WHERE repeated) AS n_repeated, count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE rejected) / count(*) AS rejected_share,
       count(*) FILTER (WHERE repeated) / count(*) AS repeated_share, count(*) FILTER (WHERE late) / count(*) AS late_share
FROM checked GROUP BY feed, day
"""

COMPACT_RATINGS_TABLE_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
rows AS (SELECT userId, movieId, rating, timestamp FROM ratings UNION ALL SELECT userId, movieId, rating, timestamp FROM accepted)
SELECT userId, movieId, rating, timestamp,
       CASE WHEN timestamp >= 1420070400 AND timestamp < 1640995200 THEN CAST(year({DAY}) AS INTEGER) END AS year,
       CASE WHEN timestamp >= 1420070400 AND timestamp < 1640995200 THEN CAST(month({DAY}) AS INTEGER) END AS month
FROM rows
"""

UPSERT_RATINGS_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
candidates AS (
  SELECT userId, movieId, rating, timestamp, 'history' AS source, 0 AS d FROM ratings
  WHERE {USABLE} AND timestamp IS NOT NULL
  UNION ALL SELECT userId, movieId, rating, timestamp, 'delivery', 1 FROM accepted
)
SELECT userId, movieId, rating, timestamp, source FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, d DESC, rating DESC) AS rn
  FROM candidates
) WHERE rn = 1
"""

INCREMENTAL_MOVIE_STATS_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
rows AS (
  SELECT movieId, rating FROM ratings
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5
  UNION ALL SELECT movieId, rating FROM first_arrivals
)
SELECT movieId, count(*) AS n_ratings, sum(CAST(rating AS DOUBLE)) AS sum_rating, max(rating) AS max_rating,
       min(rating) AS min_rating, sum(CAST(rating AS DOUBLE)) / count(*) AS avg_rating
FROM rows GROUP BY movieId
"""
