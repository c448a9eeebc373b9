"""Streaming ingestion of delivered rating lines and event-time aggregations.

Delivered files are read in arrival order, one or more per micro-batch. Event time
is the rating timestamp. A file's watermark is the largest event time of all
earlier files minus 24 hours, whatever micro-batch they are read in.

Every job works batch by batch with built-in operators and keeps its progress in tables:

* ingestion validates lines, quarantines rejected ones and appends each
  accepted rating once to a store partitioned by rating day; appends are
  idempotent (an anti-join against the store), so a replayed batch adds nothing;
* the event-time jobs log the first arrival of each (userId, movieId, timestamp)
  with the watermark of its file, by rating day. A batch looks up repeats only in
  the days that are not yet closed. When it moves the watermark on, it counts the
  windows that this closes and writes each of them once.

Whatever a batch writes lies under its batch id, so a replayed batch overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from reelstats.operators.deliveries import TRIPLE, classify_rating_lines, first_arrivals
from reelstats.operators.sessions import sessionize
from reelstats.runtime import join_uri
from reelstats.sources.tables import RATING_LINES_SCHEMA

WATERMARK_DELAY_SECONDS = 86400
# The longest event-time window any job here uses: lines older than the watermark by this much count nowhere.
HORIZON_SECONDS = 86400

ARRIVAL_SCHEMA = (
    "userId bigint, movieId bigint, timestamp bigint, rating float, batch_watermark bigint, day date, batch_id bigint"
)
PROGRESS_SCHEMA = "highest bigint, batch_id bigint"
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, movieId bigint, n_ratings bigint, avg_rating double, batch_id bigint"
STORE_SCHEMA = (
    "userId bigint, movieId bigint, timestamp bigint, rating float, line_id bigint, "
    "received_at timestamp, file string, day date"
)
STORE_COLUMNS = ("userId", "movieId", "timestamp", "rating", "line_id", "received_at", "file", "day")


def delivered_lines(spark: SparkSession, landing: str, files_per_batch: int = 1, text: bool = False) -> DataFrame:
    """Stream of delivered lines, ``files_per_batch`` delivered files per micro-batch, oldest first.

    The landing folder holds either Parquet files of lines (line_id, file,
    line_no, received_at, line) or, with ``text``, the raw delivered text files.
    """
    if text:
        return delivered_text_files(spark, landing, files_per_batch)
    return (
        spark.readStream.schema(RATING_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def delivered_text_files(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of lines of raw delivered text files, in the delivered-lines schema.

    Each file is read whole and split into lines (a final newline ends the last
    line, it does not start an empty one; carriage returns are kept). ``file``
    is the file's path, ``received_at`` its arrival (modification) time and
    ``line_no`` the 1-based line number; ``line_id`` combines a hash of the path
    with the line number, so it grows with the line order inside a file.
    """
    raw = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
        .select(
            F.split("value", "\n", -1).alias("pieces"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        )
    )
    trailing_newline = F.element_at("pieces", -1) == ""
    pieces = F.when(trailing_newline, F.slice("pieces", 1, F.size("pieces") - 1)).otherwise(F.col("pieces"))
    lines = raw.select("file", "received_at", F.posexplode(pieces).alias("pos", "line"))
    line_no = (F.col("pos") + 1).cast("int")
    line_id = F.pmod(F.xxhash64("file"), F.lit(1 << 40)) * F.lit(1 << 23) + line_no
    return lines.select(line_id.alias("line_id"), "file", line_no.alias("line_no"), "received_at", "line")


def _run(spark: SparkSession, writer, checkpoint: str, once: bool = True, partitions: int | None = None) -> StreamingQuery:
    """Start a stream with ``partitions`` shuffle and state partitions, then wait for it if ``once``.

    A stream clones the session when it starts and records the shuffle
    partition count in its checkpoint on the first batch (a stateful stream can
    never change it afterwards), so the setting is applied around ``start``
    only. The default is one partition per core of the cluster; Spark's
    session default (often 200) would make every micro-batch of a small
    delivery run hundreds of near-empty state tasks.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    wanted = partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if once:
        query.awaitTermination()
    return query


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# --- ingestion --------------------------------------------------------------


def ingest_batch(store: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: quarantine rejected lines, append new accepted ratings to the store."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = classify_rating_lines(batch).persist()
        try:
            (
                classified.where(F.col("status") == "rejected")
                .select("line_id", "file", "line_no", "received_at", "text", "reason")
                .write.mode("overwrite")
                .parquet(join_uri(quarantine, f"batch_id={batch_id}"))
            )
            firsts = first_arrivals(classified.where(F.col("status") == "accepted")).withColumn(
                "day", F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
            )
            days = [r.day for r in firsts.select("day").distinct().collect()]
            existing = _read_or_none(spark, store, STORE_SCHEMA)
            if existing is not None and days:
                seen = existing.where(F.col("day").isin(days)).select(*TRIPLE)
                firsts = firsts.join(seen, list(TRIPLE), "left_anti")
            # By day, so that a batch adds few files to each folder; large days are split again.
            firsts = firsts.select(*STORE_COLUMNS).hint("rebalance", "day")
            firsts.write.mode("append").partitionBy("day").parquet(store)
        finally:
            classified.unpersist()

    return run


def ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    quarantine: str,
    checkpoint: str,
    once: bool = True,
    partitions: int | None = None,
    text: bool = False,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Continuously ingest delivered files: each accepted rating is appended once.

    Re-sent files and repeated lines add nothing: within a batch the earliest
    arrival of each (userId, movieId, timestamp) is kept, and ratings already in
    the store are skipped, reading only the store partitions of the batch's
    rating days. With ``once`` the stream processes what has arrived and stops;
    ``text`` reads raw delivered text files instead of Parquet files of lines.
    The ratings kept do not depend on ``files_per_batch``; it bounds the work of a batch.
    """
    stream = delivered_lines(spark, landing, files_per_batch, text)
    return _run(spark, stream.writeStream.foreachBatch(ingest_batch(store, quarantine)), checkpoint, once, partitions)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The ingested ratings: one row per (userId, movieId, timestamp)."""
    return spark.read.schema(STORE_SCHEMA).parquet(store).select("userId", "movieId", "timestamp", "rating", "line_id")


# --- first arrivals and finished windows --------------------------------------

# Length and slide of a job's windows, in seconds.
Windows = tuple[int, int]
HOURLY: Windows = (3600, 3600)
SLIDING_DAY: Windows = (86400, 3600)


def _day(seconds: int) -> date:
    return date(1970, 1, 1) + timedelta(days=seconds // 86400)


def _arrivals(spark: SparkSession, log: str, days: list[date] | None = None) -> DataFrame:
    """Logged first arrivals, those of ``days`` only if given; other days' folders are not even listed."""
    root = join_uri(log, "arrivals")
    found = None
    if days is None:
        found = _read_or_none(spark, root, ARRIVAL_SCHEMA)
    elif days:
        try:
            path = f"{root}/day={{{','.join(map(str, days))}}}"
            found = spark.read.schema(ARRIVAL_SCHEMA).option("basePath", root).parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
    return spark.createDataFrame([], ARRIVAL_SCHEMA) if found is None else found


def _watermark(highest: int | None) -> int:
    """The watermark after files with ``highest`` as latest event time; 0 before the first line."""
    return 0 if highest is None else highest - WATERMARK_DELAY_SECONDS


def file_watermarks(found: list[Row], before: int | None) -> tuple[list[tuple[str, int, int]], int | None]:
    """``(file, number, watermark)`` of a batch's files in arrival order, and the latest event time after them.

    ``found`` has ``file``, ``received_at`` and ``highest``, the latest event time, once or more for
    every file; ``before`` is the latest event time of earlier batches.
    """
    arrived, latest = {}, {}
    for r in found:
        arrived[r.file] = min(r.received_at, arrived.get(r.file, r.received_at))
        if r.highest is not None:
            latest[r.file] = max(r.highest, latest.get(r.file, r.highest))
    watermarks, highest = [], before
    for number, file in enumerate(sorted(arrived, key=lambda f: (arrived[f], f))):
        watermarks.append((file, number, _watermark(highest)))
        if file in latest:
            highest = latest[file] if highest is None else max(highest, latest[file])
    return watermarks, highest


def window_counts(arrivals: DataFrame, windows: Windows) -> DataFrame:
    """Count and average rating per window and movie; a line counts in windows still open when it came.

    A line can lie in many windows. It is moved once or twice, to the spans of time in which its
    windows start, and all windows of a movie and span are counted side by side.
    """
    length, slide = windows
    per_span = length // slide
    last = F.floor(F.col("timestamp") / slide)  # windows are numbered by their start
    still_open = F.floor((F.col("batch_watermark") - length) / slide) + 1
    lines = arrivals.select("movieId", "rating", F.greatest(last - per_span + 1, still_open).alias("first"), last.alias("last"))
    spans = F.sequence(F.floor(F.col("first") / per_span), F.floor(F.col("last") / per_span))
    lines = lines.where("first <= last").select("*", F.explode(spans).alias("span")).repartition("movieId", "span")
    numbers = [F.col("span") * per_span + i for i in range(per_span)]
    rating = [F.when(number.between(F.col("first"), F.col("last")), F.col("rating")) for number in numbers]
    counts = lines.groupBy("movieId", "span").agg(
        *[F.count(r).alias(f"n_{i}") for i, r in enumerate(rating)], *[F.sum(r).alias(f"sum_{i}") for i, r in enumerate(rating)]
    )
    found = [
        F.struct((number * slide).alias("start"), F.col(f"n_{i}").alias("n"), F.col(f"sum_{i}").alias("total"))
        for i, number in enumerate(numbers)
    ]
    return counts.select("movieId", F.inline(F.array(*found))).where("n > 0").select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + length).alias("window_end"),
        "movieId",
        F.col("n").alias("n_ratings"),
        (F.col("total") / F.col("n")).alias("avg_rating"),
    )


def log_batch(log: str, windows: Windows | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: log a batch's first arrivals, then write the windows that it closes."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = join_uri(log, "progress")
        before = None
        if batch_id:
            before = spark.read.parquet(join_uri(progress, f"batch_id={batch_id - 1}")).first().highest
        low = _watermark(before)
        lines = classify_rating_lines(batch).select("file", "received_at", "line_id", *TRIPLE, "rating").persist()
        try:
            # Rejected lines have no timestamp, but count for when their file arrived.
            by_day = lines.groupBy("file", F.floor(F.col("timestamp") / 86400).alias("day")).agg(
                F.min("received_at").alias("received_at"), F.max("timestamp").alias("highest")
            ).collect()
            watermarks, highest = file_watermarks(by_day, before)
            live = {_day(r.day * 86400) for r in by_day if r.day is not None and r.highest + HORIZON_SECONDS > low}
            seen = _arrivals(spark, log, sorted(live) if batch_id else []).where(F.col("batch_id") < batch_id).select(*TRIPLE)
            files = F.broadcast(spark.createDataFrame(watermarks, "file string, file_no int, watermark long"))
            in_time = lines.join(files, "file").where(F.col("timestamp") + HORIZON_SECONDS > F.col("watermark"))
            first = F.min_by(F.struct("rating", "watermark"), F.struct("file_no", "received_at", "line_id"))
            firsts = in_time.groupBy(*TRIPLE).agg(first.alias("first")).join(seen, list(TRIPLE), "left_anti")
            firsts.select(
                *TRIPLE,
                "first.rating",
                F.col("first.watermark").alias("batch_watermark"),
                F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")).alias("day"),
                F.lit(batch_id).cast("long").alias("batch_id"),
            ).hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "day", "batch_id"
            ).parquet(join_uri(log, "arrivals"))
        finally:
            lines.unpersist()
        high = _watermark(highest)
        if windows and high > low:
            first = low - windows[0]
            days = [_day(t) for t in range(first // 86400 * 86400, high, 86400)] if before is not None else None
            lines = _arrivals(spark, log, days).where(
                (F.col("batch_id") <= batch_id) & (F.col("timestamp") >= first) & (F.col("timestamp") < high)
            )
            end = F.unix_seconds("window_end")
            closed = window_counts(lines, windows).where((end > low) & (end <= high))
            closed.write.mode("overwrite").parquet(join_uri(log, "windows", f"batch_id={batch_id}"))
        spark.range(1).select(F.lit(highest).cast("long").alias("highest")).write.mode("overwrite").parquet(
            join_uri(progress, f"batch_id={batch_id}")
        )

    return run


def _log_stream(spark, landing, log, checkpoint, windows, once, partitions, text, files_per_batch) -> StreamingQuery:
    stream = delivered_lines(spark, landing, files_per_batch, text)
    return _run(spark, stream.writeStream.foreachBatch(log_batch(log, windows)), checkpoint, once, partitions)


def finished_windows(spark: SparkSession, log: str) -> DataFrame:
    """Windows that no later line can change, each written once by the batch that closed it."""
    found = _read_or_none(spark, join_uri(log, "windows"), WINDOW_SCHEMA)
    return (spark.createDataFrame([], WINDOW_SCHEMA) if found is None else found).drop("batch_id")


def _all_windows(spark: SparkSession, log: str, windows: Windows) -> DataFrame:
    """Finished windows, and those still open with what has been counted so far."""
    progress = _read_or_none(spark, join_uri(log, "progress"), PROGRESS_SCHEMA)
    latest = _watermark(None if progress is None else progress.agg(F.max("highest")).first()[0])
    recent = _arrivals(spark, log).where(
        (F.col("day") >= F.lit(_day(latest - windows[0]))) & (F.col("timestamp") >= latest - windows[0])
    )
    still_open = window_counts(recent, windows).where(F.unix_seconds("window_end") > latest)
    return finished_windows(spark, log).unionByName(still_open)


# --- hourly counts per movie ----------------------------------------------------


def movie_hourly_counts_stream(
    spark,
    landing: str,
    log: str,
    checkpoint: str,
    once: bool = True,
    partitions: int | None = None,
    text: bool = False,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Stream counts per (hour window, movie) into ``log``, each window once it is final.

    A line is dropped when its window ends at or before its file's watermark. The counts do not
    depend on ``files_per_batch``: more files take less time in all, fewer give results sooner.
    """
    return _log_stream(spark, landing, log, checkpoint, HOURLY, once, partitions, text, files_per_batch)


def movie_hourly_counts(spark: SparkSession, log: str, final_only: bool = False) -> DataFrame:
    """Count and average rating per (hour window, movie); with ``final_only``, of finished windows only."""
    return finished_windows(spark, log) if final_only else _all_windows(spark, log, HOURLY)


# --- trending movies in sliding 24-hour windows ----------------------------------


def trending_movies_stream(
    spark,
    landing: str,
    log: str,
    checkpoint: str,
    once: bool = True,
    partitions: int | None = None,
    text: bool = False,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Stream counts per (24-hour window sliding by an hour, movie) into ``log``, each window once it is final.

    A line is dropped from a window when that window ends at or before its
    file's watermark; it still counts in the later windows that contain it.
    """
    return _log_stream(spark, landing, log, checkpoint, SLIDING_DAY, once, partitions, text, files_per_batch)


def trending_movies(spark: SparkSession, log: str, n: int = 10) -> DataFrame:
    """The ``n`` most counted movies of every window, ranked by count then movieId."""
    w = Window.partitionBy("window_start").orderBy(F.desc("n_ratings"), F.asc("movieId"))
    return (
        _all_windows(spark, log, SLIDING_DAY)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("window_start", "rank", "movieId", "n_ratings")
    )


# --- user sessions -------------------------------------------------------------------


def user_sessions_stream(
    spark,
    landing: str,
    log: str,
    checkpoint: str,
    once: bool = True,
    partitions: int | None = None,
    text: bool = False,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Stream the first arrivals of ratings, with the watermark of their file, into ``log``."""
    return _log_stream(spark, landing, log, checkpoint, None, once, partitions, text, files_per_batch)


def user_sessions(spark: SparkSession, log: str, gap: int = 1800) -> DataFrame:
    """Sessions per user over lines not older than their file's watermark: runs with gaps under ``gap`` seconds."""
    lines = _arrivals(spark, log).where(F.col("timestamp") >= F.col("batch_watermark"))
    return sessionize(lines, "userId", "timestamp", gap).groupBy("userId", "session_no").agg(
        F.timestamp_seconds(F.min("timestamp")).alias("session_start"),
        F.timestamp_seconds(F.max("timestamp")).alias("session_end"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
    ).drop("session_no")
