"""Event-time windows over delivered files: late lines, files sent again, a stop and a replayed batch."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelstats.streaming import deliveries as S
from tests.conftest import rows_of
from tests.test_streaming_text import _deliver

HOUR = 3600
START = 1_630_000_800 // HOUR * HOUR


def lines(*ratings):
    return "\n".join(f"{user}::{movie}::{stars}::{START + at}" for user, movie, stars, at in ratings)


# Made-up files, one batch each. The watermark is a day behind the latest rating of earlier files.
FILES = [
    lines((1, 10, 4, 0), (2, 10, 2, 60), (1, 10, 4, 0), (3, 11, 5, 5 * HOUR)),
    lines((4, 10, 3, 120), (5, 12, 1, 26 * HOUR)),  # in time: closes hours 0 and 1 afterwards
    lines((1, 10, 4, 0), (6, 10, 5, 180), (7, 11, 1, 5 * HOUR + 9)),  # a repeat, a late line, one in time
    lines((8, 13, 5, 60 * HOUR)),  # closes up to hour 36
]


@pytest.fixture
def delivered(scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, text in enumerate(FILES):
        _deliver(landing, f"ratings-{i}.dat", text, START + 70 * HOUR + i)
    return landing


def test_windows_are_written_once_when_final(spark, delivered, scratch):
    log, checkpoint = os.path.join(scratch, "log"), os.path.join(scratch, "checkpoint")
    S.movie_hourly_counts_stream(spark, delivered, log, checkpoint, text=True)
    key = lambda r: ((r.start - START) // HOUR, r.movieId, r.n_ratings, r.avg_rating)
    read = lambda df: Counter(map(key, df.withColumn("start", F.unix_seconds("window_start")).collect()))
    final = {(0, 10, 3, 3.0), (5, 11, 2, 3.0), (26, 12, 1, 1.0)}
    assert read(S.movie_hourly_counts(spark, log, final_only=True)) == Counter(final)
    assert read(S.movie_hourly_counts(spark, log)) == Counter(final | {(60, 13, 1, 5.0)})

    before = rows_of(S.movie_hourly_counts(spark, log))
    for batch_id in (2, 3):  # as after a stop between writing a batch and noting it as done
        path = os.path.join(delivered, f"ratings-{batch_id}.dat")
        with open(path, encoding="latin-1") as f:
            rows = [(i, path, i, line) for i, line in enumerate(f.read().split("\n"))]
        batch = spark.createDataFrame(rows, "line_id long, file string, line_no int, line string").withColumn("received_at", F.current_timestamp())
        S.log_batch(log, S.HOURLY)(batch, batch_id)
    assert rows_of(S.movie_hourly_counts(spark, log)) == before

    _deliver(delivered, "ratings-4.dat", FILES[3] + "\n" + lines((9, 13, 3, 60 * HOUR)), START + 80 * HOUR)
    S.movie_hourly_counts_stream(spark, delivered, log, checkpoint, text=True)
    assert read(S.movie_hourly_counts(spark, log)) == Counter(final | {(60, 13, 2, 4.0)})


def test_sliding_windows_and_sessions(spark, delivered, scratch):
    log = os.path.join(scratch, "trending")
    S.trending_movies_stream(spark, delivered, log, os.path.join(scratch, "c1"), text=True)
    top = S.trending_movies(spark, log, 1).withColumn("start", F.unix_seconds("window_start"))
    got = {round((r.start - START) / HOUR): (r.movieId, r.n_ratings) for r in top.collect()}
    assert len(got) == top.count()
    # The late line of movie 10 counts in windows that end after hour 2 only.
    assert got[-23] == (10, 3) and got[-21] == (10, 4) and got[0] == (10, 4) and got[5] == (11, 2) and got[60] == (13, 1)
    log = os.path.join(scratch, "sessions")
    S.user_sessions_stream(spark, delivered, log, os.path.join(scratch, "c2"), text=True)
    assert {r.userId: r.n_ratings for r in S.user_sessions(spark, log).collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 1, 8: 1}


def test_several_files_in_a_batch_keep_their_own_watermarks(spark, delivered, scratch):
    counted = []
    for files in (1, 3):
        log = os.path.join(scratch, f"log-{files}")
        S.movie_hourly_counts_stream(spark, delivered, log, os.path.join(scratch, f"c-{files}"), text=True, files_per_batch=files)
        counted.append(rows_of(S.movie_hourly_counts(spark, log)))
        assert len(os.listdir(os.path.join(log, "progress"))) == -(-len(FILES) // files)
    assert counted[0] == counted[1]
    assert sum(r.n_ratings for r in S.movie_hourly_counts(spark, log).collect()) == 7  # without the repeats and the late line


def test_sliding_windows_are_counted_where_their_ratings_are_moved(spark):
    # Made-up ratings: one in time for all its windows, one that comes when most of them have ended.
    arrivals = spark.createDataFrame(
        [(1, 10, START, 4.0, 0), (2, 10, START + 60, 1.0, START + 20 * HOUR), (3, 11, START, 5.0, START + 24 * HOUR)],
        "userId long, movieId long, timestamp long, rating float, batch_watermark long",
    )
    counts = S.window_counts(arrivals, S.SLIDING_DAY)
    got = {(r.start - START) // HOUR: (r.movieId, r.n_ratings, r.avg_rating) for r in counts.withColumn("start", F.unix_seconds("window_start")).collect()}
    assert got == {h: (10, 1, 4.0) if h <= -4 else (10, 2, 2.5) for h in range(-23, 1)}
    # Ratings are moved, not what was counted for each of their windows.
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange") :]
