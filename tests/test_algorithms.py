"""Approximations, graph iterations, the blocked co-occurrence product, samplers,
merges and the rating model, each checked against a brute-force computation."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelstats.operators import graph
from reelstats.plans import approximate, deliveries

USABLE = (
    "userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) "
    "AND rating BETWEEN 1 AND 5"
)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM '{folder}/ratings.parquet'")
    return con.execute(sql).fetchall()


def test_distinct_raters_within_bounds(spark, sf01):
    got = {r.movieId: (r.n_users_est, r.n_ratings) for r in approximate.approx_distinct_raters_per_movie(spark, sf01).collect()}
    exact = {m: (u, n) for m, u, n in _duck(sf01, f"SELECT movieId, count(DISTINCT userId), count(*) FROM ratings WHERE {USABLE} GROUP BY 1")}
    assert set(got) == set(exact)
    close = sum(abs(got[m][0] - u) <= 0.05 * u for m, (u, _) in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(got[m][0] - u) <= 0.15 * u + 1 and got[m][1] == n for m, (u, n) in exact.items())


def test_quartiles_are_values_near_their_rank(spark, sf01):
    values = {}
    for m, r in _duck(sf01, f"SELECT movieId, rating FROM ratings WHERE {USABLE}"):
        values.setdefault(m, []).append(r)
    for row in approximate.approx_median_rating_per_movie(spark, sf01).collect():
        v = sorted(values[row.movieId])
        assert row.n_ratings == len(v)
        for p, x in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            positions = [i + 1 for i, y in enumerate(v) if y == x]
            assert positions and min(abs(i - math.ceil(p * len(v))) for i in positions) <= 0.01 * len(v) + 1


def test_top_movies_from_bounded_summaries(spark, sf01):
    counts = dict(_duck(sf01, "SELECT movieId, count(*) FROM ratings WHERE movieId IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    rows = approximate.approx_top_movies(spark, sf01, counters=50).collect()
    assert [r.rank for r in rows] == list(range(1, 21))
    listed = {r.movieId for r in rows}
    assert all(counts[r.movieId] >= 0.99 * c20 - 0.001 * n - n / 51 for r in rows)
    assert all(abs(r.n_est - counts[r.movieId]) <= n / 51 for r in rows)
    assert all(m in listed for m, c in counts.items() if c > 1.01 * c20 + 0.001 * n + n / 51)


def test_daily_and_rolling_users(spark, sf001):
    rows = approximate.approx_daily_active_users(spark, sf001).collect()
    span = " AND timestamp >= 1420070400 AND timestamp < 1640995200"
    day = "DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)"
    daily = {d: (u, n) for d, u, n in _duck(sf001, f"SELECT {day}, count(DISTINCT userId), count(*) FROM ratings WHERE {USABLE}{span} GROUP BY 1")}
    users_by_day = {}
    for d, u in _duck(sf001, f"SELECT {day}, userId FROM ratings WHERE {USABLE}{span}"):
        users_by_day.setdefault(d, set()).add(u)
    assert {r.day for r in rows} == set(daily)
    import datetime as dt

    for r in rows:
        window = set().union(*(users_by_day.get(r.day - dt.timedelta(days=k), set()) for k in range(30)))
        assert abs(r.dau_est - daily[r.day][0]) <= 0.15 * daily[r.day][0]
        assert abs(r.mau_est - len(window)) <= 0.15 * len(window)
        assert r.n_ratings == daily[r.day][1]


def test_stratified_sample_is_repeatable_and_sized(spark, sf01):
    a = approximate.stratified_user_sample(spark, sf01, k=50, seed=3).collect()
    b = approximate.stratified_user_sample(spark, sf01, k=50, seed=3).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    users = pd.read_parquet(os.path.join(sf01, "users.parquet"))
    users["band"] = users.age.where(users.age.isin([1, 18, 25, 35, 45, 50, 56]))
    sizes = users.groupby("band", dropna=False).size()
    got = Counter(r.age_band for r in a)
    for band, size in sizes.items():
        key = None if pd.isna(band) else int(band)
        assert got[key] == min(50, size)


def test_sample_fraction_and_superset(spark, sf01):
    from reelstats.plans.loading import sample_rows

    total = spark.read.parquet(os.path.join(sf01, "ratings.parquet")).count()
    small = Counter(map(tuple, sample_rows(spark, sf01, 0.01, 42).collect()))
    large = Counter(map(tuple, sample_rows(spark, sf01, 0.05, 42).collect()))
    se = math.sqrt(0.01 * 0.99 / total)
    assert abs(sum(small.values()) / total - 0.01) <= 3 * se + 0.002
    assert all(large[k] >= v for k, v in small.items())


def test_pagerank_leaves_links_with_their_users(spark):
    edges = [(u, m) for u in range(40) for m in range(9) if (u * m + u) % 4 == 0]
    users, movies = graph.bipartite_pagerank(spark.createDataFrame(edges, "userId long, movieId long"))
    assert "Exchange" not in users._jdf.queryExecution().executedPlan().toString()
    p, q = dict(users.collect()), dict(movies.collect())
    assert math.isclose(sum(p.values()) + sum(q.values()), 1.0, rel_tol=1e-6)
    degrees = Counter(m for _, m in edges)
    for user in range(40):
        expected = 0.15 / (len(p) + len(q)) + 0.85 * sum(q[m] / degrees[m] for u, m in edges if u == user)
        assert math.isclose(p.get(user, expected), expected, rel_tol=1e-6)


def test_links_are_packed_with_all_movies_of_a_user(monkeypatch):
    monkeypatch.setattr(graph, "_LINKS_PER_PACK", 3)
    users, movies = np.array([1, 1, 2, 2, 2, 2, 2, 5, 6, 6]), np.arange(10)
    batches = [pa.record_batch([users[i : i + 2], movies[i : i + 2]], ["u", "m"]) for i in range(0, 10, 2)]
    packs = [[np.frombuffer(c[0].as_py(), t) for c, t in zip(b.columns, ("i8", "i4", "i4"), strict=True)] for b in graph._packed_links(iter(batches))]
    assert len(packs) > 1
    found = [(u, n) for users, degrees, _ in packs for u, n in zip(users.tolist(), degrees.tolist(), strict=True)]
    assert found == [(1, 2), (2, 5), (5, 1), (6, 2)]
    assert np.concatenate([m for _, _, m in packs]).tolist() == list(range(10))


def test_catalogue_upsert_latest_delivery_wins(spark, scratch):
    from datetime import datetime

    movies = spark.createDataFrame(
        [(1, "Old (1990)", "Drama"), (2, "B title", None), (2, "A title", "x"), (3, "Keep", "y")],
        "movieId bigint, title string, genres string",
    )
    t = [datetime(2021, 12, d) for d in (1, 2, 3)]
    lines = spark.createDataFrame(
        [
            (10, "f", 1, t[0], b"1::First (1990)::Drama"),
            (11, "f", 2, t[1], b"1::Caf\xe9 (1990)::Comedy"),
            (12, "f", 3, t[2], b"1::  ::Comedy"),
            (13, "f", 4, t[2], b"4::New::A::extra"),
            (14, "f", 5, t[2], b"x::Bad id::A"),
            (15, "f", 6, t[2], b"5::Fresh (2021)::"),
        ],
        "line_id bigint, file string, line_no int, received_at timestamp, raw binary",
    )
    entries = deliveries.delivered_catalogue_entries(lines)
    got = {r.movieId: (r.title, r.genres, r.source, r.line_id) for r in deliveries.merge_catalogue(movies, entries).collect()}
    assert got == {
        1: ("Café (1990)", "Comedy", "delivery", 11),
        2: ("A title", "x", "catalogue", None),
        3: ("Keep", "y", "catalogue", None),
        5: ("Fresh (2021)", "", "delivery", 15),
    }
    assert {r.line_id for r in entries.where(~F.col("valid")).collect()} == {12, 13, 14}


def test_rating_merge_is_idempotent(spark, sf001, scratch):
    first = deliveries.upsert_ratings_into(spark, sf001, scratch)
    a = sorted(map(tuple, first.collect()))
    again = deliveries.upsert_ratings_into(spark, sf001, scratch)
    assert sorted(map(tuple, again.collect())) == a


def test_incremental_totals_fold_each_file_once(spark, sf001, scratch):
    once = sorted(map(tuple, deliveries.incremental_movie_stats_into(spark, sf001, scratch).collect()))
    twice = sorted(map(tuple, deliveries.incremental_movie_stats_into(spark, sf001, scratch).collect()))
    assert once == twice


def test_incremental_totals_over_two_deliveries_equal_one_pass(spark, sf001, scratch):
    lines = spark.read.parquet(os.path.join(sf001, "rating_lines.parquet"))
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    early = os.path.join(scratch, "early")
    full = os.path.join(scratch, "full")
    for folder, subset in ((early, files[: len(files) // 2]), (full, files)):
        spark.read.parquet(os.path.join(sf001, "ratings.parquet")).write.parquet(os.path.join(folder, "ratings.parquet"))
        lines.where(F.col("file").isin(subset)).write.parquet(os.path.join(folder, "rating_lines.parquet"))
    store = os.path.join(scratch, "totals")
    deliveries.incremental_movie_stats_into(spark, early, store).collect()
    stepwise = sorted(map(tuple, deliveries.incremental_movie_stats_into(spark, full, store).collect()))
    one_pass = sorted(map(tuple, deliveries.incremental_movie_stats_into(spark, full, os.path.join(scratch, "other")).collect()))
    assert len(stepwise) == len(one_pass)
    for a, b in zip(stepwise, one_pass):
        assert a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-9 and a[3:5] == b[3:5] and abs(a[5] - b[5]) < 1e-12
