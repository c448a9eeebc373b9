"""Refreshing the publication and erasing users, also when a run stops half way; catalogue versions and busy raters."""

from __future__ import annotations

import os
from collections import Counter
from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelstats.operators import versioned
from reelstats.operators.bursts import busiest_spans
from reelstats.operators.history import entry_versions
from reelstats.plans import deliveries, publication
from reelstats.sources.tables import PUBLISHED_TABLES
from tests.conftest import rows_of


def tables(spark, store):
    return {name: rows_of(publication.published_table(spark, store, name)) for name in PUBLISHED_TABLES}


def test_refresh_is_whole_and_repeatable(spark, sf001, scratch, monkeypatch):
    store = os.path.join(scratch, "store")
    publication.publish_into(spark, sf001, store)
    before = tables(spark, store)
    with monkeypatch.context() as m:  # stopped when all is written but nothing is committed
        m.setattr(versioned, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            publication.refresh_publication_into(spark, sf001, store)
    assert tables(spark, store) == before

    result = rows_of(publication.refresh_publication_into(spark, sf001, store))
    first = tables(spark, store)
    assert result == first["movies_with_stats"]
    assert first["ratings"] == rows_of(deliveries.upsert_ratings(spark, sf001).drop("source"))
    assert first["movies"] == rows_of(deliveries.upsert_movies(spark, sf001).select("movieId", "title", "genres"))
    rejected = publication.published_table(spark, store, "rejected_rating_lines")
    assert rejected.count() == deliveries.validate_rating_lines(spark, sf001).where("status = 'rejected'").count() > 0

    publication.refresh_publication_into(spark, sf001, store)
    assert tables(spark, store) == first


def test_erased_users_are_in_no_file(spark, sf001, scratch, monkeypatch):
    store = os.path.join(scratch, "store")
    publication.publish_into(spark, sf001, store)
    publication.refresh_publication_into(spark, sf001, store)
    before = tables(spark, store)
    heavy = publication.published_table(spark, store, "ratings").groupBy("userId").count().orderBy(F.desc("count")).first().userId
    requests = spark.createDataFrame([(heavy,), (heavy,), (1,), (-5,), (None,)], "userId long")

    with monkeypatch.context() as m:  # stopped after the commit, before older files are emptied
        m.setattr(publication, "write_table", lambda *_, **__: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            publication.erase_users_from(store, requests)
    publication.erase_users_from(store, requests)
    after = tables(spark, store)

    files = glob(f"{store}/v-*/*/*.parquet")
    users = {u for f in files if "userId" in pq.read_schema(f).names for u in pq.read_table(f, columns=["userId"])["userId"].to_pylist()}
    assert users and not users & {heavy, 1}
    for name in ("ratings", "top_movies_per_user"):
        assert after[name] == Counter({r: n for r, n in before[name].items() if r[0] not in (heavy, 1)})
    assert after["movies"] == before["movies"]
    assert after["movies_with_stats"] != before["movies_with_stats"]
    versions = versioned.committed_versions(spark, store)
    publication.erase_users_from(store, requests)
    assert versioned.committed_versions(spark, store) == versions and tables(spark, store) == after


def test_versions_start_where_an_entry_changes(spark):
    # Made-up entries: movie 1 is restated, renamed and renamed back; movie 2 arrives with NULL genres.
    rows = [(1, "A", "x", None, None), (1, "A", "x", 10, 5), (1, "B", "x", 20, 7), (1, "B", "x", 20, 8), (1, "A", "x", 30, 9), (2, "C", None, 10, 6), (2, "C", None, 11, 7), (2, "C", "", 12, 8)]
    entries = spark.createDataFrame(rows, "movieId long, title string, genres string, at long, line_id long")
    entries = entries.withColumn("valid_from", F.timestamp_seconds("at")).drop("at")
    versions = entry_versions(entries)
    seconds = [F.unix_seconds(c).alias(c) for c in ("valid_from", "valid_to")]
    got = versions.select("movieId", "version", "title", "genres", *seconds, "line_id").orderBy("movieId", "version").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, "A", "x", None, 20, None),
        (1, 2, "B", "x", 20, 30, 7),
        (1, 3, "A", "x", 30, None, 9),
        (2, 1, "C", None, 10, 12, 6),
        (2, 2, "C", "", 12, None, 8),
    ]
    again = versions.select(*entries.columns).union(entries.where("line_id IS NOT NULL"))
    assert rows_of(entry_versions(again)) == rows_of(versions)


def test_open_versions_are_the_merged_catalogue(spark, sf001, scratch):
    store = os.path.join(scratch, "history")
    first = rows_of(deliveries.catalogue_history_into(spark, sf001, store))
    second = deliveries.catalogue_history_into(spark, sf001, store)
    assert rows_of(second) == first
    current = second.where("valid_to IS NULL").select("movieId", "title", "genres")
    assert rows_of(current) == rows_of(deliveries.upsert_movies(spark, sf001).select("movieId", "title", "genres"))


def test_busiest_spans_of_a_user_with_most_rows(spark):
    times = [(1, 1_500_000_000 + i * i % 900_007) for i in range(6000)] + [(2, 86_399), (2, 86_400), (2, 172_798), (2, 172_799), (3, 5)]
    want = {}
    for user in (1, 2, 3):
        own = sorted(t for u, t in times if u == user)
        held = {t: sum(t <= s < t + 86_400 for s in own) for t in set(own)}
        peak = max(held.values())
        want[user] = (peak, min(t for t, n in held.items() if n == peak), len(own))
    got = busiest_spans(spark.createDataFrame(times, "userId long, timestamp long"), 86_400).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_withdrawn_files_leave_no_trace(spark, sf001, scratch, monkeypatch):
    """After a withdrawal the tables are those of a refresh that never saw the files; later refreshes stay so."""
    store, clean, base = (os.path.join(scratch, n) for n in ("store", "clean", "base"))
    wrong = F.col("file").contains("202112")
    for name in publication.INPUTS:
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows.where(~wrong) if "file" in rows.columns else rows).write.parquet(f"{base}/{name}.parquet")
    publication.refresh_publication_into(spark, base, clean)
    publication.refresh_publication_into(spark, sf001, store)
    before = tables(spark, store)
    files = spark.read.parquet(f"{sf001}/rating_lines.parquet").select("file")
    files = files.union(spark.read.parquet(f"{sf001}/movie_lines.parquet").select("file")).where(wrong)
    requests = files.union(spark.createDataFrame([("no such file",), (None,)], "file string"))

    with monkeypatch.context() as m:
        m.setattr(versioned, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            publication.withdraw_deliveries_from(sf001, store, requests)
    assert tables(spark, store) == before

    publication.withdraw_deliveries_from(sf001, store, requests)
    assert tables(spark, store) == tables(spark, clean) != before
    versions = versioned.committed_versions(spark, store)
    publication.withdraw_deliveries_from(sf001, store, requests)
    assert versioned.committed_versions(spark, store) == versions
    publication.refresh_publication_into(spark, sf001, store)
    assert tables(spark, store) == tables(spark, clean)


def test_changed_movies_are_named_with_their_columns(spark):
    # Made-up catalogues: one movie stays, one goes, one comes, one gets a rating, one loses its genres.
    shape = "movieId long, title string, genres string, max_rating float, min_rating float, avg_rating double"
    old = spark.createDataFrame([(1, "A", None, 5.0, 1.0, 3.0), (2, "B", "x", None, None, None), (4, "D", "x", None, None, None), (5, "E", "x", 2.0, 2.0, 2.0)], shape)
    new = spark.createDataFrame([(1, "A", None, 5.0, 1.0, 3.0), (3, "C", "x", 4.0, 4.0, 4.0), (4, "D", "x", 1.0, 1.0, 1.0), (5, "E", None, 2.0, 2.0, 2.0)], shape)
    got = [tuple(r) for r in publication.changed_movies(old, new).orderBy("movieId").collect()]
    assert got == [
        (2, "removed", None, None, None),
        (3, "added", None, None, 4.0),
        (4, "changed", ["max_rating", "min_rating", "avg_rating"], None, 1.0),
        (5, "changed", ["genres"], 2.0, 2.0),
    ]
    assert publication.changed_movies(old, old).isEmpty()
    back = [tuple(r) for r in publication.changed_movies(new, old).orderBy("movieId").collect()]
    swap = {"removed": "added", "added": "removed", "changed": "changed"}
    assert back == [(i, swap[change], columns, b, a) for i, change, columns, a, b in got]
