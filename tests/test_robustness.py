"""Loops that run to their end, numbering that holds without exchange reuse, errors that surface."""

from __future__ import annotations

import os

import pytest

from reelstats.operators.graph import bipartite_pagerank, k_core
from reelstats.operators.versioned import committed_versions, replace
from reelstats.plans.analytics import polarizing_movies


def test_k_core_takes_a_chain_apart_to_its_end(spark):
    # A path of users and movies: each round only removes its two ends.
    chain = [(i, i) for i in range(12)] + [(i + 1, i) for i in range(11)]
    assert k_core(spark.createDataFrame(chain, "userId long, movieId long"), k=2).count() == 0


def test_a_graph_without_ratings_has_no_ranks(spark):
    users, movies = bipartite_pagerank(spark.createDataFrame([], "userId long, movieId long"))
    assert users.collect() == movies.collect() == []


def test_only_a_missing_log_means_a_new_table(spark, scratch):
    root = os.path.join(scratch, "table")
    assert committed_versions(spark, root) == []
    replace(spark.range(3).toDF("n"), root)
    assert len(committed_versions(spark, root)) == 1
    with open(os.path.join(root, "_log", "part-damaged.parquet"), "w") as f:
        f.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        committed_versions(spark, root)


def test_equal_deviations_rank_by_movie(spark, scratch):
    # The same made-up ratings in different orders: all three movies tie.
    stars = [1.0, 2.0, 5.0, 4.0, 3.0, 5.0, 2.0]
    rows = [(u, m, stars[(u * m) % 7], 1_500_000_000 + u) for m in (30, 20, 10) for u in range(35)]
    spark.createDataFrame(rows, "userId long, movieId long, rating float, timestamp long").write.parquet(os.path.join(scratch, "ratings.parquet"))
    ranked = polarizing_movies(spark, scratch).orderBy("rank").collect()
    assert [r.movieId for r in ranked] == [10, 20, 30]
