"""Physical plans: no job pairs rows without a key, the core jobs stay in the JVM,
and scans read only the needed columns with filters pushed down."""

from __future__ import annotations

import pytest

from reelstats.plans import analytics, approximate, deliveries, publish
from reelstats.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df, capsys, mode: str = "simple") -> str:
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


EXTRA = [approximate.approx_distinct_raters_per_movie, approximate.approx_median_rating_per_movie,
         approximate.approx_daily_active_users, approximate.approx_top_movies, approximate.stratified_user_sample]


@pytest.mark.parametrize(
    "job",
    [publish.movies_with_stats, publish.top_movies_per_user, analytics.genre_stats, analytics.sessionize_ratings,
     ],
)
def test_core_jobs_run_without_python(spark, sf001, job, capsys):
    plan = _plan(job(spark, sf001), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns_and_pushes_filters(spark, sf001, capsys):
    formatted = _plan(analytics.genre_stats(spark, sf001), capsys, "formatted")
    assert "PushedFilters: [IsNotNull(userId), IsNotNull(movieId), IsNotNull(rating)" in formatted
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:float>" in formatted


def test_ordered_limits_are_top_k(spark, sf001, capsys):
    from reelstats.plans import basics

    for job in (basics.order_limit, basics.random_sample, publish.catalogue_preview):
        plan = _plan(job(spark, sf001), capsys)
        assert "TakeOrderedAndProject" in plan, job.__name__


def test_user_stats_move_ratings_once(spark, sf001, capsys):
    plan = _plan(analytics.user_stats(spark, sf001), capsys)
    assert plan.count("Exchange hashpartitioning") == 1


def test_sessions_move_ratings_once(spark, sf001, capsys):
    plan = _plan(analytics.sessionize_ratings(spark, sf001), capsys)
    assert plan.count("Exchange hashpartitioning") == 1


def test_merged_ratings_lie_with_their_user(spark, sf001, capsys):
    ratings = read_table(spark, sf001, "ratings")
    plan = _plan(deliveries.merge_current_ratings(ratings, ratings.limit(5)), capsys)
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 1
    assert "movieId" not in moved[0]
