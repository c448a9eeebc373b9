"""Numbering rows of large groups, and backtests of recommenders."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
from reelstats.plans.backtest import backtest, hit_share, popularity

BEFORE, AFTER = 1_500_000_000, 1_620_000_000


def made_up_history(spark):
    ratings = [(u, m, 5.0, BEFORE) for u in range(1, 7) for m in range(1, 5) if (u + m) % 4]
    ratings += [
        (1, 3, 4.0, AFTER), (1, 3, 5.0, AFTER + 1),  # first rated after the date, and again
        (1, 1, 5.0, AFTER),  # already known
        (2, 9, 5.0, AFTER),  # not in the catalogue
        (3, 1, 2.0, AFTER),  # not liked
        (4, 5, 5.0, AFTER), (4, 4, 4.0, AFTER),
        (8, 1, 5.0, AFTER),  # nothing known of this user
        (None, 1, 5.0, AFTER), (4, None, 5.0, AFTER), (4, 6, None, AFTER), (4, 6, float("nan"), AFTER), (4, 6, 5.0, None),
    ]
    movies = [(m, f"Movie {m}") for m in (1, 2, 3, 4, 5, 6, 6)]
    return (
        spark.createDataFrame(ratings, "userId long, movieId long, rating float, timestamp long"),
        spark.createDataFrame(movies, "movieId long, title string"),
    )


def test_backtest_counts_only_new_liked_movies(spark):
    ratings, movies = made_up_history(spark)
    tested = backtest(ratings, movies, popularity, n=1)
    assert sorted(map(tuple, tested.collect())) == [(1, 1, 1, 1), (4, 2, 1, 1)]
    assert hit_share(tested) == 1.0
    empty = backtest(ratings.limit(0), movies, popularity)
    assert empty.count() == 0 and hit_share(empty) is None
