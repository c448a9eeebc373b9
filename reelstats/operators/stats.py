"""Grouped rating statistics and the left-join enrichment of a dimension table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_stats(df: DataFrame, keys: str | Sequence[str] = "movieId", value: str = "rating") -> DataFrame:
    """Maximum, minimum and unrounded average of ``value`` per key, in one pass.

    NULL values are skipped. Spark orders NaN above every number, so a NaN makes
    the maximum and the average NaN while the minimum stays the smallest number.
    Planned as partial + final hash aggregation, so a key that holds a large
    share of the rows is pre-aggregated on every map task before the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(
        F.max(value).alias(f"max_{value}"),
        F.min(value).alias(f"min_{value}"),
        F.avg(value).alias(f"avg_{value}"),
    )


def enrich(dimension: DataFrame, stats: DataFrame, keys: str | Sequence[str] = "movieId") -> DataFrame:
    """Left outer equi-join: every dimension row, with NULL statistics when unmatched.

    The key appears once, first. Repeated dimension rows stay repeated and a
    NULL key matches nothing. No broadcast is forced: the statistics grow with
    the number of distinct keys, and adaptive execution broadcasts them at run
    time only when their measured size is under the threshold.
    """
    return dimension.join(stats, on=keys, how="left")
