"""Bounded-memory summaries: distinct-count sketches, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: 2^14 registers give about 0.8% relative
# standard error, and small sets are counted exactly in the sketch's list mode.
HLL_LG_K = 14


def distinct_sketch(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: an HLL sketch of the distinct values of ``col`` (mergeable, a few KB at most)."""
    return F.hll_sketch_agg(col, lg_k)


def estimate(sketch: str | Column) -> Column:
    return F.hll_sketch_estimate(sketch)


def _misra_gries(key: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                kth = counters.nlargest(k + 1).iloc[-1]
                counters = counters - kth
                counters = counters[counters > 0]
        yield pd.DataFrame({key: counters.index.astype("int64"), "n": counters.to_numpy(dtype="int64")})

    return summarise


def heavy_hitters(df: DataFrame, key: str, k: int = 2000) -> DataFrame:
    """Misra-Gries summaries per partition, merged: (key, n) with n an undercount by at most N / (k + 1).

    Each task keeps at most ``k`` counters however many distinct keys it sees;
    the merge shuffles at most ``k`` rows per input partition.
    """
    summaries = df.select(key).where(F.col(key).isNotNull()).mapInPandas(
        _misra_gries(key, k), f"{key} bigint, n bigint"
    )
    return summaries.groupBy(key).agg(F.sum("n").alias("n"))
