"""The busiest span of each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def busiest_spans(rows: DataFrame, seconds: int) -> DataFrame:
    """``(userId, peak_ratings, peak_start, n_ratings)``: most rows within any span of ``seconds``.

    A busiest span can start at a row. Time is cut in blocks as long as the span, so a span that
    starts in a block ends in that block or the next. What it holds is the block's rows from its
    start on and the next block's rows before its end, both running sums over the place in
    the block. A user with a large share of all rows is spread over blocks, and a block has no
    more places than seconds. ``peak_start`` is the earliest such start in epoch seconds.
    """
    counts = rows.groupBy("userId", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    block, zero = F.floor(F.col("timestamp") / seconds), F.lit(0).cast("long")
    parts = F.array(
        F.struct(block.alias("block"), F.col("n").alias("own"), zero.alias("next")),
        F.struct((block - 1).alias("block"), zero.alias("own"), F.col("n").alias("next")),
    )
    places = counts.select("userId", "timestamp", F.pmod("timestamp", F.lit(seconds)).alias("place"), F.inline(parts))
    whole = Window.partitionBy("userId", "block")
    before = whole.orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    held = F.sum("own").over(whole) + F.coalesce(F.sum(F.col("next") - F.col("own")).over(before), zero)
    starts = places.withColumn("held", held).where("own > 0")
    best = F.max(F.struct("held", (-F.col("timestamp")).alias("first")))
    peaks = starts.groupBy("userId").agg(best.alias("best"), F.sum("own").alias("n_ratings"))
    return peaks.select("userId", F.col("best.held").alias("peak_ratings"), (-F.col("best.first")).alias("peak_start"), "n_ratings")
