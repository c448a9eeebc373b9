"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.common import discard, staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``: the smallest node it reaches.

    Each round takes the smallest label among the neighbours and then the label of that label,
    which about doubles the distance covered. Labels only fall, so the rounds end by themselves.
    Every round is written out and starts from files.
    """
    both = staged(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "component-links"
    )
    first = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("c"))
    labels = staged(first.withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("c").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", "c", F.least("c", "near").alias("next"))
        lower = staged(lower, "labels")
        jump = lower.select(F.col("node").alias("at"), F.col("next").alias("further"))
        reached = lower.join(jump, F.col("next") == F.col("at"), "left")
        moved = staged(reached.select("node", "c", F.least("next", F.coalesce("further", "next")).alias("next")), "labels")
        discard(labels, lower)
        settled = moved.where("next < c").isEmpty()
        labels = moved.select("node", F.col("next").alias("c"))
        labels.staged_at = moved.staged_at
        if settled:
            discard(both)
            return labels.select("node", F.col("c").alias("component"))
