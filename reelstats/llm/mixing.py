"""Mixing sources to target weights: capped water-filling and seeded repetitions.

Every source has a weight and a size in words. The mix shares a budget by weight, but no
source may be repeated more than a set number of times. What a capped source cannot take
is shared again among the others, by weight, until no target lies above its cap.

That fixed point has a closed form. Sort the sources by cap / weight: a source is capped
exactly if its ratio lies below the common level at which the others are filled. Running
sums over the table of sources give that level without repeating the resharing.

A source then takes every document as many whole times as its target holds the source, and
a seeded part of its documents once more. The part is a run of documents in hash order,
found from sums per hash bucket, so no task holds a source. Only the documents of the
bucket in which the run ends are looked at singly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import WORD, fresh_name, read_documents, staged

BUCKET_DOCUMENTS = 256


def source_targets(sizes: DataFrame, weight: Column, budget_share: float, most_epochs: float) -> DataFrame:
    """Targets for a table ``(source, source_size)``; ``weight`` may use ``place``, the rank of a source.

    Sources are ranked from 0 by code point with NULL last. Targets add up to
    ``budget_share`` times all sizes if the caps allow it, else every source is at its cap.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    capped = ranked.select(
        "source", "source_size", weight.cast("double").alias("weight"), (F.col("source_size") * most_epochs).alias("cap")
    )
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    filled = capped.withColumn(
        "level",
        (F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    )
    open_level = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))
    # The level rises while capped sources are set aside and falls from the first open one on.
    return filled.withColumn("level", F.max(open_level).over(everything)).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def measure_rows(docs: DataFrame, seed: int = 20) -> tuple[DataFrame, str]:
    """Add a struct ``(size, key, source)`` to every row; returns the table and the column's name.

    ``size`` counts the words of the whole text; ``key`` is a seeded hash of id and text.
    """
    name = fresh_name(docs, "mix")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    return docs.withColumn(name, F.struct(size.alias("size"), key.alias("key"), F.col("source").alias("source"))), name


def _last_buckets(dealt: DataFrame) -> DataFrame:
    """Per source, the bucket in which its fractional epoch ends and the keys taken from it.

    The bucket's documents are tried from the longest down, each one taken if it still fits,
    so what is missing at the end is less than the shortest document left out.
    """
    buckets = dealt.groupBy("of", "rest", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        buckets.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select(F.col("of").alias("source"), F.col("bucket").alias("end"), (F.col("rest") - F.col("before")).alias("room"))
    )
    in_end = dealt.join(ends, F.col("of").eqNullSafe(F.col("source")) & (F.col("bucket") == F.col("end")))
    keys = in_end.groupBy("source", "end", "room", "key").agg(F.sum("size").alias("words"))
    nothing = F.array().cast("array<bigint>")
    take = lambda acc, x: F.when(
        x["words"] <= acc["room"],
        F.struct((acc["room"] - x["words"]).alias("room"), F.concat(acc["keys"], F.array(x["key"])).alias("keys")),
    ).otherwise(acc)
    return keys.groupBy("source", "end", "room").agg(F.collect_list(F.struct("words", "key")).alias("all")).select(
        F.col("source").alias("end_of"),
        "end",
        F.aggregate(
            F.sort_array("all", asc=False),
            F.struct(F.col("room").alias("room"), nothing.alias("keys")),
            take,
            lambda acc: acc["keys"],
        ).alias("end_keys"),
    )


def mix_sources(
    rows: DataFrame,
    name: str,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    budget_share: float = 1.5,
    most_epochs: float = 2.0,
) -> DataFrame:
    """Decide how often the mix takes every row of a table from ``measure_rows``.

    The column ``name`` becomes a struct ``(size, source_size, target, copies)``. ``weights``
    are dealt to the sources in code point order and repeat. NULL is a source of its own. A
    text without words has size 0. Rows equal in id and text share one decision, and reruns
    agree, since only the seeded hash decides.
    """
    sized = rows.select(f"{name}.*")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int")
    )
    targets = source_targets(totals.select("source", "source_size"), weight, budget_share, most_epochs)
    epochs = F.floor(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
    plan = staged(
        targets.join(totals.select(F.col("source").alias("of"), "n"), F.col("source").eqNullSafe(F.col("of")))
        .select("of", "source_size", "target", epochs.alias("epochs"), F.ceil(F.col("n") / BUCKET_DOCUMENTS).alias("buckets"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")),
        "mix-plan",
    )
    bucket = lambda key: F.pmod(key, F.col("buckets"))
    dealt = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "rest", "size", "key", bucket(F.col("key")).alias("bucket")
    )
    # One row per source: what the decision about any of its documents needs.
    plan = plan.join(staged(_last_buckets(dealt), "mix-ends"), F.col("of").eqNullSafe(F.col("end_of")), "left").select(
        F.struct("of", "source_size", "target", "epochs", "buckets", "end", "end_keys").alias(f"{name}_plan")
    )
    p, key = F.col(f"{name}_plan"), F.col(f"{name}.key")
    own = F.pmod(key, p["buckets"])
    once_more = (own < p["end"]) | ((own == p["end"]) & F.array_contains(p["end_keys"], key))
    copies = p["epochs"] + F.coalesce(once_more, F.lit(False)).cast("long")
    return (
        rows.join(plan, F.col(f"{name}.source").eqNullSafe(p["of"]))
        .withColumn(
            name,
            F.struct(F.col(f"{name}.size").alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"), copies.alias("copies")),
        )
        .drop(f"{name}_plan")
    )


def mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix takes: sources share 150% of all words, at most two epochs each."""
    rows, name = measure_rows(read_documents(spark, base).select("doc_id", "text", "source"))
    mixed = mix_sources(staged(rows.drop("text", "source"), "mix-rows"), name)
    return mixed.select(
        "doc_id",
        f"{name}.size",
        f"{name}.source_size",
        f"{name}.target",
        (F.col(f"{name}.size") * F.col(f"{name}.copies")).alias("taken"),
    )


def resampled(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with the same columns."""
    rows, name = measure_rows(docs)
    mixed = mix_sources(staged(rows, "mix-rows"), name)
    repeats = F.sequence(F.lit(1), F.col(f"{name}.copies"))
    return mixed.where(F.col(f"{name}.copies") > 0).withColumn(name, F.explode(repeats)).select(*docs.columns)
