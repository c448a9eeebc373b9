"""Whitening of embeddings, fitted on distinct vectors.

Vectors are compared on a grid of 1/64. Copies of a vector are one group with a count, so a
vector that fills a third of the table costs no more than any other. The covariance is a sum of
products of centred matrices, one matrix product per Arrow batch, weighted by one or by the
counts. Each distinct vector is whitened once, and its rows take the result by a join. The few
vectors with a large share of all rows take part in it by broadcast.

Only the covariance of the dimensions reaches the driver; its size does not depend on the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import staged
from reelstats.sources.tables import table_path

STEPS = 64
SHIFT = 1_000_000
# A vector with more than one in so many rows is joined by broadcast; there are fewer than that.
HOT_SHARE = 1000
# Directions with less than this share of the largest variance count as having none.
NO_VARIANCE = 1e-11

Centre = Callable[[np.ndarray], np.ndarray]


def on_grid(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)``: whole numbers ``floor(64 * c) + 1000000`` for every entry ``c``.

    Rows whose vector is NULL or has an entry that is NULL, not finite or beyond 2**56 are left out.
    """
    usable = lambda c: ~F.isnan(c) & (F.abs(c) <= 2.0**56)
    x = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.when(usable(c), F.floor(c * STEPS) + SHIFT))
    return vectors.select("vec_id", x.alias("x")).where(F.col("x").isNotNull() & ~F.exists("x", lambda c: c.isNull()))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _covariance(rows: DataFrame, column: str, centre: Centre, n: int) -> np.ndarray:
    """Weighted covariance of the vectors in ``column``, centred before multiplying."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                x = centre(_matrix(batch.column(0)))
                total = total + (x * batch.column(1).to_numpy()[:, None]).T @ x
        if isinstance(total, np.ndarray):
            yield lines(dict(enumerate(total)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, line in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)), strict=True):
                total[i] = total.get(i, 0.0) + line
        if total:
            yield lines(total)

    def lines(of: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([*of], pa.int32()), pa.array([*of.values()], pa.list_(pa.float64()))], ["i", "line"])

    parts = rows.select(column, "weight").mapInArrow(products, "i int, line array<double>")
    sums = parts.repartition("i").mapInArrow(summed, "i int, line array<double>")
    return np.array([line for _, line in sorted(sums.collect())]) / n


def _exact(x: np.ndarray, largest: int) -> np.ndarray:
    """``x``, as Python's whole numbers if results up to ``largest`` do not fit 64 bits."""
    return x if largest < 2**63 else x.astype(object)


def _whitened(groups: DataFrame, components: int) -> DataFrame:
    """``(x, deviation, parts)`` for distinct vectors ``(x, copies, weight)`` of one length."""
    # Sums are exact; the mean is kept as a whole part and a rest, so that centring loses nothing.
    sums = groups.select("weight", F.posexplode("x").alias("i", "c")).groupBy("i").agg(
        F.sum(F.col("c").cast("decimal(20,0)") * F.col("weight")).alias("s"), F.sum("weight").alias("n")
    )
    sums = sorted(sums.collect())
    n = sums[0]["n"]
    whole, rest = (np.array(p, np.int64) for p in zip(*[divmod(int(r["s"]), n) for r in sums], strict=True))
    centre = lambda x: (x - whole) - rest / n

    cov = _covariance(groups, "x", centre, n)
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    varied = values > NO_VARIANCE * max(values[0], 0.0)
    scale = vectors[:, varied] / np.sqrt(values[varied])

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0))
                largest = n * (int(np.abs(x - whole).max()) + 1)
                apart = _exact(_exact(x - whole, largest) * n - rest, largest**2 * x.shape[1])
                deviation = [d if d < 2**63 else None for d in map(int, (apart**2).sum(1))]
                z = pa.array([*(centre(x) @ scale)], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), batch.column(2), pa.array(deviation, pa.int64()), z],
                    ["x", "copies", "weight", "deviation", "z"],
                )

    shape = "x array<long>, copies long, weight long, deviation long, z array<double>"
    points = staged(groups.select("x", "copies", "weight").mapInArrow(projected, shape), "whitened")
    error = None
    if varied.any():
        means = points.select("weight", F.posexplode("z").alias("i", "c")).groupBy("i").agg(F.sum(F.col("c") * F.col("weight")) / n)
        mean = np.array([m for _, m in sorted(means.collect())])
        error = float(np.abs(_covariance(points, "z", lambda z: z - mean, n) - np.eye(varied.sum())).max())

    trace = float(np.trace(cov))
    part = lambda i: F.struct(
        F.lit(i + 1).alias("component"),
        F.get("z", F.lit(i)).alias("whitened"),
        F.lit(float(values[i]) / trace if trace > 0 else None).cast("double").alias("explained"),
    )
    return points.select(
        "x", "copies", "deviation",
        F.lit(n).cast("long").alias("n"),
        F.lit(error).cast("double").alias("identity_error"),
        F.array(*[part(i) for i in range(len(values))]).alias("parts"),
    )


def whiten(vectors: DataFrame, components: int = 16, weigh_copies: bool = False) -> DataFrame:
    """Principal components of every vector, scaled to unit variance: one row per vector and component.

    Needs ``vec_id`` and ``embedding``. The fit takes every distinct vector once, or as often as
    it occurs with ``weigh_copies``; ``n`` is the sum of these weights and ``deviation`` the sum
    over dimensions of ``(n * x - sum of x) ** 2``, NULL if it passes 64 bits. Components are
    numbered from 1 by falling variance; ``explained`` is their share of it. ``identity_error``
    is the largest entry of the result's covariance minus the identity.

    Rows without a usable vector are left out, as ``on_grid`` says. Vectors of different lengths
    are fitted apart; empty ones have no component. A component without variance has no scale:
    ``whitened`` is NULL. Repeated rows are repeated in the result, and an empty table gives none.
    """
    rows = on_grid(vectors)
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    groups = staged(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight), "distinct-vectors")
    lengths = groups.where(F.size("x") > 0).groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows")).collect()
    result = rows.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in COLUMNS.items()]).where("false")
    for length, total in lengths:
        points = staged(_whitened(groups.where(F.size("x") == length), components), "components")
        hot = F.col("copies") * HOT_SHARE > total
        few = F.broadcast(points.where(hot).drop("copies"))
        own = rows.where(F.size("x") == length)
        joined = own.join(few, "x").unionByName(own.join(few, "x", "left_anti").join(points.where(~hot).drop("copies"), "x"))
        result = result.union(joined.select("*", F.inline("parts")).select("vec_id", *COLUMNS))
    return result


COLUMNS = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}


def whitening_report(spark: SparkSession, base: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten(spark.read.parquet(table_path(base, "embeddings")))
