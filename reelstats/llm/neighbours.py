"""Near-duplicate embeddings found by searching a flat, pruned neighbour graph.

**Build.** Every vector goes to its two nearest clusters. Each cluster shard links a vector to near
ones, leaving out those that lie closer to a neighbour already chosen (robust pruning). A
vector's lists from both shards are united, which ties the shards together.

**Search.** All vectors look for their neighbours in the shards nearest to them. A search starts
at the shard's medoids, always goes on from the nearest vector not yet visited, and ends when
that one is neither among the best few nor within the wanted range. So it widens where a vector
has many near-duplicates. Only pairs whose cosine, in double precision, reaches the limit count.

**Groups.** Each search task reduces the links it found to one per vector, with the smallest vector
of its group there. These links connect the same vectors as all links do.

**Audit.** Some vectors are also compared with all others, more where few have links. If the search
has found too few of their links with other vectors, it is repeated over twice as many shards.

Equal vectors are searched once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import staged
from reelstats.llm.components import smallest_reachable
from reelstats.sources.tables import table_path

SHARD_ROWS = 1000
DEGREE = 16
BEAM = 16


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def find_centres(sample: np.ndarray, n: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Cluster centres of a sample by spherical k-means."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:n]]
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        length = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def pruned_graph(x: np.ndarray, degree: int = DEGREE, pool: int = 64) -> np.ndarray:
    """Neighbour lists, -1 where there are fewer: near ones first, none that a chosen one hides."""
    n = len(x)
    pool = min(pool, n - 1)
    if pool < 1:
        return np.full((n, 1), -1)
    sims = x @ x.T
    np.fill_diagonal(sims, -np.inf)
    near = np.argpartition(-sims, pool - 1, axis=1)[:, :pool]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(sims, near, 1), axis=1), 1)
    rows = np.arange(n)
    gap = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(sims, near, 1), 0))
    free = np.ones(near.shape, bool)
    out = np.full((n, degree), -1)
    for k in range(degree):
        some = free.any(1)
        if not some.any():
            break
        first = free.argmax(1)
        chosen = near[rows, first]
        out[some, k] = chosen[some]
        between = np.sqrt(np.maximum(2 - 2 * sims[chosen[:, None], near], 0))
        free &= 1.2 * between > gap
        free[rows, first] = False
    return out


def medoids(x: np.ndarray, n: int = 8) -> np.ndarray:
    """The vector nearest to the mean, then vectors far from those chosen before."""
    chosen = [int((x @ x.mean(0)).argmax())]
    nearest = x @ x[chosen[0]]
    while len(chosen) < min(n, len(x)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, x @ x[chosen[-1]])
    return np.array(chosen)


def range_search(queries: np.ndarray, x: np.ndarray, graph: np.ndarray, least: float, beam: int = BEAM) -> np.ndarray:
    """Which rows of ``x`` each query reaches with a cosine of ``least`` or more.

    All searches of a block take their steps together, each going on from all of its vectors
    that are good enough.
    """
    start = medoids(x)
    out = np.zeros((len(queries), len(x)), bool)
    for first in range(0, len(queries), 256):
        asked = queries[first : first + 256]
        found = np.full((len(asked), len(x)), -np.inf)
        found[:, start] = asked @ x[start].T
        fresh = found > -np.inf  # seen, not yet gone on from
        while True:
            rank = max(len(x) - beam, 0)
            good_enough = np.minimum(np.partition(found, rank, axis=1)[:, rank], least)
            row, at = np.nonzero(fresh & (found >= good_enough[:, None]))
            if not len(row):
                break
            fresh[row, at] = False
            near = graph[at]
            cells = np.unique((row[:, None] * len(x) + near)[near >= 0])
            cells = cells[found.ravel()[cells] == -np.inf]
            row, at = np.divmod(cells, len(x))
            found[row, at] = np.einsum("ij,ij->i", asked[row], x[at])
            fresh[row, at] = True
        out[first : first + 256] = found >= least
    return out


def local_groups(found: np.ndarray, asked: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in a table of links, ``asked`` by ``held``, and the smallest one each is connected with."""
    row, column = np.nonzero(found)
    nodes, ends = np.unique(np.concatenate([asked[row], held[column]]), return_inverse=True)
    one, other = ends[: len(row)], ends[len(row) :]
    low = np.arange(len(nodes))
    while len(one):
        # The larger label of every open link takes the smaller one; then labels of labels are followed to their end.
        a, b = low[one], low[other]
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low[low] != low).any():
            low = low[low]
        still = low[one] != low[other]
        one, other = one[still], other[still]
    return nodes, nodes[low]


def _vectors(embeddings: DataFrame) -> DataFrame:
    """Distinct usable vectors: ``(node, copies, embedding)``, by their smallest id."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.where(usable & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    found = rows.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    return found.select("node", "copies", "embedding")


def _placed(vectors: DataFrame, centres: np.ndarray, most: int) -> DataFrame:
    """Every vector once for each of its ``most`` nearest clusters, ``rank`` 0 being its own."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = np.argsort(-(unit_rows(batch.column("embedding")) @ centres.T), axis=1, kind="stable")[:, :most]
                rows = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), near.shape[1])))
                ranks = np.tile(np.arange(near.shape[1], dtype=np.int32), batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near.ravel()), pa.array(ranks), *rows.columns], ["cluster", "rank", *rows.schema.names]
                )

    return vectors.mapInArrow(placed, "cluster long, rank int, node long, copies long, embedding array<float>")


def _build(placed: DataFrame) -> DataFrame:
    """``(node, near)``: the united neighbour lists of every vector."""

    def built(table: pa.Table) -> pa.Table:
        graph = pruned_graph(unit_rows(table["embedding"].combine_chunks()))
        nodes = table["node"].to_numpy()
        # Links go both ways, else a vector that all others leave out could not be reached.
        one, other = np.nonzero(graph >= 0)[0], graph[graph >= 0]
        pairs = np.unique(np.concatenate([one * len(graph) + other, other * len(graph) + one]))
        ends = np.searchsorted(pairs, np.arange(1, len(graph)) * len(graph))
        near = [nodes[row] for row in np.split(pairs % len(graph), ends)]
        return pa.table({"node": nodes, "near": pa.array(near, pa.list_(pa.int64()))})

    shards = placed.where("rank < 2").groupBy("cluster", "part").applyInArrow(built, "node long, near array<long>")
    return shards.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))


def _search(placed: DataFrame, graph: DataFrame, parts: DataFrame, probes: int, least: float) -> DataFrame:
    """``(node, links, low)`` per linked vector and shard.

    ``links`` counts the rows of other vectors that its search found, ``low`` is the smallest vector
    that the links found in this shard connect it with.
    """
    base = placed.where("rank < 2").join(graph, "node")
    base = base.select("cluster", "part", F.lit(0).alias("part_of_queries"), F.lit(True).alias("base"), "rank", "node", "copies", "embedding", "near")
    asks = placed.where(F.col("rank") < probes).select("cluster", F.col("part").alias("part_of_queries"), "node", "copies", "embedding")
    asks = asks.join(parts, "cluster").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asks = asks.select(
        "cluster", "part", "part_of_queries", F.lit(False).alias("base"), F.lit(0).alias("rank"), "node", "copies", "embedding",
        F.lit(None).cast("array<bigint>").alias("near"),
    )
    base = base.drop("part_of_queries").join(parts, "cluster").withColumn("part_of_queries", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def searched(table: pa.Table) -> pa.Table:
        mine = table["base"].to_numpy()
        nodes, copies, rank = (table[c].to_numpy() for c in ("node", "copies", "rank"))
        empty = pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})
        if mine.all() or not mine.any():
            return empty
        x = unit_rows(table["embedding"].combine_chunks())
        held = nodes[mine]
        order = np.argsort(held)
        lists = table["near"].combine_chunks().filter(pa.array(mine)).to_pylist()
        width = max(map(len, lists))
        near = np.array([row + [-1] * (width - len(row)) for row in lists], np.int64).reshape(len(lists), width)
        at = np.minimum(np.searchsorted(held[order], near), len(held) - 1)
        graph = np.where(held[order][at] == near, order[at], -1)
        # A vector that is in several shards is counted in the shard of its own cluster only.
        found = range_search(x[~mine], x[mine], graph, least) & (rank[mine] == 0)
        asked = nodes[~mine]
        own = order[np.minimum(np.searchsorted(held[order], asked), len(held) - 1)]
        found[np.arange(len(asked)), own] &= held[own] != asked
        linked, low = local_groups(found, asked, held)
        links = np.zeros(len(linked), np.int64)
        hit = found.any(1)
        links[np.searchsorted(linked, asked[hit])] = found[hit] @ copies[mine]
        return pa.table({"node": linked, "links": links, "low": low})

    columns = ["cluster", "part", "part_of_queries", "base", "rank", "node", "copies", "embedding", "near"]
    both = base.select(columns).union(asks.select(columns))
    return both.groupBy("cluster", "part", "part_of_queries").applyInArrow(searched, "node long, links long, low long")


def _true_links(vectors: DataFrame, asked: np.ndarray, least: float) -> np.ndarray:
    """Rows that a few vectors link with, their own included, by comparing them with all."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(asked), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                total += (asked @ unit_rows(part.column("embedding")).T >= least) @ part.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(asked))), pa.array(total)], ["i", "n"])

    rows = vectors.mapInArrow(compared, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(len(asked), np.int64)
    for r in rows:
        out[r.i] = r.n
    return out


def _audit(vectors: DataFrame, n: int, audited: int, least: float) -> dict[int, int]:
    """Vectors chosen by chance that link with others, and with how many rows of others.

    Where few vectors have links, up to 16 times as many are looked at.
    """
    rows = audited
    while True:
        chosen = vectors.where(_by_chance(rows, n, 2)).select("node", "copies", "embedding").toArrow()
        linked = {}
        if len(chosen):
            true = _true_links(vectors, unit_rows(chosen["embedding"].combine_chunks()), least) - chosen["copies"].to_numpy()
            linked = {i: int(t) for i, t in zip(chosen["node"].to_pylist(), true, strict=True) if t > 0}
        if 4 * len(linked) >= audited or rows >= min(16 * audited, n):
            return linked
        rows *= 4


def link_recall(found: dict[int, int], true: dict[int, int]) -> float | None:
    """The share of its links with other vectors that was found, on average over the linked vectors; None without any."""
    return sum(min(found.get(i, 0) / t, 1.0) for i, t in true.items()) / len(true) if true else None


def _by_chance(rows: int, n: int, salt: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "node"), F.lit(1_000_000_000)) < 1e9 * rows / max(n, 1)


def _links(
    vectors: DataFrame, n: int, least: float, probes: int, sample_rows: int, audited: int, least_recall: float
) -> tuple[DataFrame, float | None]:
    """Links ``(node, links, low)`` among ``n`` vectors of one length, and the recall of the search."""
    sample = vectors.where(_by_chance(sample_rows, n, 1)).select("embedding").toArrow()["embedding"].combine_chunks()
    sample = unit_rows(sample if len(sample) else vectors.limit(1).toArrow()["embedding"].combine_chunks())
    centres = find_centres(sample, max(1, min(len(sample), n // SHARD_ROWS)))
    true = _audit(vectors, n, audited, least)
    while True:
        placed = staged(_placed(vectors, centres, max(probes, 2)), "placed-vectors")
        sizes = placed.where("rank < 2").groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / (4 * SHARD_ROWS)).cast("int").alias("parts"))
        parts = staged(sizes, "shard-parts")
        dealt = placed.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).drop("parts")
        graph = staged(_build(dealt), "neighbour-graph")
        links = staged(_search(dealt, graph, parts, probes, least), "vector-links")
        got = links.where(F.col("node").isin(list(true))).groupBy("node").agg(F.sum("links").alias("n"))
        recall = link_recall({r.node: r.n for r in got.collect()}, true)
        if recall is None or recall >= least_recall or probes >= len(centres):
            return links, recall
        probes *= 2


def link_embeddings(
    embeddings: DataFrame, least: float = 0.9, probes: int = 4, sample_rows: int = 20_000, audited: int = 256, least_recall: float = 0.97
) -> DataFrame:
    """``(vec_id, n_links, component_id, recall)`` for every row of ``embeddings``.

    Vectors link if their cosine is ``least`` or more. One that is NULL, zero or has a missing or
    infinite component links with nothing, and vectors of different lengths never link. ``sample_rows`` vectors fix the cluster centres,
    ``audited`` ones or more measure the ``recall`` of the search: the share of a vector's links
    with others that was found. It is NULL if none of them has such links.
    """
    vectors = staged(_vectors(embeddings), "vectors")
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy("length").collect()
    links, recalls = embeddings.sparkSession.createDataFrame([], "node long, links long, low long"), []
    for length, n in lengths:
        found, recall = _links(vectors.where(F.size("embedding") == length), n, least, probes, sample_rows, audited, least_recall)
        links = links.union(found)
        recalls += [recall] if recall is not None else []
    recall = min(recalls, default=None)
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = smallest_reachable(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
    members = vectors.join(counts, "node", "left").join(components, "node", "left")
    members = members.select("embedding", "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    known = members.withColumnRenamed("embedding", "of")
    return embeddings.join(known, F.when(F.col("vec_id").isNotNull(), F.col("embedding")) == F.col("of"), "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.lit(recall).cast("double").alias("recall"),
    )


def neighbour_report(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicates of every embedding; ``kept`` marks one vector of every group."""
    found = link_embeddings(spark.read.parquet(table_path(base, "embeddings")).select("vec_id", "embedding"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"), "recall")
