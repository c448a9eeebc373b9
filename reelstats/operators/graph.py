"""Iterative graph algorithms on the user-movie rating graph.

Each iteration is a set of joins or passes over packed links, and grouped sums. The iterate is written as
Parquet to the shared checkpoint folder every step: it is computed once, and
the lineage is cut so that a lost executor recomputes one step, not the whole
history of steps.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.indexing import dense_index
from reelstats.operators.joins import join_counted
from reelstats.runtime import join_uri, work_dir

log = logging.getLogger(__name__)


def _written(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` under the run's folder and read it back: one computation, lineage cut."""
    path = join_uri(root, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def k_core(pairs: DataFrame, k: int = 20) -> DataFrame:
    """The largest subset of (userId, movieId) pairs where every user and every movie has ``k`` pairs.

    Repeatedly drops pairs of users and of movies with fewer than ``k``
    remaining pairs until a round drops nothing; the result is unique. Every round
    before the last one drops pairs, so the loop ends by itself.
    """
    root = work_dir(pairs.sparkSession, "k-core")
    current = _written(pairs.select("userId", "movieId"), root, "round-0")
    n = current.count()
    for round_no in count(1):
        users = current.groupBy("userId").count().where(F.col("count") >= k).select("userId")
        movies = current.groupBy("movieId").count().where(F.col("count") >= k).select("movieId")
        nxt = _written(
            current.join(users, "userId", "left_semi").join(movies, "movieId", "left_semi"), root, f"round-{round_no}"
        )
        m = nxt.count()
        log.info("k-core round %d: %d -> %d pairs", round_no, n, m)
        current = nxt
        if m == n:
            break
        n = m
    return current


# Scores travel in pieces of so many, and links in packs of about so many.
_PIECE = 1 << 16
_LINKS_PER_PACK = 1_000_000


def _packed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the (user, movie number) rows, sorted by user: the users, how many movies each has, and these movies."""

    def pack(users: np.ndarray, movies: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], users[1:] != users[:-1])))
        degrees = np.diff(np.append(starts, len(users))).astype(np.int32)
        columns = (users[starts], degrees, movies.astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["users", "degrees", "movies"])

    held, size, enough = [], 0, _LINKS_PER_PACK
    for batch in batches:
        held.append([column.to_numpy() for column in batch.columns])
        size += batch.num_rows
        if size < enough:
            continue
        users, movies = (np.concatenate(parts) for parts in zip(*held, strict=True))
        # The last user may go on in the next batch.
        whole = int(np.searchsorted(users, users[-1]))
        if whole:
            yield pack(users[:whole], movies[:whole])
        held, size = [[users[whole:], movies[whole:]]], size - whole
        enough = max(_LINKS_PER_PACK, 2 * size)
    if size:
        yield pack(*(np.concatenate(parts) for parts in zip(*held, strict=True)))


def _at_every_task(scores: DataFrame, n: int) -> Broadcast:
    """What each of ``n`` movies passes on to each of its users, by the movie's number."""
    shares = np.zeros(n)
    for batch in scores.select("idx", F.col("p") / F.col("deg_m")).toArrow().to_batches():
        shares[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return scores.sparkSession.sparkContext.broadcast(shares)


def bipartite_pagerank(
    edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-9, extrapolate_every: int = 3
) -> tuple[DataFrame, DataFrame]:
    """PageRank on an undirected user-movie graph given as distinct (userId, movieId) edges.

    Teleport is uniform over all N users and movies. Because the graph is
    bipartite, a round refreshes user scores from movie scores and movie scores
    from those user scores; its fixed point is the PageRank vector.

    In a bipartite graph the random walk has the eigenvalue -1 exactly, so plain
    rounds shrink the slowest error component by exactly damping squared. Every
    ``extrapolate_every`` rounds that component is removed with the known ratio
    (Aitken-style extrapolation), and the remaining components decay much
    faster. Iteration starts from the degree-proportional vector and stops when
    a plain round changes no movie score by more than ``rel_tol`` of itself.

    The edges are moved once, to their users, and written in packs. In each round they stay where
    they are: every task is sent the movies' scores, eight bytes each, works out the scores of its
    users and passes on one sum for each movie. The movie scores are written to the shared checkpoint
    folder, which cuts the lineage and lets the convergence test read a small table.
    Returns (user scores, movie scores).
    """
    spark = edges.sparkSession
    root = work_dir(spark, "pagerank")
    e = _written(edges.select("userId", "movieId"), root, "edges")
    degrees = _written(e.groupBy("movieId").agg(F.count(F.lit(1)).alias("deg_m")), root, "degrees")
    numbers = _written(dense_index(degrees, "movieId").join(degrees, "movieId"), root, "movies")
    by_user = join_counted(e, numbers, "movieId", "deg_m").select("userId", "idx").repartition("userId").sortWithinPartitions("userId")
    packs = _written(by_user.mapInArrow(_packed_links, "users binary, degrees binary, movies binary"), root, "links")
    nu = packs.agg(F.coalesce(F.sum(F.length("degrees") / 4), F.lit(0)).cast("long")).first()[0]
    nm, ne = numbers.agg(F.count(F.lit(1)), F.coalesce(F.sum("deg_m"), F.lit(0))).first()
    if ne == 0:
        return tuple(e.select(key, F.lit(0.0).alias("p")) for key in ("userId", "movieId"))
    base = (1.0 - damping) / (nu + nm)
    ratio = damping * damping

    def user_scores(pack: pa.RecordBatch, i: int, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        degrees, movies = (np.frombuffer(pack.column(c)[i].as_buffer(), np.int32) for c in ("degrees", "movies"))
        starts = np.cumsum(degrees) - degrees
        return base + damping * np.add.reduceat(shares[movies], starts), degrees, movies

    def movie_sums(shared: Broadcast) -> DataFrame:
        """``(idx, total)``: what every movie gets from its users."""

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(nm)
            for batch in batches:
                for i in range(batch.num_rows):
                    p, degrees, movies = user_scores(batch, i, shared.value)
                    totals += np.bincount(movies, weights=np.repeat(p / degrees, degrees), minlength=nm)
            for piece, start in enumerate(range(0, nm, _PIECE)):
                part = totals[start : start + _PIECE]
                if part.any():
                    yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([part.tobytes()], pa.binary())], ["piece", "totals"])

        def added(parts: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(t.as_buffer()) for t in parts.column("totals"))
            return pa.table({"idx": parts.column("piece")[0].as_py() * _PIECE + np.arange(len(total)), "total": total})

        sums = packs.mapInArrow(summed, "piece long, totals binary")
        return sums.groupBy("piece").applyInArrow(added, "idx long, total double")

    start = F.lit(base) + damping * F.col("deg_m") / F.lit(2.0 * ne)
    movies = _written(numbers.withColumn("p", start), root, "movies-0")
    for i in count(1):
        shared = _at_every_task(movies, nm)
        fresh = movie_sums(shared).select("idx", (F.lit(base) + damping * F.col("total")).alias("p"))
        step = movies.withColumnRenamed("p", "p_old").join(fresh, "idx")
        extrapolate = i % extrapolate_every == 0
        if extrapolate:
            step = step.withColumn("p", (F.col("p") - ratio * F.col("p_old")) / (1.0 - ratio))
        movies = _written(step, root, f"movies-{i}")
        shared.unpersist()
        if not extrapolate:
            change = movies.agg(F.max(F.abs(F.col("p") - F.col("p_old")) / F.col("p")).alias("d")).first().d
            log.info("pagerank round %d: largest relative change %.3e", i, change)
            if change < rel_tol:
                break
        movies = movies.drop("p_old")
    last = _at_every_task(movies, nm)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                users = np.frombuffer(batch.column("users")[i].as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(users), pa.array(user_scores(batch, i, last.value)[0])], ["userId", "p"])

    return packs.mapInArrow(scored, "userId long, p double"), movies.select("movieId", "p")
