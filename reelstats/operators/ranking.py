"""Row numbering, top N per group, ordered limits and repeatable sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def rating_order() -> list[Column]:
    """Highest rating first (NaN first, NULL last), then movieId, then timestamp, NULLs last."""
    return [
        F.col("rating").desc_nulls_last(),
        F.col("movieId").asc_nulls_last(),
        F.col("timestamp").asc_nulls_last(),
    ]


def number_rows(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each group, no gaps and no shared numbers."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def top_n_per_group(
    df: DataFrame, keys: str | Sequence[str], order_by: Sequence[Column], n: int, name: str = "rank"
) -> DataFrame:
    """Keep each group's first ``n`` rows in the given order, numbered 1 to ``n``.

    A row number compared with a literal ``n`` is planned as a per-group limit
    that runs before the shuffle as well as after it, so a group holding a large
    share of the rows sends at most ``n`` rows per map task.
    """
    return number_rows(df, keys, order_by, name).where(F.col(name) <= n)


def first_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows in a global order; a top-k, not a full sort."""
    return df.orderBy(*order_by).limit(n)


def uniform_hash(seed: int, *cols: str | Column) -> Column:
    """A value in [0, 1) computed only from ``seed`` and the given column values.

    NULLs take part through a null mask, so rows differing only in which field
    is NULL hash apart; Spark hashes NaN by its canonical bits, so all NaNs agree.
    """
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    mask = F.lit(0)
    for i, c in enumerate(cs):
        mask = mask + F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    h = F.xxhash64(F.lit(int(seed)), mask, *cs)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def hash_sample(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep rows whose value hash falls under ``fraction``.

    Deterministic from the seed and the row values only: identical rows are kept
    together, a larger fraction keeps a superset, and neither row order nor
    partitioning changes the result. A map-only filter; no shuffle.
    """
    return df.where(uniform_hash(seed, *df.columns) < F.lit(float(fraction)))


def random_rows(df: DataFrame, n: int = 10, seed: int | None = None) -> DataFrame:
    """``n`` rows drawn without replacement in random order; all rows if fewer.

    Planned as a per-partition top-k by a random key, so it never sorts the table.
    Unseeded draws change on every run; a seeded draw is repeatable only for the
    same partitioning.
    """
    key = F.rand(seed) if seed is not None else F.rand()
    return df.orderBy(key).limit(n)


def hash_order_sample(df: DataFrame, n: int, seed: int, keys: Sequence[str], tie_breakers: Sequence[str] = ()) -> DataFrame:
    """``n`` rows in the order of ``md5('<seed>|<key>')``: repeatable whatever the partitioning."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))
    return df.orderBy(digest, *[F.col(k).asc_nulls_last() for k in list(keys) + list(tie_breakers)]).limit(n)
