"""Finding the repeated ones among very many 64-bit hashes, and telling them again later.

Hashes are dealt to buckets by their upper bits, and a task sends each bucket a packed list of the
next 32 bits: four bytes a hash instead of a row. The number of buckets grows with the hashes, so
that a bucket fits a task and two hashes rarely agree by chance. Where they do, a hash
counts as repeated though it is not; callers check exactly what they keep.

A table of bits of fixed size tells later which hashes were found. It can take others for them,
and more so the fuller it is, but never misses one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_HASHES = 4 << 20
TABLE_BITS = 1 << 27
PAGE_BITS = 32768  # of Spark's bitmap functions


def repeated(
    rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], expected: int, least: int, shards: int = 1
) -> tuple[DataFrame, np.uint64]:
    """``key`` of the hashes found ``least`` times in one of ``shards`` groups of tasks.

    ``hashes`` gives those of a batch as unsigned 64-bit numbers, about ``expected`` in all. A key
    is a hash without its lowest bits; their number is returned as well.
    """
    bits = min((expected // BUCKET_HASHES).bit_length(), 31)
    low, high = np.uint64(32 - bits), np.uint64(64 - bits)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for batch in batches:
            for found in hashes(batch):
                found = np.sort(found)
                bucket = (found >> high).astype(np.int64) if bits else np.zeros(len(found), np.int64)
                starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                parts = np.split((found >> low).astype(np.uint32), starts[1:])[: len(starts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(starts), shard), pa.int32()),
                        pa.array(bucket[starts]),
                        pa.array([part.tobytes() for part in parts], pa.binary()),
                    ],
                    ["shard", "bucket", "hashes"],
                )

    def mined(group: pa.Table) -> pa.Table:
        rest = np.sort(np.concatenate([np.frombuffer(h.as_buffer(), np.uint32) for h in group.column("hashes")]))
        last = rest[least - 1 :]
        often = np.unique(last[last == rest[: len(last)]])
        return pa.table({"key": np.int64(group.column("bucket")[0].as_py()) << 32 | often.astype(np.int64)})

    lists = rows.mapInArrow(dealt, "shard int, bucket long, hashes binary")
    return lists.groupBy("shard", "bucket").applyInArrow(mined, "key long"), low


def bit_table(keys: DataFrame) -> Broadcast:
    """A table of bits for the column ``key``, at every task."""
    bit = F.pmod("key", F.lit(TABLE_BITS)) + 1
    pages = keys.groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    table = np.zeros((TABLE_BITS // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for page, bits in pages.toLocalIterator():
        table[page - 1] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table.tobytes())


def in_table(table: Broadcast, keys: np.ndarray) -> np.ndarray:
    """For each unsigned key whether its bit is set."""
    at = keys % np.uint64(TABLE_BITS)
    bits = np.frombuffer(table.value, np.uint8)[at >> np.uint64(3)]
    return (bits >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
