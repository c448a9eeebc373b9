"""Token-id files with a minimal perfect hash index for access by document key.

**Format.** A folder holds payload shards and index files.

* A payload shard is nothing but token ids, document after document in ascending key order; an
  end id closes each document. Ids are little-endian unsigned integers of 16 bits if the whole
  vocabulary fits, else of 32 bits.
* An index file serves the keys of one hash bucket. A minimal perfect hash sends each key to a
  slot of its own, and the slot stores a fingerprint of the key, the shard, the first id and
  the number of ids. A look-up costs the same however many documents there are.

Repeated keys are numbered, and ``(key, 0)`` is the first one. A NULL key is a key like others.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstats.llm.chunks import packed_ids, slices
from reelstats.llm.common import read_documents, staged
from reelstats.llm.files import map_file, write_file
from reelstats.runtime import join_uri, work_dir

KEYS_PER_INDEX = 1_000_000
SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<i4"), ("start", "<i8"), ("n", "<i8")])
ENTRY = "doc_id long, copy int, shard int, start long, n long"


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of 64-bit keys, different on every level."""
    x = keys ^ np.uint64((level * 0x9E3779B97F4A7C15) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: a cascade of bit tables.

    On each level a key owns its bit if no other key falls on it; the others go on to the next
    level. A key's slot is the number of owned bits before its own.
    """

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables
        self.before = np.cumsum([0, *(int(t.sum()) for t in tables)])
        self.ranks = [np.cumsum(t) - t for t in tables]

    @classmethod
    def build(cls, keys: np.ndarray, room: float = 1.5) -> PerfectHash:
        tables = []
        while len(keys):
            size = int(len(keys) * room) + 1
            at = (_mixed(keys, len(tables)) % np.uint64(size)).astype(np.int64)
            owned = np.bincount(at, minlength=size) == 1
            tables.append(owned.astype(np.int64))
            keys = keys[~owned[at]]
        return cls(tables)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; for a key that was never put in, any slot or -1."""
        out = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, table in enumerate(self.tables):
            at = (_mixed(keys[rest], level) % np.uint64(len(table))).astype(np.int64)
            owned = table[at] == 1
            out[rest[owned]] = self.before[level] + self.ranks[level][at[owned]]
            rest = rest[~owned]
        return out

    def dump(self) -> bytes:
        sizes = np.array([len(self.tables), *map(len, self.tables)], "<i8")
        return sizes.tobytes() + b"".join(np.packbits(t.astype(bool)).tobytes() for t in self.tables)

    @classmethod
    def load(cls, block: pa.Buffer) -> tuple[PerfectHash, int]:
        """The hash at the start of a block, and where it ends."""
        n = int(np.frombuffer(block, "<i8", 1)[0])
        at, tables = 8 * (n + 1), []
        for size in np.frombuffer(block, "<i8", n, 8).tolist():
            length = -(-size // 8)
            tables.append(np.unpackbits(np.frombuffer(block, np.uint8, length, at), count=size).astype(np.int64))
            at += length
        return cls(tables), at


@dataclass(frozen=True)
class TokenFiles:
    """Written files: ``entries`` lists the documents, ``shards`` and ``indexes`` the files."""

    entries: DataFrame
    shards: DataFrame
    indexes: DataFrame
    buckets: int
    id_type: str


def split_tail(chunk: bytes) -> tuple[bytes, ...]:
    """A chunk in lower case without the full stop or comma behind its last letter, and that sign.

    The tokenizer keeps letters and signs apart and ignores case, so the ids stay the same, and
    a word is encoded once however it is written. Case is only changed where all is ASCII.
    """
    if b"<|" in chunk:
        return (chunk,)
    if chunk.isascii():
        chunk = chunk.lower()
    if chunk[-1:] in (b".", b",") and chunk[:-1].decode()[-1:].isalpha():
        return chunk[:-1], chunk[-1:]
    return (chunk,)


def _key_hash(doc_id: Column, copy: Column) -> Column:
    return F.xxhash64(doc_id, copy)


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str, end_id: int, memo: int = 1_500_000) -> TokenFiles:
    """Encode every whole ``text`` and write the files under ``folder``.

    The texts are range-partitioned by ``doc_id``, so each task writes one shard and the shards
    follow each other. File names are unique to an attempt, and only those of successful
    tasks are listed. NULL counts as empty text. The tokenizer and the chunks that it has encoded
    stay with a Python worker between tasks, up to ``memo`` chunks.
    """
    tokenizer = Tokenizer.from_file(vocabulary_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    worker = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer, "known": {}})
    id_type = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    width = np.dtype(id_type).itemsize
    end = end_id.to_bytes(width, "little")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, known = worker.value["tokenizer"], worker.value["known"]
        merge = tokenizer.model.tokenize
        shard = TaskContext.get().partitionId()
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex[:8]}.ids"
        sizes: list[int] = []
        ids: list[int | None] = []

        def encode(chunks: list[bytes]) -> list[bytes]:
            parts = [split_tail(c) for c in chunks]
            new = {p for own in parts for p in own if p not in known}
            # Lower-case ASCII letters need neither normalising nor splitting.
            plain = {p for p in new if p.isalpha() and p.islower()}
            known.update((p, np.array([t.id for t in merge(p.decode())], id_type).tobytes()) for p in plain)
            rest = list(new - plain)
            for i in range(0, len(rest), 10_000):
                some = rest[i : i + 10_000]
                found = tokenizer.encode_batch_fast([p.decode() for p in some], add_special_tokens=False)
                known.update((p, np.array(e.ids, id_type).tobytes()) for p, e in zip(some, found, strict=True))
            return [b"".join(map(known.__getitem__, own)) for own in parts]

        def payload() -> Iterator[bytes]:
            for batch in batches:
                ids.extend(batch.column(0).to_pylist())
                for run in slices(batch.column(1).to_pylist()):
                    if len(known) > memo:
                        known.clear()
                    for packed in packed_ids(run, known, encode):
                        sizes.append(len(packed) // width + 1)
                        yield packed
                        yield end

        write_file(join_uri(folder, name), payload())
        n = np.array(sizes, np.int64)
        copies, last = [], object()
        for key in ids:
            copies.append(copies[-1] + 1 if copies and key == last else 0)
            last = key
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(copies, pa.int32()),
                pa.array(np.full(len(n), shard, np.int32)),
                pa.array(np.cumsum(n) - n),
                pa.array(n),
                pa.array([name] * len(n), pa.string()),
            ],
            ["doc_id", "copy", "shard", "start", "n", "file"],
        )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    entries = staged(ordered.mapInArrow(encoded, f"{ENTRY}, file string"), "token-entries")
    sizes = entries.groupBy("shard", "file").agg(F.sum("n").alias("ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = staged(sizes.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0))), "token-shards")
    buckets = entries.count() // KEYS_PER_INDEX + 1

    def indexed(table: pa.Table) -> pa.Table:
        key = table["key"].to_numpy().view(np.uint64)
        perfect = PerfectHash.build(key)
        slots = np.empty(len(key), SLOT)
        at = perfect.slots(key)
        for field in ("shard", "start", "n"):
            slots[field][at] = table[field].to_numpy()
        slots["fingerprint"][at] = _mixed(key, -1).astype(np.uint32)
        name = f"index-{table['bucket'][0]}-{uuid.uuid4().hex[:8]}.mph"
        write_file(join_uri(folder, name), [perfect.dump(), slots.tobytes()])
        return pa.table({"bucket": table["bucket"][:1], "index": [name]})

    key = _key_hash(F.col("doc_id"), F.col("copy"))
    keyed = entries.select(key.alias("key"), F.pmod(key, F.lit(buckets)).alias("bucket"), "shard", "start", "n")
    indexes = staged(keyed.groupBy("bucket").applyInArrow(indexed, "bucket long, index string"), "token-indexes")
    return TokenFiles(entries, shards, indexes, buckets, id_type)


def find_documents(keys: DataFrame, files: TokenFiles, folder: str) -> DataFrame:
    """Where the documents with the given ``(doc_id, copy)`` lie, from the index files alone.

    Keys whose fingerprint differs are not in the files and are left out.
    """

    def looked_up(table: pa.Table) -> pa.Table:
        block = map_file(join_uri(folder, table["index"][0].as_py()))
        perfect, at = PerfectHash.load(block)
        slots = np.frombuffer(block, SLOT, offset=at)
        key = table["key"].to_numpy().view(np.uint64)
        slot = perfect.slots(key)
        found = slots[slot]
        known = (slot >= 0) & (found["fingerprint"] == _mixed(key, -1).astype(np.uint32))
        columns = {"doc_id": table["doc_id"], "copy": table["copy"]}
        columns |= {f: pa.array(np.ascontiguousarray(found[f])) for f in ("shard", "start", "n")}
        return pa.table(columns).filter(pa.array(known))

    key = _key_hash(F.col("doc_id"), F.col("copy"))
    keyed = keys.select("doc_id", "copy", key.alias("key"), F.pmod(key, F.lit(files.buckets)).alias("bucket"))
    return keyed.join(files.indexes, "bucket").groupBy("bucket").applyInArrow(looked_up, ENTRY)


def read_checksums(found: DataFrame, files: TokenFiles, folder: str) -> DataFrame:
    """Read the ids of located documents from the payload shards and give their crc32 as 32-bit integers."""
    id_type = files.id_type

    def read(table: pa.Table) -> pa.Table:
        ids = np.frombuffer(map_file(join_uri(folder, table["file"][0].as_py())), id_type)
        places = zip(table["start"].to_pylist(), table["n"].to_pylist(), strict=True)
        sums = [zlib.crc32(ids[start : start + n].astype("<u4")) for start, n in places]
        return table.select(["doc_id", "before", "start", "n"]).append_column("crc32", pa.array(sums, pa.int64()))

    placed = found.join(files.shards.drop("ids"), "shard")
    return placed.groupBy("shard").applyInArrow(read, "doc_id long, before long, start long, n long, crc32 long")


def token_file_report(spark: SparkSession, base: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write all documents as token-id files and report each one as read back by its key."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_dir(spark, "token-files")
    files = write_token_files(read_documents(spark, base), folder, path, end_id=2)
    found = find_documents(files.entries.select("doc_id", "copy"), files, folder)
    return read_checksums(found, files, folder).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), F.col("n").alias("n_tokens"), F.col("crc32").alias("ids_crc32")
    )
