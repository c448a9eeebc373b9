"""Near-duplicate texts by shingle overlap: an exact join on parity sketches.

A text is the set of its distinct runs of a few words. Two texts link if their sets overlap by
a given share of their union. Sets that do can only differ in so many shingles.

**Parity sketch.** Shingles are dealt to blocks by hash, and each block keeps the exclusive or of
its shingles' hashes. A shingle that only one text has changes one block, so the number of
differing blocks never exceeds the number of differing shingles. With one block more than
linked texts may differ in, at least one block must agree (the pigeonhole principle), and
joining on equal blocks finds every link. The number of blocks depends on the size of the sets,
so texts are joined per size band, each with its own band and the next. Most blocks agree with
no other text; these are found by a few bytes each and never become rows.

**Links, not pairs.** Large groups of copies would give pairs without end. Equal sets are one
text. The others are first compared with the text they share most blocks with, and linked
texts become one group. Only texts that share a block but are still in different groups are
left to compare. For these a second, longer sketch keeps one bit per block, the parity of its
shingles. Its Hamming distance comes so close to the difference of two sets that few pairs
of unlinked texts are left to verify, even among the heavily edited copies of one text.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.chunks import slices
from reelstats.llm.common import discard, fresh_name, read_documents, staged
from reelstats.llm.components import smallest_reachable
from reelstats.llm.hashes import bit_table, in_table, repeated

PARITY_BITS = 1024
MOST_KNOWN_WORDS = 100_000


def _band(n: int, share: int) -> int:
    """The size band of a set. Linked sets lie in the same band or in neighbouring ones."""
    return int(math.log(n) / math.log(100.3 / share) + 1e-9)


def _largest(band: int, share: int) -> int:
    """The largest set size of a band."""
    n = int((100.3 / share) ** (band + 1)) + 2
    while n > 1 and _band(n, share) > band:
        n -= 1
    return n


def _blocks(band: int, share: int) -> tuple[int, int]:
    """How many blocks the texts of a band and the next need, and how many may be left out.

    Linked sets of a and b shingles differ in (a + b) * (100 - share) / (100 + share) at most. A
    few blocks more make up for empty ones, which many unrelated texts have in common.
    """
    small = _largest(band, share)
    large = min(_largest(band + 1, share), small * 100 // share)
    most = (small + large) * (100 - share) // (100 + share)
    spare = 1 + most // 16 if most else 0
    return most + 1 + spare, spare


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, known: dict[bytes, int], size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; a shorter text is one shingle, none is empty."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    for w in words:
        if w not in known:
            known[w] = xxhash.xxh3_64_intdigest(w) | 1
    h = np.array([*map(known.__getitem__, words), *[0] * (size - len(words))], np.uint64)
    n = len(h) - size + 1
    joined = np.zeros(n, np.uint64)
    for i in range(size):
        joined = _mix(joined * np.uint64(0x9E3779B97F4A7C15) + h[i : i + n])
    return np.unique(joined)


def sketch_keys(shingles: np.ndarray, share: int) -> np.ndarray:
    """Join keys of a set: one for every block, for its own band and the one below."""
    keys = []
    band = _band(len(shingles), share)
    for joint in {band, max(band - 1, 0)}:
        blocks, spare = _blocks(joint, share)
        at = (shingles % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        used, first = np.unique(at[order], return_index=True)
        parity = np.bitwise_xor.reduceat(shingles[order], first)
        if blocks - len(used) > spare:  # so many empty blocks that they may be all it has in common
            empty = np.setdiff1d(np.arange(blocks), used)
            used, parity = np.concatenate([used, empty]), np.concatenate([parity, np.zeros(len(empty), np.uint64)])
        keys.append(_mix(_mix(parity) + used.astype(np.uint64) + np.uint64(joint << 40)))
    return np.concatenate(keys).view(np.int64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For every block whether an odd number of shingles lies in it, packed in 64-bit numbers."""
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _row_key(doc_id: str = "doc_id") -> Column:
    """What tells a row: its id and text."""
    return F.xxhash64(F.col(doc_id).cast("long"), "text")


def _shingled(texts: pa.Array, words: int, known: dict[bytes, int]) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """The place of each run of texts, their shingle sets and a hash of each set."""
    start = 0
    for run in slices((t.as_py() for t in texts), most_rows=2000):
        if len(known) > MOST_KNOWN_WORDS:
            known.clear()
        sets = [shingle_set(t, known, words) for t in run]
        hashes = [int.from_bytes(hashlib.blake2b(s, digest_size=8).digest(), "little", signed=True) for s in sets]
        yield start, sets, np.array(hashes, np.int64)
        start += len(run)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))


def _prints(docs: DataFrame, words: int, share: int) -> DataFrame:
    """``(doc_id, row, n, text_hash, keys, bits)`` of every row; equal sets have equal hashes."""

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            for start, sets, hashes in _shingled(batch.column(2), words, known):
                keys = [sketch_keys(s, share) if len(s) else np.zeros(0, np.int64) for s in sets]
                sizes = pa.array([len(s) for s in sets], pa.int64())
                ids = [batch.column(i).slice(start, len(sets)) for i in (0, 1)]
                bits = _lists([parity_bits(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [*ids, sizes, pa.array(hashes), _lists(keys), bits], ["doc_id", "row", "n", "text_hash", "keys", "bits"]
                )

    rows = docs.select(F.col("doc_id").cast("long"), _row_key().alias("row"), "text")
    return rows.mapInArrow(printed, "doc_id long, row long, n long, text_hash long, keys array<long>, bits array<long>")


def row_runs(batch: pa.RecordBatch, most_rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows, so that what is worked out for every key of a text exists for few texts at a time."""
    for start in range(0, batch.num_rows, most_rows):
        yield batch.slice(start, most_rows)


def _shared_keys(prints: DataFrame, texts: DataFrame) -> DataFrame:
    """``(key, node)`` for the keys that different texts have; each text is represented by one row."""
    first = bit_table(texts.where("first IS NOT NULL").select(F.col("row").alias("key")))

    def representing(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in row_runs(batch):
            yield part.filter(pa.array(in_table(first, part.column(0).to_numpy().view(np.uint64))))

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in representing(batch):
            yield part.column(2).flatten().to_numpy().view(np.uint64)

    rows = prints.select("row", "text_hash", "keys")
    total = prints.agg(F.sum(F.size("keys"))).first()[0] or 0
    found, low = repeated(rows, hashes, expected=total, least=2)
    often = bit_table(found)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(representing, batches)):
            keys = batch.column(2).flatten().to_numpy()
            nodes = np.repeat(batch.column(1).to_numpy(), batch.column(2).value_lengths().to_numpy())
            shared = in_table(often, keys.view(np.uint64) >> low)
            yield pa.RecordBatch.from_arrays([pa.array(keys[shared]), pa.array(nodes[shared])], ["key", "node"])

    return _shared(rows.mapInArrow(kept, "key long, node long"))


def _shared(keys: DataFrame) -> DataFrame:
    """The rows ``(key, node)`` whose key belongs to different texts, each once.

    The rows come sorted, so that only those of one key and text are held back at a time.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((0, 2), np.int64)  # the last different row, not yet known to be shared
        out = False
        for batch in batches:
            rows = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            rows = np.concatenate([last, rows])
            rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)])]
            with_next = np.concatenate([rows[1:, 0] == rows[:-1, 0], [False]])
            with_last = np.concatenate([[out], with_next[:-1]])
            shared = with_next | with_last
            last, out = rows[-1:], bool(with_last[-1])
            done = rows[:-1][shared[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(done[:, 0]), pa.array(done[:, 1])], ["key", "node"])
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(last[:, 0]), pa.array(last[:, 1])], ["key", "node"])

    dealt = keys.repartition("key").sortWithinPartitions("key", "node")
    return dealt.mapInArrow(kept, "key long, node long")


def _maybe_linked(share: int) -> Column:
    """Whether the parity bits of ``a`` and ``b`` allow their sets to overlap enough."""
    word = lambda i: F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))
    differ = sum(F.bit_count(word(i)) for i in range(PARITY_BITS // 64))
    return differ * (100 + share) <= (F.col("size_a") + F.col("size_b")) * (100 - share)


def _linked(pairs: DataFrame, docs: DataFrame, texts: DataFrame, words: int, share: int) -> DataFrame:
    """The written pairs ``(a, b)`` whose shingle sets overlap enough.

    Only the texts of these pairs are moved, packed: they take a fraction of the room of their shingles.
    """
    rows = lambda name: texts.select(F.col("text_hash").alias(name), F.col("row").alias(f"row_{name}"))
    asked = pairs.join(rows("a"), "a").join(rows("b"), "b")
    wanted = bit_table(asked.select(F.col("row_a").alias("key")).union(asked.select("row_b")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_table(wanted, batch.column(0).to_numpy().view(np.uint64))))
            batch = batch.take(pa.array(np.unique(batch.column(0).to_numpy(), return_index=True)[1]))
            texts = [zlib.compress((t.as_py() or "").encode("utf-8", "replace"), 1) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["row", "packed"])

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        last, other = None, np.zeros(0, np.uint64)
        for batch in batches:
            links = []
            for b, x, y in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                if len(known) > MOST_KNOWN_WORDS:
                    known.clear()
                if b.as_py() != last:  # the pairs of a text mostly follow each other
                    last, other = b.as_py(), shingle_set(zlib.decompress(y.as_buffer()), known, words)
                one = shingle_set(zlib.decompress(x.as_buffer()), known, words)
                both = len(np.intersect1d(one, other, assume_unique=True))
                links.append(100 * both >= share * (len(one) + len(other) - both))
            yield batch.select([0, 1]).filter(pa.array(links, pa.bool_()))

    moved = docs.select(_row_key().alias("row"), "text").mapInArrow(packed, "row long, packed binary")
    side = lambda name: moved.select(F.col("row").alias(f"row_{name}"), F.col("packed").alias(f"text_{name}"))
    both = asked.join(side("a"), "row_a").join(side("b"), "row_b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(checked, "a long, b long")


def _open_pairs(members: DataFrame, texts: DataFrame, found: DataFrame, share: int) -> DataFrame:
    """The pairs ``(a, b)`` of different groups that share a block and may be linked, by their parity bits.

    One side lies outside the block's largest group, so a group of copies is never paired with itself.
    Similar texts have many blocks in common; of the blocks with the same texts only one is looked at.
    """
    groups = members.join(smallest_reachable(found), "node", "left")
    groups = staged(groups.select("key", "node", F.coalesce("component", "node").alias("component")), "block-groups")
    traces = {"x": F.xxhash64("node"), "y": F.xxhash64("node", F.lit(1))}  # together they tell sets of texts apart
    sizes = groups.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), *[F.bit_xor(h).alias(c) for c, h in traces.items()])
    main = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.count(F.lit(1)).alias("m"),
        F.sum("n").alias("n"),
        *[F.bit_xor(c).alias(c) for c in traces],
    )
    single = main.where("m > 1").groupBy("n", *traces).agg(F.min("key").alias("key"), F.first("main").alias("main"))
    traits = texts.select(F.col("text_hash").alias("node"), "size", "bits")
    blocks = groups.join(single.select("key", "main"), "key").join(traits, "node")
    blocks = staged(blocks, "open-blocks")
    side = lambda name: [F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("component", "size", "bits")]]
    outside = blocks.where("component <> main").select("key", *side("a"))
    inside = blocks.select("key", "main", *side("b"))
    once = (F.col("component_b") == F.col("main")) | (F.col("a") < F.col("b"))
    pairs = outside.join(inside, "key").where((F.col("component_a") != F.col("component_b")) & once & _maybe_linked(share))
    pairs = staged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "open-pairs")
    discard(groups, blocks)
    return pairs


def _grouped(docs: DataFrame, words: int, share: int) -> DataFrame:
    """``(doc_id, row, n, group)`` of every row; ``group`` is the same for linked texts, NULL without words."""
    prints = staged(_prints(docs, words, share), "shingle-prints")
    texts = prints.where("n > 0").groupBy("text_hash")
    texts = texts.agg(
        F.min("doc_id").alias("first"), F.min_by("row", "doc_id").alias("row"), F.first("n").alias("size"), F.first("bits").alias("bits")
    )
    texts = staged(texts, "distinct-texts")
    members = staged(_shared_keys(prints, texts), "block-members")
    rows = staged(prints.drop("keys", "bits"), "document-texts")
    discard(prints)

    # First the text that each one shares most blocks with, among the leaders of its blocks. The text
    # that edited copies come from has more blocks in common with others than they have, and leads.
    degrees = members.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    leaders = members.join(degrees, "node").groupBy("key").agg(F.max_by("node", F.struct("degree", "node")).alias("b"))
    common = members.join(leaders, "key").where("node <> b").groupBy("node", "b").agg(F.count(F.lit(1)).alias("n"))
    nearest = common.groupBy("node").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b"))
    traits = lambda name: texts.select(*[F.col(c).alias(n) for c, n in (("text_hash", name), ("size", f"size_{name}"), ("bits", f"bits_{name}"))])
    near = nearest.withColumnRenamed("node", "a").join(traits("a"), "a").join(traits("b"), "b").where(_maybe_linked(share))
    near = staged(near.select("a", "b"), "nearest-texts")
    found = staged(_linked(near, docs, texts, words, share), "first-links")
    # Then all texts that share a block with a text of another group.
    pairs = _open_pairs(members, texts, found, share)
    links = staged(found.union(_linked(pairs, docs, texts, words, share)), "links")
    discard(members, near, found, pairs, texts)
    groups = smallest_reachable(links).select(F.col("node").alias("text_hash"), "component")
    group = F.when(F.col("n") > 0, F.coalesce("component", "text_hash"))
    return rows.join(groups, "text_hash", "left").select("doc_id", "row", "n", group.alias("group"))


def join_similar(docs: DataFrame, words: int, share: int) -> DataFrame:
    """Groups of linked texts: ``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Texts link if at least ``share`` percent of their distinct runs of ``words`` words are in both.
    Needs ``doc_id`` and ``text``. ``component_id`` is the smallest id reachable by links, a
    document's own id if it has none. A text that is NULL or has no word has no shingles and no
    links. Rows without an id link others' texts to nothing; they only join equal texts.
    Repeated ids are taken as one document per different text.
    """
    rows = staged(_grouped(docs, words, share), "text-groups")
    ids = rows.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(ids, "group", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document: 85% of the runs of four words in common."""
    return join_similar(read_documents(spark, base).select("doc_id", "text"), words=4, share=85)


def one_of_each(docs: DataFrame, words: int, share: int) -> DataFrame:
    """The rows of ``docs`` with one document left of every group, that with the smallest id.

    Repeated rows count as one document. Different texts with the same id are documents of their
    own, as are texts without words. Rows without an id stay. Only rows that may have to go, or are
    repeated, are moved; the others are kept where they lie.
    """
    rows = staged(_grouped(docs, words, share).where("doc_id IS NOT NULL"), "text-groups")
    first = rows.where("group IS NOT NULL").groupBy("group").agg(F.min(F.struct("doc_id", "row")).alias("kept"))
    single = rows.where("group IS NULL").select("row")
    key = fresh_name(docs, "row")
    kept = staged(first.select("kept.row").union(single).distinct().withColumnRenamed("row", key), "kept-rows")
    times = rows.groupBy(F.col("row").alias(key)).agg(F.count(F.lit(1)).alias("n"))
    unsettled = bit_table(times.where("n = 1").join(kept, key, "left_anti").union(times.where("n > 1")).select(F.col(key).alias("key")))

    @F.pandas_udf("boolean")
    def settled(keys: pd.Series) -> pd.Series:
        return pd.Series(~in_table(unsettled, keys.to_numpy().view(np.uint64)))

    with_key = docs.where("doc_id IS NOT NULL").withColumn(key, _row_key())
    chosen = with_key.where(~settled(key)).join(kept, key, "left_semi").dropDuplicates([key])
    untouched = with_key.where(settled(key)).select(*docs.columns)
    return untouched.union(chosen.select(*docs.columns)).union(docs.where("doc_id IS NULL"))
