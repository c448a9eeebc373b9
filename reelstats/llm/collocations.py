"""Phrase collocations by partitioned mining: candidates from shards, then exact counts.

**Shards.** The tasks of a scan form a few shards. A phrase found ``support`` times in all is
found at least ``1 + (support - 1) // shards`` times in one of them, whatever their sizes, so
every shard is mined completely at that lower support and the locally frequent phrases are the
candidates. Here phrases are hashes of a few bytes, and a collision only adds a candidate.

**Exact counts.** A second scan counts the phrases themselves, but only candidates. It tells them
by a table of bits of fixed size. The fuller that table, the more other phrases are counted in
vain, and these fall to the support in the end.

**Scores.** Parts of a frequent phrase are frequent too, so all that a score needs is in the
table of counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import read_documents, staged
from reelstats.llm.hashes import bit_table, in_table, repeated

LONGEST = 3
SHARDS = 3
BLOCK_BYTES = 4 << 20  # fewer than 2**21 different words fit in, so three of them fit a 64-bit number
WORD_BYTES = 5  # about as long as a word with its space

# A byte that UTF-8 never has marks the end of a piece.
END = b"\xff"
FOLDED = bytes.maketrans(
    b".,;:!?\n\x0b\x0c\r" + b"\t" + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", END * 10 + b" " + b"abcdefghijklmnopqrstuvwxyz"
)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _blocks(texts: list[bytes]) -> Iterator[bytes]:
    """Folded texts with ends of pieces, in blocks that end between words.

    Only so much is folded at a time. A longer text has several blocks, a longer word is in one.
    """
    run: list[bytes] = []
    size = 0
    for i, text in enumerate(texts, 1):
        run.append(text)
        size += len(text)
        if size < BLOCK_BYTES and i < len(texts):
            continue
        data = END.join([b"", *run]).translate(FOLDED).replace(END, b" " + END + b" ")
        start = 0
        while start < len(data):
            end = data.find(b" ", start + BLOCK_BYTES)
            end = len(data) if end < 0 else end
            yield data[start:end]
            start = end
        run, size = [], 0


def distinct_phrases(texts: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """The phrases of texts, block by block: ``(words, places, counts)`` for every length.

    A row of ``places`` holds the places of a phrase's words in ``words``. A phrase that runs
    over the edge of a block counts in the block where it ends.
    """
    carried: list[bytes] = []
    for block in _blocks(texts):
        place: defaultdict[bytes, int] = defaultdict()
        place.default_factory = place.__len__
        end = place[END]
        tokens = carried + block.split()
        ids = np.fromiter(map(place.__getitem__, tokens), np.int64, len(tokens))
        edge, carried = len(carried), tokens[max(len(tokens) - LONGEST + 1, 0) :]
        del tokens
        words = list(place)
        inside = ids != end
        for size in range(1, LONGEST + 1):
            first = max(edge - size + 1, 0)
            n = max(len(ids) - size + 1 - first, 0)
            packed, whole = np.zeros(n, np.int64), np.ones(n, bool)
            for i in range(first, first + size):
                packed = packed << 21 | ids[i : i + n]
                whole &= inside[i : i + n]
            packed, counts = np.unique(packed[whole], return_counts=True)
            yield words, np.column_stack([packed >> 21 * (size - 1 - i) & 0x1FFFFF for i in range(size)]), counts


def _phrases_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """The distinct phrases of a batch of ``(lang, text)`` with their 64-bit hashes."""
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
        texts.setdefault(lang, []).append(text)
    for lang, group in texts.items():
        hashed: tuple[list[bytes], np.ndarray] = ([], np.zeros(0, np.uint64))
        for words, places, counts in distinct_phrases(group):
            if words is not hashed[0]:
                hashed = words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            key = np.full(len(places), xxhash.xxh3_64_intdigest(lang.encode()), np.uint64)
            for i in range(places.shape[1]):
                key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + hashed[1][places[:, i]])
            yield lang, words, places, counts, key


def _candidates(texts: DataFrame, support: int) -> tuple[DataFrame, np.uint64]:
    """Keys of the phrases that are frequent in a shard of ``(lang, text)``, as ``repeated`` gives them."""
    local = 1 + (support - 1) // SHARDS
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, _, counts, key in _phrases_by_language(batch):
            # More than the local support need not be told apart.
            yield np.repeat(key, np.minimum(counts, local))

    return repeated(texts, hashes, expected=size * LONGEST // WORD_BYTES, least=local, shards=SHARDS)


def phrase_counts(docs: DataFrame, support: int) -> DataFrame:
    """``(lang, phrase, f)``: exact counts of all phrases found at least ``support`` times.

    Needs ``lang`` and ``text``; NULL counts as ``und`` and as empty. Phrases have one to three
    words, joined by spaces. The empty phrase stands for the number of words of a language,
    whatever it is. Repeated rows count as often as they come.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    found, low = _candidates(texts, support)
    known = bit_table(found)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[str, int] = {}
            for lang, words, places, counts, key in _phrases_by_language(batch):
                if places.shape[1] == 1:
                    total[lang] = total.get(lang, 0) + int(counts.sum())
                kept = np.flatnonzero(in_table(known, key >> low))
                spelt = pa.array(words, pa.binary())
                columns = [spelt.take(pa.array(places[kept, i])) for i in range(places.shape[1])]
                phrase = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.binary()))
                yield _rows(pa.array([lang] * len(kept), pa.string()), phrase, counts[kept])
            yield _rows(pa.array(total, pa.string()), pa.array([b""] * len(total), pa.binary()), np.array([*total.values()], np.int64))

    rows = texts.mapInArrow(counted, "lang string, phrase binary, f long")
    counts = rows.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return counts.where((F.col("f") >= support) | (F.length("phrase") == 0)).select("lang", F.col("phrase").cast("string").alias("phrase"), "f")


def _rows(lang: pa.Array, phrase: pa.Array, f: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, phrase, pa.array(f, pa.int64())], ["lang", "phrase", "f"])


def _words(first: Column | int, n: Column | int) -> Column:
    """``n`` words of a phrase from word ``first`` on, counted from 1."""
    return F.array_join(F.slice("words", first, n), " ")


def strongest(counts: DataFrame, covered: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of every language whose words stand together far more than by chance.

    Takes the table of ``phrase_counts``, which is read several times.

    A phrase of two or three words, found ``a`` times, is cut in two parts found ``l`` and ``r``
    times; it scores the lowest ``floor(1000000 * a * a / (l * r))`` of its cuts. A phrase that
    lies in a longer one is left out if the longer one has ``covered`` percent of its places.
    Returns ``(lang, rank, phrase, a, l, r, n, score)`` with ``n``, the words of the language.
    Ties go by ``a`` and by the bytes of the phrase. Without frequent phrases it is empty.
    """
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    counts = counts.where("phrase <> ''")
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    # Every cut asks for the counts of its two parts. The product of counts may pass 64 bits.
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _words(1, F.col("cut")).alias("first"), _words(F.col("cut") + 1, F.size("words")).alias("rest"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    score = F.expr("CAST(a AS DECIMAL(16,0)) * CAST(a AS DECIMAL(15,0)) * 1000000BD DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(18,0)))")
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))

    inner = phrases.where(F.size("words") == LONGEST).select(
        "lang", "f", F.explode(F.array(*[_words(i, LONGEST - 1) for i in (1, 2)])).alias("phrase")
    )
    longer = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    alone = lowest.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {covered} * a"))

    # The best of fixed parts of a language, then the best of these.
    columns = alone.select("lang", "phrase", "a", "low.l", "low.r", "low.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    deal = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = columns.withColumn("rank", F.row_number().over(Window.partitionBy("lang", deal).orderBy(*order))).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest collocations of every language of the corpus."""
    return strongest(staged(phrase_counts(read_documents(spark, base), support=10), "phrase-counts"))
