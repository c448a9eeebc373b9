"""Toxicity scores from a learned lexicon, its misspellings and the words around each hit.

The lexicon holds words that labelled toxic texts share and clean ones hardly use. It is kept
as a trie. A Levenshtein automaton for one edit runs along the trie, so a word is compared with
all terms at once and given up as soon as none can match. The states met on the way are kept,
and after a while a word costs one look-up per letter.

A hit inside quotation marks reports somebody else's words; one outside them is abuse. The two
kinds are counted separately, for exact terms and for misspelled ones, and a logistic model
fitted on labelled texts turns the counts into a score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from reelstats.llm.chunks import missing_chunks, slices
from reelstats.llm.common import fresh_name, id_hash, read_documents, staged
from reelstats.sources.tables import table_path

LETTERS = re.compile(r"[^\W\d_]+")
OPENING, CLOSING = tuple("\"“„«‘"), tuple("\"”“»’")
WINDOW = 8
KINDS = 4  # exact, misspelled, exact in quotes, misspelled in quotes
MEMO = 600_000


def words_of(chunk: bytes) -> list[str]:
    """The runs of letters in a chunk, in lower case."""
    return LETTERS.findall(chunk.decode("utf-8", "replace").lower())


class TermFinder:
    """A Levenshtein automaton for one edit intersected with a trie of terms.

    A state is the set of trie nodes within reach, each with its number of edits. Terms of
    fewer than ``least_length`` letters only match exactly, since one edit turns them into
    too many other words.
    """

    def __init__(self, terms: list[str], least_length: int = 5):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}  # node of a whole term: edits it allows
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = int(len(term) >= least_length)
        self.numbers: dict[tuple, int] = {}
        self.states: list[dict[int, int]] = []
        self.moves: dict[tuple[int, str], int] = {}
        self.accepts: list[int] = []
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """Number of the state; a letter missing from the word may be skipped in the trie."""
        for node, edits in list(reached.items()):
            if edits == 0:
                for child in self.children[node].values():
                    reached.setdefault(child, 1)
        key = tuple(sorted(reached.items()))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(reached)
            fits = [e for node, e in reached.items() if node in self.ends and e <= self.ends[node]]
            self.accepts.append(min(fits) + 1 if fits else 0)
        return self.numbers[key]

    def _move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[state].items():
            child = self.children[node].get(letter)
            if child is not None:
                reached[child] = min(edits, reached.get(child, 1))
            if edits == 0:
                reached.setdefault(node, 1)
                for other in self.children[node].values():
                    reached.setdefault(other, 1)
        return self._state(reached)

    def find(self, word: str) -> int:
        """0 if no term matches, 1 for an exact match, 2 for one with an edit."""
        state = self.start
        for letter in word:
            move = (state, letter)
            if move not in self.moves:
                self.moves[move] = self._move(state, letter)
            state = self.moves[move]
            if not self.states[state]:
                return 0
        return self.accepts[state]


def _quoted(chunks: list[str], at: int) -> bool:
    before, after = chunks[max(0, at - WINDOW) : at + 1], chunks[at : at + WINDOW + 1]
    return any(c.startswith(OPENING) for c in before) and any(c.rstrip(".,;:!?").endswith(CLOSING) for c in after)


def hit_counts(texts: list[bytes], finder: TermFinder, known: dict[bytes, int]) -> np.ndarray:
    """Hits of every kind in every text; ``known`` remembers chunks already looked at."""
    for chunk in missing_chunks(texts, known):
        kinds = [k for k in map(finder.find, words_of(chunk)) if k]
        known[chunk] = min(kinds, default=0)
    counts = np.zeros((len(texts), KINDS))
    for row, text in enumerate(texts):
        chunks = text.split()
        kinds = list(map(known.__getitem__, chunks))
        if any(kinds):
            words = [c.decode("utf-8", "replace") for c in chunks]
            for at, kind in enumerate(kinds):
                if kind:
                    counts[row, kind - 1 + 2 * _quoted(words, at)] += 1
    return counts


def word_places(text: bytes) -> list[tuple[str, int, int]]:
    """Every distinct word of a text with hashes of the two chunks before and after its first place.

    At either end of the text, where one side is missing, the next two chunks of the other take its place.
    """
    chunks = text.lower().split()
    first: dict[bytes, int] = {}
    for at, chunk in enumerate(chunks):
        first.setdefault(chunk, at)
    places: dict[str, tuple[str, int, int]] = {}
    for chunk, at in first.items():
        before = chunks[max(0, at - 2) : at] or chunks[at + 3 : at + 5]
        after = chunks[at + 1 : at + 3] or chunks[max(0, at - 4) : max(0, at - 2)]
        for word in words_of(chunk):
            if word not in places:
                places[word] = word, zlib.crc32(b" ".join(before)), zlib.crc32(b" ".join(after))
    return list(places.values())


def _placed(labelled: DataFrame, only: set[str] | None = None) -> DataFrame:
    """``(word, toxic, before, after)``: each word of each text, once for equal surroundings in a run of texts."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_pylist()
            start = 0
            for run in slices(batch.column(1).to_pylist(), most_rows=500):
                found = zip(run, toxic[start:], strict=False)
                rows = {(w, label, *sides) for text, label in found for w, *sides in word_places(text) if only is None or w in only}
                start += len(run)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["word", "toxic", "before", "after"])

    return labelled.select("toxic", "text").mapInArrow(listed, "word string, toxic long, before long, after long")


def learn_terms(labelled: DataFrame, least_places: int = 5, least_ratio: float = 20.0) -> list[str]:
    """Words far more frequent in toxic texts (``toxic`` = 1) than in clean ones.

    ``labelled`` has ``toxic`` and ``text``. A text counts a word once, and texts where the same
    words surround it count once together. So the copies of a text do not make all its words
    suspicious, nor does a header that many texts share. In toxic texts a word has to follow
    ``least_places`` different pairs of words and precede as many; an edit beside the word
    changes only one of the two, so edited copies do not pass either.
    """
    place = F.shiftleft("before", 31).bitwiseXOR(F.col("after")).alias("place")
    places = _placed(labelled).select("word", "toxic", place).distinct()
    counts = places.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    counts = staged(counts, "word-places")
    bad, good = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not bad:
        return []
    ratio = (F.col("bad") / bad) / ((F.col("good") + 0.5) / max(good, 1))
    likely = {r.word for r in counts.where((F.col("bad") >= least_places) & (ratio >= least_ratio)).select("word").collect()}
    sides = _placed(labelled.where("toxic = 1"), likely).groupBy("word")
    different = F.least(F.count_distinct("before"), F.count_distinct("after"))
    return sorted(r.word for r in sides.agg(different.alias("n")).where(F.col("n") >= least_places).collect())


def fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression with intercept by Newton steps."""
    x = np.hstack([np.log1p(x), np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def count_hits(docs: DataFrame, terms: list[str]) -> tuple[DataFrame, str]:
    """Add an array with the four hit counts of every whole ``text``; NULL counts as empty."""
    name = fresh_name(docs, "hits")
    at = docs.columns.index("text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, known = TermFinder(terms), {}
        for batch in batches:
            start = 0
            for run in slices(batch.column(at).to_pylist()):
                if len(known) > MEMO:
                    known.clear()
                part = batch.slice(start, len(run))
                hits = pa.array(list(hit_counts(run, finder, known)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*part.columns, hits], [*part.schema.names, name])
                start += len(run)

    field = StructField(name, _parse_datatype_string("array<double>"))
    return docs.mapInArrow(counted, StructType([*docs.schema.fields, field])), name


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_labels: int = 20_000) -> tuple[DataFrame, str]:
    """Add a toxicity score between 0 and 1 to every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``. About ``sample_labels`` of them, chosen by a hash
    of the id, teach the lexicon and the weights; without toxic labels every score is low.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    share = min(1.0, sample_labels / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    labelled = staged(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text"), "labelled-texts")
    terms = learn_terms(labelled)
    hits, name = count_hits(labelled, terms)
    rows = hits.groupBy("toxic", name).count().collect()
    x = np.array([r[name] for r in rows for _ in range(r["count"])]).reshape(-1, KINDS)
    y = np.array([float(r.toxic) for r in rows for _ in range(r["count"])])
    weights = fit_weights(x, y) if len(y) else np.array([1.0, 0.5, 0.5, 0.2, -2.0])
    scored, name = count_hits(docs, terms)
    total = sum((F.log1p(F.col(name)[i]) * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    return scored.withColumn(name, 1 / (1 + F.exp(-total))), name


def toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is kept out of training."""
    docs = read_documents(spark, base).select("doc_id", "text")
    labels = spark.read.parquet(table_path(base, "labels"))
    held_out = id_hash(F.col("doc_id")) % 5 == 0
    scored, name = score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col(name).alias("score"), (F.col(name) >= 0.5).cast("int").alias("predicted"))
