"""BPE encoding and decoding with a minimal acyclic transducer as lexicon.

The corpus' frequent words are compiled into an automaton that shares prefixes and suffixes.
Every transition carries a number of words; added up along a path they give the word's place in
sorted order, and with it the word's token ids. The automaton is a few flat arrays in one file
in the shared folder. Every task maps that file into memory instead of building its own table.

Words that the lexicon lacks are merged by the vocabulary's merge rules, exactly as in plain
BPE. They are merged together, as rows of a matrix of symbols: in each round every row joins
its leftmost pair of lowest rank, so all unfinished rows stay equally long. A long word, such as a
gene sequence, is merged by itself with a heap of its pairs, in little more than linear time.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from reelstats.llm.chunks import packed_ids, read_vocabulary, slices
from reelstats.llm.common import fresh_name, read_documents, staged
from reelstats.llm.files import map_file, write_file
from reelstats.runtime import join_uri, work_dir

NONE = np.iinfo(np.int64).max
# Bytes from which on a word is merged with a heap.
LONG_WORD = 200
TOKEN_TYPES = (pa.int64(), pa.binary(), pa.string(), pa.string())


def _byte_letters() -> list[str]:
    """The printable stand-in of every byte: itself where printable, else the next letter from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merger:
    """Encodes chunks by the merge rules of a word-level vocabulary."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        ids: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"]
        letters = _byte_letters()
        self.inner = np.array([ids.get(c, -1) for c in letters], np.int64)
        self.final = np.array([ids.get(c + end, -1) for c in letters], np.int64)
        pairs, joined = [], []
        for merge in model["merges"]:
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pairs.append((ids[a] << 32) | ids[b])
            joined.append(ids[a + b])
        keys = np.array(pairs, np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.joined = np.array(joined, np.int64)
        self.rank_of = {pair: rank for rank, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        split = vocabulary["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.names = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = (a << 32) | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of words that are already normalised and split."""
        out: list[bytes] = [b""] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            if len(w) < LONG_WORD:
                by_length.setdefault(len(w), []).append(i)
            else:
                out[i] = self._merge_long(w)
        for length, places in by_length.items():
            raw = np.frombuffer(b"".join(words[i] for i in places), np.uint8).reshape(-1, length)
            s = self.inner[raw]
            s[:, -1] = self.final[raw[:, -1]]
            rows = np.array(places)
            ranks = self._ranks(s[:, :-1], s[:, 1:])
            while len(rows):
                if s.shape[1] > 1:
                    at = ranks.argmin(1)
                    best = ranks[np.arange(len(rows)), at]
                    done = best == NONE
                else:
                    done = np.ones(len(rows), bool)
                packed = s[done].astype("<u4")
                for i, ids in zip(rows[done].tolist(), packed, strict=True):
                    out[i] = ids.tobytes()
                if done.all():
                    break
                if done.any():
                    s, rows, ranks, at, best = s[~done], rows[~done], ranks[~done], at[~done], best[~done]
                line, width = np.arange(len(rows)), s.shape[1]
                s[line, at] = self.joined[best]
                keep = np.arange(width) != (at + 1)[:, None]
                s = s[keep].reshape(len(rows), width - 1)
                keep = np.arange(width - 1) != at[:, None]
                ranks = ranks[keep].reshape(len(rows), width - 2)
                left, right = at > 0, at < width - 2
                ranks[line[left], at[left] - 1] = self._ranks(s[line[left], at[left] - 1], s[line[left], at[left]])
                ranks[line[right], at[right]] = self._ranks(s[line[right], at[right]], s[line[right], at[right] + 1])
        return out

    def _merge_long(self, word: bytes) -> bytes:
        """Packed ids of one word: its pairs wait in a heap by rank, then place."""
        raw = np.frombuffer(word, np.uint8)
        start = self.inner[raw]
        start[-1] = self.final[raw[-1]]
        ranks = self._ranks(start[:-1], start[1:])
        places = np.flatnonzero(ranks != NONE)
        heap = list(zip(ranks[places].tolist(), places.tolist(), strict=True))
        heapq.heapify(heap)
        ids: list[int | None] = [*start.tolist(), None]  # None: joined to the symbol before, or past the end
        before, after = list(range(-1, len(raw))), list(range(1, len(raw) + 2))

        def rank(i: int) -> int | None:
            a, b = ids[i], ids[after[i]]
            return None if a is None or b is None else self.rank_of.get((a << 32) | b)

        while heap:
            lowest, i = heapq.heappop(heap)
            if ids[i] is None or rank(i) != lowest:  # one of the two has been joined since
                continue
            gone = after[i]
            ids[i], ids[gone] = int(self.joined[lowest]), None
            after[i] = after[gone]
            before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and (new := rank(left)) is not None:
                    heapq.heappush(heap, (new, left))
        return np.array([x for x in ids if x is not None], "<u4").tobytes()

    def split(self, chunk: bytes) -> list[bytes | int]:
        """The words of a chunk after normalisation; special tokens as their ids."""
        if chunk.isascii() and b"<|" not in chunk:
            return self._plain(chunk.decode())
        text, parts, start = chunk.decode(), [], 0
        for m in self.special_pattern.finditer(text):
            parts += [*self._plain(text[start : m.start()]), self.special[m.group()]]
            start = m.end()
        return parts + self._plain(text[start:])

    def _plain(self, text: str) -> list[bytes]:
        if text.isascii():
            if text.isalpha():
                return [text.lower().encode()]
            return [w.encode() for w in self.words.findall(text.lower())]
        # Lower-casing letter by letter, since a whole word may change its last sigma otherwise.
        text = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
        return [w.encode() for w in self.words.findall(text)]

    def encode(self, chunks: list[bytes]) -> list[bytes]:
        """Packed ids of every chunk."""
        parts = [self.split(c) for c in chunks]
        distinct = list({p for own in parts for p in own if isinstance(p, bytes)})
        ids = dict(zip(distinct, self.merge(distinct), strict=True))
        return [b"".join(ids[p] if isinstance(p, bytes) else p.to_bytes(4, "little") for p in own) for own in parts]

    def decode(self, ids: bytes) -> str:
        """Token texts joined by blanks, as the vocabulary without a decoder gives them."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Lexicon:
    """A minimal acyclic automaton over byte strings that numbers its words in sorted order.

    State ``s`` owns the transitions ``first[s]`` to ``first[s + 1]``, sorted by byte. ``skip``
    counts the words that sort before those behind a transition. Equal tails are one state.
    """

    FIELDS = ("first", "label", "target", "skip", "final", "starts", "ids")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.__dict__.update(arrays)
        state = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        self.keys = state * 256 + self.label

    @classmethod
    def build(cls, words: dict[bytes, bytes]) -> Lexicon:
        """Compile words with their packed ids."""
        ordered = sorted(words)
        register: dict[tuple, int] = {}
        states: list[tuple] = []  # (final, ((label, target), ...))

        def close(state: list) -> int:
            key = (state[0], tuple(state[1]))
            if key not in register:
                register[key] = len(states)
                states.append(key)
            return register[key]

        path: list[list] = [[False, []]]
        last = b""
        for word in ordered:
            shared = len(os.path.commonprefix([last, word]))
            while len(path) > shared + 1:
                closed = path.pop()
                path[-1][1].append((last[len(path) - 1], close(closed)))
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            last = word
        while len(path) > 1:
            closed = path.pop()
            path[-1][1].append((last[len(path) - 1], close(closed)))
        root = close(path[0])
        count = [0] * len(states)
        first, label, target, skip = [0], [], [], []
        for number, (final, moves) in enumerate(states):  # targets come before their sources
            total = int(final)
            for byte, to in moves:
                label.append(byte)
                target.append(to)
                skip.append(total)
                total += count[to]
            count[number] = total
            first.append(len(label))
        packed = [words[w] for w in ordered]
        as_int = lambda x: np.array(x, np.int64)
        return cls(
            {
                "first": as_int(first),
                "label": as_int(label),
                "target": as_int(target),
                "skip": as_int(skip),
                "final": as_int([s[0] for s in states] + [root]),  # the root's number comes last
                "starts": np.concatenate([[0], np.cumsum(as_int([len(p) // 4 for p in packed]))]),
                "ids": np.frombuffer(b"".join(packed), "<u4").astype(np.int64),
            }
        )

    def dump(self) -> bytes:
        """All arrays in one block: seven lengths, then the numbers."""
        arrays = [getattr(self, f) for f in self.FIELDS]
        return b"".join(x.astype("<i8").tobytes() for x in [np.array([len(a) for a in arrays]), *arrays])

    @classmethod
    def load(cls, block: pa.Buffer) -> Lexicon:
        """Arrays over a block without copying it."""
        numbers = np.frombuffer(block, "<i8")
        ends = len(cls.FIELDS) + np.cumsum(numbers[: len(cls.FIELDS)])
        return cls(dict(zip(cls.FIELDS, np.split(numbers[: ends[-1]], [len(cls.FIELDS), *ends[:-1]])[1:], strict=True)))

    def places(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, -1 if it is not in the lexicon; all words take a step at a time."""
        size = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        begin = np.cumsum(size) - size
        state = np.full(len(words), self.final[-1])
        place = np.zeros(len(words), np.int64)
        open_rows = np.arange(len(words))
        step = 0
        while len(open_rows) and len(self.keys):
            open_rows = open_rows[size[open_rows] > step]
            key = state[open_rows] * 256 + data[begin[open_rows] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            state[open_rows[~known]] = -1
            open_rows, at = open_rows[known], at[known]
            place[open_rows] += self.skip[at]
            state[open_rows] = self.target[at]
            step += 1
        return np.where((state >= 0) & (self.final[state] == 1) & (size > 0), place, -1)

    def packed(self, place: int) -> bytes:
        return self.ids[self.starts[place] : self.starts[place + 1]].astype("<u4").tobytes()


def frequent_chunks(docs: DataFrame, one_in: int) -> list[bytes]:
    """Distinct chunks of ``text`` that make up at least one ``one_in``-th of all chunks.

    There can be no more than ``one_in`` of them, whatever the size of the corpus. Tasks count
    before anything is shuffled; the row without a chunk carries the total.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        total = 0

        def flushed() -> pa.RecordBatch:
            words = [None, *counts]
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array([total, *counts.values()], pa.int64())], ["chunk", "n"]
            )

        for batch in batches:
            for run in slices(batch.column(0).to_pylist()):
                for text in run:
                    chunks = text.split()
                    total += len(chunks)
                    counts.update(chunks)
                if len(counts) > 500_000:
                    yield flushed()
                    counts, total = Counter(), 0
        yield flushed()

    counts = docs.select("text").mapInArrow(counted, "chunk binary, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
    counts = staged(counts.where("chunk IS NULL OR n > 1"), "chunk-counts")
    total = counts.where("chunk IS NULL").first()
    least = max(2, (total.n if total else 0) / one_in)
    return [bytes(r.chunk) for r in counts.where((F.col("n") >= least) & F.col("chunk").isNotNull()).collect()]


def encode_texts(docs: DataFrame, vocabulary_path: str, one_in: int = 100_000, memo: int = 600_000) -> DataFrame:
    """Add the token ids of every whole text to ``docs`` (needs ``text``).

    Adds ``tokens``, a struct ``(n, ids, ids_sha256, decoded_sha256)``: ``ids`` are packed
    little-endian unsigned 32-bit integers, the digests cover them and the decoded text. NULL
    counts as empty text, which has no ids. The lexicon holds the corpus' chunks of at least
    one ``one_in``-th of all; a task remembers up to ``memo`` chunks it has already encoded.
    """
    merger = Merger(read_vocabulary(vocabulary_path))
    common = frequent_chunks(docs, one_in)
    lexicon = Lexicon.build(dict(zip(common, merger.encode(common), strict=True)))
    place = join_uri(work_dir(docs.sparkSession, "lexicon"), "words.bin")
    write_file(place, [lexicon.dump()])
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(read_vocabulary(vocabulary_path)))
    name = fresh_name(docs, "tokens")
    at = docs.columns.index("text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, words = Merger(pickle.loads(shared.value)), Lexicon.load(map_file(place))
        known: dict[bytes, bytes] = {}

        def encode(chunks: list[bytes]) -> list[bytes]:
            places = words.places(chunks).tolist()
            unseen = iter(merger.encode([c for c, p in zip(chunks, places, strict=True) if p < 0]))
            return [words.packed(p) if p >= 0 else next(unseen) for p in places]

        for batch in batches:
            start = 0
            for run in slices(batch.column(at).to_pylist()):
                if len(known) > memo:
                    known.clear()
                rows = []
                for ids in packed_ids(run, known, encode):
                    text = merger.decode(ids).encode()
                    rows.append((len(ids) // 4, ids, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TOKEN_TYPES, strict=True)]
                tokens = pa.StructArray.from_arrays(columns, ["n", "ids", "ids_sha256", "decoded_sha256"])
                part = batch.slice(start, len(run))
                yield pa.RecordBatch.from_arrays([*part.columns, tokens], [*part.schema.names, name])
                start += len(run)

    kind = "struct<n:bigint,ids:binary,ids_sha256:string,decoded_sha256:string>"
    return docs.mapInArrow(encoded, StructType([*docs.schema.fields, StructField(name, _parse_datatype_string(kind))]))


def encoded_documents(spark: SparkSession, base: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = encode_texts(read_documents(spark, base).select("doc_id", "text"), path)
    return tokens.select("doc_id", F.col("tokens.n").alias("n_tokens"), "tokens.ids_sha256", "tokens.decoded_sha256")
