"""Language identification in two steps: family first, then the languages within it.

A text is described by the shares of its hashed letter triples. Linear support vector
machines, one for each pair of classes, vote: first between language families, then between
the languages of the winning family, which have most in common and need their own borders.

The machines are trained on the Spark driver from a bounded sample of labelled texts. All
texts are then scored in whole, batch by batch, with array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from reelstats.llm.chunks import slices
from reelstats.llm.common import fresh_name, id_hash, read_documents

TRIPLES = 4096
UNKNOWN = "und"

# ISO 639-1 codes of widely used languages by family; any other code is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af",
    "romance": "fr es pt it ro ca gl",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
    "indic": "hi bn mr gu pa ur ne",
    "turkic": "tr az kk uz",
    "uralic": "fi et hu",
    "semitic": "ar he mt",
}


def family_of(lang: str) -> str:
    """The family of a language code, regional suffix ignored."""
    code = lang.lower().replace("_", "-").split("-")[0]
    return next((f for f, codes in FAMILIES.items() if code in codes.split()), code)


def _letters() -> np.ndarray:
    """Bytes as they count: letters and bytes beyond ASCII as they are, all else as one blank."""
    return np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint32)


def triple_shares(texts: list[bytes]) -> np.ndarray:
    """One row per text: the share of each hashed triple of neighbouring bytes, blanks at the ends."""
    joined = np.frombuffer(b"  " + b"  ".join(t.lower() for t in texts) + b"  ", np.uint8)
    b = _letters()[joined]
    hashed = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    length = np.array([len(t) + 2 for t in texts])
    row = np.repeat(np.arange(len(texts)), length)
    some = (b[:-2] != 0x20) | (b[1:-1] != 0x20) | (b[2:] != 0x20)
    cells = (row * TRIPLES + hashed[: len(row)])[some[: len(row)]]
    counts = np.bincount(cells, minlength=len(texts) * TRIPLES).reshape(len(texts), TRIPLES)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


# A text as the triples it has, as numbers from 0 to TRIPLES - 1, and their shares.
Shares = tuple[np.ndarray, np.ndarray]


def train_machine(x: list[Shares], y: np.ndarray, cost: float = 10.0, seed: int = 5) -> np.ndarray:
    """A linear support vector machine for labels -1 and 1, by dual coordinate descent; the bias comes last."""
    order = np.random.default_rng(seed)
    weights, alpha = np.zeros(TRIPLES + 1), np.zeros(len(x))
    norms = np.array([shares @ shares + 1 for _, shares in x])
    # Both classes weigh the same, however many examples each has.
    most = cost * len(y) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum()))
    for _ in range(30):
        moved = 0.0
        for i in order.permutation(len(x)):
            at, shares = x[i]
            margin = y[i] * (shares @ weights[at] + weights[-1])
            new = min(max(alpha[i] - (margin - 1) / norms[i], 0.0), most[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                weights[at] += step * shares
                weights[-1] += step
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


class Hierarchy:
    """Family and language machines; every one says which of two classes is likelier."""

    def __init__(self, x: list[Shares], langs: list[str]):
        self.scale = 1 / max(np.mean([np.sqrt(shares @ shares) for _, shares in x]), 1e-12)
        x = [(at, shares * self.scale) for at, shares in x]
        self.langs = sorted(set(langs))
        families = [family_of(name) for name in langs]
        self.families = sorted(set(families))
        self.machines: dict[tuple[str, str], np.ndarray] = {}
        self._fit(x, np.array(families), self.families)
        for family in self.families:
            self._fit(x, np.array(langs), self.members(family))

    def members(self, family: str) -> list[str]:
        return [name for name in self.langs if family_of(name) == family]

    def _with_bias(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([x * self.scale, np.ones((len(x), 1))])

    def _fit(self, x: list[Shares], names: np.ndarray, classes: list[str]) -> None:
        for a, b in combinations(classes, 2):
            own = np.flatnonzero((names == a) | (names == b))
            self.machines[a, b] = train_machine([x[i] for i in own], np.where(names[own] == a, 1.0, -1.0))

    def _vote(self, x: np.ndarray, classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The class with most votes, ties by the sum of margins, and the chance of its closest duel."""
        votes, worst = np.zeros((len(x), len(classes))), np.ones((len(x), len(classes)))
        for (i, a), (j, b) in combinations(enumerate(classes), 2):
            chance = 1 / (1 + np.exp(-np.clip(2 * (x @ self.machines[a, b]), -30, 30)))
            for k, c in ((i, chance), (j, 1 - chance)):
                votes[:, k] += (c > 0.5) + 1e-3 * c
                worst[:, k] = np.minimum(worst[:, k], c)
        best = votes.argmax(1)
        return best, worst[np.arange(len(x)), best]

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score, the product of both steps' chances, of every row."""
        x = self._with_bias(x)
        family, score = self._vote(x, self.families)
        langs = np.empty(len(x), object)
        for i, name in enumerate(self.families):
            own = np.flatnonzero(family == i)
            if len(own):
                members = self.members(name)
                best, chance = self._vote(x[own], members)
                langs[own] = np.array(members, object)[best]
                score[own] *= chance
        return langs.tolist(), score


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_hierarchy(labelled: DataFrame, sample_documents: int = 2400) -> Hierarchy | None:
    """Train on rows with ``text`` and ``lang``; None if no row has both.

    About ``sample_documents`` rows are used, the same number from every language as far as
    it has them. A hash of the text picks them, so that reruns agree; a text that
    occurs often is used once.
    """
    usable = labelled.where(F.col("lang").isNotNull() & _has_letter(F.col("text"))).select("lang", "text")
    counts = {r.lang: r["count"] for r in labelled.where(F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    if not counts:
        return None
    each = max(2, sample_documents // len(counts))
    chances = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, each / n))])
    picked = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(chances, F.col("lang")) * 1_000_000)
    picked = picked.distinct()  # a text with a million copies is one row of the sample

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for run in slices(batch.column(1).to_pylist(), most_rows=500):
                # Few of the triples occur in a text, so only those are sent.
                shares = triple_shares(run).astype(np.float32)
                at = [np.flatnonzero(row).astype(np.uint16) for row in shares]
                found = [row[some].tobytes() for row, some in zip(shares, at, strict=True)]
                columns = [pa.array([some.tobytes() for some in at], pa.binary()), pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(run)), *columns], ["lang", "at", "x"])
                start += len(run)

    rows = picked.mapInArrow(described, "lang string, at binary, x binary").collect()
    if not rows:
        return None

    def in_full(row: Row) -> bytes:
        shares = np.zeros(TRIPLES, np.float32)
        shares[np.frombuffer(row.at, np.uint16)] = np.frombuffer(row.x, np.float32)
        return shares.tobytes()

    # One language after the other, so that few texts are held with all their triples.
    rows = [r for lang in sorted({r.lang for r in rows}) for r in sorted((r for r in rows if r.lang == lang), key=in_full)]
    x = [(np.frombuffer(r.at, np.uint16), np.frombuffer(r.x, np.float32).astype(np.float64)) for r in rows]
    return Hierarchy(x, [r.lang for r in rows])


def identify(docs: DataFrame, model: Hierarchy | None) -> tuple[DataFrame, str]:
    """Add a struct ``(lang, score)`` to every row; returns the table and the column's name.

    A text that is NULL or has no letter gets ``und`` with score 0, as do all without a model.
    """
    name = fresh_name(docs, "language")
    letters = fresh_name(docs, "has_letter")
    at = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for run in slices(batch.column(at).to_pylist(), most_rows=500):
                part = batch.slice(start, len(run))
                langs, score = model.predict(triple_shares(run)) if model else ([UNKNOWN] * len(run), np.zeros(len(run)))
                known = part.column(part.num_columns - 1).to_numpy(zero_copy_only=False)
                langs = [lang if k else UNKNOWN for lang, k in zip(langs, known, strict=True)]
                found = pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score * known)], ["lang", "score"])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], [*part.schema.names[:-1], name])
                start += len(run)

    kind = StructField(name, _parse_datatype_string("struct<lang:string,score:double>"))
    marked = docs.withColumn(letters, _has_letter(F.col("text")))
    return marked.mapInArrow(scored, StructType([*docs.schema.fields, kind])), name


def language_report(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is kept out of training."""
    docs = read_documents(spark, base)
    held_out = id_hash(F.col("doc_id")) % 3 == 1
    model = train_hierarchy(docs.where(~held_out))
    found, name = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col(f"{name}.lang").alias("lang_pred"), f"{name}.score")


def documents_with_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in some language; a missing ``lang`` is filled in. Columns stay the same."""
    found, name = identify(docs, train_hierarchy(docs))
    kept = found.where(F.col(f"{name}.lang") != UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", F.col(f"{name}.lang"))).select(*docs.columns)
