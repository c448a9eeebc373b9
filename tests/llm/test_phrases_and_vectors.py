"""Collocations, whitened embeddings and winnowing fingerprints against plain Python, odd rows included."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from reelstats.llm import collocations, shingle_join, whitening, winnowing

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made-up texts with common phrases, piece ends, odd characters and one very long text.
TEXTS = [
    None,
    "",
    " \t\n.;",
    "New York city. new YORK\tCity, new york city",
    "a a a a a a a a a a a a a",
    "É é naïve 日本語の文 \x1c x\x85y z " * 12,
    "one\ntwo\x0bthree\rfour",
    " ".join(f"w{i % 7} w{i % 5}" for i in range(400)),
    "long " + " ".join(f"v{i % 301} of the" for i in range(30_000)),
]


def documents(spark, texts):
    rows = [(i, t, (None, "en", "fr")[i % 3]) for i, t in enumerate(texts)]
    rows += rows[3:5] * 4  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs.withColumns({c: F.lit("own") for c in ("F", "phrase", "range", "at", "again", "marks", "words", "x")})


def plain_counts(rows):
    found = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(UPPER)):
            words = re.findall("[^\x20\x09]+", piece)
            found[lang or "und"][""] += len(words)
            for n in (1, 2, 3):
                found[lang or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    return found


def test_phrase_counts_are_exact(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 5000)  # so that texts run over the edges of blocks
    docs = documents(spark, TEXTS).repartition(5)
    got = {(r.lang, r.phrase): r.f for r in collocations.phrase_counts(docs, support=10).collect()}
    counts = plain_counts(docs.select("text", "lang").collect())
    assert got == {(lang, p): f for lang, c in counts.items() for p, f in c.items() if f >= 10 or p == ""}


def test_candidates_come_from_any_shard(spark):
    """Ten places spread evenly over many tasks are still found."""
    docs = spark.createDataFrame([(f"rare pair {i}", "en") for i in range(10)], "text string, lang string").repartition(10)
    got = {r.phrase: r.f for r in collocations.phrase_counts(docs, support=10).collect()}
    assert got == {"": 30, "rare": 10, "pair": 10, "rare pair": 10}


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3_000_000_007
    counts = [("", 9 * big), ("a", big), ("b", big + 5), ("c", big), ("a b", big - 1), ("b c", 20), ("a b c", 11), ("c a", 11), ("a c", 12)]
    rows = collocations.strongest(spark.createDataFrame([("en", *r) for r in counts], "lang string, phrase string, f long"), most=3)
    f = dict(counts)
    cut = lambda p, q: 1_000_000 * f[f"{p} {q}"] ** 2 // (f[p] * f[q])
    # "b c" mostly lies in "a b c", whose first cut scores lowest.
    assert [tuple(r) for r in rows.orderBy("rank").collect()] == [
        ("en", 1, "a b", big - 1, big, big + 5, 9 * big, cut("a", "b")),
        ("en", 2, "a c", 12, big, big, 9 * big, 0),
        ("en", 3, "a b c", 11, big, 20, 9 * big, min(cut("a", "b c"), cut("a b", "c"))),
    ]


def test_no_phrases_without_texts(spark):
    docs = documents(spark, TEXTS).where("false")
    assert collocations.strongest(collocations.phrase_counts(docs, support=10)).collect() == []


def vectors(spark, rows):
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    return table.withColumns({c: F.lit("own") for c in ("x", "copies", "n", "whitened")})


def test_whitening_fits_distinct_vectors(spark):
    data = np.random.default_rng(4).normal(size=(60, 5)).astype(np.float32) @ np.diag([5, 3, 2, 1, 0.5]).astype(np.float32)
    usable = [*data.tolist(), *[data[0].tolist()] * 200]  # one vector has most rows
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, []]
    x = np.floor(64 * np.array(usable)).astype(np.int64) + 1_000_000
    for weigh, fit in ((False, np.unique(x, axis=0)), (True, x)):
        got = whitening.whiten(vectors(spark, usable + odd), components=3, weigh_copies=weigh).orderBy("vec_id", "component").toPandas()
        n, total = len(fit), fit.sum(0)
        values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
        want = (x - total / n) @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1])
        assert list(got["vec_id"]) == [i for i in range(len(usable)) for _ in range(3)]
        assert set(got["n"]) == {n}
        assert (got["deviation"].to_numpy().reshape(-1, 3) == ((n * x - total) ** 2).sum(1)[:, None]).all()
        z = got["whitened"].to_numpy().reshape(-1, 3)
        assert np.allclose(np.abs(z), np.abs(want), atol=1e-8)
        assert np.allclose(np.sign(z * want).sum(0), np.sign((z * want).sum(0)) * len(z))  # one sign for all rows
        assert np.allclose(got["explained"][:3], values[:-4:-1] / values.sum())
        assert got["identity_error"].max() < 1e-9


def test_whitening_of_odd_tables(spark):
    assert whitening.whiten(vectors(spark, [[1.0]]).where("false")).collect() == []
    same = whitening.whiten(vectors(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.deviation, r.whitened, r.explained) for r in same] == [(0, None, None)] * 6
    # Lengths are fitted apart; a dimension that repeats another has no variance of its own.
    mixed = whitening.whiten(vectors(spark, [[1.0, 1.0], [3.0, 3.0], [5.0], [9.0]])).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component, r.n, None if r.whitened is None else round(abs(r.whitened), 6)) for r in mixed] == [
        (0, 1, 2, 1.0), (0, 2, 2, None), (1, 1, 2, 1.0), (1, 2, 2, None), (2, 1, 2, 1.0), (3, 1, 2, 1.0)
    ]
    # Entries so large that squares pass 64 bits.
    far = whitening.whiten(vectors(spark, [[2.0**50], [0.0]])).collect()
    assert [(r.deviation, round(abs(r.whitened), 6)) for r in far] == [(None, 1.0)] * 2


def plain_marks(text, hashes):
    """Places that the window rule keeps, given the hash of every run of bytes."""
    last = max(len(hashes) - winnowing.WINDOW, 0)
    windows = [range(s, min(s + winnowing.WINDOW, len(hashes))) for s in range(last + 1)] if hashes else []
    return sorted({min(w, key=lambda i: (hashes[i], -i)) for w in windows})


def test_marks_follow_the_window_rule(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "PART", 50)  # so that texts have several parts
    texts = ["", "é", "x" * 300, "ab" * 26, *[("line %d of a made-up text, " % i) * (i % 9) for i in range(20)]]
    runs = [[t.encode()[i : i + winnowing.RUN] for i in range(max(len(t.encode()) - winnowing.RUN + 1, min(len(t), 1)))] for t in texts]
    table = spark.createDataFrame([(t, [bytearray(r) for r in rs]) for t, rs in zip(texts, runs, strict=True)], "text string, runs array<binary>")
    got = table.select(
        "text", winnowing.written_out(winnowing.marks(F.col("text"))).alias("marks"), F.transform("runs", lambda r: F.hash(r)).alias("hashes")
    )
    for text, marks, hashes in got.collect():
        assert marks == " ".join(f"{hashes[i] & 0xFFFFFFFF:08x}:{i}" for i in plain_marks(text, hashes))


def test_shared_passages_share_marks(spark):
    """Any passage as long as a window with its runs leaves a common mark, wherever it stands."""
    passage = "".join(chr(97 + i * i % 23) for i in range(winnowing.WINDOW + winnowing.RUN - 1))
    rows = [("-" * i + passage + "+" * 40, "=" * 90 + passage + "*" * i) for i in range(30)]
    near = winnowing.likeness(winnowing.marks(F.col("a")), winnowing.marks(F.col("b")))
    assert all(r[0] > 0 for r in spark.createDataFrame(rows, "a string, b string").select(near).collect())


def test_fingerprints_of_edited_texts(spark):
    docs = documents(spark, TEXTS).dropDuplicates(["doc_id"]).repartition(3)
    rows = sorted(docs.select("doc_id", "text").collect(), reverse=True)
    got = {r.doc_id: r for r in winnowing.fingerprints(docs).collect()}
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0].fingerprint == got[1].fingerprint == "" and got[1].near_next == 1.0
    assert got[8].near_edited > 0.3 > got[8].near_next
    assert winnowing.fingerprints(docs.where("false")).collect() == []
    single = winnowing.fingerprints(docs.where("doc_id = 7")).collect()
    assert single[0].near_next == 1.0
    repeated = docs.where("doc_id = 3").select(F.lit(None).cast("long").alias("doc_id"), "text")
    assert [r.near_next for r in winnowing.fingerprints(repeated.union(repeated)).collect()] == [1.0, 1.0]


def test_equal_ids_do_not_lose_texts(spark):
    """Of two made-up texts with one id both stay; of near copies and repeated rows one does."""
    text = lambda tag: " ".join(f"{tag}{i}" for i in range(80))
    rows = [(1, text("a")), (1, text("b")), (2, text("b") + " end"), (3, text("c")), (3, text("c")), (4, None), (4, None), (None, text("a"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("own"))
    kept = shingle_join.one_of_each(docs, words=5, share=80).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:2]) for r in kept) == [(0, "a0"), (1, "a0"), (1, "b0"), (3, "c0"), (4, "")]
