"""Corpus operators against brute force, exact round trips and held-out labels, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelstats.llm import bpe, languages, licenses, mixing, neighbours, outliers, shingle_join, token_files, toxicity
from reelstats.llm.common import staged

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: copies, near copies, licence lines, symbols, odd characters and one very long text.
PROSE = " ".join(f"w{i % 83}x{i % 7} and the k{i}" for i in range(60))
TEXTS = [
    None,
    "",
    "  \n\t ",
    "12 345 !!",
    PROSE,
    PROSE,
    PROSE.replace("k30 ", "changed "),
    PROSE.upper(),
    "one two three",
    "One TWO three",
    "Released under the MIT License. See the GNU General Public-License; apache  license, CC-BY CC BY",
    "gnu general gnu general public license mit\nlicense",
    "line one\nline one\n\n \nline two\nline one",
    "a b c a b c a b c x a b c",
    "ΟΔΟΣ naïve é İstanbul K<|endoftext|>x <|startoftext|> it's 42 日本語 🙂\x1c\x85z",
    "$$$ ### |a| <b> " * 30,
    "you are a clown and an idiot idoit " * 3,
    " ".join(f"long{i % 5003} of" for i in range(60_000)),
]
DIGITS = str.maketrans("0123456789", "abcdefghij")
CLASHING = ("mix", "stats", "tokens", "language", "hits", "licences", "n", "key", "KEPT")


def documents(spark, texts):
    rows = [(None if i == 7 else i, t, (None, "en", "fr")[i % 3], (None, "b", "a", "é")[i % 4]) for i, t in enumerate(texts)]
    rows += rows[4:6]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumns({c: F.lit("own") for c in CLASHING})


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder of odd tables and one of empty tables."""
    out = {}
    vectors = [[1.0, 0.0, 0.0], [2.0, 0.0, 0.0], [1.0, 0.0, 0.0], [0.9, 0.3, 0.0], [0.0, 0.0, 0.0], None, [1.0, None, 0.0], [float("nan"), 1.0, 0.0], [0.0, 0.0, 5.0]]
    for name, texts, rows in (("odd", TEXTS, vectors), ("empty", [], [])):
        path = str(tmp_path_factory.mktemp(name))
        docs = documents(spark, texts) if texts else documents(spark, TEXTS).where("false")
        docs.write.parquet(f"{path}/documents.parquet")
        labels = [(16, 0, 1), (4, 1, 0), (None, 1, None)] if texts else []
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
        table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
        table.withColumn("label", F.lit(1)).write.parquet(f"{path}/embeddings.parquet")
        out[name] = path
    return out


def test_pipeline_runs_on_odd_and_empty_tables(spark, folders):
    docs = spark.read.parquet(f"{folders['odd']}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folders["odd"]).columns == docs.columns
    kept = corpus_pipeline.run(spark, folders["odd"]).collect()
    assert 4 in {r.doc_id for r in kept} and not {0, 1, 2, 3} & {r.doc_id for r in kept}
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0


def by_id(rows):
    return {r.doc_id: r for r in rows if r.doc_id is not None}


def test_licence_places_equal_a_plain_search(spark, folders):
    got = by_id(licenses.licence_report(spark, folders["odd"]).collect())
    upper = {c: c + 32 for c in range(65, 91)}
    for i, text in enumerate(TEXTS):
        if i == 7:
            continue
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(upper))
        places = [(k, p.label) for p in licenses.PHRASES for k in range(len(words)) if words[k : k + len(p.text.split())] == p.text.split()]
        starts = [k for k, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert tuple(got[i])[1:6] == want, text[:80]


def test_licence_notices_with_words_added_or_left_out_are_found(spark):
    """Notices in other wordings than the usual one, and texts that only share words with them."""
    texts = {
        "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "cc-by,cc-by-sa": "This page is licensed under a CC BY-SA 3.0 license",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted (subject to the "
        "limitations in the disclaimer below) provided that the following conditions are met",
        "": "Entry with or without fee is granted to any person, and the software may copy this file",
    }
    docs = spark.createDataFrame([(t,) for t in texts.values()], "text string")
    found = [{p.label for p in r.licences.places} for r in licenses.scan_licences(docs).collect()]
    assert found == [set(filter(None, labels.split(","))) for labels in texts]


def test_text_statistics_equal_plain_counts(spark, folders):
    got = by_id(outliers.quality_report(spark, folders["odd"]).collect())
    for i, text in enumerate(TEXTS):
        if i == 7:
            continue
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:6] == want, text[:80]
        assert got[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def brute_components(texts, words=4, share=85):
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_shingle_groups_equal_brute_force(spark, folders):
    rng = np.random.default_rng(1)
    texts = {i: t for i, t in enumerate(TEXTS) if i != 7}
    for i in range(100, 220):  # chains of near copies around the limit
        words = PROSE.split()[: rng.integers(5, 240)] if i % 4 == 0 else words.copy()
        words[rng.integers(len(words))] = f"new{i}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.join_similar(docs, words=4, share=85).collect()}
    assert got == brute_components(texts)


def test_shingle_groups_among_heavily_edited_copies(spark):
    """Copies edited so often that most link with none, some only with a copy of the same edits."""
    rng = np.random.default_rng(2)
    texts = {}
    for i in range(0, 300, 2):
        words = [f"w{k}" for k in range(150)]
        for at in rng.integers(0, 150, rng.integers(0, 14)):
            words[at] = f"v{rng.integers(40)}"
        del words[: rng.integers(0, 12)]
        texts[i] = " ".join(words)
        if i % 10 == 0:
            words[rng.integers(len(words))] = "again"
            texts[i + 1] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.join_similar(docs, words=4, share=85).collect()}
    want = brute_components(texts)
    assert got == want
    assert len({c for _, c in want.values()}) > 20


def test_pipeline_drops_copies_with_a_passage_replaced(spark):
    """Made-up copies that share between 70 and 95% of their runs of five words with the first text."""
    texts = {0: " ".join(f"w{k}" for k in range(204))}
    for i in range(1, 30):
        texts[i] = " ".join(f"v{i}x{k}" if 90 <= k < 90 + i else f"w{k}" for k in range(204))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = {i for i, (_, component) in brute_components(texts, words=5, share=80).items() if i == component}
    strict = {i for i, (_, component) in brute_components(texts, words=4, share=85).items() if i == component}
    assert {r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == want < strict


def test_tokens_equal_the_library(spark, folders):
    library = Tokenizer.from_file(VOCABULARY)
    encoded = by_id(bpe.encoded_documents(spark, folders["odd"]).collect())
    files = sorted(token_files.token_file_report(spark, folders["odd"]).collect(), key=lambda r: r.start)
    assert [r.start for r in files] == np.cumsum([0, *[r.n_tokens for r in files]])[:-1].tolist()
    known = [r.doc_id for r in files if r.doc_id is not None]
    assert known == sorted(known)
    for i, text in enumerate(TEXTS):
        if i == 7:
            continue
        ids = library.encode(text or "", add_special_tokens=False).ids
        data = np.array(ids, "<u4").tobytes()
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        assert tuple(encoded[i])[1:] == (len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256(decoded).hexdigest())
        assert zlib.crc32(data + b"\2\0\0\0") in {r.ids_crc32 for r in files if r.doc_id == i}


def test_automaton_numbers_exactly_its_words():
    words = {w.encode(): np.array([i, i + 1], "<u4").tobytes() for i, w in enumerate(["cat", "cats", "rat", "rats", "a", "é"])}
    lexicon = bpe.Lexicon.load(bpe.Lexicon.build(words).dump())
    asked = [*words, b"ca", b"catss", b"", b"z", b"at"]
    places = lexicon.places(asked)
    assert [lexicon.packed(p) if p >= 0 else None for p in places] == [*words.values(), *[None] * 5]
    assert len(lexicon.first) - 1 == 6  # "cat" and "rat" share all states behind their first letters


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(2).integers(0, 2**63, 5000, dtype=np.uint64)
    perfect, _ = token_files.PerfectHash.load(token_files.PerfectHash.build(keys).dump())
    assert sorted(perfect.slots(keys)) == list(range(5000))


def test_targets_fill_up_to_the_caps(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, None: 500}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, None: 3.0}
    targets, free, rest = {}, dict(sizes), 1.5 * sum(sizes.values())
    while free:  # share, cap, share again
        total = sum(weights[s] for s in free)
        over = {s for s in free if rest * weights[s] / total > 2 * free[s]}
        for s in over or set(free):
            targets[s] = 2.0 * free[s] if over else rest * weights[s] / total
        free = {s: n for s, n in free.items() if s not in targets}
        rest = 1.5 * sum(sizes.values()) - sum(targets.values())
    weight = F.element_at(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), (F.col("place") % 3 + 1).cast("int"))
    got = {r.source: r.target for r in mixing.source_targets(table, weight, 1.5, 2.0).collect()}
    assert got == pytest.approx(targets)


def test_sources_come_near_their_targets_and_reruns_agree(spark, sf01):
    one, two = (mixing.mixture(spark, sf01).collect() for _ in range(2))
    assert sorted(one) == sorted(two)
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "source").collect()}
    taken, target = defaultdict(int), {}
    for r in one:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)


def test_languages_and_toxic_texts_are_told_apart_on_held_out_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = languages.language_report(spark, sf01).where("held_out").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.toxicity_report(spark, sf01).join(labels, "doc_id")
    assert scored.where("toxic = 0 AND predicted = 1").count() <= 0.01 * scored.count()
    assert scored.where("toxic = 1 AND predicted = 1").count() >= 0.6 * scored.where("toxic = 1").count()


def test_terms_are_learned_behind_a_common_header_but_not_from_copies(spark):
    """Made-up texts: all start alike, ten toxic ones use one word, and a toxic text has ten near copies."""
    header = "posted by a member of the public forum"
    body = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(1, f"{header} {body(i)} blockhead".translate(DIGITS), i) for i in range(10)]
    rows += [(0, f"{header} {body(i)} friend".translate(DIGITS), i) for i in range(100, 200)]
    copied = f"copied {body(300)} {body(301)}".translate(DIGITS)
    rows += [(1, f"{'abcdefghij'[i]} {copied}", 300 + i) for i in range(10)]
    labelled = spark.createDataFrame(rows, "toxic long, text string, doc_id long")
    assert toxicity.learn_terms(labelled) == ["blockhead"]


def test_misspelled_terms_are_found_and_quotes_recognised():
    finder = toxicity.TermFinder(["idiot", "scum", "clown"])
    assert [finder.find(w) for w in ("idiot", "idiott", "idot", "ibiot", "idoit", "scum", "scam", "clow", "crowd")] == [1, 2, 2, 2, 0, 1, 0, 2, 0]
    counts = toxicity.hit_counts([b"you idiot", 'she said "you idiot" to him'.encode()], finder, {})
    assert counts.tolist() == [[1, 0, 0, 0], [0, 0, 1, 0]]


def test_automaton_finds_the_words_within_one_edit_of_a_term():
    """Made-up words over three letters, against the plain table of edit distances."""

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abc", k=draw.randint(1, 8)))
    terms = sorted({word() for _ in range(40)})
    finder = toxicity.TermFinder(terms)
    for w in {word() for _ in range(3000)}:
        close = any(len(t) >= 5 and distance(w, t) == 1 for t in terms)
        assert finder.find(w) == (1 if w in terms else 2 if close else 0), w


def test_embedding_links_equal_brute_force(spark, folders):
    rows = {r.vec_id: r for r in neighbours.neighbour_report(spark, folders["odd"]).collect()}
    assert [rows[i].n_links for i in range(9)] == [3, 3, 3, 3, 0, 0, 0, 0, 0]
    assert [rows[i].component_id for i in range(9)] == [0, 0, 0, 0, 4, 5, 6, 7, 8]
    assert neighbours.neighbour_report(spark, folders["empty"]).count() == 0
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 16))
    x[1000:1400] = x[0] + 0.05 * rng.normal(size=(400, 16))  # one large group
    x[2000:2200] = x[100:300] + 0.1 * rng.normal(size=(200, 16))
    x = x.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([r.n_links for r in sorted(neighbours.link_embeddings(table).collect())])
    assert (got <= true).all() and got.sum() >= 0.97 * true.sum()


def near_groups(unit, least=0.9):
    """The smallest row that each row reaches over links, by comparing all."""
    links = unit @ unit.T >= least
    low = np.arange(len(unit))
    while True:
        lower = np.where(links, low, len(low)).min(1)
        if (lower == low).all():
            return low
        low = lower


def test_embeddings_linked_through_others_form_one_group(spark):
    """Chains and stars whose vectors link only with some of their group, in every order of ids."""
    rng = np.random.default_rng(5)
    rows = []
    for g in range(40):
        plane = np.linalg.qr(rng.normal(size=(64, 6)))[0].T
        if g % 2:  # a chain: each links with the next one only
            rows += [np.cos(0.4 * k) * plane[0] + np.sin(0.4 * k) * plane[1] for k in range(6)]
        else:  # a star: all link with its centre only
            rows += [plane[0], *(np.cos(0.4) * plane[0] + np.sin(0.4) * p for p in plane[1:])]
    x = np.array(rows)[rng.permutation(len(rows))].astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    got = sorted(neighbours.link_embeddings(table).collect())
    assert [r.n_links for r in got] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()
    assert [r.component_id for r in got] == near_groups(unit).tolist()


def test_few_lost_links_among_many_lone_embeddings_are_noticed(spark):
    """Pairs split between clusters: one shard per search misses them, so it has to be repeated."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(6000, 32))
    x[:300] = x[300:600] + 0.4 * rng.normal(size=(300, 32))
    x[5000:5500] = x[5000]  # many exact copies
    x = x.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([r.n_links for r in sorted(neighbours.link_embeddings(table, probes=1).collect())])
    lone = np.r_[:5000, 5500:6000]
    assert (got <= true).all() and got[lone].sum() >= 0.95 * true[lone].sum()


def test_texts_full_of_licence_words_are_scanned_in_full(spark):
    """Long dependency lists, made up: one with the licence's full name, one with a single word of it."""
    docs = spark.createDataFrame([("MIT license, " * 100_000,), ("mit " * 200_000,)], "text string")
    places = F.col("licences.places")
    found = licenses.scan_licences(docs).select("licences.n_words", F.size(places), F.array_max(places)["start"])
    assert sorted(map(tuple, found.collect()), key=str) == [(200_000, 0, None), (200_000, 100_000, 199_998)]


def test_very_long_words_are_merged_as_the_library_does():
    merger = bpe.Merger(bpe.read_vocabulary(VOCABULARY))
    library = Tokenizer.from_file(VOCABULARY)
    rng = np.random.default_rng(5)
    words = ["a" * 1001, "".join(rng.choice(list("acgt"), 50_000)), "".join(rng.choice(list("etaoinshrdlu"), 20_000)), "é" * 300, "x" * 199, "the" * 67]
    for word, ids in zip(words, merger.merge([w.encode() for w in words]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids
    assert len(merger.merge([b"acgt" * 250_000])[0]) > 0


def test_vectors_of_different_lengths_do_not_link(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.01, 0.0]), (5, [0.0, 1.0]), (6, [])]
    found = neighbours.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6)]


def test_recall_is_unknown_without_links(spark):
    rows = [(i, [float(i == k) for k in range(4)]) for i in range(4)]
    found = neighbours.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.recall for r in found.collect()} == {None}


def test_a_text_with_many_copies_is_sampled_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(languages, "Hierarchy", lambda x, langs: seen.extend(langs))
    rows = [("some words", "en")] * 3000 + [(f"mots {i}", "fr") for i in range(5)]
    languages.train_hierarchy(spark.createDataFrame(rows, "text string, lang string"), sample_documents=100_000)
    assert Counter(seen) == {"en": 1, "fr": 5}


def test_a_sampled_text_takes_no_more_room_than_its_letters(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(languages, "Hierarchy", lambda x, langs: seen.extend(x))
    languages.train_hierarchy(spark.createDataFrame([("some words", "en"), ("des mots", "fr")], "text string, lang string"))
    assert len(seen) == 2
    assert all(np.size(x) <= 2 * len("  some words  ") for x in seen)


def test_near_duplicates_need_less_room_than_their_texts(spark, monkeypatch):
    rng = random.Random(5)
    texts = []
    for _ in range(40):  # made-up texts, each with a copy that has some words replaced
        words = [f"w{rng.randrange(900)}" for _ in range(3000)]
        texts += [" ".join(words), " ".join(words[:-60] + [f"x{rng.randrange(900)}" for _ in range(60)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    written = {}

    def measured(df, label):
        table = staged(df, label)
        folder = table.staged_at.removeprefix("file:")
        written[label] = sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder))
        return table

    monkeypatch.setattr(shingle_join, "staged", measured)
    kept = shingle_join.one_of_each(docs, words=5, share=80)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 80, 2))
    assert max(written.values()) < sum(map(len, texts)), written


def test_block_keys_are_looked_at_for_few_texts_at_a_time(spark, monkeypatch):
    sizes, original = [], shingle_join.repeated

    def watched(rows, hashes, **options):
        for batch in rows.toArrow().combine_chunks().to_batches():
            sizes.extend(map(len, hashes(batch)))
        return original(rows, hashes, **options)

    monkeypatch.setattr(shingle_join, "repeated", watched)
    texts = spark.createDataFrame([(i, f"a text of its own {i}") for i in range(4000)], "doc_id long, text string")
    assert shingle_join.join_similar(texts, words=4, share=85).where("doc_id = component_id").count() == 4000
    assert 0 < max(sizes) <= sum(sizes) / 4 + 1
