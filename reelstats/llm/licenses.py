"""Licence scan: find licence phrases and notices in whole texts with a positional index.

The index holds short licence templates. Every template is entered under two words of its key
phrase, those of highest inverse document frequency among all templates, with their offsets. A
text is scanned once for those rare words. Each occurrence, less the word's offset in a template,
gives the place where that template would have to start. Places on which both words agree are
candidates. The key phrase must be there word for
word. The template's other words may each be moved by a few places, as added or missing words
move them, and the words that agree must carry enough of the template's weight.

All of this is arithmetic on the words of one row, so nothing is shuffled, and a text with
many notices costs no other row anything.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import fresh_name, read_documents

# Letters, digits and everything beyond ASCII make up a word. A-Z count as a-z; all other
# ASCII characters separate words.
_UPPER = "".join(map(chr, range(0x41, 0x5B)))
_BREAKS = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum())


@dataclass(frozen=True)
class Template:
    """A licence phrase or notice. ``key`` is the phrase in it that must match in full."""

    label: str
    text: str
    key: str = ""

    @property
    def is_phrase(self) -> bool:
        """A bare phrase, which has to match in full."""
        return not self.key


# Phrases that name a licence, with the label each one gives.
PHRASES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

# Opening words of common licence notices, with the phrases that identify each one.
NOTICES = (
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "and associated documentation files",
        "permission is hereby granted free of charge",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without "
        "fee is hereby granted",
        "with or without fee",
    ),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
)


def _places(words: list[str], phrase: list[str]) -> list[int]:
    return [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase]


def build_index(templates: tuple[Template, ...]) -> tuple[list[str], list[Column], Column]:
    """The rare words, two lists of postings ``(word, template, offset)`` and the templates, as columns.

    The first list has every template's rarest word, the second its next one. Both are in the
    phrase whose words must all match anyway; a phrase of one word has the same posting twice.
    """
    texts = [t.text.split() for t in templates]
    found_in = Counter(w for words in texts for w in set(words))
    idf = {w: math.log((1 + len(texts)) / n) for w, n in found_in.items()}
    postings: tuple[list, list] = ([], [])
    entries = []
    for number, (template, words) in enumerate(zip(templates, texts, strict=True)):
        phrase = (template.key or template.text).split()
        start = _places(words, phrase)[0]
        required = range(start, start + len(phrase))
        rarest = sorted(required, key=lambda i: (-idf[words[i]], -len(words[i]), i))
        for own, place in zip(postings, (rarest[0], rarest[:2][-1]), strict=True):
            own.append((words[place], number, place))
        total = sum(idf[w] for w in words)
        entries.append([(w, idf[w] / total, i in required) for i, w in enumerate(words)])
    posting_columns = [
        F.array(*[F.struct(F.lit(w).alias("word"), F.lit(t).alias("template"), F.lit(o).alias("offset")) for w, t, o in own])
        for own in postings
    ]
    template_column = F.array(
        *[
            F.struct(
                F.lit(t.label).alias("label"),
                F.lit(t.is_phrase).alias("phrase"),
                F.array(
                    *[F.struct(F.lit(w).alias("word"), F.lit(s).alias("share"), F.lit(r).alias("required")) for w, s, r in entry]
                ).alias("words"),
            )
            for t, entry in zip(templates, entries, strict=True)
        ]
    )
    return sorted({w for own in postings for w, _, _ in own}), posting_columns, template_column


def licence_words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; an empty array for NULL."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER + _BREAKS, _UPPER.lower() + " " * len(_BREAKS))
    return F.array_remove(F.split(plain, " "), "")


def scan_licences(
    docs: DataFrame,
    phrases: tuple[Template, ...] = PHRASES,
    notices: tuple[Template, ...] = NOTICES,
    least_share: float = 0.8,
    slack: int = 8,
) -> DataFrame:
    """Add licence findings to every row of ``docs`` (needs ``text``).

    Adds ``licences``, a struct of

    * ``n_words``: words in the text;
    * ``places``: one ``(start, label, phrase, share)`` per match, ``phrase`` telling whether
      a bare phrase matched, ``share`` the matched part of the template's weight. Words of a
      notice outside its key phrase may be up to ``slack`` places from where they belong.

    A NULL or empty text has no words and no places. Rows are never dropped or merged, so
    repeated rows get equal findings.
    """
    rare, postings, templates = build_index(phrases + notices)
    n_templates, longest = len(phrases + notices), max(len(t.text.split()) for t in phrases + notices)
    words, spots = fresh_name(docs, "licence_words"), fresh_name(docs, "licence_spots")
    spotted = docs.withColumn(words, licence_words(F.col("text"))).withColumn(
        spots,
        F.when(
            F.arrays_overlap(words, F.array(*map(F.lit, rare))),
            F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(rare), i))),
        ),
    )

    def places(own: Column) -> Column:
        """Where templates would start by one list of postings: start and template as one number each."""

        def of_word(spot: Column) -> Column:
            start = lambda p: spot.cast("long") - p["offset"] + longest
            return F.transform(F.filter(own, lambda p: p["word"] == F.get(words, spot)), lambda p: start(p) * n_templates + p["template"])

        return F.flatten(F.transform(spots, of_word))

    def compared(place: Column) -> Column:
        template = F.get(templates, (place % n_templates).cast("int"))
        start = (F.floor(place / n_templates) - longest).cast("int")
        at = lambda i: start + i
        in_place = lambda t, i: F.coalesce(F.get(words, at(i)) == t["word"], F.lit(False))

        def nearby(t: Column, i: Column) -> Column:
            first = F.greatest(at(i) - slack, F.lit(0))
            return F.array_contains(F.slice(words, first + 1, F.greatest(at(i) + slack + 1 - first, F.lit(0))), t["word"])

        missing = F.filter(template["words"], lambda t, i: t["required"] & ~in_place(t, i))
        agreeing = F.filter(template["words"], lambda t, i: t["required"] | nearby(t, i))
        return F.struct(
            start.cast("long").alias("start"),
            template["label"].alias("label"),
            template["phrase"].alias("phrase"),
            F.when(F.size(missing) > 0, 0.0)
            .otherwise(F.aggregate(agreeing, F.lit(0.0), lambda a, t: a + t["share"]))
            .alias("share"),
        )

    candidates = F.array_intersect(*map(places, postings))
    matched = F.filter(F.transform(candidates, compared), lambda m: m["share"] >= least_share)
    found = F.when(F.size(spots) > 0, matched)
    empty = F.array().cast("array<struct<start:bigint,label:string,phrase:boolean,share:double>>")
    return spotted.withColumn(
        "licences",
        F.struct(F.size(words).cast("long").alias("n_words"), F.coalesce(found, empty).alias("places")),
    ).drop(words, spots)


def licence_report(spark: SparkSession, base: str) -> DataFrame:
    """Licences named in every document: counts, first and last place, and labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` count the bare phrases only;
    ``labels`` also has those of the notices. ``score`` is the best match, 0 without one.
    """
    scanned = scan_licences(read_documents(spark, base).select("doc_id", "text"))
    places = F.col("licences.places")
    base_places = F.filter(places, lambda p: p["phrase"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")
    starts = F.transform(base_places, lambda p: p["start"])
    return scanned.select(
        "doc_id",
        F.col("licences.n_words").alias("n_words"),
        F.size(base_places).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base_places).alias("base_labels"),
        labels(places).alias("labels"),
        F.least(F.coalesce(F.array_max(F.transform(places, lambda p: p["share"])), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )
