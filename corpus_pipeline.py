"""Prepare a text corpus for training, one stage after the other.

Each stage takes the session, the documents that its predecessor kept and the folder of the
tables, and returns the documents it keeps. The last one returns their token ids instead.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm.bpe import encode_texts
from reelstats.llm.common import read_documents, staged
from reelstats.llm.languages import documents_with_language
from reelstats.llm.mixing import resampled
from reelstats.llm.outliers import good_documents
from reelstats.llm.shingle_join import one_of_each

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents in no language and fill in missing language codes."""
    return documents_with_language(docs)


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of every group that has 80% of its runs of five words in common."""
    return one_of_each(docs, words=5, share=80)


def mixture(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat and sample the documents so that sources have their target weights."""
    return resampled(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode every document: its id, the number of tokens and the packed ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs.select("doc_id", "source", "text"), vocabulary).select("doc_id", "source", "tokens.n", "tokens.ids")


STAGES: list[tuple[str, Stage]] = [
    ("language", language),
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("mixture", mixture),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``; every result but the last is written first."""
    docs = read_documents(spark, base)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, base), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, base)
