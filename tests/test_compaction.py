"""Merging small files of a stored table, also when a run stops half way."""

from __future__ import annotations

import os

import pytest

from reelstats.operators import compaction, versioned
from reelstats.plans import deliveries
from reelstats.sources.tables import RATINGS_SCHEMA
from tests.conftest import rows_of


def test_small_files_are_merged_without_losing_rows(spark, sf001, scratch, monkeypatch):
    store = os.path.join(scratch, "store")
    deliveries.store_ratings_by_month(spark, sf001, store)
    table = lambda: rows_of(compaction.read_rows(spark, store, RATINGS_SCHEMA))
    before, reader = table(), compaction.read_rows(spark, store, RATINGS_SCHEMA)
    merge = lambda: compaction.merge_small_files(spark, store, RATINGS_SCHEMA, target_bytes=20_000)
    with monkeypatch.context() as m:  # stopped when the merged files are written but not listed
        m.setattr(versioned, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            merge()
    assert table() == before

    report = merge().collect()
    assert any(r.files_before > r.files_after for r in report)
    assert table() == before == rows_of(reader)
    for r in compaction.partition_files(spark, store).collect():
        assert r.files <= -(-r.size // 20_000) + 1
    versions = versioned.committed_versions(spark, store)
    assert all(r.files_before == r.files_after for r in merge().collect())
    assert versioned.committed_versions(spark, store) == versions
