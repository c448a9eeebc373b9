"""Ingestion straight from raw delivered text files."""

from __future__ import annotations

import os

from reelstats.streaming import deliveries as S


def _deliver(folder: str, name: str, text: str, at: int) -> None:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="latin-1") as out:
        out.write(text)
    os.utime(path, (at, at))


def test_text_deliveries_ingest_once(spark, scratch):
    # Made-up delivery files; the third re-sends the first two days later.
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    day1 = "UserID::MovieID::Rating::Timestamp\r\n1::10::4::1630000000\r\n1::10::4::1630000000\r\n\n2::11::x::1630000001\n"
    day2 = "3::12::5::1630100000\n1::10::2::1630000000\n4::13::3.0::1630100001"
    _deliver(landing, "ratings-20210827.dat", day1, 1630100000)
    _deliver(landing, "ratings-20210828.dat", day2, 1630200000)
    _deliver(landing, "ratings-20210827-resend.dat", day1, 1630300000)
    store, quarantine, checkpoint = (os.path.join(scratch, x) for x in ("store", "quarantine", "checkpoint"))
    S.ingest(spark, landing, store, quarantine, checkpoint, text=True)
    rows = sorted((r.userId, r.movieId, r.timestamp, r.rating) for r in S.read_store(spark, store).collect())
    assert rows == [(1, 10, 1630000000, 4.0), (3, 12, 1630100000, 5.0), (4, 13, 1630100001, 3.0)]
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["bad_rating", "bad_rating", "blank", "blank", "header", "header"]
    S.ingest(spark, landing, store, quarantine, checkpoint, text=True)
    assert S.read_store(spark, store).count() == 3
