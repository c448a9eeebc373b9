"""Strict field parsing of delivered text, catalogue text normalisation and profile checks."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F
from reelstats.operators.deliveries import classify_rating_lines
from reelstats.plans.quality import enriched_table
from reelstats.sources.delimited import parse_movie_lines, parse_rating_lines
from reelstats.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, USERS_SCHEMA


def test_rating_lines_parse_strictly(spark):
    lines = [
        (1, "1::10::4::100"),
        (2, "2::10::x::101"),
        (3, "3::10"),
        (4, "4::10::5::102::extra"),
        (5, "5::10::::103"),
        (6, "99999999999999999999::10::3::104"),
        (7, " 6::10::3.5::105"),
        (8, "7::10::NaN::106"),
        (9, "UserID::MovieID::Rating::Timestamp"),
        (10, ""),
        (11, "\r"),
        (12, "8,10,4,107"),
        (13, "9::10::4::108\r"),
        (14, "9::10::4::108   "),
        (15, "9::10::4.5::108\r\r"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    got = {r.line_id: (r.userId, r.movieId, r.rating, r.timestamp) for r in parse_rating_lines(df).collect()}
    assert 10 not in got and 11 not in got
    assert got[1] == (1, 10, 4.0, 100)
    assert got[2] == (2, 10, None, 101)
    assert got[3] == (3, 10, None, None)
    assert got[4] == (4, 10, 5.0, 102)
    assert got[5] == (5, 10, None, 103)
    assert got[6] == (None, 10, 3.0, 104)
    assert got[7] == (None, 10, 3.5, 105)
    assert got[8][0] == 7 and math.isnan(got[8][2])
    assert got[9] == (None, None, None, None)
    assert got[12] == (None, None, None, None)
    assert got[13] == (9, 10, 4.0, 108)
    assert got[14] == (9, 10, 4.0, None)
    assert got[15] == (9, 10, 4.5, None)


def test_movie_lines_decode_latin1_and_split_from_the_left(spark):
    raw = [
        (1, b"1::Alpha: Part II (1990)::A"),
        (2, b"3::Caf\xe9 (1992)::B"),
        (3, b'4::"Quoted" Night (1993)::C'),
        (4, b"5::Ends:::D"),
        (5, b"MovieID::Title::Genres"),
        (6, b"6::No genres"),
        (7, b"\r"),
        (8, "7::Niño::C".encode("utf-8")),
    ]
    df = spark.createDataFrame(raw, "line_id bigint, raw binary")
    got = {r.line_id: (r.movieId, r.title, r.genres) for r in parse_movie_lines(df).collect()}
    assert got[1] == (1, "Alpha: Part II (1990)", "A")
    assert got[2] == (3, "Café (1992)", "B")
    assert got[3] == (4, '"Quoted" Night (1993)', "C")
    assert got[4] == (5, "Ends", ":D")
    assert got[5] == (None, "Title", "Genres")
    assert got[6] == (6, "No genres", None)
    assert 7 not in got
    assert got[8] == (7, "7::Niño::C".encode("utf-8").decode("latin-1").split("::")[1], "C")


def test_delivered_line_reasons(spark):
    at = datetime(2021, 12, 1, tzinfo=timezone.utc)
    now = int(at.timestamp())
    lines = [
        (1, "", "blank"),
        (2, "   ", "blank"),
        (3, "userid::movieid::rating::timestamp", "header"),
        (4, "1::2::3", "field_count"),
        (5, "1::2::3::4::5", "field_count"),
        (6, "x::2::3::1600000000", "bad_user"),
        (7, "1234567890123456789::2::3::1600000000", "bad_user"),
        (8, "1:: 2::3::1600000000", "bad_movie"),
        (9, "1::2::3.5::1600000000", "bad_rating"),
        (10, "1::2::6::1600000000", "bad_rating"),
        (11, "1::2::4.0::1400000000", "bad_timestamp"),
        (12, f"1::2::4::{now + 1}", "bad_timestamp"),
        (13, "1::2::4::1600000000000", "bad_timestamp"),
        (14, "1::2::5.0::1600000000\r", None),
        (15, f"1::2::1::{now}", None),
        (16, "1::2::4::1600000000 ", "bad_timestamp"),
    ]
    df = spark.createDataFrame(
        [(i, "f", i, at, text) for i, text, _ in lines],
        "line_id bigint, file string, line_no int, received_at timestamp, line string",
    )
    got = {r.line_id: (r.status, r.reason, r.rating) for r in classify_rating_lines(df).collect()}
    for i, _, reason in lines:
        assert got[i][1] == reason, (i, got[i])
        assert got[i][0] == ("accepted" if reason is None else "rejected")
    assert got[14][2] == 5.0


def test_enriched_table_keeps_every_rating_and_one_movie_row(spark):
    ratings = spark.createDataFrame(
        [(1, 10, 4.0, 1), (1, 10, 4.0, 1), (2, 99, 3.0, 2), (None, 10, 1.0, 3)], RATINGS_SCHEMA
    )
    movies = spark.createDataFrame(
        [(10, "Zed (2000)", "Drama"), (10, "Alpha, The (1999)", "comedy|Drama")], MOVIES_SCHEMA
    )
    users = spark.createDataFrame([(1, " m", 7, 3, "12345-6789")], USERS_SCHEMA)
    rows = enriched_table(ratings, users, movies).orderBy("timestamp").collect()
    assert len(rows) == 4
    assert (rows[0].gender, rows[0].age_band, rows[0].occupation, rows[0].zip5) == ("M", None, 3, "12345")
    assert (rows[0].name, rows[0].release_year, rows[0].genres) == ("The Alpha", 1999, ["Comedy", "Drama"])
    assert rows[2].name is None and rows[2].genres is None
    assert rows[3].gender is None and rows[3].name == "The Alpha"


def test_uniform_hash_ignores_partitioning(spark, sf001):
    from reelstats.plans.loading import sample_rows

    a = sample_rows(spark, sf001, 0.2, 7)
    b = sample_rows(spark, sf001, 0.2, 7)
    c = spark.read.parquet(f"{sf001}/ratings.parquet").repartition(13).where(F.lit(True))
    from reelstats.operators.ranking import hash_sample

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(a) == rows(b) == rows(hash_sample(c, 0.2, 7))


def test_load_movie_lines_matches_python_parse(spark, data_root):
    import re

    import pandas as pd

    from reelstats.plans.loading import load_movie_lines

    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        raw = pd.read_parquet(f"{base}/movie_lines.parquet")
        expected = {}
        for line_id, data in zip(raw.line_id, raw.raw):
            text = bytes(data).decode("latin-1")
            if text.endswith("\r"):
                text = text[:-1]
            if text == "":
                continue
            fields = text.split("::")
            movie = int(fields[0]) if re.fullmatch(r"[+-]?[0-9]+", fields[0]) and abs(int(fields[0])) < 2**63 else None
            expected[int(line_id)] = (
                movie,
                fields[1] if len(fields) > 1 else None,
                fields[2] if len(fields) > 2 else None,
            )
        got = {r.line_id: (r.movieId, r.title, r.genres) for r in load_movie_lines(spark, base).collect()}
        assert got == expected


def test_a_delivered_line_is_split_once_for_all_columns(spark):
    schema = "line_id long, file string, line_no int, received_at timestamp, line string"
    plan = classify_rating_lines(spark.createDataFrame([], schema))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
