"""The batch job: statistics, top three, publishing and its checks."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from reelstats.plans import basics, loading, publish
from reelstats.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, write_table
from tests.conftest import assert_matches_sql



@pytest.mark.parametrize(
    "name, sql",
    [
        ("movies_with_stats", publish.MOVIES_WITH_STATS_SQL),
        ("top_movies_per_user", publish.TOP_MOVIES_PER_USER_SQL),
        ("top_n_per_user", publish.TOP_FIVE_PER_USER_SQL),
        ("catalogue_preview", publish.CATALOGUE_PREVIEW_SQL),
        ("run_summary", publish.RUN_SUMMARY_SQL),
    ],
)
def test_matches_its_sql(spark, sf01, name, sql):
    assert_matches_sql(getattr(publish, name)(spark, sf01), sql, sf01)


def test_statistics_and_top_rows_of_a_few_ratings(spark):
    # Made-up films: one rated by three users, one by a single user, one by nobody.
    movies = spark.createDataFrame(
        [(310, "Glass Harbour (2003)", "Mystery"), (42, "Night Ferry (1988)", "Drama|War"), (7, "Salt (1971)", None)],
        MOVIES_SCHEMA,
    )
    ratings = spark.createDataFrame(
        [(81, 310, 1.0, 50), (82, 310, 2.0, 40), (83, 310, 3.0, 30), (82, 42, 2.0, 90)], RATINGS_SCHEMA
    )
    stats = {r.movieId: (r.max_rating, r.min_rating, r.avg_rating) for r in publish.movies_with_stats_of(ratings, movies).collect()}
    assert stats == {310: (3.0, 1.0, 2.0), 42: (2.0, 2.0, 2.0), 7: (None, None, None)}
    # User 82 rated both films alike: the smaller id comes first.
    top = {(r.userId, r.rank): r.movieId for r in publish.top_movies_per_user_of(ratings).collect()}
    assert top == {(81, 1): 310, (82, 1): 42, (82, 2): 310, (83, 1): 310}


def test_edge_cases(spark):
    nan = float("nan")
    ratings = spark.createDataFrame(
        [
            (1, 4, 5.0, 1), (1, 3, 5.0, 1), (1, 2, 5.0, 1), (1, 1, 5.0, 1),  # tie at the cut
            (2, 5, 5.0, 1), (2, 5, 4.0, 2), (2, 5, None, 3),  # NULL rating ranks last
            (3, 6, nan, 1), (3, 6, 5.0, 2), (3, 6, 4.0, 3),  # NaN ranks first
            (None, 9, 1.0, 1), (None, 9, 2.0, 1),  # NULL users form one group
            (4, 99, 3.0, 1),  # movie missing from the catalogue
        ],
        RATINGS_SCHEMA,
    )
    movies = spark.createDataFrame(
        [(5, "A", "x"), (5, "A", "x"), (6, "B", None), (7, "Unrated", "y"), (1, "C", None)], MOVIES_SCHEMA
    )
    top = publish.top_movies_per_user_of(ratings).collect()
    by_user = {}
    for r in top:
        by_user.setdefault(r.userId, []).append((r.rank, r.movieId, r.rating))
    assert sorted(by_user[1]) == [(1, 1, 5.0), (2, 2, 5.0), (3, 3, 5.0)]
    assert sorted(by_user[2])[2][2] is None
    assert str(sorted(by_user[3])[0][2]) == "nan"
    assert sorted(x[2] for x in by_user[None]) == [1.0, 2.0]
    assert by_user[4] == [(1, 99, 3.0)]
    mws = publish.movies_with_stats_of(ratings, movies).collect()
    assert len(mws) == 5
    five = [r for r in mws if r.movieId == 5]
    assert len(five) == 2 and all((r.max_rating, r.min_rating, r.avg_rating) == (5.0, 4.0, 4.5) for r in five)
    six = [r for r in mws if r.movieId == 6][0]
    assert str(six.max_rating) == "nan" and six.min_rating == 4.0 and str(six.avg_rating) == "nan"
    seven = [r for r in mws if r.movieId == 7][0]
    assert (seven.max_rating, seven.min_rating, seven.avg_rating) == (None, None, None)


def test_empty_inputs_give_empty_outputs(spark, scratch):
    ratings = spark.createDataFrame([], RATINGS_SCHEMA)
    movies = spark.createDataFrame([], MOVIES_SCHEMA)
    paths = publish.publish(ratings, movies, scratch)
    sizes = {r.table_name: r.n_rows for r in publish.published_sizes(spark, scratch).collect()}
    assert sizes == {"movies_with_stats": 0, "top_movies_per_user": 0, "ratings": 0, "movies": 0}
    assert spark.read.parquet(paths["movies_with_stats"]).columns[-3:] == ["max_rating", "min_rating", "avg_rating"]


def test_publish_writes_at_most_two_files_and_replaces(spark, sf001, scratch):
    publish.publish_tables_to(spark, sf001, scratch, max_files=2).collect()
    out = publish.publish_tables_to(spark, sf001, scratch, max_files=2)
    sizes = {r.table_name: r.n_rows for r in out.collect()}
    assert sizes["ratings"] == spark.read.parquet(os.path.join(sf001, "ratings.parquet")).count()
    for name in ("movies_with_stats", "top_movies_per_user", "ratings", "movies"):
        files = [f for f in os.listdir(os.path.join(scratch, name)) if f.endswith(".parquet")]
        assert 1 <= len(files) <= 2


def test_refuses_output_holding_an_input(spark, sf001, scratch):
    # The input lives where the published ratings folder would go, inside scratch.
    held = os.path.join(scratch, "ratings")
    spark.read.parquet(os.path.join(sf001, "ratings.parquet")).write.parquet(held)
    ratings = spark.read.parquet(held)
    movies = spark.read.parquet(os.path.join(sf001, "movies.parquet"))
    with pytest.raises(ValueError):
        publish.publish(ratings, movies, scratch)
    assert spark.read.parquet(held).count() > 0


@pytest.mark.parametrize("folder", ["plain", "with blank", "relative"])
def test_refuses_to_write_over_an_input_however_it_is_named(spark, scratch, folder):
    held = os.path.join(scratch, folder, "ratings.parquet")
    spark.createDataFrame([(1, 2, 3.0, 4)], RATINGS_SCHEMA).write.parquet(held)
    movies = spark.createDataFrame([], MOVIES_SCHEMA)
    ratings = spark.read.parquet(held)
    name = os.path.relpath(held) if folder == "relative" else held
    with pytest.raises(ValueError):
        write_table(ratings, name)
    with pytest.raises(ValueError):  # the folder that holds the input
        publish.publish(ratings, movies, os.path.dirname(name))
    assert spark.read.parquet(held).count() == 1


def test_reconcile_and_enrichment_checks(spark, sf001, scratch):
    publish.publish_tables_to(spark, sf001, scratch).collect()
    checks = {r.check_name: r.passed for r in publish.reconcile(spark, scratch).collect()}
    assert checks == {"users_preserved": True, "top_rows_bounded": True, "movies_preserved": True}
    tables = {n: spark.read.parquet(os.path.join(scratch, n)) for n in ("movies", "movies_with_stats")}
    r = publish.check_enrichment(tables["movies"], tables["movies_with_stats"]).collect()[0]
    assert (r.n_missing, r.n_extra) == (0, 0)
    damaged = tables["movies_with_stats"].where(F.col("movieId") != 1)
    r = publish.check_enrichment(tables["movies"], damaged).collect()[0]
    assert r.n_missing >= 1
    with pytest.raises(ValueError):
        publish.check_enrichment(tables["movies"], tables["movies_with_stats"].drop("avg_rating"))


def test_publishes_a_text_folder(spark, scratch):
    folder = os.path.join(scratch, "delivered")
    os.makedirs(folder)
    for name, text in (
        ("ratings.dat", "81::310::4::50\n82::310::2::40\n"),
        ("movies.dat", "310::Zürich: a \"Portrait\" (2003)::Drama\n7::Salt (1971)::\n"),  # made-up films
    ):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows = loading.publish_text_folder_to(spark, folder, os.path.join(scratch, "out")).collect()
    assert sorted(map(tuple, rows)) == [(7, "Salt (1971)", None, None, None, None), (310, 'Zürich: a "Portrait" (2003)', "Drama", 4.0, 2.0, 3.0)]
    with pytest.raises(ValueError):
        loading.publish_text_folder_to(spark, folder, folder)
    assert sorted(os.listdir(folder)) == ["movies.dat", "ratings.dat"]


def test_damaged_output_fails_reconciliation(spark, sf001, scratch):
    publish.publish_tables_to(spark, sf001, scratch).collect()
    top = spark.read.parquet(os.path.join(scratch, "top_movies_per_user"))
    victim = top.where(F.col("userId").isNotNull()).select("userId").first().userId
    damaged = os.path.join(scratch, "damaged_top")
    top.where(F.col("userId") != victim).write.parquet(damaged)
    spark.read.parquet(damaged).write.mode("overwrite").parquet(os.path.join(scratch, "top_movies_per_user"))
    checks = {r.check_name: r.passed for r in publish.reconcile(spark, scratch).collect()}
    assert checks["users_preserved"] is False


def test_plan_uses_group_limit_and_no_python(spark, sf01, capsys):
    capsys.readouterr()
    publish.top_movies_per_user(spark, sf01).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan
    basics.random_sample(spark, sf01).explain()
    assert "TakeOrderedAndProject" in capsys.readouterr().out


def test_partitioned_history_rewrites_only_present_months(spark, sf001, scratch, capsys):
    from reelstats.plans.quality import write_partitioned
    from reelstats.sources.tables import RATINGS_SCHEMA as SCHEMA

    path = os.path.join(scratch, "by_month")
    ratings = spark.read.schema(SCHEMA).parquet(os.path.join(sf001, "ratings.parquet"))
    write_partitioned(ratings, path)
    table = spark.read.parquet(path)
    before = table.groupBy("year", "month").count().collect()
    month = next(r for r in before if r.year is not None)
    # Rewrite one month with a single made-up row; every other month must stay as it was.
    second_day = int(datetime(month.year, month.month, 2, tzinfo=timezone.utc).timestamp())
    one_month = spark.createDataFrame([(7, 7, 4.0, second_day)], SCHEMA)
    write_partitioned(one_month, path)
    after = {(r.year, r.month): r["count"] for r in spark.read.parquet(path).groupBy("year", "month").count().collect()}
    expected = {(r.year, r.month): r["count"] for r in before}
    expected[(month.year, month.month)] = 1
    assert after == expected
    capsys.readouterr()
    spark.read.parquet(path).where((F.col("year") == month.year) & (F.col("month") == month.month)).explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_results_ignore_row_order_and_partitioning(spark, sf01):
    ratings = spark.read.schema(RATINGS_SCHEMA).parquet(os.path.join(sf01, "ratings.parquet"))
    movies = spark.read.schema(MOVIES_SCHEMA).parquet(os.path.join(sf01, "movies.parquet"))
    shuffled = ratings.repartition(13).orderBy(F.rand(3))
    single = ratings.coalesce(1)

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(publish.top_movies_per_user_of(shuffled)) == rows(publish.top_movies_per_user_of(single))
    stats = publish.movies_with_stats_of(shuffled, movies.repartition(5))
    assert rows(stats) == rows(publish.movies_with_stats_of(single, movies))
    finite = stats.where(~F.isnan("max_rating") & F.col("avg_rating").isNotNull())
    assert finite.where((F.col("min_rating") > F.col("avg_rating") + 1e-9) | (F.col("avg_rating") > F.col("max_rating") + 1e-9)).count() == 0


def test_few_files_keep_the_order_of_the_rows(spark, scratch):
    path = os.path.join(scratch, "few")
    write_table(spark.range(8000, numPartitions=8), path, max_files=2)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert 1 <= len(files) <= 2
    breaks = 0
    for name in files:
        ids = [r.id for r in spark.read.parquet(os.path.join(path, name)).collect()]
        breaks += sum(b != a + 1 for a, b in zip(ids, ids[1:]))
    assert breaks < 8  # at most one for each task that computed the rows
    assert spark.read.parquet(path).distinct().count() == 8000
