"""Quality rules: robust multivariate outliers of text statistics per language and source.

Each text gives a vector of transformed statistics. For every (language, source) the
minimum-covariance-determinant method estimates where the bulk of the vectors lies: it looks
for the three quarters of the documents whose covariance has the smallest determinant. From a
start at medians and quantile ranges it repeats concentration steps: estimate mean and
covariance on the present core, measure all Mahalanobis distances, take the nearest three
quarters as the next core. Each step lowers the determinant, and the search ends when no
group's determinant falls any more. Documents far from the bulk are rejected.

Every step is a few grouped sums over a narrow table of statistics, so a source that holds a
third of the corpus is pre-aggregated where it lies. The covariance matrices are factorised in
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import WORD, fresh_name, read_documents, staged, word_array

# The statistics of the vector, each with its smallest credible spread: where almost all
# documents agree in a statistic, a small deviation is still no outlier.
SPREADS = {"word_length": 0.1, "symbols": 0.03, "repeated_lines": 0.15, "repeated_words": 0.15}
N = len(SPREADS)

# Median of the chi-squared distribution with as many degrees of freedom as statistics.
CHI2_MEDIAN = 3.357


def text_statistics(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a struct of text statistics to every row; returns the table and the column's name.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and
    ``n_repeat_words`` (in three-word windows found twice or more). All are 0 for a text that
    is NULL, empty or blank.

    Windows are compared by 64-bit hash. Texts without a repeated hash are done at once; in
    the others the hashes are sorted with their positions, so that equal windows become
    neighbours and the work stays near-linear in the length of the text.
    """
    name, words, hashes, windows, lines = (
        fresh_name(docs, x) for x in ("stats", "stats_words", "stats_hashes", "stats_windows", "stats_lines")
    )
    text = F.coalesce("text", F.lit(""))
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
    window_hash = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    at_places = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    steps = (
        docs.withColumn(words, word_array(F.col("text")))
        .withColumn(hashes, F.transform(starts, window_hash))
        .withColumn(windows, F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(at_places)))
        .withColumn(lines, F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))
    )
    known = lambda c: F.coalesce(c, F.lit(False))
    repeated = F.filter(
        windows,
        lambda x, i: known(x["hash"] == F.get(windows, i + 1)["hash"]) | known(x["hash"] == F.get(windows, i - 1)["hash"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, at: F.struct((acc["n"] + at + 3 - F.greatest(acc["end"], at)).alias("n"), (at + 3).alias("end")),
        lambda acc: acc["n"],
    )
    long = lambda c, label: c.cast("long").alias(label)
    stats = F.struct(
        long(F.size(words), "n_words"),
        long(F.length(F.array_join(words, "")), "word_chars"),
        long(F.regexp_count(text, F.lit("[#*$%&|<>]")), "n_symbols"),
        long(F.size(lines), "n_lines"),
        long(F.size(lines) - F.size(F.array_distinct(lines)), "n_dup_lines"),
        long(F.coalesce(covered, F.lit(0)), "n_repeat_words"),
    )
    return steps.withColumn(name, stats).drop(words, hashes, windows, lines), name


def fails_base_rules(stats: str) -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    n = F.col(f"{stats}.n_words")
    return (n < 50) | (100 * F.col(f"{stats}.n_repeat_words") > 50 * n)


def _vector(stats: str) -> list[Column]:
    s = lambda x: F.col(f"{stats}.{x}")
    return [F.log(s("word_chars") / s("n_words")), s("n_symbols") / s("n_words"), s("n_dup_lines") / s("n_lines"), s("n_repeat_words") / s("n_words")]


def _distance(x: list[Column], model: Column) -> Column:
    """Squared Mahalanobis distance: forward substitution with the stored factor."""
    solved: list[Column] = []
    for i in range(N):
        known = sum((model[f"l{i}{k}"] * solved[k] for k in range(i)), F.lit(0.0))
        solved.append((x[i] - model[f"m{i}"] - known) / model[f"l{i}{i}"])
    return sum((y * y for y in solved), F.lit(0.0))


def _core_estimate(rows: DataFrame, within: Column) -> DataFrame:
    """Mean, factor of the covariance and log determinant of every group's core rows.

    Each statistic's smallest credible spread is added to its variance, so the factor exists
    even where all core rows agree.
    """
    x = [F.when(within, F.col("x")[i]) for i in range(N)]
    mean = [F.avg(c).alias(f"m{i}") for i, c in enumerate(x)]
    products = [F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(N) for j in range(i + 1)]
    found = rows.groupBy("group").agg(*mean, *products)
    floor = [s * s for s in SPREADS.values()]
    cov = {(i, j): F.col(f"c{i}{j}") + (floor[i] if i == j else 0.0) for i in range(N) for j in range(i + 1)}
    for i in range(N):
        for j in range(i + 1):
            rest = cov[i, j]
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            found = found.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    fields = [f"m{i}" for i in range(N)] + [f"l{i}{j}" for i in range(N) for j in range(i + 1)]
    log_det = sum((F.log(f"l{i}{i}") for i in range(N)), F.lit(0.0))
    return found.select("group", F.struct(*fields, log_det.alias("log_det")).alias("model"))


def _with_distances(vectors: DataFrame, models: DataFrame) -> DataFrame:
    x = [F.col("x")[i] for i in range(N)]
    return vectors.join(models, "group").withColumn("distance", _distance(x, F.col("model")))


def _nearest(rows: DataFrame, core_share: float) -> DataFrame:
    limits = rows.groupBy("group").agg(F.percentile_approx("distance", core_share, F.lit(10_000)).alias("limit"))
    return rows.drop("model").join(limits, "group")


def fit_bulk(
    measured: DataFrame, stats: str, core_share: float = 0.75, least_group: int = 200, tolerance: float = 1e-3
) -> DataFrame:
    """Minimum-covariance-determinant estimate per language and source.

    Uses the rows that pass the base rules. A pair with fewer than ``least_group`` of them is
    pooled with the other small ones of its language, and those pools again into one. Returns
    ``(lang, source, model, scale)`` for every pair with such rows; ``scale`` brings the median
    squared distance to that of a normal bulk.
    """
    vectors = measured.where(~fails_base_rules(stats)).select("lang", "source", F.array(*_vector(stats)).alias("x"))
    pairs = vectors.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < least_group
    pools = pairs.where(small).groupBy("lang").agg(F.sum("n").alias("pool")).select(F.col("lang").alias("pool_lang"), "pool")
    groups = staged(
        pairs.join(pools, F.col("lang").eqNullSafe(F.col("pool_lang")), "left").select(
            F.col("lang").alias("of_lang"),
            F.col("source").alias("of_source"),
            F.when(~small, F.to_json(F.struct("lang", "source")))
            .when(F.col("pool") >= least_group, F.to_json(F.struct("lang")))
            .otherwise("")
            .alias("group"),
        ),
        "bulk-groups",
    )
    own = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    vectors = staged(vectors.join(groups, own).select("group", "x"), "bulk-vectors")

    # Start: distances from the medians in units of the middle two thirds, statistic by statistic.
    quantiles = vectors.groupBy("group").agg(
        F.array(*[F.percentile_approx(F.col("x")[i], [0.17, 0.5, 0.83], 1000) for i in range(N)]).alias("q")
    )
    spread = lambda q, i: F.greatest((q[2] - q[0]) / 2, F.lit(list(SPREADS.values())[i]))
    terms = [F.pow((F.col("x")[i] - F.col("q")[i][1]) / spread(F.col("q")[i], i), 2) for i in range(N)]
    rows = vectors.join(quantiles, "group").withColumn("distance", sum(terms, F.lit(0.0)))
    models = None
    while True:
        core = _nearest(rows.select("group", "x", "distance"), core_share)
        found = _core_estimate(core, F.col("distance") <= F.col("limit")).withColumn("moved", F.lit(True))
        if models is not None:
            # A group keeps its estimate unless the determinant falls, so the search must end.
            last = models.select(F.col("group").alias("last_group"), F.col("model").alias("last"))
            falls = F.col("last.log_det") - F.col("model.log_det") > tolerance
            found = found.join(last, F.col("group") == F.col("last_group")).select(
                "group", F.when(falls, F.col("model")).otherwise(F.col("last")).alias("model"), falls.alias("moved")
            )
        models = staged(found, "bulk-models")
        rows = _with_distances(vectors, models.drop("moved"))
        if models.where("moved").isEmpty():
            break
    models = models.drop("moved")
    scale = rows.groupBy("group").agg(
        F.greatest(F.percentile_approx("distance", 0.5, F.lit(10_000)) / CHI2_MEDIAN, F.lit(1.0)).alias("scale")
    )
    return groups.join(models, "group").join(scale, "group").select(
        F.col("of_lang").alias("lang"), F.col("of_source").alias("source"), "model", "scale"
    )


def judge_quality(docs: DataFrame, furthest: float = 30.0, keep_text: bool = True) -> tuple[DataFrame, str]:
    """Add a quality verdict to every row of ``docs`` (needs ``text``, ``lang``, ``source``).

    Returns the table and the name of the added struct: the text statistics, ``base_failed``,
    ``distance`` (squared, NULL if the base rules fail) and ``kept``. ``furthest`` is the
    largest squared distance kept; a normal bulk passes it five times in a million. NULL
    languages and sources form groups of their own; repeated rows get equal verdicts.
    """
    measured, name = text_statistics(docs)
    measured = staged(measured if keep_text else measured.drop("text"), "text-statistics")
    bulk = fit_bulk(measured, name)
    about = f"{name}_bulk"
    bulk = staged(bulk, "bulk").select(F.struct("*").alias(about))
    same = F.col("lang").eqNullSafe(F.col(f"{about}.lang")) & F.col("source").eqNullSafe(F.col(f"{about}.source"))
    failed = F.coalesce(fails_base_rules(name), F.lit(True))
    distance = F.when(~failed, _distance(_vector(name), F.col(f"{about}.model")) / F.col(f"{about}.scale"))
    judged = measured.join(bulk, same, "left").withColumn(
        name, F.struct(f"{name}.*", failed.alias("base_failed"), distance.alias("distance"))
    )
    kept = ~F.col(f"{name}.base_failed") & (F.coalesce(F.col(f"{name}.distance"), F.lit(0.0)) <= furthest)
    return judged.drop(about).withColumn(name, F.struct(f"{name}.*", kept.alias("kept"))), name


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether it passes the base rules and lies in the bulk."""
    docs = read_documents(spark, base).select("doc_id", "text", "lang", "source")
    judged, name = judge_quality(docs, keep_text=False)
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    return judged.select("doc_id", *[f"{name}.{f}" for f in fields])


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the same columns."""
    judged, name = judge_quality(docs)
    return judged.where(f"{name}.kept").select(*docs.columns)
