"""Document fingerprints by winnowing.

Every run of a few bytes of a text has a hash. Of each window of successive hashes the smallest
is kept, the rightmost one of equals, with its position. So texts that share a passage as long as
one window with its runs share a mark, wherever the passage stands, and no mark depends on
text outside its window.

A mark is one 64-bit number with the hash above and the place below, counted backwards. Its order
is that of the window rule, so a window's mark is a plain minimum. Minima of 2, 4, 8, ...
successive values follow from each other. Long texts are marked in parts that overlap by a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import read_documents

RUN = 24
WINDOW = 32  # a power of two
PART = 4096  # windows of a text looked at together
PLACES = (1 << 32) - 1
BLOCKS_PER_TASK = 8


def _minima(data: Column, start: Column, windows: Column) -> Column:
    """The mark of each of the next ``windows`` windows after ``start`` bytes."""
    runs = F.least(F.octet_length(data) - start - RUN + 1, windows + WINDOW - 1)
    above = F.lit(PLACES) - start
    run = lambda place: F.substring(data, (F.lit(PLACES) - place).cast("int"), F.lit(RUN))
    mark = lambda place: F.shiftleft(F.hash(run(place)).cast("long"), 32).bitwiseOR(place)
    each = F.transform(F.sequence(above - 1, above - F.greatest(runs, F.lit(1)), F.lit(-1).cast("long")), mark)
    widths = F.array(*[F.lit(1 << i) for i in range(WINDOW.bit_length() - 1)])
    # Past the end there is nothing, which the minimum leaves out.
    wider = lambda m, width: F.zip_with(m, F.slice(m, width + 1, F.lit(PART + WINDOW)), lambda a, b: F.least(a, b))
    return F.slice(F.aggregate(widths, each, wider), F.lit(1), windows)


def marks(text: Column) -> Column:
    """The marks of a text in order of place; none for NULL or empty text.

    A text shorter than a run has one mark, that of the whole text.
    """

    def found(data: Column) -> Column:
        windows = F.greatest(F.octet_length(data) - RUN - WINDOW + 2, F.lit(1))
        part = lambda start: F.array_distinct(_minima(data, start, F.least(windows - start, F.lit(PART))))
        parts = F.transform(F.sequence(F.lit(0), windows - 1, F.lit(PART)), part)
        return F.when(F.octet_length(data) > 0, F.array_distinct(F.flatten(parts))).otherwise(F.array().cast("array<bigint>"))

    # An array of one text, so that its bytes are taken once and not once for every run.
    return F.transform(F.array(F.coalesce(text, F.lit("")).cast("binary")), found)[0]


def written_out(found: Column) -> Column:
    """Marks as text: ``hash:place`` in hexadecimal and decimal digits, places counted in bytes from 0."""
    digits = lambda m: F.lpad(F.lower(F.hex(F.shiftrightunsigned(m, 32))), 8, "0")
    place = lambda m: (F.lit(PLACES - 1) - m.bitwiseAND(F.lit(PLACES))).cast("string")
    return F.array_join(F.transform(found, lambda m: F.concat(digits(m), F.lit(":"), place(m))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of the different hashes of two fingerprints that are in both; 1 if neither has any."""
    hashes = lambda found: F.transform(found, lambda m: F.shiftright(m, 32))
    both, either = F.size(F.array_intersect(hashes(a), hashes(b))), F.size(F.array_union(hashes(a), hashes(b)))
    return F.when(either == 0, 1.0).otherwise(both / either)


def with_next(docs: DataFrame, add: dict[str, Column]) -> DataFrame:
    """``(doc_id, text, following)``: every row with the row of the next smaller id, the last with the first.

    ``add`` names columns to compute for each row; ``following`` is a struct of the text and these.
    Rows are dealt to ranges of ids, and the largest id of each range is also sent to the range
    above, where it follows the smallest. A NULL id comes last; equal ids follow each other by text.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = BLOCKS_PER_TASK * tasks
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("at"))
    ends = F.percentile_approx("at", [i / ranges for i in range(1, ranges)], 100 * ranges)
    found = rows.select(F.array_distinct(F.array_append(ends, F.max("at")))).first()[0] or [0]
    ends = F.split(F.lit(",".join(map(str, found))), ",").cast("array<bigint>")
    # Binary search: the number of ranges that end below an id.
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(ranges.bit_length()))])
    own = F.aggregate(halves, F.lit(0), lambda n, step: F.when(F.get(ends, n + step - 1) < F.col("at"), n + step).otherwise(n))
    rows = rows.withColumn("range", own)
    again = F.struct(((F.col("range") + 1) % F.lit(len(found))).alias("range"), F.lit(True).alias("again"))
    places = F.array(F.struct("range", F.lit(False).alias("again")))
    places = F.when(F.get(ends, "range") == F.col("at"), F.array_append(places, again)).otherwise(places)
    dealt = rows.select("doc_id", "text", "at", F.inline(places)).repartition("range").withColumns(add)
    order = Window.partitionBy("range").orderBy("again", F.desc("at"), "text")
    following = F.lead(F.struct("text", *add)).over(order)
    return dealt.withColumn("following", following).where(~F.col("again")).select("doc_id", "text", *add, "following")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited one, and how like they are.

    Needs ``doc_id`` and ``text``; NULL text counts as empty. In the edited text the second half
    of the characters gives way to the beginning of the next document, by falling id. An empty
    fingerprint belongs to an empty text. Repeated rows are documents of their own, an empty
    table gives none, and a single document is its own next.
    """
    rows = with_next(docs, {"marks": marks(F.col("text"))})
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("following.text", F.lit(1), half))
    rows = rows.withColumn("edited", edited).withColumn("edited_marks", marks(F.col("edited")))
    return rows.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written_out(F.col("marks")).alias("fingerprint"),
        written_out(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("following.marks")).alias("near_next"),
    )


def fingerprint_report(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprints of all documents."""
    return fingerprints(read_documents(spark, base))
