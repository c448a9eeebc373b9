"""What the corpus operators share: word rules, column names, staged tables, hash splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.runtime import work_dir
from reelstats.sources.tables import table_path

# A word is a run of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source`` and whatever else it has."""
    return spark.read.parquet(table_path(base, "documents"))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it read back.

    What follows then starts from files that every executor can read, so a lost
    executor costs a re-read and not the steps before.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.staged_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` has just written, once no later step reads them."""
    for table in tables:
        spark = table.sparkSession
        place = spark._jvm.org.apache.hadoop.fs.Path(table.staged_at)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def id_hash(doc_id: Column) -> Column:
    """crc32 of the id written as text; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")
