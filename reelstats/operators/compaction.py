"""A partitioned table whose small files can be merged while it is read.

Each addition writes its rows to folders of its own, and a manifest lists the folders that make up
the table. A new manifest replaces the old one in one step. So readers see every row once,
before and after files are merged, and a run that stops half way changes nothing. Files
no longer listed stay for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import versioned
from reelstats.runtime import join_uri, written

MANIFEST = "year int, month int, folder string"
PARTITION = ["year", "month"]


def _data_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """``(folder, size)`` of every data file in or below ``folders``, from the file system's listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folders)
    return files.select(F.regexp_replace("path", "/[^/]*$", "").alias("folder"), F.col("length").alias("size"))


def _write_rows(rows: DataFrame, store: str) -> DataFrame:
    """Write rows with ``load``, ``year`` and ``month`` into new folders; return their manifest entries."""
    spark = rows.sparkSession
    place = join_uri(store, "data", f"write={uuid.uuid4().hex}")
    rows.write.partitionBy("load", *PARTITION).parquet(place)
    number = lambda name: F.regexp_extract("folder", f"/{name}=([0-9]+)", 1).try_cast("int").alias(name)
    return _data_files(spark, [place]).select(number("year"), number("month"), "folder").distinct()


def add_rows(rows: DataFrame, store: str) -> None:
    """Add rows with ``load``, ``year`` and ``month`` to the table; each ``load`` gets files of its own."""
    entries = _write_rows(rows, store)
    known = versioned.read_current(rows.sparkSession, store, MANIFEST)
    versioned.replace(entries if known is None else known.unionByName(entries), store, max_files=1)


def _read_folders(spark: SparkSession, store: str, schema: str, folders: list[str]) -> DataFrame:
    """The rows in the listed folders; ``schema`` leaves out year and month."""
    reader = spark.read.schema(f"{schema}, write string, load string, year int, month int")
    return reader.option("basePath", join_uri(store, "data")).parquet(*folders).drop("write", "load")


def read_rows(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The current rows of the table, with ``year`` and ``month``."""
    entries = versioned.read_current(spark, store, MANIFEST).collect()  # one per folder
    return _read_folders(spark, store, schema, [e.folder for e in entries])


def partition_files(spark: SparkSession, store: str) -> DataFrame:
    """``(year, month, files, size)``: number of data files and bytes of every partition."""
    manifest = versioned.read_current(spark, store, MANIFEST)
    files = _data_files(spark, [e.folder for e in manifest.collect()])
    return manifest.join(files, "folder").groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("size"))


def _same_partition(a: DataFrame, b: DataFrame) -> Column:
    return a["year"].eqNullSafe(b["year"]) & a["month"].eqNullSafe(b["month"])


def _merge_once(spark: SparkSession, store: str, schema: str, crowded: DataFrame) -> None:
    """Rewrite the partitions in ``crowded`` with ``parts`` files each and list the new files instead of the old."""
    manifest = versioned.read_current(spark, store, MANIFEST)
    merged = manifest.join(crowded, _same_partition(manifest, crowded), "left_semi")
    rows = _read_folders(spark, store, schema, [e.folder for e in merged.collect()])
    columns = [rows[c] for c in rows.columns]
    rows = rows.join(F.broadcast(crowded), _same_partition(rows, crowded)).select(*columns, "parts")
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c != "parts"]), F.col("parts"))
    tasks = crowded.agg(F.sum("parts")).first()[0]
    dealt = rows.repartition(tasks, *PARTITION, part).drop("parts").withColumn("load", F.lit("merged"))
    kept = manifest.join(crowded, _same_partition(manifest, crowded), "left_anti")
    versioned.replace(kept.unionByName(_write_rows(dealt, store)), store, max_files=1)


def merge_small_files(spark: SparkSession, store: str, schema: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge files in partitions that have over one more than their size needs; others are left alone.

    Returns ``(year, month, files_before, files_after)`` of all partitions. Rows are dealt to files
    by a hash of the whole row, so a task that is run again writes the same ones. Merged files
    are smaller than the old ones together. A partition that shrank by more than a file is
    merged again, which ends because each time it has to shrink as much.
    """
    needed = F.ceil(F.col("size") / target_bytes)
    before = after = written(partition_files(spark, store), "partition-files")
    while True:
        crowded = after.where(F.col("files") > needed + 1).select(*PARTITION, needed.cast("int").alias("parts"))
        if crowded.isEmpty():
            break
        _merge_once(spark, store, schema, crowded)
        after = written(partition_files(spark, store), "partition-files")
    after = after.select(*PARTITION, F.col("files").alias("files_after"))
    return before.alias("old").join(after.alias("new"), F.expr("old.year <=> new.year AND old.month <=> new.month")).select(
        "old.year", "old.month", F.col("files").alias("files_before"), "files_after"
    )
