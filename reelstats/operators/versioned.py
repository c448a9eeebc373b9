"""Tables replaced in one step: immutable version folders and an append-only commit log.

A write puts the complete new version in a fresh folder, then appends one row
naming it to the table's commit log. Readers take the newest logged version,
so they see either the old or the new version, never a half-written one, and
nothing is ever deleted or overwritten in place. A version folder whose commit
never happened (a failed run) is simply ignored.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from reelstats.runtime import join_uri
from reelstats.sources.tables import write_table

LOG_SCHEMA = "seq bigint, path string"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of all committed versions, oldest first (a small log, one row per commit)."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(join_uri(root, "_log")).orderBy("seq").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # anything else is no sign of a new table
            raise
        return []
    return [r.path for r in rows]


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None before the first commit."""
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str, schema: str | None = None, sub: str = "") -> DataFrame | None:
    path = current_version(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(join_uri(path, sub) if sub else path)


def new_version(root: str) -> str:
    """A fresh folder for the next version of the table at ``root``."""
    return join_uri(root, f"v-{time.time_ns()}-{uuid.uuid4().hex[:8]}")


def commit(spark: SparkSession, root: str, path: str) -> None:
    """Make the fully written folder ``path`` the current version of ``root``."""
    row = spark.createDataFrame([(time.time_ns(), path)], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(join_uri(root, "_log"))


def replace(df: DataFrame, root: str, max_files: int | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``root``; return its folder."""
    path = new_version(root)
    write_table(df, path, max_files=max_files, mode="errorifexists")
    commit(df.sparkSession, root, path)
    return path

