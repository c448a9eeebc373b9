"""Session-level helpers: where intermediate tables go.

Jobs that cut lineage (iterative graph algorithms) or publish files need a
folder that every executor can reach. That folder is the one the cluster names
in ``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a private folder of its own, so that notebooks and tests work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstats-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder URI under the checkpoint root for one run of a job."""
    return join_uri(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint root and return the written table.

    Everything derived from it sees the same rows in the same files, whatever Spark reuses.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_uri(base: str, *parts: str) -> str:
    """Join path parts as a URI string; keeps ``scheme://`` intact, unlike pathlib."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out
