"""Typed table scans and guarded Parquet sinks.

Inputs are always read with fixed schemas, never inferred: inference costs an
extra pass over the data and silently changes types when the data changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelstats.runtime import join_uri, written

# Fixed schemas of the rating tables, in column order.
RATINGS_SCHEMA = "userId BIGINT, movieId BIGINT, rating FLOAT, timestamp BIGINT"
MOVIES_SCHEMA = "movieId BIGINT, title STRING, genres STRING"
USERS_SCHEMA = "userId BIGINT, gender STRING, age INT, occupation INT, zip STRING"
RATING_LINES_SCHEMA = (
    "line_id BIGINT, file STRING, line_no INT, received_at TIMESTAMP, line STRING"
)
MOVIE_LINES_SCHEMA = (
    "line_id BIGINT, file STRING, line_no INT, received_at TIMESTAMP, raw BINARY"
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "users": USERS_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "movie_lines": MOVIE_LINES_SCHEMA,
}

# The four tables the batch job publishes, in the order it writes them.
PUBLISHED_TABLES = ("movies_with_stats", "top_movies_per_user", "ratings", "movies")


def table_path(base: str, name: str) -> str:
    """Location of input table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return join_uri(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, schema: str | None = None) -> DataFrame:
    """Read input table ``name`` from ``base`` with its fixed schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(base, name))


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet table folder; with no schema, the one stored in the files."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def read_tables(spark: SparkSession, base: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several published table folders ``<base>/<name>/`` by name."""
    return {name: spark.read.parquet(join_uri(base, name)) for name in names}


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Name each table as a session temporary view so SQL can query it."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _qualified(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """The full URI path as the file system names it: relative parts resolved, blanks as blanks."""
    jvm = spark._jvm
    place = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path)) if encoded else jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.makeQualified(place).toString().rstrip("/")


def refuse_overwriting_inputs(df: DataFrame, target: str, inputs: Iterable[str] = ()) -> None:
    """Raise if ``target`` holds, or lies in, a file the plan reads or one of the named input paths.

    Overwrite mode deletes the target folder before the job reads its input,
    so writing over an input would destroy it. ``df.inputFiles()`` is empty for
    plans over cached data, hence the explicit ``inputs`` as well.
    """
    spark = df.sparkSession
    folder = _qualified(spark, target) + "/"
    sources = [_qualified(spark, p, encoded=True) for p in df.inputFiles()] + [_qualified(spark, p) for p in inputs]
    for source in sources:
        if (source + "/").startswith(folder) or folder.startswith(source + "/"):
            raise ValueError(f"refusing to overwrite {target}: it holds input {source}")


def write_table(
    df: DataFrame,
    path: str,
    max_files: int | None = None,
    mode: str = "overwrite",
    partition_by: Iterable[str] | None = None,
    inputs: Iterable[str] = (),
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output by default.

    ``max_files`` caps the number of data files. The rows are then computed and stored by as
    many tasks as ever, and the stored files merged: compressed columns are the least that the
    few tasks which write the result can read. Leave it unset on large tables.
    """
    refuse_overwriting_inputs(df, path, inputs)
    if max_files is not None:
        df = written(df, "unmerged").coalesce(max_files)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
