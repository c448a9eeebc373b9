"""Validity intervals of catalogue entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def entry_versions(entries: DataFrame) -> DataFrame:
    """Versions of each movie's entry from ``(movieId, title, genres, valid_from, line_id)``.

    Entries count from ``valid_from`` on, those without it from the beginning. One that equals the
    entry before it starts no version, so entries may be given again, alone or with versions
    that came from them.
    """
    in_order = Window.partitionBy("movieId").orderBy(F.asc_nulls_first("valid_from"), F.asc_nulls_first("line_id"))
    content = F.struct("title", "genres")
    changed = entries.withColumn("_before", F.lag(content).over(in_order)).where(~content.eqNullSafe(F.col("_before")))
    return changed.select(
        "movieId",
        F.row_number().over(in_order).alias("version"),
        "title",
        "genres",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        "line_id",
    )
