"""Current versions of repeated and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_versions(df: DataFrame, key: str = "specimen_id", version: str = "recorded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows sharing key and version are copies, so any one of them may stand for the group.
    The ``row_number() = 1`` shape lets Spark add a partial group limit before the shuffle,
    so repeats and superseded versions are dropped map-side and only about one row per key
    and map task crosses the network. Only ``key`` is shuffled on; a hot key is at most its
    own copies and corrections.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def version_counts(df: DataFrame, key: str = "specimen_id", version: str = "recorded_at") -> DataFrame:
    """Per key: number of distinct versions and of stored rows (copies included)."""
    per_version = df.groupBy(key, version).agg(F.count(F.lit(1)).alias("_copies"))
    return per_version.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.sum("_copies").cast("int").alias("n_copies"),
    )
