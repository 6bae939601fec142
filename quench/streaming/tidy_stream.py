"""Keep the per-target enriched tables current while measurements arrive as a stream.

``specimens`` is read with Structured Streaming; each micro-batch is enriched and appended to
:class:`~quench.streaming.published.PublishedTargets`, so that it costs what the batch costs. Which
version of a specimen counts is settled on reading: a correction replaces all earlier rows of
its specimen, however late they arrive, and a target missing from the newer version disappears.
The lookups are static: their deduplicated dimension tables are built once.

The stream's checkpoint records which files each batch read; a restart replays an
unfinished batch with the same batch id, and merging is idempotent per batch id, so
rows are neither lost nor counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quench.operators.upsert import VersionedTable
from quench.plans.tidy import TIDY_BY_TARGET_SQL, load_lookups
from quench.session import scratch_path
from quench.streaming.published import PublishedTargets

STREAM_COLUMNS = [
    "specimen_id",
    "target",
    "y",
    "grade",
    "heat_no",
    "treatment_no",
    "tested_at",
    "recorded_at",
    "C",
    "Cu",
    "phase",
    "steps",
]


def specimen_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of a specimens table (a folder, or one file)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def run_tidy_stream(
    spark: SparkSession,
    specimens_path: str,
    lookups: dict[str, DataFrame],
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file available now (then stop) and return the tidy table as it stands."""
    published = PublishedTargets(spark, f"{root}/published", lookups)
    for dim in published.dimensions:
        dim.table.persist()
    stream = specimen_stream(spark, specimens_path, max_files_per_trigger)
    query = (
        stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(lambda batch, batch_id: published.add_specimens(batch, str(batch_id)))
        .start()
    )
    query.awaitTermination()
    for dim in published.dimensions:
        dim.table.unpersist()
    return published.by_target().select(*STREAM_COLUMNS)


def stream_tidy_by_target(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The per-target enriched tables kept current from a stream of the specimens table."""
    root = root or scratch_path(spark, "tidy-stream")
    lookups = load_lookups(spark, data_dir)
    return run_tidy_stream(spark, f"{data_dir.rstrip('/')}/specimens.parquet", lookups, root)


def merge_specimen_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The curated current version of each specimen, upserted from the specimens table."""
    root = root or scratch_path(spark, "specimen-versions")
    table = VersionedTable(spark, root)
    specimens = spark.read.parquet(f"{data_dir.rstrip('/')}/specimens.parquet")
    table.merge(specimens, "full")
    return table.current()


# Each query's result stated independently as DuckDB SQL over the tables registered under their names (used by the tests).
MERGE_SPECIMEN_VERSIONS_SQL = """WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY recorded_at DESC) AS rn_ FROM specimens),
n AS (SELECT specimen_id, count(DISTINCT recorded_at) AS n_versions, count(*) AS n_copies FROM specimens GROUP BY 1)
SELECT c.* EXCLUDE (rn_), CAST(n.n_versions AS INTEGER) AS n_versions, CAST(n.n_copies AS INTEGER) AS n_copies
FROM c JOIN n USING (specimen_id) WHERE c.rn_ = 1"""

STREAM_TIDY_BY_TARGET_SQL = f"""WITH t AS ({TIDY_BY_TARGET_SQL})
SELECT {", ".join(STREAM_COLUMNS)} FROM t"""
