"""A table of the current version of each key, to which batches append what changed.

A merge writes the batch's own rows and nothing else, so it costs what the batch costs, however
large the table is. Which version of a key counts is settled on reading: the greatest one, whatever
the order of the batches. A batch that is merged again changes nothing.

The folder holds two Parquet tables, with a subfolder for each batch:

- ``rows``: of each key in the batch the row with the greatest version;
- ``copies``: how often the batch had each key and version (left out with ``counted=False``).

Reading shuffles the changes by key. After many batches ``compact`` writes a copy without replaced rows.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.operators.versions import current_versions


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class VersionedTable:
    """The current version of every key, upserted from batches of rows with the same columns."""

    def __init__(
        self, spark: SparkSession, root: str, key: str = "specimen_id", version: str = "recorded_at", counted: bool = True
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.version = version
        self.counted = counted

    def merge(self, batch: DataFrame, batch_id: str, settled: bool = False) -> bool:
        """Append ``batch``; False if a batch of this id is there already.

        A ``settled`` batch has one row per key, and is written without a shuffle to find that row.
        """
        folder = f"batches/{quote(str(batch_id), safe='')}"
        if _exists(self.spark, f"{self.root}/rows/{folder}/_SUCCESS"):
            return False
        # What an interrupted merge left stays: reading takes equal rows of a batch once.
        if self.counted:
            copies = batch.groupBy(self.key, self.version).agg(F.count(F.lit(1)).alias("copies"))
            copies.withColumn("batch_id", F.lit(str(batch_id))).write.mode("append").parquet(f"{self.root}/copies/{folder}")
        rows = batch if settled else current_versions(batch, self.key, self.version)
        rows.write.mode("append").parquet(f"{self.root}/rows/{folder}")
        return True

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.root}/{name}")

    def _copies(self) -> DataFrame:
        return self._read("copies").groupBy(self.key, self.version, "batch_id").agg(F.max("copies").alias("copies"))

    def current(self) -> DataFrame | None:
        """The current row of each key, if counted with ``n_versions`` and ``n_copies``; None before any merge."""
        if not _exists(self.spark, f"{self.root}/rows"):
            return None
        rows = current_versions(self._read("rows"), self.key, self.version)
        if not self.counted:
            return rows
        counts = self._copies().groupBy(self.key).agg(
            F.countDistinct(self.version).cast("int").alias("n_versions"), F.sum("copies").cast("int").alias("n_copies")
        )
        return rows.join(counts, self.key)

    def compact(self, root: str) -> VersionedTable:
        """Write the table without replaced rows to the new folder ``root`` and return it.

        Batches merged here may be merged there again without effect. This table stays as it is.
        """
        table = VersionedTable(self.spark, root, self.key, self.version, self.counted)
        if self.counted:
            self._copies().write.parquet(f"{table.root}/copies/compacted")
        current_versions(self._read("rows"), self.key, self.version).write.parquet(f"{table.root}/rows/compacted")
        return table
