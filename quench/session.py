"""Session settings the library relies on, read from the running SparkSession."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


CHECKPOINT_SUBDIR = "_quench_checkpoints"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory),
    which a cluster sets to storage every executor can reach. Without either, a folder under
    ``spark.sql.warehouse.dir`` is used: Spark writes its own tables there, so it is shared
    storage wherever tables are shared. A local warehouse serves only a local master.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = value.get() if value.isDefined() else None
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local" and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        value = f"{warehouse.rstrip('/')}/{CHECKPOINT_SUBDIR}"
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint directory at ``spark.checkpoint.dir``."""
    folder = checkpoint_dir(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, so lost executors recompute nothing upstream."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the written table.

    Later steps read only the columns they need, and lost executors recompute nothing
    upstream. The files go when the application ends.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
