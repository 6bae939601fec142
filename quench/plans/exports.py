"""File outputs of the pipelines and their read-back: GBK tables, per-target folders, training files.

Every writer produces a folder of part files; every reader states its schema, so reading
back never scans the data to infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.operators.versions import current_versions
from quench.plans.prepare import load_sheet, prepared_table, write_training_files
from quench.schema import FEATURE_COLUMNS, SHEET_TARGETS
from quench.session import read_table, scratch_path
from quench.sources.csv import read_csv, read_csv_in_order, write_csv

GBK = "GBK"

SPECIMEN_SCHEMA = (
    "specimen_id bigint, grade string, heat_no string, treatment_no string, reduction_of_area double, "
    "elongation_10 double, elongation_5 double, tensile_strength double, yield_point double, "
    "tested_at timestamp, recorded_at timestamp, lab string, remark string"
)
FEATURES_SCHEMA = "row_no bigint, " + ", ".join(f"`{c}` double" for c in FEATURE_COLUMNS)
TARGETS_SCHEMA = "row_no bigint, " + ", ".join(f"`{c}` double" for c in SHEET_TARGETS)


def export_specimens_gbk(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Current specimens written as a GBK CSV table with a header, returned as read back."""
    current = current_versions(read_table(spark, data_dir, "specimens"))
    path = path or scratch_path(spark, "specimens-gbk")
    write_csv(current.selectExpr(*[c.split(" ")[0] for c in SPECIMEN_SCHEMA.split(", ")]), path, encoding=GBK)
    return read_csv(spark, path, SPECIMEN_SCHEMA, encoding=GBK)


def write_by_target(tidy: DataFrame, path: str, encoding: str = GBK) -> None:
    """One folder per target (``target=<name>``) of gzipped files with a header row; only the targets written are replaced.

    Each target is a write of its own, as one write of all would first sort every task's rows by target.
    """
    for (target,) in sorted(tidy.select("target").distinct().collect()):
        rows = tidy.where(F.col("target") == target).drop("target")
        write_csv(rows, f"{path}/target={target}", encoding=encoding, options={"compression": "gzip"})


def write_single_table(df: DataFrame, path: str, encoding: str = GBK) -> None:
    """One table folder of gzipped files with a header row, replacing what was there."""
    write_csv(df, path, encoding=encoding, options={"compression": "gzip"})


def _require_unique(df: DataFrame, key: str, what: str) -> None:
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"{what} holds {key} {repeated[0][key]} more than once")


def read_training_pair(spark: SparkSession, features_path: str, targets_path: str) -> DataFrame:
    """Pair the two training files by row_no (never by position); a row_no in one file only is dropped."""
    features = read_csv(spark, features_path, FEATURES_SCHEMA)
    targets = read_csv(spark, targets_path, TARGETS_SCHEMA)
    _require_unique(features, "row_no", "the features file")
    _require_unique(targets, "row_no", "the targets file")
    paired = features.select("row_no", F.array(*[F.col(f"`{c}`") for c in FEATURE_COLUMNS]).alias("features")).join(
        targets, "row_no"
    )
    return paired.select("row_no", "features", *SHEET_TARGETS)


def pair_by_position(spark: SparkSession, features_path: str, targets_path: str) -> DataFrame:
    """Pair training files without row numbers line by line, whatever files each is cut into; unequal lengths are an error."""
    features = read_csv_in_order(spark, features_path, FEATURES_SCHEMA.split(", ", 1)[1])
    targets = read_csv_in_order(spark, targets_path, TARGETS_SCHEMA.split(", ", 1)[1])
    n_features, n_targets = features.count(), targets.count()
    if n_features != n_targets:
        raise ValueError(f"the features files hold {n_features} rows and the targets files {n_targets}")
    listed = features.select("position", F.array(*[F.col(f"`{c}`") for c in FEATURE_COLUMNS]).alias("features"))
    return listed.join(targets, "position").select("position", "features", *SHEET_TARGETS)


def align_features_targets(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The prepared table written as its two training files and paired back by row_no."""
    prepared = prepared_table(load_sheet(spark, data_dir))
    path = path or scratch_path(spark, "training-files")
    features_path, targets_path = write_training_files(prepared, path)
    return read_training_pair(spark, features_path, targets_path)
