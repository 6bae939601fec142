"""Cross-validation folds over the prepared sheet rows, and per-fold feature scaling.

Folds are fitted once and shared by every target. Fold-safe scaling fits each fold's
statistics on its training rows only: per-fold partial minima and maxima are one small
aggregate (k rows), and the statistics of fold f combine those of every other fold, so
no pass over the data is repeated per fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.functions.scaling import linear_scale, log_scale
from quench.operators.folds import assign_folds, seeded_positions, split_rows
from quench.plans.prepare import load_sheet, prepared_row_numbers, sheet_features
from quench.schema import CATEGORY_COLUMNS
from quench.session import cut_lineage

DEFAULT_K = 10
DEFAULT_SEED = 1
FOLD_SAFE_ELEMENTS = ["C", "Cu", "Al"]


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable permutation of the prepared rows: ``(row_no, position)``."""
    rows = prepared_row_numbers(load_sheet(spark, data_dir))
    return seeded_positions(rows, "row_no", seed).select("row_no", F.col("position").cast("long"))


def kfold_assign(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each prepared row's fold in 1..k, near-equal sizes, repeatable for a seed."""
    rows = prepared_row_numbers(load_sheet(spark, data_dir))
    return assign_folds(rows, "row_no", k, seed).select("row_no", "fold")


def kfold_split(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per fold, each prepared row marked 'Test' (its own fold) or 'Train'."""
    return split_rows(kfold_assign(spark, data_dir, k, seed), k).select("fold", "row_no", "split")


def train_fold_ranges(assigned: DataFrame, columns: list[str], k: int) -> DataFrame:
    """``(fold, {c}_min, {c}_max)`` over each fold's training rows (every other fold), NULL skipped."""
    per_fold = assigned.groupBy(F.col("fold").alias("own_fold")).agg(
        *[F.min(c).alias(f"{c}_min") for c in columns], *[F.max(c).alias(f"{c}_max") for c in columns]
    )
    spread = per_fold.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k)))).where(
        F.col("fold") != F.col("own_fold")
    )
    return spread.groupBy("fold").agg(
        *[F.min(f"{c}_min").alias(f"{c}_min") for c in columns], *[F.max(f"{c}_max").alias(f"{c}_max") for c in columns]
    )


def fold_safe_scaling(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Category codes scaled per fold by its training rows' range; elements as ln(x + 1)."""
    features = cut_lineage(sheet_features(load_sheet(spark, data_dir)))
    assigned = assign_folds(features, "row_no", k, seed)
    codes = assigned.select("row_no", "fold", *[F.col(c).cast("double").alias(c) for c in CATEGORY_COLUMNS], *FOLD_SAFE_ELEMENTS)
    stats = train_fold_ranges(codes, CATEGORY_COLUMNS, k)
    long = split_rows(codes, k)
    # The statistics table has exactly k rows, whatever the data size.
    scaled = long.join(F.broadcast(stats), "fold")
    return scaled.select(
        F.col("fold").cast("int"),
        "row_no",
        "split",
        *[log_scale(e).alias(e) for e in FOLD_SAFE_ELEMENTS],
        *[linear_scale(c, f"{c}_min", f"{c}_max").alias(c) for c in CATEGORY_COLUMNS],
    )
