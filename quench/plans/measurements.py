"""Statistics and scalings of the measured properties over current specimens.

Every query starts from the current version of each specimen (one shuffle on specimen_id,
limited map-side). Column statistics are one global aggregate, partial per partition, so
only a handful of numbers per task cross the network. Per-value scalings take the long
form (an Expand, no shuffle) and join the statistics table, which has one row per target
column and is therefore broadcast with a size bound that does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.functions.cells import is_present
from quench.functions.scaling import above_threshold, clip, linear_scale, z_score
from quench.operators.reshape import targets_long
from quench.operators.stats import column_moments, column_range, stats_long
from quench.operators.versions import current_versions
from quench.schema import SPECIMEN_TARGETS
from quench.session import read_table


def current_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest recorded version of every specimen."""
    return current_versions(read_table(spark, data_dir, "specimens"))


def present_values(current: DataFrame, targets: list[str] = SPECIMEN_TARGETS, ids: list[str] | None = None) -> DataFrame:
    """One row per specimen and target whose value is neither NULL nor NaN (0 is kept)."""
    ids = ids or ["specimen_id"]
    return targets_long(current.select(*ids, *targets), targets, ids=ids).where(is_present("y"))


def range_table(current: DataFrame, targets: list[str] = SPECIMEN_TARGETS) -> DataFrame:
    """``(target, n_values, min_value, max_value)``, NULL and NaN skipped."""
    wide = column_range(current, targets)
    return stats_long(wide, targets, ["n", "min", "max"]).select(
        "target",
        F.col("n").cast("long").alias("n_values"),
        F.col("min").alias("min_value"),
        F.col("max").alias("max_value"),
    )


def moments_table(current: DataFrame, targets: list[str] = SPECIMEN_TARGETS) -> DataFrame:
    """``(target, n_values, mean_value, std_value)``; std is sample (n - 1), NULL under two values."""
    wide = column_moments(current, targets)
    return stats_long(wide, targets, ["n", "mean", "std"]).select(
        "target",
        F.col("n").cast("long").alias("n_values"),
        F.col("mean").alias("mean_value"),
        F.col("std").alias("std_value"),
    )


def target_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each measured property over current specimens."""
    return range_table(current_specimens(spark, data_dir))


def target_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each measured property over current specimens."""
    return moments_table(current_specimens(spark, data_dir))


def linear_scale_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each present value mapped onto [-1, 1] with its property's range; a constant property gives NULL."""
    current = current_specimens(spark, data_dir)
    stats = range_table(current)
    values = present_values(current)
    return values.join(F.broadcast(stats), "target").select(
        "specimen_id", "target", "y", linear_scale("y", "min_value", "max_value").alias("scaled")
    )


def z_score_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each present value standardized by its property's mean and sample standard deviation."""
    current = current_specimens(spark, data_dir)
    stats = moments_table(current)
    values = present_values(current)
    return values.join(F.broadcast(stats), "target").select(
        "specimen_id", "target", "y", z_score("y", "mean_value", "std_value").alias("z")
    )


def clip_tensile_strength(spark: SparkSession, data_dir: str, lo: float = 300.0, hi: float = 1500.0) -> DataFrame:
    """Tensile strength bounded to [lo, hi] MPa; missing stays missing."""
    current = current_specimens(spark, data_dir)
    return current.select("specimen_id", "tensile_strength", clip("tensile_strength", lo, hi).alias("clipped"))


def high_strength_flag(spark: SparkSession, data_dir: str, threshold: float = 800.0) -> DataFrame:
    """1 for current specimens whose tensile strength exceeds ``threshold`` MPa, else 0."""
    current = current_specimens(spark, data_dir)
    return current.select(
        "specimen_id", "tensile_strength", above_threshold("tensile_strength", threshold).cast("int").alias("flag")
    )


def specimen_targets_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current specimens as one row per specimen and present property, with their key columns."""
    current = current_specimens(spark, data_dir)
    ids = ["specimen_id", "grade", "heat_no", "treatment_no"]
    return present_values(current, ids=ids).select("specimen_id", "target", "y", "grade", "heat_no", "treatment_no")


# Each query's result stated independently as DuckDB SQL over the tables registered under their names (used by the tests).
_CURRENT = """cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY recorded_at DESC) AS rn_
    FROM specimens) WHERE rn_ = 1)"""

_LONG = "\n  UNION ALL ".join(
    f"SELECT specimen_id, '{t}' AS target, {t} AS y, grade, heat_no, treatment_no FROM cur "
    f"WHERE {t} IS NOT NULL AND NOT isnan({t})"
    for t in SPECIMEN_TARGETS
)

SPECIMEN_TARGETS_LONG_SQL = f"""WITH {_CURRENT}
{_LONG}"""

TARGET_RANGE_SQL = f"""WITH {_CURRENT}, v AS ({_LONG})
SELECT t.target, count(v.y) AS n_values, min(v.y) AS min_value, max(v.y) AS max_value
FROM (VALUES {", ".join(f"('{t}')" for t in SPECIMEN_TARGETS)}) t(target)
LEFT JOIN v ON v.target = t.target GROUP BY t.target"""

TARGET_MOMENTS_SQL = f"""WITH {_CURRENT}, v AS ({_LONG})
SELECT t.target, count(v.y) AS n_values, avg(v.y) AS mean_value,
  CASE WHEN count(v.y) >= 2 THEN stddev_samp(v.y) END AS std_value
FROM (VALUES {", ".join(f"('{t}')" for t in SPECIMEN_TARGETS)}) t(target)
LEFT JOIN v ON v.target = t.target GROUP BY t.target"""

LINEAR_SCALE_TARGETS_SQL = f"""WITH {_CURRENT}, v AS ({_LONG}), r AS (
  SELECT target, min(y) AS min_value, max(y) AS max_value FROM v GROUP BY target)
SELECT v.specimen_id, v.target, v.y,
  CASE WHEN r.max_value > r.min_value THEN (v.y - r.min_value) / ((r.max_value - r.min_value) / 2) - 1 END AS scaled
FROM v JOIN r ON r.target = v.target"""

Z_SCORE_TARGETS_SQL = f"""WITH {_CURRENT}, v AS ({_LONG}), m AS (
  SELECT target, avg(y) AS mean_value, CASE WHEN count(y) >= 2 THEN stddev_samp(y) END AS std_value
  FROM v GROUP BY target)
SELECT v.specimen_id, v.target, v.y,
  CASE WHEN m.std_value IS NOT NULL AND m.std_value <> 0 THEN (v.y - m.mean_value) / m.std_value END AS z
FROM v JOIN m ON m.target = v.target"""

CLIP_TENSILE_STRENGTH_SQL = f"""WITH {_CURRENT}
SELECT specimen_id, tensile_strength,
  CASE WHEN tensile_strength IS NULL OR isnan(tensile_strength) THEN NULL
       ELSE least(greatest(tensile_strength, 300.0), 1500.0) END AS clipped
FROM cur"""

HIGH_STRENGTH_FLAG_SQL = f"""WITH {_CURRENT}
SELECT specimen_id, tensile_strength,
  CASE WHEN tensile_strength IS NOT NULL AND NOT isnan(tensile_strength) AND tensile_strength > 800.0
       THEN 1 ELSE 0 END AS flag
FROM cur"""
