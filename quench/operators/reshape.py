"""Wide measurement rows to one row per record and target, with presence filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quench.functions.cells import is_present, is_zero


def targets_long(
    df: DataFrame,
    targets: list[str],
    ids: list[str] | None = None,
    target_col: str = "target",
    value_col: str = "y",
) -> DataFrame:
    """Unpivot ``targets`` into ``(target, y)``, carrying every other column (or ``ids``).

    An ``Expand`` in one pass: no shuffle, each input row read once for all targets.
    """
    if ids is None:
        ids = [c for c in df.columns if c not in targets]
    typed = df.select(*[F.col(f"`{c}`") for c in ids], *[F.col(f"`{t}`").cast("double").alias(t) for t in targets])
    return typed.unpivot([F.col(f"`{c}`") for c in ids], targets, target_col, value_col)


def target_filter(y: str | Column = "y", drop: str = "missing") -> Column:
    """Row filter for a target value.

    ``drop="missing"`` keeps every value but NULL and NaN (0 stays). ``drop="falsy"`` keeps
    every value but NULL and 0 (0.0 and -0.0 alike), so NaN stays: a plain truthiness test of
    the value.
    """
    y = F.col(y) if isinstance(y, str) else y
    if drop == "missing":
        return is_present(y)
    if drop == "falsy":
        return y.isNotNull() & ~is_zero(y)
    raise ValueError(f"drop must be 'missing' or 'falsy', not {drop!r}")


def split_by_target(
    df: DataFrame,
    targets: list[str],
    drop: str = "missing",
    target_col: str = "target",
    value_col: str = "y",
) -> DataFrame:
    """One long table holding the per-target datasets: rows lacking a target's value are dropped."""
    return targets_long(df, targets, target_col=target_col, value_col=value_col).where(target_filter(value_col, drop))


def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    """Append rows whose columns differ; duplicates stay, gaps are NULL."""
    return left.unionByName(right, allowMissingColumns=True)
