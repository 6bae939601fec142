"""Ridge regressions for many groups of rows at once, from a single pass over the rows.

A linear model needs no more than the means and comoments of its inputs and target. These are
gathered around the means of each slice of rows and merged pair by pair, so that large values
lose no precision. Leaving a fold out is a merge of the others, and a model's error on a fold
follows from that fold's comoments; neither reads the rows again. What reaches the driver depends
on the number of inputs and groups, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Inputs that one category column becomes; categories are dealt over them.
BUCKETS = 32
#: Slices of partial results that are merged before the last merge of a group.
SLICES = 32
_MOMENTS = "target string, fold int, part int, n double, mean array<double>, spread array<double>"
_MODELS = "target string, fold int, n_train long, ridge double, center array<double>, weights array<double>"


def with_inputs(rows: DataFrame, numbers: list[Column], categories: list[Column]) -> DataFrame:
    """Add ``numbers`` and ``places``: finite numbers, others being 0, and each category's bucket, -1 for NULL."""
    finite = [F.when(F.abs(c.cast("double")) < float("inf"), c.cast("double")).otherwise(0.0) for c in numbers]
    places = [F.coalesce(F.pmod(c, F.lit(BUCKETS)).cast("int"), F.lit(-1)) for c in categories]
    return rows.withColumn("numbers", F.array(*finite)).withColumn("places", F.array(*places).cast("array<int>"))


def _inputs(batch: pa.RecordBatch) -> np.ndarray:
    """A row's numbers, their squares, and a 1 for each of its categories."""
    numbers = batch.column("numbers").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    places = batch.column("places").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    chosen = (places[:, :, None] == np.arange(BUCKETS)).reshape(batch.num_rows, -1)
    return np.concatenate([numbers, numbers * numbers, chosen.astype(np.float64)], axis=1)


@dataclass
class Moments:
    """Row count, means and comoments (sums of products of distances from the means); the target comes last."""

    n: float
    mean: np.ndarray
    spread: np.ndarray

    @staticmethod
    def of(values: np.ndarray) -> Moments:
        mean = values.mean(axis=0)
        apart = values - mean
        return Moments(float(len(values)), mean, apart.T @ apart)

    def __add__(self, other: Moments) -> Moments:
        n, step = self.n + other.n, other.mean - self.mean
        return Moments(n, self.mean + step * (other.n / n), self.spread + other.spread + np.outer(step, step) * (self.n * other.n / n))


def _rows_of(found: dict[tuple[str, int, int], Moments]) -> Iterator[pa.RecordBatch]:
    for (target, fold, part), m in found.items():
        yield pa.RecordBatch.from_pydict({"target": [target], "fold": pa.array([fold], pa.int32()), "part": pa.array([part], pa.int32()), "n": [m.n], "mean": [m.mean], "spread": [m.spread.ravel()]})


def _moments_of(row: dict) -> Moments:
    mean = np.array(row["mean"])
    return Moments(row["n"], mean, np.array(row["spread"]).reshape(len(mean), -1))


def gather_moments(rows: DataFrame) -> dict[tuple[str, int], Moments]:
    """The moments of each ``(target, fold)`` over the rows whose ``y`` is a finite number."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, found = TaskContext.get().partitionId() % SLICES, {}
        for batch in batches:
            values = np.concatenate([_inputs(batch), batch.column("y").to_numpy(zero_copy_only=False)[:, None]], axis=1)
            groups = list(zip(batch.column("target").to_pylist(), batch.column("fold").to_pylist()))
            for group in dict.fromkeys(groups):
                own = Moments.of(values[[g == group for g in groups]])
                key = (*group, part)
                found[key] = found[key] + own if key in found else own
        yield from _rows_of(found)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        key = (rows[0]["target"], rows[0]["fold"], rows[0]["part"])
        return pa.Table.from_batches(_rows_of({key: reduce(Moments.__add__, map(_moments_of, rows))}))

    finite = rows.where(F.abs("y") < float("inf")).select("target", F.col("fold").cast("int").alias("fold"), F.col("y").cast("double").alias("y"), "numbers", "places")
    partial = finite.mapInArrow(gather, _MOMENTS).groupBy("target", "fold", "part").applyInArrow(merge, _MOMENTS)
    merged = partial.withColumn("part", F.lit(0)).groupBy("target", "fold").applyInArrow(merge, _MOMENTS)
    return {(r["target"], r["fold"]): _moments_of(r.asDict()) for r in merged.collect()}


@dataclass
class LinearModel:
    """``center`` holds the training means, the target's last; a prediction adds weighted distances from them."""

    n_train: int
    ridge: float
    center: np.ndarray
    weights: np.ndarray

    def r2(self, held_out: Moments | None) -> float | None:
        """R² on the rows behind some moments: 1 or 0 for a constant target, None under two rows."""
        if held_out is None or held_out.n < 2:
            return None
        w, x, xy, total = self.weights, held_out.spread[:-1, :-1], held_out.spread[:-1, -1], held_out.spread[-1, -1]
        off = held_out.mean[-1] - self.center[-1] - w @ (held_out.mean[:-1] - self.center[:-1])
        error = max(total - 2 * w @ xy + w @ x @ w, 0.0) + held_out.n * off * off
        return float(1 - error / total) if total > 0 else float(error == 0)


def fit_ridge(parts: Iterable[Moments], ridge: float = 0.001, inputs: slice | list[int] = slice(None)) -> LinearModel | None:
    """The model of the rows behind some moments, with standardized inputs; None without rows. Other ``inputs`` get weight 0."""
    parts = list(parts)
    if not parts:
        return None
    m = reduce(Moments.__add__, parts)
    places = np.arange(len(m.mean) - 1)[inputs]
    scale = np.sqrt(np.diag(m.spread)[places] / m.n)
    # An input that hardly varies beside its size says nothing.
    places, scale = (a[scale > 1e-9 * (1 + np.abs(m.mean[places]))] for a in (places, scale))
    weights = np.zeros(len(m.mean) - 1)
    related = m.spread[np.ix_(places, places)] / m.n / np.outer(scale, scale)
    weights[places] = np.linalg.solve(related + ridge * np.eye(len(places)), m.spread[places, -1] / m.n / scale) / scale
    return LinearModel(int(m.n), ridge, m.mean, weights)


def models_to_table(spark: SparkSession, models: dict[tuple[str, int], LinearModel]) -> DataFrame:
    """One row per target and fold, to be stored."""
    rows = [(t, f, m.n_train, m.ridge, m.center.tolist(), m.weights.tolist()) for (t, f), m in models.items()]
    return spark.createDataFrame(rows, _MODELS)


def models_from_table(table: DataFrame) -> dict[tuple[str, int], LinearModel]:
    """The models that ``models_to_table`` made a table of."""
    return {(r.target, r.fold): LinearModel(r.n_train, r.ridge, np.array(r.center), np.array(r.weights)) for r in table.collect()}


def predict_linear(rows: DataFrame, models: dict[tuple[str, int], LinearModel]) -> DataFrame:
    """Replace the inputs by ``prediction``, of the model for the row's target and fold, and ``n_train``; NULL and 0 without a model."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, groups = _inputs(batch), list(zip(batch.column("target").to_pylist(), batch.column("fold").to_pylist()))
            predicted, n_train = np.full(len(groups), np.nan), np.zeros(len(groups), np.int64)
            for group in dict.fromkeys(groups):
                model, own = models.get(group), np.array([g == group for g in groups])
                if model:
                    # Row by row in one order, so that equal inputs give equal sums.
                    predicted[own] = model.center[-1] + ((inputs[own] - model.center[:-1]) * model.weights).sum(axis=1)
                    n_train[own] = model.n_train
            columns = [batch.column(c) for c in kept] + [pa.array(predicted, mask=np.isnan(predicted)), pa.array(n_train)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "prediction", "n_train"])

    kept = [c for c in rows.columns if c not in ("numbers", "places")]
    schema = rows.select(*kept).withColumn("prediction", F.lit(None).cast("double")).withColumn("n_train", F.lit(None).cast("long")).schema
    return rows.withColumn("fold", F.col("fold").cast("int")).mapInArrow(predict, schema)
