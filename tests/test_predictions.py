import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tables import sf_dir

from quench.operators import regression as reg
from quench.plans import predictions
from quench.plans.prepare import load_sheet
from quench.schema import SHEET_TARGETS
from quench.session import checkpoint_dir


def test_merged_moments_keep_their_precision():
    rng = np.random.default_rng(3)
    values = rng.normal(1e9, 1e-1, size=(3000, 3))
    parts = [reg.Moments.of(v) for v in np.split(values, [1, 10, 900])]
    merged = parts[3] + parts[0] + (parts[2] + parts[1])
    assert merged.n == 3000
    np.testing.assert_allclose(merged.spread / 2999, np.cov(values.T), rtol=1e-4, atol=1e-7)


def test_models_match_least_squares_and_score_folds_from_sums(spark):
    rng = np.random.default_rng(4)
    x, kinds, folds = rng.normal(size=(400, 2)), rng.integers(0, 3, 400), rng.integers(1, 4, 400)
    y = 1e6 + 3 * x[:, 0] - x[:, 1] ** 2 + 5 * kinds + rng.normal(size=400) / 10
    rows = [("t", int(f), float(a), float(b), int(k), float(v)) for f, (a, b), k, v in zip(folds, x, kinds, y)]
    rows += [("t", 1, 0.0, 0.0, 0, None), ("t", 1, 0.0, 0.0, 0, float("nan")), ("empty", 1, None, float("inf"), None, None)]
    df = spark.createDataFrame(rows, "target string, fold int, a double, b double, k int, y double").repartition(5)
    df = reg.with_inputs(df, [F.col("a"), F.col("b")], [F.col("k")])
    moments = reg.gather_moments(df)
    assert {k: m.n for k, m in moments.items()} == {("t", f): float((folds == f).sum()) for f in (1, 2, 3)}
    model = reg.fit_ridge([moments["t", 1], moments["t", 2]], ridge=1e-9)
    design = np.column_stack([np.ones(400), x, x**2, kinds == 1, kinds == 2]).astype(float)
    plain = design @ np.linalg.lstsq(design[folds < 3], y[folds < 3], rcond=None)[0]
    stored = reg.models_from_table(reg.models_to_table(spark, {("t", 3): model}))
    found = {r.a: r for r in reg.predict_linear(df.where("fold = 3 OR target = 'empty'"), stored).collect()}
    assert found[None].prediction is None and found[None].n_train == 0
    for f, a, p in zip(folds, x[:, 0], plain):
        if f == 3:
            assert found[a].prediction == pytest.approx(p, abs=1e-4)
    held = folds == 3
    r2 = 1 - ((y - plain)[held] ** 2).sum() / ((y[held] - y[held].mean()) ** 2).sum()
    assert model.r2(moments["t", 3]) == pytest.approx(r2, abs=1e-6)


def test_settings_and_new_sheets(spark, tmp_path):
    data = sf_dir("sf0.001")
    chosen = predictions.choose_property_model(spark, data).collect()
    for target in SHEET_TARGETS:
        own = [r for r in chosen if r.target == target]
        best = [r for r in own if r.chosen]
        assert len(own) == len(predictions.SETTINGS) and len(best) == 1
        assert best[0].validation_r2 == max(r.validation_r2 for r in own)
    sheet = load_sheet(spark, data)
    old, new = sheet.where("row_no % 5 > 0"), sheet.where("row_no % 5 = 0").withColumn("melting_method", F.lit("never seen"))
    predictions.learn_sheet(old, str(tmp_path / "models"))
    scored = predictions.score_sheet(new, str(tmp_path / "models")).collect()
    assert scored and all(r.n_unseen >= 1 and r.prediction is not None for r in scored)
    other = predictions.score_sheet(new.withColumns({t: F.lit("1") for t in SHEET_TARGETS}), str(tmp_path / "models")).collect()
    assert {(r.row_no, r.target): r.prediction for r in scored}.items() <= {(r.row_no, r.target): r.prediction for r in other}.items()


def test_new_heats_share_no_fold(spark):
    found = predictions.predict_new_heats(spark, sf_dir("sf0.001")).collect()
    folds = {}
    for r in found:
        assert folds.setdefault(r.heat_no, r.fold) == r.fold
        assert r.prediction is not None
    assert set(folds.values()) == {1, 2, 3, 4, 5}
    for target, fold in {(r.target, r.fold) for r in found}:
        others = sum(r.target == target and r.fold != fold for r in found)
        assert all(r.n_train == others for r in found if (r.target, r.fold) == (target, fold))


def test_inputs_of_a_specimen_are_stored_once(spark):
    folder = checkpoint_dir(spark)
    before = set(os.listdir(folder.removeprefix("file:")))
    found = predictions.predict_new_heats(spark, sf_dir("sf0.001"))
    (name,) = [n for n in os.listdir(folder.removeprefix("file:")) if n.startswith("heat-rows") and n not in before]
    assert spark.read.parquet(f"{folder}/{name}").count() == found.select("specimen_id").distinct().count() < found.count()
