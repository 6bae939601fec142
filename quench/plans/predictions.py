"""Property predictions by linear models: for unmeasured cells, new sheets and new heats, and the choice between settings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.functions.cells import is_missing_cell
from quench.operators.encode import category_dictionary
from quench.operators.folds import assign_folds, seeded_positions
from quench.operators.joins import fits_broadcast, join_unique
from quench.operators.metrics import regression_scores
from quench.operators.regression import (
    BUCKETS,
    fit_ridge,
    gather_moments,
    models_from_table,
    models_to_table,
    predict_linear,
    with_inputs,
)
from quench.operators.reshape import split_by_target, targets_long
from quench.operators.versions import current_versions
from quench.plans.prepare import load_sheet, sheet_features, write_quarantine
from quench.plans.tidy import enrich_specimens, load_lookups, load_specimens
from quench.schema import CATEGORY_COLUMNS, CHEMISTRY_COLUMNS, FEATURE_ELEMENTS, SHEET_TARGETS, SPECIMEN_TARGETS
from quench.session import scratch_path, store

log = logging.getLogger(__name__)

HEAT_FOLDS = 5
N_NUMBERS = len(FEATURE_ELEMENTS)
# Each setting: which inputs a model sees (amounts, their squares, categories) and how far its weights are held back.
SETTINGS = {
    "amounts": (slice(0, N_NUMBERS), 0.001),
    "curved amounts": (slice(0, 2 * N_NUMBERS), 0.001),
    "amounts and categories": ([*range(N_NUMBERS), *range(2 * N_NUMBERS, 2 * N_NUMBERS + BUCKETS * len(CATEGORY_COLUMNS))], 0.001),
    "all": (slice(None), 0.001),
    "all, held back": (slice(None), 0.1),
}


def property_rows(features: DataFrame, ids: list[str]) -> DataFrame:
    """One row per sheet row and target with the model inputs: logarithms of the amounts, and the category codes."""
    numbers = [F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in FEATURE_ELEMENTS]
    wide = with_inputs(features, numbers, [F.col(c) for c in CATEGORY_COLUMNS])
    return targets_long(wide.select(*ids, "numbers", "places", *SHEET_TARGETS), SHEET_TARGETS)


def predict_missing_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """A prediction for each unmeasured target cell of the readable sheet rows, learned from the rows where it was measured."""
    features = store(sheet_features(load_sheet(spark, data_dir), missing_targets="null"), "features")
    rows = property_rows(features.withColumn("fold", F.lit(0)), ["row_no", "fold"])
    models = {key: fit_ridge([m]) for key, m in gather_moments(rows).items()}
    return predict_linear(rows.where("y IS NULL"), models).select("row_no", "target", "prediction", "n_train")


def learn_sheet(sheet: DataFrame, path: str) -> None:
    """Store under ``path`` what scoring another sheet needs: the category dictionary and the scaled models of all targets.

    Rows with unreadable cells go to the ``quarantine`` table there.
    """
    spark = sheet.sparkSession
    write_quarantine(sheet, f"{path}/quarantine")
    category_dictionary(sheet, CATEGORY_COLUMNS).write.parquet(f"{path}/dictionary")
    features = sheet_features(sheet, missing_targets="null", dictionary=spark.read.parquet(f"{path}/dictionary"))
    moments = gather_moments(property_rows(features.withColumn("fold", F.lit(0)), ["row_no", "fold"]))
    models_to_table(spark, {key: fit_ridge([m]) for key, m in moments.items()}).write.parquet(f"{path}/models")


def score_sheet(sheet: DataFrame, path: str) -> DataFrame:
    """Predict all targets of a sheet's readable rows with what ``learn_sheet`` stored.

    ``n_unseen`` counts a row's categories that the stored dictionary lacks; they add nothing to the prediction.
    """
    spark = sheet.sparkSession
    write_quarantine(sheet, f"{scratch_path(spark, 'new-sheet')}/quarantine")
    filled = sum(F.when(is_missing_cell(c, zero_is_missing=True), 0).otherwise(1) for c in CATEGORY_COLUMNS)
    features = sheet_features(sheet.withColumn("_filled", filled), dictionary=spark.read.parquet(f"{path}/dictionary"), keep=["_filled"])
    known = sum(F.when(F.col(c).isNull(), 0).otherwise(1) for c in CATEGORY_COLUMNS)
    rows = property_rows(features.withColumn("n_unseen", F.col("_filled") - known).withColumn("fold", F.lit(0)), ["row_no", "fold", "n_unseen"])
    scored = predict_linear(rows.drop("y"), models_from_table(spark.read.parquet(f"{path}/models")))
    return scored.select("row_no", "target", "prediction", F.col("n_unseen").cast("int").alias("n_unseen"), "n_train")


def choose_property_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cross-validate every setting for each target on folds 1 to 9, and score the best on fold 10; it is stored under ``path``."""
    features = store(sheet_features(load_sheet(spark, data_dir), missing_targets="null"), "features")
    moments = gather_moments(property_rows(assign_folds(features, "row_no", 10, 1), ["row_no", "fold"]))
    rows, chosen = [], {}
    for target in SHEET_TARGETS:
        folds = {f: m for (t, f), m in moments.items() if t == target}
        learned = {f: m for f, m in folds.items() if f < 10}
        means = {}
        for name, (inputs, ridge) in SETTINGS.items():
            models = {f: fit_ridge((m for g, m in learned.items() if g != f), ridge, inputs) for f in learned}
            scores = [s for f, model in models.items() if model and (s := model.r2(folds[f])) is not None]
            means[name] = sum(scores) / len(scores) if scores else None
        best = max(SETTINGS, key=lambda name: (means[name] is not None, means[name] or 0.0))
        final = fit_ridge(learned.values(), SETTINGS[best][1], SETTINGS[best][0])
        if final:
            chosen[target, 0] = final
        n_rows = int(sum(m.n for m in folds.values()))
        rows += [(target, name, n_rows, means[name], name == best, final.r2(folds.get(10)) if final and name == best else None) for name in SETTINGS]
    models_to_table(spark, chosen).write.parquet(path or scratch_path(spark, "chosen-models"))
    return spark.createDataFrame(rows, "target string, setting string, n_rows long, validation_r2 double, chosen boolean, test_r2 double")


def predict_new_heats(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Predict each measurement from grade and lookups by models that saw no specimen of its heat.

    R² per target over these predictions is stored under ``path`` and logged.
    """
    measured = F.greatest(*[F.coalesce(F.abs(t) < float("inf"), F.lit(False)) for t in SPECIMEN_TARGETS])
    current = current_versions(load_specimens(spark, data_dir)).where(F.col("heat_no").isNotNull() & measured)
    current = store(current.select("specimen_id", "grade", "heat_no", "treatment_no", *SPECIMEN_TARGETS), "heat-specimens")
    heats = seeded_positions(current.select("heat_no").distinct(), "heat_no")
    heats = store(heats.select("heat_no", (F.col("position") % HEAT_FOLDS + 1).cast("int").alias("fold")), "heat-folds")
    # Folds come before the lookups' many columns, and a specimen's properties, which share all inputs, stay side by side.
    tidy = enrich_specimens(join_unique(current, heats, "heat_no", fits_broadcast(heats)), load_lookups(spark, data_dir), keyed=current)
    texts = ["grade", "phase", "grain_size", "inclusion_rating", "steps", "furnace"]
    categories = [F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in texts]
    numbers = [F.col(c) for c in CHEMISTRY_COLUMNS] + [F.col(c).try_cast("double") for c in ("grain_size", "hardness_hb")]
    wide = with_inputs(tidy, numbers, categories).select("specimen_id", "heat_no", "fold", *SPECIMEN_TARGETS, "numbers", "places")
    rows = split_by_target(store(wide, "heat-rows"), SPECIMEN_TARGETS).where("abs(y) < double('inf')")
    moments = gather_moments(rows)
    fitted = {(t, f): fit_ridge(m for (u, g), m in moments.items() if u == t and g != f) for t, f in moments}
    found = store(predict_linear(rows, {k: m for k, m in fitted.items() if m}), "heat-predictions")
    scores = regression_scores(found, ["target"])
    scores.write.parquet(path or scratch_path(spark, "new-heats-report"))
    for r in scores.collect():
        log.info("R2 of %s on heats left out: %s", r["target"], r["r2"])
    return found.select("specimen_id", "target", "heat_no", "fold", "y", "prediction", "n_train")
