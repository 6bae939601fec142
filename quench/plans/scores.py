"""Scores of stored cross-validation runs: per-fold metrics, score lists, report records, summaries.

Per-fold metrics are one partially aggregated group-by over the stored predictions keyed by
(report, target, fold, split); everything after it works on one row per group, a table
bounded by runs × targets × folds, not by rows predicted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.functions.cells import is_present
from quench.operators.metrics import mean_of_present, regression_scores, scores_in_fold_order
from quench.schema import TARGET_LABELS
from quench.session import read_table, scratch_path
from quench.sources.reports import read_reports, write_reports

FOLD_KEYS = ["report_id", "target", "fold", "split"]
REPORT_SETTINGS = ["layers", "epoch_num", "optimizer", "lr", "loss_type"]


def display_label(target: str | Column) -> Column:
    """Display label of a Chinese target name; other names give NULL."""
    target = F.col(target) if isinstance(target, str) else target
    pairs = []
    for name, label in TARGET_LABELS.items():
        pairs += [F.lit(name), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), target)


def fold_scores(predictions: DataFrame) -> DataFrame:
    """``(report_id, target, fold, split, n_pairs, sse, mse, r2)`` over present pairs."""
    return regression_scores(predictions, FOLD_KEYS)


def score_lists(r2: DataFrame) -> DataFrame:
    """``(report_id, target, train, test)``: R² lists in fold order."""
    return scores_in_fold_order(r2, ["report_id", "target"])


def report_records(predictions: DataFrame, reports: DataFrame) -> DataFrame:
    """One record per run in ``predictions``: its stored settings and per-target score lists."""
    lists = score_lists(fold_scores(predictions))
    per_run = lists.groupBy("report_id").agg(
        F.array_sort(F.collect_list(F.struct("target", "train", "test"))).alias("scores")
    )
    settings = distinct_reports(reports).select("report_id", *REPORT_SETTINGS)
    runs = predictions.select("report_id").distinct()  # a run without a usable pair has no scores
    return runs.join(per_run, "report_id", "left").join(settings, "report_id", "left").select(
        "report_id",
        F.col("layers").cast("array<int>"),
        F.col("epoch_num").cast("int"),
        "optimizer",
        F.col("lr").cast("double"),
        "loss_type",
        F.coalesce("scores", F.array().cast(per_run.schema["scores"].dataType)).alias("scores"),
    )


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per report_id (stored copies are equal)."""
    return reports.dropDuplicates(["report_id"])


def summary_of(reports: DataFrame) -> DataFrame:
    """Per report and target: fold count, mean train and test R² over non-NULL scores, label."""
    exploded = reports.select("report_id", F.explode("scores").alias("s"))
    return exploded.select(
        "report_id",
        F.col("s.target").alias("target"),
        display_label(F.col("s.target")).alias("label"),
        F.size(F.coalesce(F.col("s.test"), F.array().cast("array<double>"))).cast("int").alias("n_folds"),
        mean_of_present(F.col("s.train")).alias("mean_train_r2"),
        mean_of_present(F.col("s.test")).alias("mean_test_r2"),
    )


# ---------------------------------------------------------------- queries


def r2_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of stored predictions per report, target, fold and split."""
    scores = fold_scores(read_table(spark, data_dir, "holdout_predictions"))
    return scores.select(*FOLD_KEYS, "n_pairs", "r2")


def mse_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of stored predictions per report, target, fold and split."""
    scores = fold_scores(read_table(spark, data_dir, "holdout_predictions"))
    return scores.select(*FOLD_KEYS, "n_pairs", "mse")


def mean_test_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean test R² per report and target over the folds present, with the display label."""
    tests = fold_scores(read_table(spark, data_dir, "holdout_predictions")).where(F.col("split") == "Test")
    return tests.groupBy("report_id", "target").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"), F.avg("r2").alias("mean_test_r2")
    ).select("report_id", "target", display_label("target").alias("label"), "n_folds", "mean_test_r2")


def collect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's Train and Test R² per target, as lists in fold order."""
    return score_lists(fold_scores(read_table(spark, data_dir, "holdout_predictions")))


def experiment_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One report record per run, written as JSON and returned as read back from the files.

    ``path`` defaults to a fresh folder under the session's shared checkpoint folder.
    """
    records = report_records(
        read_table(spark, data_dir, "holdout_predictions"), read_table(spark, data_dir, "experiment_reports")
    )
    path = path or scratch_path(spark, "experiment-report")
    write_reports(records, path)
    return read_reports(spark, path)


def dead_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted models whose every present prediction is exactly 0 (0.0 and -0.0 alike)."""
    preds = read_table(spark, data_dir, "holdout_predictions").where(is_present("prediction"))
    agg = preds.groupBy("report_id", "target", "fold").agg(
        F.count(F.lit(1)).alias("n_rows"), F.bool_and(F.col("prediction") == F.lit(0.0)).alias("_all_zero")
    )
    return agg.where("_all_zero").select("report_id", "target", "fold", F.col("n_rows").cast("long"))


def score_summary(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per stored report and target: fold count and mean train and test R² with the display label.

    The stored reports are written in the report JSON shape and read back from those files,
    so the summary runs on exactly what a report consumer reads.
    """
    reports = distinct_reports(read_table(spark, data_dir, "experiment_reports"))
    path = path or scratch_path(spark, "report-files")
    write_reports(reports.select("report_id", *REPORT_SETTINGS, "scores"), path)
    return summary_of(read_reports(spark, path))


def score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored report's Train and Test lists paired with fold numbers from 1."""
    reports = distinct_reports(read_table(spark, data_dir, "experiment_reports"))
    empty = F.array().cast("array<double>")
    per_target = reports.select("report_id", F.explode("scores").alias("s"))
    zipped = per_target.select(
        "report_id",
        F.col("s.target").alias("target"),
        F.posexplode(F.arrays_zip(F.coalesce("s.train", empty).alias("train"), F.coalesce("s.test", empty).alias("test"))).alias("pos", "p"),
    )
    return zipped.select(
        "report_id",
        "target",
        (F.col("pos") + 1).cast("int").alias("fold"),
        F.col("p.train").alias("train_r2"),
        F.col("p.test").alias("test_r2"),
    )


# Each query's result stated independently as DuckDB SQL over the tables registered under their names (used by the tests).
_PAIRS = """pairs AS (
  SELECT * FROM holdout_predictions
  WHERE y IS NOT NULL AND NOT isnan(y) AND prediction IS NOT NULL AND NOT isnan(prediction))"""

_FOLD = f"""{_PAIRS},
m AS (SELECT report_id, target, fold, split, avg(y) AS my FROM pairs GROUP BY ALL),
g AS (
  SELECT p.report_id, p.target, p.fold, p.split, count(*) AS n_pairs,
    sum((p.y - p.prediction) * (p.y - p.prediction)) AS sse, sum((p.y - m.my) * (p.y - m.my)) AS sst
  FROM pairs p JOIN m USING (report_id, target, fold, split) GROUP BY ALL),
r AS (
  SELECT report_id, target, fold, split, n_pairs, sse / n_pairs AS mse,
    CASE WHEN n_pairs < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END)
         ELSE 1 - sse / sst END AS r2
  FROM g)"""

_LABEL = "CASE target " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in TARGET_LABELS.items()) + " END"

R2_BY_FOLD_SQL = f"""WITH {_FOLD} SELECT report_id, target, fold, split, n_pairs, r2 FROM r"""

MSE_BY_FOLD_SQL = f"""WITH {_FOLD} SELECT report_id, target, fold, split, n_pairs, mse FROM r"""

MEAN_TEST_SCORE_SQL = f"""WITH {_FOLD}
SELECT report_id, target, {_LABEL} AS label, CAST(count(*) AS INTEGER) AS n_folds, avg(r2) AS mean_test_r2
FROM r WHERE split = 'Test' GROUP BY report_id, target"""

COLLECT_SCORES_SQL = f"""WITH {_FOLD},
mx AS (SELECT report_id, target, max(fold) AS f FROM r GROUP BY ALL),
grid AS (SELECT report_id, target, i AS fold FROM mx, range(1, mx.f + 1) t(i))
SELECT grid.report_id, grid.target,
  list(tr.r2 ORDER BY grid.fold) AS train, list(te.r2 ORDER BY grid.fold) AS test
FROM grid
LEFT JOIN r tr ON tr.report_id = grid.report_id AND tr.target = grid.target AND tr.fold = grid.fold AND tr.split = 'Train'
LEFT JOIN r te ON te.report_id = grid.report_id AND te.target = grid.target AND te.fold = grid.fold AND te.split = 'Test'
GROUP BY grid.report_id, grid.target"""

DEAD_FIT_REPORT_SQL = """SELECT report_id, target, fold, count(*) AS n_rows
FROM holdout_predictions WHERE prediction IS NOT NULL AND NOT isnan(prediction)
GROUP BY report_id, target, fold HAVING bool_and(prediction = 0)"""

_DISTINCT_REPORTS = "rep AS (SELECT * FROM experiment_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1)"

SCORE_SERIES_SQL = f"""WITH {_DISTINCT_REPORTS},
s AS (SELECT report_id, unnest(scores) AS s FROM rep WHERE scores IS NOT NULL)
SELECT report_id, s.target AS target, CAST(i AS INTEGER) AS fold, s.train[i] AS train_r2, s.test[i] AS test_r2
FROM s, range(1, greatest(coalesce(len(s.train), 0), coalesce(len(s.test), 0)) + 1) t(i)"""

SCORE_SUMMARY_SQL = f"""WITH {_DISTINCT_REPORTS},
s AS (SELECT report_id, unnest(scores) AS s FROM rep WHERE scores IS NOT NULL)
SELECT report_id, s.target AS target,
  CASE s.target {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in TARGET_LABELS.items())} END AS label,
  CAST(coalesce(len(s.test), 0) AS INTEGER) AS n_folds,
  list_avg(list_filter(s.train, lambda x: x IS NOT NULL)) AS mean_train_r2,
  list_avg(list_filter(s.test, lambda x: x IS NOT NULL)) AS mean_test_r2
FROM s"""

EXPERIMENT_REPORT_SQL = f"""WITH cs AS ({COLLECT_SCORES_SQL}), {_DISTINCT_REPORTS}
SELECT cs.report_id, any_value(rep.layers) AS layers, any_value(rep.epoch_num) AS epoch_num,
  any_value(rep.optimizer) AS optimizer, any_value(rep.lr) AS lr, any_value(rep.loss_type) AS loss_type,
  list({{'target': cs.target, 'train': cs.train, 'test': cs.test}} ORDER BY cs.target) AS scores
FROM cs LEFT JOIN rep USING (report_id) GROUP BY cs.report_id"""
