import pytest
from tables import sf_dir
from oracle import assert_same

from quench.plans import scores as s


@pytest.mark.parametrize(
    "query, sql",
    [
        (s.r2_by_fold, s.R2_BY_FOLD_SQL),
        (s.mse_by_fold, s.MSE_BY_FOLD_SQL),
        (s.mean_test_score, s.MEAN_TEST_SCORE_SQL),
        (s.collect_scores, s.COLLECT_SCORES_SQL),
        (s.dead_fit_report, s.DEAD_FIT_REPORT_SQL),
        (s.score_series, s.SCORE_SERIES_SQL),
        (s.score_summary, s.SCORE_SUMMARY_SQL),
        (s.experiment_report, s.EXPERIMENT_REPORT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_score_queries_match_sql(spark, query, sql, sf):
    d = sf_dir(sf)
    assert_same(query(spark, d), sql, d)


def test_r2_rules_on_small_groups(spark):
    # Made-up predictions: a fit with R² -6, an exact fit and a wrong fit on a constant label, one pair.
    rows = [
        (1, "t", 1, "Test", 1.0, 2.0), (1, "t", 1, "Test", 2.0, 4.0), (1, "t", 1, "Test", 3.0, 6.0),
        (1, "t", 2, "Test", 1.0, 1.0), (1, "t", 2, "Test", 1.0, 1.0),
        (1, "t", 3, "Test", 1.0, 2.0), (1, "t", 3, "Test", 1.0, 2.0),
        (1, "t", 4, "Test", 1.0, 2.0),
        (1, "t", 4, "Test", None, 2.0), (1, "t", 4, "Test", float("nan"), 2.0),
    ]
    df = spark.createDataFrame(rows, "report_id long, target string, fold int, split string, y double, prediction double")
    got = {r["fold"]: (r["n_pairs"], r["mse"], r["r2"]) for r in s.fold_scores(df).collect()}
    assert got[1][0] == 3 and abs(got[1][1] - 14 / 3) < 1e-12 and abs(got[1][2] + 6) < 1e-12
    assert got[2][2] == 1.0
    assert got[3][2] == 0.0
    assert got[4][0] == 1 and got[4][2] is None
