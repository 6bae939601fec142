import pandas as pd
import numpy as np
import pytest
from tables import sf_dir
from quench.plans import folds


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_kfold_split_marks_each_row_test_once(spark, sf):
    d = sf_dir(sf)
    assigned = folds.kfold_assign(spark, d).toPandas()
    split = folds.kfold_split(spark, d).toPandas()
    n = len(assigned)
    assert assigned.row_no.is_unique
    assert len(split) == 10 * n
    tests = split[split.split == "Test"].merge(assigned, on="row_no", suffixes=("", "_own"))
    assert len(tests) == n and (tests.fold == tests.fold_own).all()
    sizes = assigned.fold.value_counts()
    assert sizes.max() - sizes.min() <= 1


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_fold_safe_scaling_uses_training_rows_only(spark, sf):
    d = sf_dir(sf)
    got = folds.fold_safe_scaling(spark, d).toPandas()
    from quench.plans.prepare import sheet_features, load_sheet

    feats = sheet_features(load_sheet(spark, d)).toPandas()
    own = folds.kfold_assign(spark, d).toPandas()
    feats = feats.merge(own, on="row_no")
    for f in (1, 4, 10):
        train = feats[feats.fold != f]
        part = got[got.fold == f].set_index("row_no")
        for c in ["melting_method", "hot_working_state_1"]:
            lo, hi = train[c].min(), train[c].max()
            x = feats.set_index("row_no")[c].astype("float64")
            want = (x - lo) / ((hi - lo) / 2) - 1 if hi > lo else x * np.nan
            pd.testing.assert_series_equal(part[c].sort_index(), want.sort_index(), check_names=False, atol=1e-12)
        assert set(part.split[part.index.isin(feats[feats.fold == f].row_no)]) == {"Test"}
