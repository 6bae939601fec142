import os

import pytest
from tables import sf_dir
from oracle import assert_same
from pyspark.sql import functions as F

from quench.plans import exports, prepare, tidy
from quench.sources.csv import describe_columns, drop_columns_matching, normalize_header_names, read_csv_header, read_csv_normalized, write_csv_with_index


def test_header_names_follow_the_pandas_rules():
    assert normalize_header_names(["", "钢号", "状态", "状态"]) == ["Unnamed: 0", "钢号", "状态", "状态.1"]
    assert normalize_header_names(["a", "a", "a", " ", "", "A"]) == ["a", "a.1", "a.2", " ", "Unnamed: 4", "A"]


def test_gbk_header_bytes_read_back(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw.csv")
    with open(path, "wb") as f:
        f.write(",钢号,状态,状态\n0,45,正火,回火\n".encode("gbk"))
    df = read_csv_normalized(spark, path, "GBK")
    assert df.columns == ["Unnamed: 0", "钢号", "状态", "状态.1"]
    assert drop_columns_matching(df).columns == ["钢号", "状态", "状态.1"]
    assert [tuple(r) for r in drop_columns_matching(df).collect()] == [("45", "正火", "回火")]


def test_columns_are_described_by_header_and_filled_cells(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw.csv")
    with open(path, "wb") as f:
        f.write(",钢号,状态,状态, \n0,45,-,,\n1,\\N,\"\",NA, \n".encode("gbk"))
    found = [tuple(r) for r in describe_columns(spark, path, "GBK").collect()]
    assert found == [(0, "", "Unnamed: 0", 2), (1, "钢号", "钢号", 1), (2, "状态", "状态", 1), (3, "状态", "状态.1", 1), (4, " ", " ", 1)]


def test_text_survives_index_round_trips(spark, scratch_dir):
    # Made up for the test: cells that CSV files and NULL marks could change.
    cells = ["", None, "\\N", "\\\\N", "x\\N", "\\", " a, \"b\"\n c ", "\r\n", "NaN", "\\N\n", "−", "'"]
    rows = [(i, c, cells[-1 - i]) for i, c in enumerate(cells)]
    df = spark.createDataFrame(rows, "row_no long, Unnamed_ string, `an Unnamed` string").repartition(3)
    for trip in range(2):
        path = os.path.join(scratch_dir, f"trip{trip}")
        write_csv_with_index(df, path, "row_no")
        df = read_csv_normalized(spark, path)
        assert df.columns[0] == "Unnamed: 0"
        df = df.withColumn("row_no", F.col("row_no").cast("long"))
    assert df.columns[:3] == ["Unnamed: 0", "Unnamed: 0.1", "row_no"]
    kept = drop_columns_matching(df, "Unnamed:")
    assert sorted(map(tuple, kept.collect())) == rows


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_export_specimens_gbk_round_trip(spark, sf, scratch_dir):
    d = sf_dir(sf)
    got = exports.export_specimens_gbk(spark, d, os.path.join(scratch_dir, "gbk"))
    from quench.operators.versions import current_versions

    want = current_versions(spark.read.parquet(f"{d}/specimens.parquet"))
    got_rows = {r.specimen_id: r for r in got.collect()}
    want_rows = {r.specimen_id: r for r in want.collect()}
    assert got_rows.keys() == want_rows.keys()
    for k, w in want_rows.items():
        g = got_rows[k]
        for c in ["grade", "heat_no", "treatment_no", "lab", "tested_at", "recorded_at"]:
            assert g[c] == w[c], (k, c, g[c], w[c])
        for c in ["reduction_of_area", "tensile_strength", "yield_point"]:
            gv, wv = g[c], w[c]
            assert (gv is None and wv is None) or (gv != gv and wv != wv) or gv == wv, (k, c, gv, wv)
        if w.remark is None:
            assert g.remark is None
        else:
            # Characters outside GBK are written as '?'.
            assert g.remark == w.remark.encode("gbk", errors="replace").decode("gbk"), k


def test_write_by_target_replaces_only_written_targets(spark, scratch_dir):
    d = sf_dir("sf0.001")
    out = os.path.join(scratch_dir, "tidy")
    t = tidy.tidy_by_target(spark, d)
    exports.write_by_target(t, out)
    before = sorted(os.listdir(out))
    one = t.where(F.col("target") == "yield_point").limit(3)
    exports.write_by_target(one, out)
    assert sorted(os.listdir(out)) == before
    back = exports.read_csv(spark, os.path.join(out, "target=yield_point"), ", ".join(f"`{c}` string" for c in t.columns if c != "target"), "GBK")
    assert back.count() == 3
    other = exports.read_csv(spark, os.path.join(out, "target=tensile_strength"), ", ".join(f"`{c}` string" for c in t.columns if c != "target"), "GBK")
    assert other.count() == t.where(F.col("target") == "tensile_strength").count()
    assert read_csv_header(spark, os.path.join(out, "target=yield_point"), "GBK")[:3] == ["specimen_id", "y", "grade"]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_training_files_pair_by_row_no(spark, sf, scratch_dir):
    d = sf_dir(sf)
    got = exports.align_features_targets(spark, d, os.path.join(scratch_dir, "files"))
    want = prepare.prepared_table(prepare.load_sheet(spark, d)).select(
        "row_no", prepare.feature_array().alias("features"), *prepare.SHEET_TARGETS
    )
    g = sorted((r.row_no, tuple(r.features), r.yield_strength, r.reduction_of_area) for r in got.collect())
    w = sorted((r.row_no, tuple(r.features), r.yield_strength, r.reduction_of_area) for r in want.collect())
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[0] == b[0] and a[2:] == b[2:]
        for x, y in zip(a[1], b[1]):
            assert (x is None and y is None) or abs(x - y) <= 1e-12 * max(1.0, abs(y))


def test_repeated_row_no_in_a_training_file_is_an_error(spark, scratch_dir):
    d = sf_dir("sf0.001")
    prepared = prepare.prepared_table(prepare.load_sheet(spark, d))
    path = os.path.join(scratch_dir, "files")
    features_path, targets_path = exports.write_training_files(prepared.union(prepared.limit(1)), path)
    with pytest.raises(ValueError):
        exports.read_training_pair(spark, features_path, targets_path).collect()


def test_quarantine_table_holds_whole_bad_rows(spark, scratch_dir):
    d = sf_dir("odd")
    sheet = prepare.load_sheet(spark, d)
    path = os.path.join(scratch_dir, "quarantine")
    prepare.write_quarantine(sheet, path)
    back = spark.read.parquet(path)
    bad = {r.row_no for r in prepare.bad_cells(sheet).collect()}
    assert {r.row_no for r in back.collect()} == bad and back.columns == sheet.columns
    good = {r.row_no for r in prepare.readable_rows(sheet).collect()}
    assert not (good & bad) and len(good) + len(bad) == sheet.count()


def test_tidy_all_single_gbk_table(spark, scratch_dir):
    d = sf_dir("sf0.001")
    t = tidy.tidy_all(spark, d)
    path = os.path.join(scratch_dir, "all")
    exports.write_single_table(t, path)
    assert read_csv_header(spark, path, "GBK") == t.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in t.schema.fields)
    back = exports.read_csv(spark, path, schema, "GBK")
    assert back.count() == t.count()


def test_report_json_keeps_chinese_text(spark, scratch_dir):
    from quench.plans import scores

    d = sf_dir("sf0.001")
    path = os.path.join(scratch_dir, "report")
    scores.experiment_report(spark, d, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert "屈服强度" in text and "\\u" not in text
