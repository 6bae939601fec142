import math
import os

from quench.functions.keys import composite_key
from quench.operators.encode import apply_codes, category_dictionary
from quench.operators.enrich import enrich_available
from quench.operators.indexing import dense_index
from quench.operators.lookups import (
    attribute_table,
    count_repeated_keys,
    header_names,
    lookup_entries,
    lookup_profiles,
)
from quench.operators.reshape import split_by_target, union_by_name
from quench.plans.prepare import sheet_features
from quench.schema import SHEET_TEXT_COLUMNS
from quench.sources.lookups import read_json_lookup


def test_composite_key_never_skips_a_null_part(spark):
    df = spark.createDataFrame([("45", "7"), ("45", None)], "grade string, heat_no string")
    assert [r.k for r in df.select(composite_key("grade", "heat_no").alias("k")).collect()] == ["45-7", None]


def test_json_lookup_from_literal_bytes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "chem.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"column_names":["C"],"45-7":[0.45],"45-8":[],"45-9":null,"45-6":[0.3],"45-6":[NaN]}')
    raw = read_json_lookup(spark, path)
    rows = {(r.lookup_key, r.entry_no): r["values"] for r in raw.collect()}
    assert rows[("45-6", 5)] == ["NaN"]
    entries = {r.lookup_key: list(r["values"]) for r in lookup_entries(raw).collect()}
    assert entries == {"45-7": ["0.45"], "45-6": ["NaN"]}
    wide = {r.lookup_key: r.C for r in attribute_table(raw, numeric=True).collect()}
    assert wide == {"45-7": 0.45, "45-6": None}


def test_json_lookup_in_several_files_takes_the_last_file(spark, scratch_dir):
    files = {"part-2.json": '{"column_names":["C"],"45-8":[0.1],"45-7":[0.2]}', "part-10.json": '{"45-7":[0.3]}'}
    for name, content in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.write(content)
    entries = {r.lookup_key: list(r["values"]) for r in lookup_entries(read_json_lookup(spark, scratch_dir)).collect()}
    assert entries == {"45-7": ["0.3"], "45-8": ["0.1"]}


def test_enrich_available_chooses_lookups_by_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "chem.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"column_names":["C"],"45-7":["0.45"]}')
    chem = read_json_lookup(spark, path)
    heat = spark.createDataFrame([("column_names", 0, ["steps"]), ("45-1", 1, ["淬火"])], "lookup_key string, entry_no long, values array<string>")
    lookups = {"chemistry": chem, "heat_treatment": heat}
    only_heat = spark.createDataFrame([("45", "7"), ("45", "8"), (None, "7")], "grade string, heat_no string")
    out = enrich_available(only_heat, lookups)
    assert out.count() == 3 and "C" in out.columns and "steps" not in out.columns
    assert sorted((r.heat_no, r.C) for r in out.where("grade = '45'").collect()) == [("7", 0.45), ("8", None)]
    no_grade = spark.createDataFrame([("7",)], "heat_no string")
    assert enrich_available(no_grade, lookups).columns == ["heat_no"]


def test_lookup_profiles_in_one_scan(spark):
    schema = "lookup_key string, entry_no long, values array<string>"
    chem = spark.createDataFrame(
        [
            ("column_names", 1, ["C"]),
            ("column_names", 9, ["C", "Mn"]),
            ("45-7", 2, ["0.45", "0.6"]),
            ("45-7", 3, ["0.46", None]),
            ("45-8", 4, []),
            ("45-9", 5, None),
        ],
        schema,
    )
    empty = spark.createDataFrame([], schema)
    profiles = lookup_profiles({"chemistry": chem, "heat_treatment": empty})
    assert profiles["chemistry"].names == header_names(chem) == ["C", "Mn"]
    assert profiles["chemistry"].rows == 4
    assert profiles["heat_treatment"].names == [] and profiles["heat_treatment"].rows == 0
    kept = attribute_table(chem, names=["C", "Mn"]).collect()
    variable = sum(len(r.lookup_key) + sum(len(v or "") for v in (r.C, r.Mn)) for r in kept)
    assert profiles["chemistry"].size_bound >= variable + 8 * 4 * len(kept)


def test_count_repeated_keys_per_lookup(spark):
    schema = "lookup_key string, entry_no long, values array<string>"
    chem = spark.createDataFrame(
        [("column_names", 1, ["C"]), ("column_names", 2, ["C"]), ("45-7", 3, ["0.4"]), ("45-7", 4, None), ("45-8", 5, [])],
        schema,
    )
    heat = spark.createDataFrame([("45-7", 1, ["a"]), ("45-7", 2, ["a"]), ("45-7", 3, ["b"]), ("40-1", 4, ["c"])], schema)
    assert count_repeated_keys({"chemistry": chem, "heat_treatment": heat}) == 2
    assert count_repeated_keys({"chemistry": chem}) == 1
    assert count_repeated_keys({}) == 0


def test_first_seen_codes(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b"), (5, "c"), (6, "0"), (7, "-")], "row_no long, m string")
    d = category_dictionary(df, ["m"])
    coded = apply_codes(df, d, ["m"]).orderBy("row_no").collect()
    assert [r.m for r in coded] == [1, 2, None, 1, 3, None, None]


def test_packed_elements_by_hand(spark):
    # Made-up sheet rows: each packs extra elements in its own way.
    cells = {c: None for c in SHEET_TEXT_COLUMNS}
    rows = []
    for i, (other, ni) in enumerate([("Cu0.2，Al0.03", None), ("Cu0.1，Cu0.3", None), ("Ni0.5", "0.1"), (None, None), ("Cu.5", None)]):
        r = dict(cells, other=other, Ni=ni)
        rows.append((i, *[r[c] for c in SHEET_TEXT_COLUMNS]))
    schema = "row_no long, " + ", ".join(f"`{c}` string" for c in SHEET_TEXT_COLUMNS)
    sheet = spark.createDataFrame(rows, schema)
    got = {r.row_no: r for r in sheet_features(sheet).collect()}
    assert (got[0].Cu, got[0].Al) == (0.2, 0.03)
    assert (got[1].Cu, got[1].Al) == (0.3, None)
    assert (got[2].Ni, got[2].Cu, got[2].Al) == (0.5, None, None)
    assert (got[3].Cu, got[3].Al, got[3].Ni) == (0.0, 0.0, 0.0)
    assert (got[4].Cu, got[4].Al) == (None, None)


def test_target_filters_and_union(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 0.0), (3, None), (4, float("nan"))], "id long, y double")
    keep = sorted(r.id for r in split_by_target(df, ["y"]).collect())
    falsy = sorted(r.id for r in split_by_target(df, ["y"], drop="falsy").collect())
    assert keep == [1, 2] and falsy == [1, 4]
    a = spark.createDataFrame([(1, 2)], "a long, b long")
    b = spark.createDataFrame([(3, 4)], "a long, c long")
    assert sorted(tuple(r) for r in union_by_name(a, b).collect()) == [(1, 2, None), (3, None, 4)]


def test_shuffled_lookup_join_keeps_null_keys(spark, scratch_dir):
    from quench.operators.enrich import dimension, join_dimension

    heat = spark.createDataFrame(
        [("column_names", 0, ["steps"]), ("45-1", 1, ["淬火"]), ("45-2", 2, [])], "lookup_key string, entry_no long, values array<string>"
    )
    facts = spark.createDataFrame([(1, "45", "1"), (2, "45", None), (3, None, "1"), (4, "45", "2")], "id long, grade string, treatment_no string")
    for bound in (None, 64 * 1024 * 1024):
        dim = dimension(heat, "heat_treatment", ["grade", "treatment_no"], facts.columns, broadcast_max_bytes=bound)
        assert dim.broadcast == (bound is not None)
        got = sorted((r.id, r.steps, r.m) for r in join_dimension(facts, dim, matched_column="m").collect())
        assert got == [(1, "淬火", True), (2, None, False), (3, None, False), (4, None, False)]


def test_strict_and_lenient_double_cast(spark):
    import pytest

    from quench.functions.cells import clean_cell, to_double

    df = spark.createDataFrame([(None,), ("-",), ("-1.5",), ("2",)], "c string")
    got = [r.x for r in df.select(to_double(clean_cell("c")).alias("x")).collect()]
    assert got == [0.0, 0.0, -1.5, 2.0]
    bad = spark.createDataFrame([("0.2%",)], "c string")
    assert [r.x for r in bad.select(to_double("c", strict=False).alias("x")).collect()] == [None]
    with pytest.raises(Exception):
        bad.select(to_double("c").alias("x")).collect()


def test_missing_targets_can_stay_null(spark):
    cells = {c: None for c in SHEET_TEXT_COLUMNS}
    rows = [(1, *[dict(cells, yield_strength="-", tensile_strength="500")[c] for c in SHEET_TEXT_COLUMNS])]
    schema = "row_no long, " + ", ".join(f"`{c}` string" for c in SHEET_TEXT_COLUMNS)
    sheet = spark.createDataFrame(rows, schema)
    zero = sheet_features(sheet).collect()[0]
    null = sheet_features(sheet, missing_targets="null").collect()[0]
    assert (zero.yield_strength, zero.tensile_strength) == (0.0, 500.0)
    assert (null.yield_strength, null.tensile_strength) == (None, 500.0)


def test_index_keeps_rows_of_a_null_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, v int")
    found = sorted((r.v, r.row_index) for r in dense_index(df, "v", "g", n_buckets=2).collect())
    assert found == [(1, 0), (2, 1), (3, 0)]
