import pytest
from tables import sf_dir
from oracle import assert_same

from quench.operators import enrich, joins
from quench.plans import tidy


@pytest.mark.parametrize(
    "query, sql",
    [
        (tidy.tidy_by_target, tidy.TIDY_BY_TARGET_SQL),
        (tidy.tidy_by_target_falsy, tidy.TIDY_BY_TARGET_FALSY_SQL),
        (tidy.tidy_all, tidy.TIDY_ALL_SQL),
        (tidy.join_chemistry, tidy.JOIN_CHEMISTRY_SQL),
        (tidy.join_microstructure, tidy.JOIN_MICROSTRUCTURE_SQL),
        (tidy.join_heat_treatment, tidy.JOIN_HEAT_TREATMENT_SQL),
        (tidy.composite_keys, tidy.COMPOSITE_KEYS_SQL),
        (tidy.load_lookup_tables, tidy.LOAD_LOOKUP_TABLES_SQL),
        (tidy.lookup_repeated_keys, tidy.LOOKUP_REPEATED_KEYS_SQL),
        (tidy.enrichment_coverage, tidy.ENRICHMENT_COVERAGE_SQL),
        (tidy.treatment_steps, tidy.TREATMENT_STEPS_SQL),
        (tidy.index_by_target, tidy.INDEX_BY_TARGET_SQL),
        (tidy.tempering_curve, tidy.TEMPERING_CURVE_SQL),
        (tidy.suggest_lookup_keys, tidy.SUGGEST_LOOKUP_KEYS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_tidy_queries_match_sql(spark, query, sql, sf):
    d = sf_dir(sf)
    assert_same(query(spark, d), sql, d)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_tidy_without_broadcast_matches_sql(spark, sf):
    d = sf_dir(sf)
    lookups = tidy.load_lookups(spark, d)
    current = tidy.current_versions(tidy.load_specimens(spark, d))
    dims = tidy.specimen_dimensions(lookups, current.columns, broadcast_max_bytes=None)
    assert not any(dim.broadcast for dim in dims)
    enriched = tidy.enrich_specimens(current, lookups, dims)
    got = tidy.split_by_target(enriched, tidy.SPECIMEN_TARGETS).select(*tidy.TIDY_COLUMNS)
    assert_same(got, tidy.TIDY_BY_TARGET_SQL, d)


def test_wide_rows_are_shuffled_once_for_all_lookups(spark):
    d = sf_dir("odd")
    specimens = tidy.load_specimens(spark, d)
    lookups = tidy.load_lookups(spark, d)
    dims = tidy.specimen_dimensions(lookups, specimens.columns, broadcast_max_bytes=None)
    plan = tidy.enrich_specimens(specimens, lookups, dims)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join ") == 1


def test_shuffled_rows_carry_their_lookup_keys_once(spark, monkeypatch):
    carried = []

    def join_unique(rows, table, key, *args):
        carried.append((key, rows.columns))
        return joins.join_unique(rows, table, key, *args)

    monkeypatch.setattr(enrich, "join_unique", join_unique)
    d = sf_dir("odd")
    specimens = tidy.load_specimens(spark, d)
    dims = tidy.specimen_dimensions(tidy.load_lookups(spark, d), specimens.columns, broadcast_max_bytes=None)
    joined = enrich.join_dimensions(specimens, dims)
    assert joined.columns[: len(specimens.columns)] == specimens.columns
    wide = [columns for key, columns in carried if key == enrich.KEYS]
    assert len(wide) == 1 and not {"grade", "heat_no", "treatment_no"} & set(wide[0])


def test_repeated_lookup_entries_match_the_repeated_keys(spark):
    d = sf_dir("odd")
    entries = tidy.repeated_lookup_entries(spark, d).toPandas()
    keys = tidy.lookup_repeated_keys(spark, d).toPandas()
    counts = entries.groupby(["lookup", "lookup_key"]).size()
    assert len(counts) == len(keys)
    for r in keys.itertuples():
        assert counts[(r.lookup, r.lookup_key)] == r.n_rows
        winners = entries[(entries.lookup == r.lookup) & (entries.lookup_key == r.lookup_key) & entries.wins]
        assert list(winners.entry_no) == [r.winning_entry_no]


def test_written_files_hold_the_rows_but_for_characters_gbk_lacks(spark):
    d = sf_dir("odd")

    def encoded(value):
        return value.encode("gbk", "replace").decode("gbk") if isinstance(value, str) else value

    def rows(df):
        return sorted(repr(tuple(map(encoded, r))) for r in df.collect())

    assert rows(tidy.tidy_by_target_written(spark, d)) == rows(tidy.tidy_by_target(spark, d))
