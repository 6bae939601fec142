import pytest
from tables import sf_dir
from oracle import assert_same

from quench.plans import prepare as p


@pytest.mark.parametrize(
    "query, sql",
    [
        (p.clean_sheet_cells, p.CLEAN_SHEET_CELLS_SQL),
        (p.category_dictionary, p.CATEGORY_DICTIONARY_SQL),
        (p.element_tokens, p.ELEMENT_TOKENS_SQL),
        (p.quarantine_sheet_rows, p.QUARANTINE_SHEET_ROWS_SQL),
        (p.features_and_targets, p.FEATURES_AND_TARGETS_SQL),
        (p.features_and_targets_lenient, p.FEATURES_AND_TARGETS_LENIENT_SQL),
        (p.prepare_training_table, p.PREPARE_TRAINING_TABLE_SQL),
        (p.feature_vectors, p.FEATURE_VECTORS_SQL),
        (p.element_values, p.ELEMENT_VALUES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_prepare_queries_match_sql(spark, query, sql, sf):
    d = sf_dir(sf)
    assert_same(query(spark, d), sql, d)
