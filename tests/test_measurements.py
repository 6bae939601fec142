import pytest
from tables import sf_dir
from oracle import assert_same

from quench.plans import measurements as m


@pytest.mark.parametrize(
    "query, sql",
    [
        (m.target_range, m.TARGET_RANGE_SQL),
        (m.target_moments, m.TARGET_MOMENTS_SQL),
        (m.linear_scale_targets, m.LINEAR_SCALE_TARGETS_SQL),
        (m.z_score_targets, m.Z_SCORE_TARGETS_SQL),
        (m.clip_tensile_strength, m.CLIP_TENSILE_STRENGTH_SQL),
        (m.high_strength_flag, m.HIGH_STRENGTH_FLAG_SQL),
        (m.specimen_targets_long, m.SPECIMEN_TARGETS_LONG_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_measurement_queries_match_sql(spark, query, sql, sf):
    d = sf_dir(sf)
    assert_same(query(spark, d), sql, d)
