import os

import pytest
from tables import sf_dir
from oracle import assert_same
from pyspark.sql import functions as F

from quench.operators import upsert
from quench.operators.upsert import VersionedTable
from quench.operators.lookups import entry_changes
from quench.plans.tidy import TIDY_BY_TARGET_SQL, load_lookups
from quench.schema import SPECIMEN_TARGETS
from quench.streaming import tidy_stream as ts
from quench.streaming.published import PublishedTargets


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_merge_specimen_versions_matches_sql(spark, sf, scratch_dir):
    d = sf_dir(sf)
    got = ts.merge_specimen_versions(spark, d, os.path.join(scratch_dir, "v"))
    assert_same(got, ts.MERGE_SPECIMEN_VERSIONS_SQL, d)


def test_merge_in_batches_any_order_and_replays(spark, scratch_dir):
    d = sf_dir("odd")
    specimens = spark.read.parquet(f"{d}/specimens.parquet")
    parts = specimens.randomSplit([1.0, 1.0, 1.0], seed=3)
    table = VersionedTable(spark, os.path.join(scratch_dir, "v"))
    for i in (2, 0, 1):
        table.merge(parts[i], f"b{i}")
    table.merge(parts[0], "b0")
    assert_same(table.current(), ts.MERGE_SPECIMEN_VERSIONS_SQL, d)
    copy = table.compact(os.path.join(scratch_dir, "copy"))
    copy.merge(parts[1], "b1")
    assert_same(copy.current(), ts.MERGE_SPECIMEN_VERSIONS_SQL, d)


def _sizes(folder):
    paths = [os.path.join(at, f) for at, _, files in os.walk(folder) for f in files]
    return {p: os.path.getmtime(p) for p in paths}, sum(map(os.path.getsize, paths))


def test_a_small_batch_writes_little_and_leaves_the_rest_alone(spark, scratch_dir):
    specimens = spark.read.parquet(f"{sf_dir('sf0.01')}/specimens.parquet")
    table = VersionedTable(spark, os.path.join(scratch_dir, "v"))
    assert table.current() is None
    table.merge(specimens, "all")
    before, size = _sizes(table.root)
    later = specimens.where("recorded_at IS NOT NULL").limit(5).withColumn("recorded_at", F.expr("recorded_at + INTERVAL 1000 DAYS"))
    assert table.merge(later, "made-up / corrections 100%")
    after, new_size = _sizes(table.root)
    assert before.items() <= after.items()
    assert new_size - size < size / 10
    assert not table.merge(later, "made-up / corrections 100%")
    newest = later.groupBy("specimen_id").agg(F.max("recorded_at").alias("recorded_at"))
    assert table.current().join(newest, ["specimen_id", "recorded_at"]).count() == newest.count()


def test_an_interrupted_merge_is_completed(spark, scratch_dir):
    d = sf_dir("odd")
    specimens = spark.read.parquet(f"{d}/specimens.parquet")
    table = VersionedTable(spark, os.path.join(scratch_dir, "v"))
    table.merge(specimens, "a")
    os.remove(os.path.join(table.root, "rows", "batches", "a", "_SUCCESS"))
    assert table.merge(specimens, "a")
    assert_same(table.current(), ts.MERGE_SPECIMEN_VERSIONS_SQL, d)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_stream_equals_batch_after_restart(spark, sf, scratch_dir):
    d = sf_dir(sf)
    # Split the table into files in a shuffled order so batches hold late rows and corrections.
    src = os.path.join(scratch_dir, "incoming")
    specimens = spark.read.parquet(f"{d}/specimens.parquet")
    specimens.repartition(6, F.rand(7)).write.parquet(src)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    held = os.path.join(scratch_dir, "held")
    os.makedirs(held)
    for f in files[3:]:
        os.rename(os.path.join(src, f), os.path.join(held, f))
    root = os.path.join(scratch_dir, "stream")
    lookups = load_lookups(spark, d)
    ts.run_tidy_stream(spark, src, lookups, root, max_files_per_trigger=1)
    for f in files[3:]:
        os.rename(os.path.join(held, f), os.path.join(src, f))
    got = ts.run_tidy_stream(spark, src, lookups, root, max_files_per_trigger=2)
    assert_same(got, ts.STREAM_TIDY_BY_TARGET_SQL, d)


def test_correction_without_values_removes_the_old_rows(spark, scratch_dir):
    # Made-up correction: the only specimen's measured values are withdrawn.
    d = sf_dir("odd")
    first = spark.read.parquet(f"{d}/specimens.parquet").where("tensile_strength > 0").orderBy("specimen_id", "recorded_at").limit(1)
    later = first.withColumn("recorded_at", F.expr("recorded_at + INTERVAL 1 DAY"))
    for target in SPECIMEN_TARGETS:
        later = later.withColumn(target, F.lit(None).cast("double"))
    root, src, lookups = os.path.join(scratch_dir, "stream"), os.path.join(scratch_dir, "incoming"), load_lookups(spark, d)
    first.write.parquet(src)
    assert ts.run_tidy_stream(spark, src, lookups, root).count() > 0
    later.write.mode("append").parquet(src)
    assert ts.run_tidy_stream(spark, src, lookups, root).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_late_lookup_entries_reach_the_published_tables(spark, sf, scratch_dir):
    d = sf_dir(sf)
    specimens, lookups = spark.read.parquet(f"{d}/specimens.parquet"), load_lookups(spark, d)
    is_late = (F.col("entry_no") % 3 == 0) & (F.col("lookup_key") != "column_names")
    late = {n: raw.where(is_late) for n, raw in lookups.items()}
    first, second = specimens.randomSplit([1.0, 1.0], seed=2)
    published = PublishedTargets(spark, os.path.join(scratch_dir, "p"), {n: raw.where(F.coalesce(~is_late, F.lit(True))) for n, raw in lookups.items()})
    published.add_specimens(first, "1")
    before = published.by_target().select("specimen_id", "target", "C", "phase", "steps").collect()
    affected = published.add_entries(late)
    after = published.by_target().select("specimen_id", "target", "C", "phase", "steps").collect()
    assert {r.specimen_id for r in set(before) ^ set(after)} <= {r.specimen_id for r in affected.collect()}
    published.add_specimens(second, "2")
    assert_same(published.by_target(), TIDY_BY_TARGET_SQL, d)


def test_enriched_batches_are_not_shuffled_again_to_be_stored(spark, scratch_dir, monkeypatch):
    d = sf_dir("odd")
    published = PublishedTargets(spark, os.path.join(scratch_dir, "p"), load_lookups(spark, d))
    with monkeypatch.context() as m:
        m.setattr(upsert, "current_versions", lambda *_: pytest.fail("the batch already has one row per specimen"))
        published.add_specimens(spark.read.parquet(f"{d}/specimens.parquet"), "1")
    assert_same(published.by_target(), TIDY_BY_TARGET_SQL, d)


def test_entry_changes(spark):
    schema = "lookup_key string, entry_no long, values array<string>"
    raw = spark.createDataFrame(
        [("column_names", 0, ["x"]), ("same", 1, ["1", None]), ("other", 2, ["1"]), ("gone", 3, ["1"]), ("old", 9, ["1"]), ("empty", 4, [])], schema
    )
    late = spark.createDataFrame(
        [("same", 11, ["1", None]), ("other", 12, ["2"]), ("gone", 13, None), ("old", 5, ["2"]), ("empty", 14, None), ("new", 15, ["1"]), (None, 16, ["1"])],
        schema,
    )
    found = {r.lookup_key: r.change for r in entry_changes(raw, late).collect()}
    assert found == {"other": "changed", "gone": "removed", "new": "added"}
