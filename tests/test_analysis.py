import os

import pytest
from pyspark.sql import functions as F
from tables import sf_dir

from quench.operators.joins import heavy_keys, join_unique
from quench.plans import exports, prepare
from quench.plans.tidy import load_lookups, load_specimens
from quench.schema import FEATURE_COLUMNS, SHEET_TARGETS
from quench.sources.csv import read_csv_in_order, write_csv


def test_element_names_stay_apart(spark, scratch_dir):
    data = spark.read.parquet(f"{sf_dir('sf0.001')}/sheet.parquet").limit(3)
    sheet = data.withColumn("other", F.lit("CO0.1，Co0.2，a b0.3，0.4，x.y`0.5"))
    prepare.write_wide_elements(sheet, f"{scratch_dir}/wide")
    names = [c.split("_", 1)[1] for c in spark.read.parquet(f"{scratch_dir}/wide").columns[1:]]
    assert {"CO", "Co", "a b", "", "x.y`"} <= set(names)
    with pytest.raises(ValueError, match="more than 5"):
        prepare.write_wide_elements(sheet, f"{scratch_dir}/none", max_elements=5)


def test_lines_are_numbered_through_all_files(spark, scratch_dir):
    numbers = [(float(i), None if i % 7 == 0 else i / 3) for i in range(1000)]
    for part, (a, b) in enumerate([(0, 1), (1, 620), (620, 1000)]):
        write_csv(spark.createDataFrame(numbers[a:b], "x double, y double").coalesce(1), f"{scratch_dir}/in/part={part}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
    try:
        found = read_csv_in_order(spark, f"{scratch_dir}/in", "x double, y double")
        assert sorted((r.position, r.x, r.y) for r in found.collect()) == [(i, x, y) for i, (x, y) in enumerate(numbers)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, columns, n in (("features", FEATURE_COLUMNS, 4), ("targets", SHEET_TARGETS, 5)):
        write_csv(spark.range(n).select(*[F.col("id").cast("double").alias(c) for c in columns]), f"{scratch_dir}/{name}")
    with pytest.raises(ValueError, match="4 rows and the targets files 5"):
        exports.pair_by_position(spark, f"{scratch_dir}/features", f"{scratch_dir}/targets")


def test_frequent_keys_are_spread(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("k"), "id"))
    rows = spark.range(30_000).select("id", key.alias("key"))
    table = spark.createDataFrame([("hot", 1), ("k4", 2), ("absent", 3)], "key string, value int")
    assert heavy_keys(rows, "key") == ["hot"]
    joined = join_unique(rows, table, "key", small=False)
    assert joined.count() == 30_000
    assert {(r.key, r.value) for r in joined.where("value IS NOT NULL").select("key", "value").distinct().collect()} == {("hot", 1), ("k4", 2)}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = join_unique(rows, table, "key", small=False).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 6_500
