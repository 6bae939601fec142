"""Tidy jobs: current specimens enriched with their lookups, one dataset per measured property.

Plan shape: scan specimens -> keep each specimen's latest version (one shuffle on
specimen_id, partially limited map-side) -> left joins to the three deduplicated lookups
(broadcast when their measured size allows) -> unpivot the five targets (an Expand, no
shuffle) -> presence filter. Every specimen row is enriched once, however many targets it has.
"""

from __future__ import annotations

import logging
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.functions.cells import plain_number
from quench.functions.keys import composite_key
from quench.operators.enrich import Dimension, attach_lookup, dimension, distinct_keys, enrich_available, join_dimensions, join_to_keys
from quench.operators.indexing import dense_index
from quench.operators.joins import DEFAULT_BROADCAST_MAX_BYTES
from quench.operators.lookups import (
    count_repeated_keys,
    header_names,
    long_attributes,
    lookup_entries,
    lookup_profiles,
    repeated_key_entries,
    repeated_keys,
)
from quench.operators.reshape import split_by_target, union_by_name
from quench.operators.versions import current_versions
from quench.schema import (
    CHEMISTRY_COLUMNS,
    FULLWIDTH_COMMA,
    HEAT_TREATMENT_COLUMNS,
    LOOKUP_KEYS,
    LOOKUP_ORDER,
    MICROSTRUCTURE_COLUMNS,
    NUMERIC_LOOKUPS,
    SPECIMEN_COLUMNS,
    SPECIMEN_TARGETS,
)
from quench.plans.exports import GBK, write_by_target, write_single_table
from quench.session import read_table, scratch_path, store
from quench.sources.csv import read_csv

log = logging.getLogger(__name__)

LOOKUP_ATTRIBUTES = CHEMISTRY_COLUMNS + MICROSTRUCTURE_COLUMNS + HEAT_TREATMENT_COLUMNS
TIDY_COLUMNS = [
    "specimen_id",
    "target",
    "y",
    "grade",
    "heat_no",
    "treatment_no",
    "tested_at",
    "recorded_at",
    "lab",
    "remark",
] + LOOKUP_ATTRIBUTES


def load_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def load_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in LOOKUP_ORDER}


def specimen_dimensions(
    lookups: dict[str, DataFrame],
    existing_columns: list[str] = SPECIMEN_COLUMNS,
    broadcast_max_bytes: int | None = DEFAULT_BROADCAST_MAX_BYTES,
) -> list[Dimension]:
    """The three lookups as dimensions: chemistry as numbers, the rest as text.

    All three are profiled (header names, size bound) in one scan before their plans are built.
    """
    profiles = lookup_profiles({name: lookups[name] for name in LOOKUP_ORDER})
    return [
        dimension(
            lookups[name],
            name,
            LOOKUP_KEYS[name],
            existing_columns,
            numeric=name in NUMERIC_LOOKUPS,
            broadcast_max_bytes=broadcast_max_bytes,
            profile=profiles[name],
        )
        for name in LOOKUP_ORDER
    ]


def enrich_specimens(
    specimens: DataFrame,
    lookups: dict[str, DataFrame],
    dimensions: list[Dimension] | None = None,
    keyed: DataFrame | None = None,
) -> DataFrame:
    """Attach chemistry (numbers), microstructure and heat treatment (text) to each row; for ``keyed`` see ``join_dimensions``."""
    out = join_dimensions(specimens, dimensions or specimen_dimensions(lookups, specimens.columns), keyed)
    for name in LOOKUP_ATTRIBUTES:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast("double" if name in CHEMISTRY_COLUMNS else "string"))
    return out


def tidy_long(specimens: DataFrame, lookups: dict[str, DataFrame], drop: str = "missing") -> DataFrame:
    """Enriched current specimens, one row per specimen and target that has a value."""
    enriched = enrich_specimens(current_versions(specimens), lookups, keyed=specimens)
    return split_by_target(enriched, SPECIMEN_TARGETS, drop=drop).select(*TIDY_COLUMNS)


def stored_tidy_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of all current specimens with their lookups, the targets side by side."""
    specimens = load_specimens(spark, data_dir)
    enriched = enrich_specimens(current_versions(specimens), load_lookups(spark, data_dir), keyed=specimens)
    return store(enriched.select(*SPECIMEN_COLUMNS, *LOOKUP_ATTRIBUTES), "tidy")


def tidy_by_target(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per mechanical property, every current specimen that has a measurement of it, enriched.

    Also writes one GBK folder per property under ``path``.
    """
    # Stored with the targets side by side, as one row a target repeats all the rest.
    tidy = split_by_target(stored_tidy_all(spark, data_dir), SPECIMEN_TARGETS).select(*TIDY_COLUMNS)
    write_by_target(tidy, path or scratch_path(spark, "tidy-by-target"))
    return tidy


def tidy_by_target_written(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The rows of tidy_by_target as its GBK files hold them; what GBK can't encode is '?'."""
    path = path or scratch_path(spark, "tidy-by-target")
    schema = tidy_by_target(spark, data_dir, path).schema
    return read_csv(spark, path, schema, GBK).select(*TIDY_COLUMNS)


def enrich_files(files: dict[int, DataFrame], lookups: dict[str, DataFrame]) -> DataFrame:
    """Measurement files with different columns as one table, with ``file_no``.

    Each file is enriched by the lookups whose key columns it has; columns it lacks are NULL.
    """
    out = None
    for number, rows in files.items():
        rows = enrich_available(rows, lookups).withColumn("file_no", F.lit(number))
        out = rows if out is None else union_by_name(out, rows)
    return _with_columns(_with_columns(out, CHEMISTRY_COLUMNS, "double"), MICROSTRUCTURE_COLUMNS + HEAT_TREATMENT_COLUMNS, "string")


def suggest_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For current specimens whose key has no entry, the entries whose keys differ only in white space or ASCII case.

    ``suggested_key`` is the entry's key if only one is alike.
    """
    def plain(key: str):
        return F.translate(F.regexp_replace(key, r"\p{IsWhite_Space}", ""), string.ascii_uppercase, string.ascii_lowercase)

    lookups = load_lookups(spark, data_dir)
    entries = [lookup_entries(lookups[n]).select(F.lit(n).alias("lookup"), "lookup_key") for n in LOOKUP_ORDER]
    entries = entries[0].union(entries[1]).union(entries[2])
    keys = [F.struct(F.lit(n).alias("lookup"), composite_key(*LOOKUP_KEYS[n]).alias("lookup_key")) for n in LOOKUP_ORDER]
    current = current_versions(load_specimens(spark, data_dir)).select("specimen_id", F.inline(F.array(*keys)))
    missed = current.where("lookup_key IS NOT NULL").join(entries, ["lookup", "lookup_key"], "left_anti")
    alike = entries.groupBy("lookup", plain("lookup_key").alias("_plain")).agg(
        F.count(F.lit(1)).alias("n_candidates"), F.min("lookup_key").alias("_key")
    )
    return missed.withColumn("_plain", plain("lookup_key")).join(alike, ["lookup", "_plain"]).select(
        "specimen_id", "lookup", "lookup_key", "n_candidates", F.when(F.col("n_candidates") == 1, F.col("_key")).alias("suggested_key")
    )


def tempering_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grade, tempering temperature and property: how many current specimens have a value, its mean and deviation.

    The temperature is that of the last tempering step ('回火600℃…') in the specimen's heat treatment.
    """
    raw = read_table(spark, data_dir, "heat_treatment")
    names = header_names(raw)
    steps = F.split(F.get("values", names.index("steps") if "steps" in names else 0), FULLWIDTH_COMMA, -1)
    degrees = F.transform(steps, lambda s: F.regexp_extract(s, "^回火(?:[0-9][^℃]*[^0-9℃])?([0-9]+)℃", 1))
    tempered = lookup_entries(raw).select("lookup_key", F.get(F.reverse(F.filter(degrees, lambda d: d != "")), 0).try_cast("long").alias("temper_c"))
    current = current_versions(load_specimens(spark, data_dir)).select("grade", "treatment_no", *SPECIMEN_TARGETS)
    rows = current.withColumn("lookup_key", composite_key(*LOOKUP_KEYS["heat_treatment"])).join(tempered.where("temper_c IS NOT NULL"), "lookup_key")
    values = split_by_target(rows.select("grade", "temper_c", *SPECIMEN_TARGETS), SPECIMEN_TARGETS)
    spread = F.when((F.min("y") == F.max("y")) & (F.count("y") > 1), 0.0).otherwise(F.stddev_samp("y"))
    return values.groupBy("grade", "temper_c", "target").agg(F.count("y").alias("n_specimens"), F.avg("y").alias("mean_y"), spread.alias("std_y"))


def tidy_by_target_falsy(spark: SparkSession, data_dir: str) -> DataFrame:
    """As tidy_by_target with the literal truth filter: 0 drops the row, NaN keeps it."""
    return tidy_long(load_specimens(spark, data_dir), load_lookups(spark, data_dir), drop="falsy")


def tidy_all(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every current specimen with its three lookups and all five targets side by side, also written to ``path`` in GBK."""
    tidy = stored_tidy_all(spark, data_dir)
    write_single_table(tidy, path or scratch_path(spark, "tidy-all"))
    return tidy


def join_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemistry of each current specimen's heat, with a flag telling whether an entry matched."""
    current = current_versions(load_specimens(spark, data_dir)).select("specimen_id", "grade", "heat_no")
    out = attach_lookup(
        current,
        read_table(spark, data_dir, "chemistry"),
        "chemistry",
        LOOKUP_KEYS["chemistry"],
        numeric=True,
        matched_column="matched",
    )
    return _with_columns(out, CHEMISTRY_COLUMNS, "double").select(
        "specimen_id", "grade", "heat_no", "matched", *CHEMISTRY_COLUMNS
    )


def join_microstructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microstructure found for each current specimen's heat under its treatment."""
    current = current_versions(load_specimens(spark, data_dir)).select(
        "specimen_id", "grade", "heat_no", "treatment_no"
    )
    out = attach_lookup(
        current,
        read_table(spark, data_dir, "microstructure"),
        "microstructure",
        LOOKUP_KEYS["microstructure"],
        matched_column="matched",
    )
    return _with_columns(out, MICROSTRUCTURE_COLUMNS, "string").select(
        "specimen_id", "grade", "heat_no", "treatment_no", "matched", *MICROSTRUCTURE_COLUMNS
    )


def join_heat_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-treatment description (whole step string and furnace) of each current specimen."""
    current = current_versions(load_specimens(spark, data_dir)).select("specimen_id", "grade", "treatment_no")
    out = attach_lookup(
        current,
        read_table(spark, data_dir, "heat_treatment"),
        "heat_treatment",
        LOOKUP_KEYS["heat_treatment"],
        matched_column="matched",
    )
    return _with_columns(out, HEAT_TREATMENT_COLUMNS, "string").select(
        "specimen_id", "grade", "treatment_no", "matched", *HEAT_TREATMENT_COLUMNS
    )


def _with_columns(df: DataFrame, names: list[str], dtype: str) -> DataFrame:
    for name in names:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three lookup keys of every stored specimen row, repeats included."""
    s = load_specimens(spark, data_dir)
    return s.select(
        "specimen_id",
        "recorded_at",
        *[composite_key(*LOOKUP_KEYS[name]).alias(f"{name}_key") for name in LOOKUP_ORDER],
    )


def load_lookup_tables(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """All three lookups as one long dimension table of named attribute values.

    Only the highest entry_no of each key is loaded. The rows of keys stored more than once are
    written as a table under ``report_path``, and the number of those keys is logged.
    """
    lookups = load_lookups(spark, data_dir)
    n_repeated = count_repeated_keys(lookups)
    if n_repeated:
        report_path = report_path or scratch_path(spark, "repeated-lookup-keys")
        repeated_lookup_entries(spark, data_dir).write.parquet(report_path)
        log.warning("%d lookup keys are stored more than once, see %s; the highest entry_no of each is loaded", n_repeated, report_path)
    parts = [long_attributes(lookups[name], name) for name in LOOKUP_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_lookup_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row of a repeated lookup key, with its entry_no and whether it wins."""
    parts = [repeated_key_entries(read_table(spark, data_dir, name), name) for name in LOOKUP_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys stored more than once, with the winning entry and whether copies differ."""
    parts = [repeated_keys(read_table(spark, data_dir, name), name) for name in LOOKUP_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookup: current specimens, those whose key is complete, and those that found an entry.

    Lookups too large to broadcast are joined to the distinct keys of the specimens, each with its number of specimens.
    """
    columns = ["grade", "heat_no", "treatment_no"]
    current = current_versions(load_specimens(spark, data_dir).select("specimen_id", "recorded_at", *columns))
    lookups = load_lookups(spark, data_dir)
    profiles = lookup_profiles(lookups)
    dims = [dimension(lookups[n], n, LOOKUP_KEYS[n], columns, names=[], profile=profiles[n]) for n in LOOKUP_ORDER]
    small = all(d.broadcast for d in dims)
    keys = current.withColumn("count", F.lit(1).cast("long")) if small else distinct_keys(current, columns)[0]
    out = join_to_keys(keys, dims, matched=True)
    aggs = [F.coalesce(F.sum("count"), F.lit(0)).alias("n_specimens")]
    for name in LOOKUP_ORDER:
        keyed = composite_key(*LOOKUP_KEYS[name]).isNotNull()
        aggs.append(F.sum(F.when(keyed, F.col("count")).otherwise(0)).alias(f"{name}_keyed"))
        aggs.append(F.sum(F.when(F.col(f"{name}_matched"), F.col("count")).otherwise(0)).alias(f"{name}_hit"))
    totals = out.agg(*aggs)
    stack = ", ".join(f"'{n}', {n}_keyed, {n}_hit" for n in LOOKUP_ORDER)
    return totals.selectExpr(
        f"stack({len(LOOKUP_ORDER)}, {stack}) AS (lookup, n_keyed, n_matched)", "n_specimens"
    ).select("lookup", F.col("n_specimens").cast("long"), "n_keyed", "n_matched")


def treatment_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual steps of each heat-treatment entry, split on the full-width comma.

    operation is the text before the first ASCII digit; temperature_c the digits right before
    the first '℃'; cooling the text after that '℃'.
    """
    raw = read_table(spark, data_dir, "heat_treatment")
    names = header_names(raw)
    pos = names.index("steps") if "steps" in names else 0
    entries = lookup_entries(raw).select("lookup_key", F.get(F.col("values"), pos).alias("steps"))
    pieces = entries.where(F.col("steps").isNotNull()).select(
        "lookup_key", F.posexplode(F.split(F.col("steps"), "，", -1)).alias("pos", "step")
    )
    return pieces.select(
        "lookup_key",
        (F.col("pos") + 1).cast("int").alias("step_no"),
        "step",
        *step_parts(F.col("step")),
    )


def step_parts(step):
    """Operation, temperature (°C) and cooling of one heat-treatment step such as '淬火850℃油冷'."""
    operation = F.when(step.rlike("[0-9]"), F.regexp_extract(step, r"^([^0-9]*)", 1))
    has_deg = F.instr(step, "℃") > 0
    before = F.substring_index(step, "℃", 1)
    digits = F.regexp_extract(before, r"([0-9]+)\z", 1)
    temperature = F.when(has_deg & (digits != ""), digits.try_cast("int"))
    after = F.regexp_extract(step, "(?s)℃(.*)$", 1)
    cooling = F.when(has_deg & (after != ""), after)
    return [operation.alias("operation"), temperature.alias("temperature_c"), cooling.alias("cooling")]


def index_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written index of each per-target table: 0, 1, ... in ascending specimen_id order.

    Enrichment is a chain of many-to-one left joins and never adds or drops a row, so the
    rows of each per-target table are those of the unenriched split; the index is computed
    from it without joining the lookups.
    """
    current = current_versions(load_specimens(spark, data_dir))
    rows = split_by_target(current.select("specimen_id", *SPECIMEN_TARGETS), SPECIMEN_TARGETS, drop="missing")
    # dense_index materializes this two-column projection once before numbering it.
    return dense_index(rows.select("target", "specimen_id"), order_by="specimen_id", partition_by="target", index_col="row_index").select(
        "target", "specimen_id", "row_index"
    )


# Each query's result stated independently as DuckDB SQL over the tables registered under their names (used by the tests).
_CURRENT_SQL = """cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY recorded_at DESC) AS rn_
    FROM specimens) WHERE rn_ = 1)"""


def _entry_sql(name: str) -> str:
    return f"""{name}_e AS (
  SELECT lookup_key, arg_max(list_value("values"), entry_no)[1] AS v FROM {name}
  WHERE lookup_key <> 'column_names' GROUP BY lookup_key
  HAVING arg_max(list_value("values"), entry_no)[1] IS NOT NULL AND len(arg_max(list_value("values"), entry_no)[1]) > 0)"""


_NUM = "CASE WHEN regexp_full_match(ch.v[{i}], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(ch.v[{i}] AS DOUBLE) END AS {n}"
_CHEM_COLS = ",\n  ".join(_NUM.format(i=i + 1, n=n) for i, n in enumerate(CHEMISTRY_COLUMNS))
_MICRO_COLS = ", ".join(f"mi.v[{i + 1}] AS {n}" for i, n in enumerate(MICROSTRUCTURE_COLUMNS))
_HEAT_COLS = ", ".join(f"ht.v[{i + 1}] AS {n}" for i, n in enumerate(HEAT_TREATMENT_COLUMNS))

TIDY_ALL_SQL = f"""WITH {_CURRENT_SQL},
{_entry_sql("chemistry")},
{_entry_sql("microstructure")},
{_entry_sql("heat_treatment")}
SELECT specimen_id, grade, heat_no, treatment_no, reduction_of_area, elongation_10, elongation_5,
  tensile_strength, yield_point, tested_at, recorded_at, lab, remark,
  {_CHEM_COLS},
  {_MICRO_COLS}, {_HEAT_COLS}
FROM cur
LEFT JOIN chemistry_e ch ON ch.lookup_key = cur.grade || '-' || cur.heat_no
LEFT JOIN microstructure_e mi ON mi.lookup_key = cur.grade || '-' || cur.heat_no || '-' || cur.treatment_no
LEFT JOIN heat_treatment_e ht ON ht.lookup_key = cur.grade || '-' || cur.treatment_no"""

_ATTRS = ", ".join(LOOKUP_ATTRIBUTES)
_UNPIVOT = "\nUNION ALL ".join(
    f"SELECT specimen_id, '{t}' AS target, {t} AS y, grade, heat_no, treatment_no, tested_at, recorded_at, "
    f"lab, remark, {_ATTRS} FROM t_all" for t in SPECIMEN_TARGETS
)

TIDY_BY_TARGET_SQL = f"""WITH t_all AS ({TIDY_ALL_SQL}),
long_ AS ({_UNPIVOT})
SELECT * FROM long_ WHERE y IS NOT NULL AND NOT isnan(y)"""

TIDY_BY_TARGET_FALSY_SQL = f"""WITH t_all AS ({TIDY_ALL_SQL}),
long_ AS ({_UNPIVOT})
SELECT * FROM long_ WHERE y IS NOT NULL AND (isnan(y) OR y <> 0)"""

JOIN_CHEMISTRY_SQL = f"""WITH {_CURRENT_SQL}, {_entry_sql("chemistry")}
SELECT specimen_id, grade, heat_no, ch.lookup_key IS NOT NULL AS matched,
  {_CHEM_COLS}
FROM cur LEFT JOIN chemistry_e ch ON ch.lookup_key = cur.grade || '-' || cur.heat_no"""

JOIN_MICROSTRUCTURE_SQL = f"""WITH {_CURRENT_SQL}, {_entry_sql("microstructure")}
SELECT specimen_id, grade, heat_no, treatment_no, mi.lookup_key IS NOT NULL AS matched, {_MICRO_COLS}
FROM cur LEFT JOIN microstructure_e mi
  ON mi.lookup_key = cur.grade || '-' || cur.heat_no || '-' || cur.treatment_no"""

JOIN_HEAT_TREATMENT_SQL = f"""WITH {_CURRENT_SQL}, {_entry_sql("heat_treatment")}
SELECT specimen_id, grade, treatment_no, ht.lookup_key IS NOT NULL AS matched, {_HEAT_COLS}
FROM cur LEFT JOIN heat_treatment_e ht ON ht.lookup_key = cur.grade || '-' || cur.treatment_no"""

COMPOSITE_KEYS_SQL = """SELECT specimen_id, recorded_at,
  grade || '-' || heat_no AS chemistry_key,
  grade || '-' || heat_no || '-' || treatment_no AS microstructure_key,
  grade || '-' || treatment_no AS heat_treatment_key
FROM specimens"""


def _long_sql(name: str) -> str:
    return f"""SELECT '{name}' AS lookup, e.lookup_key, CAST(u.pos - 1 AS INTEGER) AS position,
    h.hv[u.pos] AS column_name, u.val AS value, e.entry_no
  FROM (SELECT lookup_key, arg_max(entry_no, entry_no) AS entry_no, arg_max(list_value("values"), entry_no)[1] AS v
        FROM {name} WHERE lookup_key <> 'column_names' GROUP BY lookup_key) e,
       LATERAL (SELECT unnest(e.v) AS val, unnest(generate_series(1, len(e.v))) AS pos) u,
       (SELECT arg_max(list_value("values"), entry_no)[1] AS hv FROM {name} WHERE lookup_key = 'column_names') h
  WHERE e.v IS NOT NULL AND len(e.v) > 0"""


LOAD_LOOKUP_TABLES_SQL = "\nUNION ALL\n".join(_long_sql(n) for n in LOOKUP_ORDER)


def _repeated_sql(name: str) -> str:
    return f"""SELECT '{name}' AS lookup, lookup_key, CAST(count(*) AS INTEGER) AS n_rows,
    max(entry_no) AS winning_entry_no,
    (arg_max(list_value("values"), entry_no)[1] IS NULL OR len(arg_max(list_value("values"), entry_no)[1]) = 0) AS winner_empty,
    count(DISTINCT coalesce(CAST(to_json("values") AS VARCHAR), 'null')) > 1 AS values_differ
  FROM {name} WHERE lookup_key <> 'column_names' GROUP BY lookup_key HAVING count(*) >= 2"""


LOOKUP_REPEATED_KEYS_SQL = "\nUNION ALL\n".join(_repeated_sql(n) for n in LOOKUP_ORDER)

ENRICHMENT_COVERAGE_SQL = f"""WITH {_CURRENT_SQL},
{_entry_sql("chemistry")}, {_entry_sql("microstructure")}, {_entry_sql("heat_treatment")},
k AS (SELECT grade || '-' || heat_no AS k1, grade || '-' || heat_no || '-' || treatment_no AS k2,
             grade || '-' || treatment_no AS k3 FROM cur)
SELECT 'chemistry' AS lookup, (SELECT count(*) FROM k) AS n_specimens, count(k1) AS n_keyed,
  (SELECT count(*) FROM k JOIN chemistry_e e ON e.lookup_key = k.k1) AS n_matched FROM k
UNION ALL
SELECT 'microstructure', (SELECT count(*) FROM k), count(k2),
  (SELECT count(*) FROM k JOIN microstructure_e e ON e.lookup_key = k.k2) FROM k
UNION ALL
SELECT 'heat_treatment', (SELECT count(*) FROM k), count(k3),
  (SELECT count(*) FROM k JOIN heat_treatment_e e ON e.lookup_key = k.k3) FROM k"""

INDEX_BY_TARGET_SQL = f"""WITH tidy AS ({TIDY_BY_TARGET_SQL})
SELECT target, specimen_id, row_number() OVER (PARTITION BY target ORDER BY specimen_id) - 1 AS row_index
FROM tidy"""

TEMPERING_CURVE_SQL = f"""WITH {_CURRENT_SQL}, {_entry_sql("heat_treatment")},
t AS (SELECT lookup_key, list_filter(list_transform(string_split(v[1], '，'),
  lambda s: regexp_extract(s, '^回火([0-9][^℃]*[^0-9℃])?([0-9]+)℃', 2)), lambda d: d <> '') AS d FROM heat_treatment_e),
long_ AS (SELECT * FROM (SELECT grade, CAST(d[len(d)] AS BIGINT) AS temper_c, reduction_of_area, elongation_10, elongation_5,
    tensile_strength, yield_point FROM cur JOIN t ON t.lookup_key = cur.grade || '-' || cur.treatment_no WHERE len(d) > 0)
  UNPIVOT (y FOR target IN (reduction_of_area, elongation_10, elongation_5, tensile_strength, yield_point)))
SELECT grade, temper_c, target, count(*) AS n_specimens, avg(y) AS mean_y,
  CASE WHEN count(*) > 1 AND min(y) = max(y) THEN 0.0 ELSE stddev_samp(y) END AS std_y
FROM long_ WHERE NOT isnan(y) GROUP BY 1, 2, 3"""


def _suggest_sql(name: str, key: str) -> str:
    plain = r"translate(regexp_replace({}, '[\t-\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"""SELECT specimen_id, '{name}' AS lookup, k AS lookup_key, count(*) AS n_candidates,
  CASE WHEN count(*) = 1 THEN min(e.lookup_key) END AS suggested_key
FROM (SELECT specimen_id, {key} AS k FROM cur) c JOIN {name}_e e ON {plain.format("k")} = {plain.format("e.lookup_key")}
WHERE k NOT IN (SELECT lookup_key FROM {name}_e) GROUP BY specimen_id, k"""


SUGGEST_LOOKUP_KEYS_SQL = f"WITH {_CURRENT_SQL}, " + ", ".join(map(_entry_sql, LOOKUP_ORDER)) + "\n" + "\nUNION ALL\n".join(
    _suggest_sql(n, " || '-' || ".join(LOOKUP_KEYS[n])) for n in LOOKUP_ORDER
)

TREATMENT_STEPS_SQL = """WITH e AS (
  SELECT lookup_key, arg_max(list_value("values"), entry_no)[1] AS v FROM heat_treatment
  WHERE lookup_key <> 'column_names' GROUP BY lookup_key
  HAVING arg_max(list_value("values"), entry_no)[1] IS NOT NULL AND len(arg_max(list_value("values"), entry_no)[1]) > 0),
p AS (
  SELECT lookup_key, u.pos AS step_no, u.step
  FROM e, LATERAL (SELECT unnest(string_split(e.v[1], '，')) AS step,
                          unnest(generate_series(1, len(string_split(e.v[1], '，')))) AS pos) u
  WHERE e.v[1] IS NOT NULL)
SELECT lookup_key, CAST(step_no AS INTEGER) AS step_no, step,
  CASE WHEN regexp_matches(step, '[0-9]') THEN regexp_extract(step, '^([^0-9]*)', 1) END AS operation,
  CASE WHEN strpos(step, '℃') > 0 AND regexp_extract(split_part(step, '℃', 1), '([0-9]+)$', 1) <> ''
       THEN CAST(regexp_extract(split_part(step, '℃', 1), '([0-9]+)$', 1) AS INTEGER) END AS temperature_c,
  CASE WHEN strpos(step, '℃') > 0 AND substr(step, strpos(step, '℃') + 1) <> ''
       THEN substr(step, strpos(step, '℃') + 1) END AS cooling
FROM p"""
