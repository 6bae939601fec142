"""Prepare the modelling sheet: clean cells, parse packed elements, encode categories, scale.

Every sheet cell arrives as text. A cell is missing when NULL, '' or '-'. Rows holding a
cell that is neither missing nor readable (an element or target that is no plain number,
or a packed element token without a number) are quarantined and kept out of preparation;
the lenient variant keeps every row and turns unreadable cells into NULL instead.

The only shuffle is the small category-dictionary aggregate; parsing, filling and
scaling are projections, and scaling statistics are a one-row broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.functions.cells import clean_cell, is_missing_cell, is_plain_number, number_or_zero
from quench.operators.elements import (
    has_bad_token,
    is_missing_field,
    last_of_each_name,
    last_token_value,
    parse_tokens,
)
from quench.operators.encode import apply_codes, category_dictionary as build_dictionary
from quench.operators.reshape import targets_long
from quench.operators.scale import normalize_table
from quench.schema import (
    CATEGORY_COLUMNS,
    EXTRA_ELEMENTS,
    FEATURE_COLUMNS,
    FEATURE_ELEMENTS,
    OTHER_COLUMN,
    SHEET_ELEMENTS,
    SHEET_TARGETS,
    SHEET_TEXT_COLUMNS,
)
from quench.session import cut_lineage, read_table, scratch_path, store
from quench.sources.csv import write_csv

NUMBER_COLUMNS = SHEET_ELEMENTS + SHEET_TARGETS
PREPARED_COLUMNS = ["row_no"] + FEATURE_COLUMNS + SHEET_TARGETS


def load_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet")


# ---------------------------------------------------------------- cleaning and validation


def clean_cells(sheet: DataFrame, columns: list[str] = SHEET_TEXT_COLUMNS) -> DataFrame:
    """Every missing cell ('', '-', NULL) becomes '0'; every other cell keeps its exact text."""
    return sheet.select(*[clean_cell(c).alias(c) if c in columns else F.col(c) for c in sheet.columns])


def bad_cells(sheet: DataFrame) -> DataFrame:
    """``(row_no, column_name, cell)`` for every unreadable number or element-token cell."""
    checks = []
    for c in NUMBER_COLUMNS:
        bad = ~is_missing_cell(c) & ~F.coalesce(is_plain_number(c), F.lit(False))
        checks.append(F.when(bad, F.col(c)))
    bad_other = ~is_missing_field(OTHER_COLUMN) & has_bad_token(parse_tokens(OTHER_COLUMN))
    checks.append(F.when(bad_other, F.col(OTHER_COLUMN)))
    names = NUMBER_COLUMNS + [OTHER_COLUMN]
    flagged = sheet.select(
        "row_no",
        F.explode(
            F.filter(
                F.array(*[F.struct(F.lit(n).alias("column_name"), v.alias("cell")) for n, v in zip(names, checks)]),
                lambda s: s["cell"].isNotNull(),
            )
        ).alias("b"),
    )
    return flagged.select("row_no", "b.column_name", "b.cell")


TOKENS = "_tokens"


def with_tokens(sheet: DataFrame) -> DataFrame:
    """Add the parsed packed-element tokens once, so every later expression refers to one column."""
    return sheet.withColumn(TOKENS, parse_tokens(OTHER_COLUMN))


def row_is_readable() -> Column:
    """No unreadable number cell and no bad token (needs the :func:`with_tokens` column)."""
    ok = F.lit(True)
    for c in NUMBER_COLUMNS:
        ok = ok & (is_missing_cell(c) | F.coalesce(is_plain_number(c), F.lit(False)))
    return ok & (is_missing_field(OTHER_COLUMN) | ~has_bad_token(F.col(TOKENS)))


def readable_rows(sheet: DataFrame) -> DataFrame:
    """Sheet rows without any unreadable cell (the row-level test behind the quarantine)."""
    return with_tokens(sheet).where(row_is_readable()).drop(TOKENS)


def quarantined_rows(sheet: DataFrame) -> DataFrame:
    """Whole sheet rows that hold an unreadable cell, for the quarantine table."""
    return sheet.join(bad_cells(sheet).select("row_no").distinct(), "row_no", "left_semi")


def write_quarantine(sheet: DataFrame, path: str) -> None:
    """Write the quarantined rows, whole, as a Parquet table."""
    quarantined_rows(sheet).write.parquet(path)


# ---------------------------------------------------------------- features and targets


def sheet_features(
    sheet: DataFrame,
    lenient: bool = False,
    missing_targets: str = "zero",
    dictionary: DataFrame | None = None,
    keep: list[str] = [],
) -> DataFrame:
    """Raw sheet to ``row_no``, 11 element amounts, 5 category codes and 4 targets.

    Missing numbers are 0; with ``lenient`` an unreadable number is NULL and unreadable
    tokens are skipped, otherwise unreadable rows are left out. A packed token named like an
    element overrides that column (the last repeat wins); Cu and Al named by no token are
    NULL, and both are 0 when the packed field itself is missing or '0'. A missing target
    is 0 (``missing_targets="zero"``) or stays NULL (``"null"``). Category codes come from
    ``dictionary``, by default that of the sheet itself; values it lacks are NULL. ``keep`` names
    further columns to pass on.
    """
    if missing_targets not in ("zero", "null"):
        raise ValueError(f"missing_targets must be 'zero' or 'null', not {missing_targets!r}")
    if dictionary is None:
        # It is read once per category column: materialize it once.
        dictionary = cut_lineage(build_dictionary(sheet, CATEGORY_COLUMNS))
    rows = with_tokens(sheet)
    if not lenient:
        rows = rows.where(row_is_readable())
    tokens = F.col(TOKENS)
    no_other = is_missing_field(OTHER_COLUMN)
    cols = [F.col("row_no")]
    for e in FEATURE_ELEMENTS:
        base = number_or_zero(e) if e in SHEET_ELEMENTS else F.lit(None).cast("double")
        from_token = last_token_value(tokens, e)
        if e in EXTRA_ELEMENTS:
            value = F.when(no_other, F.lit(0.0)).otherwise(from_token)
        else:
            value = F.when(no_other, base).otherwise(F.coalesce(from_token, base))
        cols.append(value.alias(e))
    cols += [F.col(c) for c in CATEGORY_COLUMNS]
    if missing_targets == "zero":
        cols += [number_or_zero(t).alias(t) for t in SHEET_TARGETS]
    else:
        cols += [F.when(~is_missing_cell(t), number_or_zero(t)).alias(t) for t in SHEET_TARGETS]
    parsed = rows.select(*cols, *keep)
    coded = apply_codes(parsed, dictionary, CATEGORY_COLUMNS)
    return coded.select(*PREPARED_COLUMNS, *keep)


def prepared_table(sheet: DataFrame) -> DataFrame:
    """Features and targets scaled for training: ln(x + 1) elements, codes onto [-1, 1].

    The features are materialized once, so fitting the ranges and applying them read a
    stored table instead of parsing and encoding the sheet twice.
    """
    features = cut_lineage(sheet_features(sheet))
    return normalize_table(features, CATEGORY_COLUMNS, FEATURE_ELEMENTS).select(*PREPARED_COLUMNS)


def prepared_row_numbers(sheet: DataFrame) -> DataFrame:
    """``row_no`` of every row the prepared table holds: exactly the readable rows.

    Category codes arrive by many-to-one left joins and scaling is a projection, so neither
    adds nor drops a row. Jobs that need only the rows (orders, folds) start here instead of
    encoding and scaling the sheet.
    """
    return readable_rows(sheet).select("row_no")


def feature_array(columns: list[str] = FEATURE_COLUMNS):
    return F.array(*[F.col(c).cast("double") for c in columns])


# ---------------------------------------------------------------- queries


def clean_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheet's missing-value convention applied to every text column."""
    return clean_cells(load_sheet(spark, data_dir)).select("row_no", *SHEET_TEXT_COLUMNS)


def quarantine_sheet_rows(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Sheet cells that cannot be read as numbers or element tokens; their rows go, whole, to a table at ``path``."""
    sheet = load_sheet(spark, data_dir)
    write_quarantine(sheet, path or scratch_path(spark, "quarantine"))
    return bad_cells(sheet)


def features_and_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 numeric features and 4 numeric targets per readable sheet row."""
    return sheet_features(load_sheet(spark, data_dir))


def features_and_targets_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """As features_and_targets for every sheet row, unreadable cells as NULL."""
    return sheet_features(load_sheet(spark, data_dir), lenient=True)


def element_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per piece of the packed element field, with its parsed name and amount."""
    sheet = load_sheet(spark, data_dir)
    rows = sheet.where(~is_missing_field(OTHER_COLUMN))
    return rows.select("row_no", F.posexplode(parse_tokens(OTHER_COLUMN)).alias("position", "t")).select(
        "row_no",
        F.col("position").cast("int"),
        F.col("t.token").alias("token"),
        F.col("t.name").alias("name"),
        F.col("t.value").alias("value"),
        F.col("t.valid").alias("valid"),
    )


def element_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final amount of every element of each readable row, tokens overriding the columns."""
    return element_amounts(load_sheet(spark, data_dir))


def element_amounts(sheet: DataFrame) -> DataFrame:
    """``(row_no, element, amount, from_token)`` for every element that a readable row has or names."""
    sheet = with_tokens(sheet)
    sheet = sheet.where(row_is_readable())
    last = last_of_each_name(F.col(TOKENS))
    no_other = is_missing_field(OTHER_COLUMN)
    tokens = F.when(no_other, F.array().cast("array<struct<element:string,amount:double,from_token:boolean>>")).otherwise(
        F.transform(
            last,
            lambda t: F.struct(
                t["name"].alias("element"), t["value"].alias("amount"), F.lit(True).alias("from_token")
            ),
        )
    )
    columns = F.array(
        *[
            F.struct(F.lit(e).alias("element"), number_or_zero(e).alias("amount"), F.lit(False).alias("from_token"))
            for e in SHEET_ELEMENTS
        ]
    )
    extras = F.when(
        no_other,
        F.array(
            *[F.struct(F.lit(e).alias("element"), F.lit(0.0).alias("amount"), F.lit(False).alias("from_token")) for e in EXTRA_ELEMENTS]
        ),
    ).otherwise(F.array().cast("array<struct<element:string,amount:double,from_token:boolean>>"))
    kept_columns = F.filter(columns, lambda c: ~F.exists(tokens, lambda t: t["element"] == c["element"]))
    entries = F.concat(kept_columns, tokens, extras)
    return sheet.select("row_no", F.explode(entries).alias("e")).select(
        "row_no", "e.element", "e.amount", "e.from_token"
    )


def write_wide_elements(sheet: DataFrame, path: str, max_elements: int = 5000) -> None:
    """Write one row per readable sheet row and one column for each element named anywhere in the sheet.

    A column is called by its number and the element's exact name, such as ``3_Cu``, so that names
    that differ only in case, and an empty one, stay apart. More than ``max_elements`` names are an error.
    """
    amounts = store(element_amounts(sheet), "element-amounts")
    names = sorted(r.element for r in amounts.select("element").distinct().limit(max_elements + 1).collect())
    if len(names) > max_elements:
        raise ValueError(f"the sheet names more than {max_elements} elements")
    wide = amounts.groupBy("row_no").pivot("element", names).agg(F.first("amount"))
    wide.toDF("row_no", *[f"{i}_{n}" for i, n in enumerate(names)]).write.parquet(path)


def wide_element_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the sheet's composition with a column for each element, and describe the columns as read back."""
    path = path or scratch_path(spark, "wide-elements")
    write_wide_elements(load_sheet(spark, data_dir), path)
    wide = spark.read.parquet(path)
    rows = []
    for name in wide.columns[1:]:
        amount = F.col("`" + name.replace("`", "``") + "`")
        parts = {"element": F.lit(name.split("_", 1)[1]), "n_rows": F.count(F.lit(1)), "n_filled": F.count(amount), "min_amount": F.min(amount), "max_amount": F.max(amount)}
        rows.append(F.struct(*[v.alias(k) for k, v in parts.items()]))
    return wide.agg(F.array(*rows).alias("rows")).select(F.inline("rows")) if rows else spark.createDataFrame([], "element string, n_rows long, n_filled long, min_amount double, max_amount double")


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code dictionary of each category column, by first appearance in sheet order."""
    return build_dictionary(load_sheet(spark, data_dir), CATEGORY_COLUMNS)


def write_training_files(prepared: DataFrame, path: str) -> tuple[str, str]:
    """Write the features (row_no + 16) and targets (row_no + 4) tables as UTF-8 CSV with headers."""
    features_path, targets_path = f"{path}/features", f"{path}/targets"
    write_csv(prepared.select("row_no", *[F.col(f"`{c}`") for c in FEATURE_COLUMNS]), features_path)
    write_csv(prepared.select("row_no", *[F.col(f"`{c}`") for c in SHEET_TARGETS]), targets_path)
    return features_path, targets_path


def prepare_training_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The scaled training input: logs for elements, [-1, 1] for category codes.

    Also writes it under ``path`` as a features file and a targets file.
    """
    prepared = store(prepared_table(load_sheet(spark, data_dir)), "prepared")
    write_training_files(prepared, path or scratch_path(spark, "training-files"))
    return prepared


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-value feature array per prepared row, paired with each target in turn."""
    prepared = prepared_table(load_sheet(spark, data_dir))
    wide = prepared.select("row_no", feature_array().alias("features"), *SHEET_TARGETS)
    return targets_long(wide, SHEET_TARGETS, ids=["row_no", "features"]).select("row_no", "target", "features", "y")


# Each query's result stated independently as DuckDB SQL over the tables registered under their names (used by the tests).
_PLAIN = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_TEXT_COLUMNS = ", ".join(SHEET_TEXT_COLUMNS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ('', '-'))"


def _num_or_zero(c: str) -> str:
    return f"CASE WHEN {_missing(c)} THEN 0.0 WHEN regexp_full_match({c}, {_PLAIN}) THEN CAST({c} AS DOUBLE) END"


_OTHER_MISSING = "(other IS NULL OR other IN ('', '-', '0'))"
_TOKENS = f"""list_transform(string_split(other, '，'), lambda t: {{
      'token': t,
      'name': CASE WHEN regexp_matches(t, '[0-9]') THEN regexp_extract(t, '^([^0-9]*)', 1) END,
      'value': CASE WHEN regexp_full_match(regexp_extract(t, '^[^0-9]*([0-9].*)$', 1), {_PLAIN})
                    THEN CAST(regexp_extract(t, '^[^0-9]*([0-9].*)$', 1) AS DOUBLE) END}})"""
_READABLE = " AND ".join(
    [f"({_missing(c)} OR regexp_full_match({c}, {_PLAIN}))" for c in NUMBER_COLUMNS]
    + [f"({_OTHER_MISSING} OR NOT list_bool_or(list_transform(toks, lambda x: x.name IS NULL OR x.value IS NULL)))"]
)

CLEAN_SHEET_CELLS_SQL = "SELECT row_no, " + ", ".join(
    f"CASE WHEN {_missing(c)} THEN '0' ELSE {c} END AS {c}" for c in SHEET_TEXT_COLUMNS
) + " FROM sheet"

CATEGORY_DICTIONARY_SQL = f"""WITH l AS (
  {" UNION ALL ".join(f"SELECT row_no, '{c}' AS column_name, {c} AS value FROM sheet" for c in CATEGORY_COLUMNS)}),
f AS (SELECT column_name, value, min(row_no) AS first_row_no, count(*) AS n_rows FROM l
      WHERE value IS NOT NULL AND value NOT IN ('', '-', '0') GROUP BY ALL)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_row_no) AS INTEGER) AS code,
  first_row_no, n_rows FROM f"""

ELEMENT_TOKENS_SQL = f"""WITH t AS (SELECT row_no, {_TOKENS} AS toks FROM sheet WHERE NOT {_OTHER_MISSING})
SELECT row_no, CAST(i - 1 AS INTEGER) AS position, toks[i].token AS token, toks[i].name AS name, toks[i].value AS value,
  toks[i].name IS NOT NULL AND toks[i].value IS NOT NULL AS valid
FROM t, range(1, len(toks) + 1) r(i)"""

QUARANTINE_SHEET_ROWS_SQL = f"""WITH t AS (SELECT *, {_TOKENS} AS toks FROM sheet)
{" UNION ALL ".join(f"SELECT row_no, '{c}' AS column_name, {c} AS cell FROM t WHERE NOT {_missing(c)} AND NOT regexp_full_match({c}, {_PLAIN})" for c in NUMBER_COLUMNS)}
UNION ALL SELECT row_no, 'other' AS column_name, other AS cell FROM t
  WHERE NOT {_OTHER_MISSING} AND list_bool_or(list_transform(toks, lambda x: x.name IS NULL OR x.value IS NULL))"""


def _features_sql(lenient: bool) -> str:
    def last(e: str) -> str:
        return f"list_filter(toks, lambda x: x.name = '{e}' AND x.value IS NOT NULL)[-1].value"

    elements = []
    for e in FEATURE_ELEMENTS:
        if e in SHEET_ELEMENTS:
            elements.append(f"CASE WHEN {_OTHER_MISSING} THEN {_num_or_zero(e)} ELSE coalesce({last(e)}, {_num_or_zero(e)}) END AS {e}")
        else:
            elements.append(f"CASE WHEN {_OTHER_MISSING} THEN 0.0 ELSE {last(e)} END AS {e}")
    codes = ", ".join(f"(SELECT code FROM d WHERE d.column_name = '{c}' AND d.value = t.{c}) AS {c}" for c in CATEGORY_COLUMNS)
    where = "" if lenient else f"WHERE {_READABLE}"
    return f"""WITH d AS ({CATEGORY_DICTIONARY_SQL}),
t AS (SELECT *, {_TOKENS} AS toks FROM sheet)
SELECT row_no, {", ".join(elements)}, {codes},
  {", ".join(f"{_num_or_zero(c)} AS {c}" for c in SHEET_TARGETS)}
FROM t {where}"""


FEATURES_AND_TARGETS_SQL = _features_sql(lenient=False)
FEATURES_AND_TARGETS_LENIENT_SQL = _features_sql(lenient=True)

PREPARE_TRAINING_TABLE_SQL = f"""WITH f AS ({FEATURES_AND_TARGETS_SQL}),
r AS (SELECT {", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in CATEGORY_COLUMNS)} FROM f)
SELECT row_no, {", ".join(f"CASE WHEN {e} > -1 THEN ln({e} + 1) END AS {e}" for e in FEATURE_ELEMENTS)},
  {", ".join(f"CASE WHEN r.{c}_hi > r.{c}_lo THEN ({c} - r.{c}_lo) / ((r.{c}_hi - r.{c}_lo) / 2) - 1 END AS {c}" for c in CATEGORY_COLUMNS)},
  {", ".join(SHEET_TARGETS)}
FROM f, r"""

FEATURE_VECTORS_SQL = f"""WITH p AS ({PREPARE_TRAINING_TABLE_SQL})
{" UNION ALL ".join(f"SELECT row_no, '{t}' AS target, [{', '.join(FEATURE_COLUMNS)}] AS features, {t} AS y FROM p" for t in SHEET_TARGETS)}"""

ELEMENT_VALUES_SQL = f"""WITH t AS (SELECT *, {_TOKENS} AS toks FROM sheet),
r AS (SELECT * FROM t WHERE {_READABLE}),
tk AS (SELECT row_no, toks[i].name AS element, toks[i].value AS amount, i FROM r, range(1, len(toks) + 1) g(i)
       WHERE NOT {_OTHER_MISSING} AND toks[i].name IS NOT NULL AND toks[i].value IS NOT NULL),
last_ AS (SELECT row_no, element, arg_max(amount, i) AS amount FROM tk GROUP BY ALL),
cols AS ({" UNION ALL ".join(f"SELECT row_no, '{e}' AS element, {_num_or_zero(e)} AS amount FROM r" for e in SHEET_ELEMENTS)})
SELECT row_no, element, amount, true AS from_token FROM last_
UNION ALL SELECT c.row_no, c.element, c.amount, false FROM cols c
  WHERE NOT EXISTS (SELECT 1 FROM last_ l WHERE l.row_no = c.row_no AND l.element = c.element)
{" ".join(f"UNION ALL SELECT row_no, '{e}', 0.0, false FROM r WHERE {_OTHER_MISSING}" for e in EXTRA_ELEMENTS)}"""

WIDE_ELEMENT_TABLE_SQL = f"""WITH e AS ({ELEMENT_VALUES_SQL})
SELECT element, (SELECT count(DISTINCT row_no) FROM e) AS n_rows, count(*) AS n_filled, min(amount) AS min_amount, max(amount) AS max_amount
FROM e GROUP BY element"""
