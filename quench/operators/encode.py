"""Ordinal category codes by first appearance: 1, 2, ... in row order, per column.

The dictionary is built by one partially aggregated group-by over (column, value) with
the least row number, then numbered per column with range buckets (no single task sorts
a column's values): its size is the number of distinct values, not the number of rows. Codes go back onto the rows by one left join per column,
broadcast when the dictionary's measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.functions.cells import is_missing_cell
from quench.operators.indexing import dense_index
from quench.operators.joins import DEFAULT_BROADCAST_MAX_BYTES, fits_broadcast, join_unique


def category_dictionary(
    df: DataFrame,
    columns: list[str],
    order_col: str = "row_no",
    zero_is_missing: bool = True,
) -> DataFrame:
    """``(column_name, value, code, first_row_no, n_rows)`` for every non-missing exact value.

    Missing means NULL, '', '-' (and '0' when ``zero_is_missing``); values are compared
    exactly, so case, spaces and Unicode variants are different values.
    """
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = df.selectExpr(order_col, f"stack({len(columns)}, {stack}) AS (column_name, value)")
    long = long.where(~is_missing_cell("value", zero_is_missing=zero_is_missing))
    firsts = long.groupBy("column_name", "value").agg(
        F.min(order_col).alias(f"first_{order_col}"), F.count(F.lit(1)).alias("n_rows")
    )
    numbered = dense_index(
        firsts, order_by=f"first_{order_col}", partition_by="column_name", index_col="_code", tiebreak=["value"]
    )
    return numbered.select(
        "column_name",
        "value",
        (F.col("_code") + 1).cast("int").alias("code"),
        F.col(f"first_{order_col}").cast("long").alias(f"first_{order_col}"),
        F.col("n_rows").cast("long"),
    )


def apply_codes(
    df: DataFrame,
    dictionary: DataFrame,
    columns: list[str],
    output: dict[str, str] | None = None,
    broadcast_max_bytes: int | None = DEFAULT_BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Replace each category column by its code (missing values have none, so NULL).

    The whole dictionary is measured once; when it fits the bound every per-column side is
    broadcast. Otherwise each join shuffles on the value, frequent values and missing cells
    being spread over the tasks.
    """
    output = output or {c: c for c in columns}
    small = fits_broadcast(dictionary, broadcast_max_bytes)
    out = df
    for c in columns:
        codes = dictionary.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"_code_{c}"))
        out = join_unique(out, codes, c, small).drop(c).withColumnRenamed(f"_code_{c}", output[c])
    return out
