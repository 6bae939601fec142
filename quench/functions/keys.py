"""Composite lookup keys built from specimen columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quench.functions.cells import col_of


def composite_key(*parts: str | Column, sep: str = "-") -> Column:
    """Join key parts with ``sep`` exactly as stored; any NULL part makes the key NULL.

    ``concat`` (not ``concat_ws``) is deliberate: skipping a NULL part could build the key of
    another entry and attach the wrong attributes.
    """
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(col_of(p))
    return F.concat(*cols)
