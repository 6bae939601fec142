"""Small helpers that the text operators share."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quench.session import read_table, store

#: ASCII white space; a word is a longest run of other characters.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return read_table(spark, data_dir, "documents")


def text_of(column: str) -> Column:
    """A text column in which NULL counts as empty."""
    return F.coalesce(F.col(quoted(column)), F.lit(""))


def quoted(column: str) -> str:
    """A column name as a reference, whatever characters it holds."""
    return "`" + column.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it.

    Unlike a column of its own, this also holds where Spark moves a later filter down to the scan.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def fresh_names(df: DataFrame, *wanted: str, avoid: tuple[str, ...] = ()) -> list[str]:
    """Names for temporary columns that neither ``df`` nor ``avoid`` has, compared without case."""
    taken = {c.lower() for c in (*df.columns, *avoid)}
    return [next(n for n in itertools.chain([w], (f"{w}_{i}" for i in itertools.count(1))) if n.lower() not in taken) for w in wanted]


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def number_within(df: DataFrame, groups: list[str], key: str, out: str, parts: int | None = None) -> DataFrame:
    """Number the rows of each group 0, 1, ... in the order of a hash of ``key``.

    A group may hold any share of the rows: it is cut into ``parts`` equal ranges of the hash
    (the session's shuffle partition count by default), rows are numbered per range, and each
    range starts where the counts of the ranges before it end. The numbers don't depend on
    ``parts``. Rows with equal keys are numbered in an arbitrary but gapless order. ``df`` is
    stored first, as its rows are read for the counts and for the numbering.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    place, part, before, rank = fresh_names(df, "_place", "_part", "_before", "_rank", avoid=(out,))
    # 31 bits of the hash order the rows; their range is cut evenly.
    df = store(df.withColumn(place, F.shiftrightunsigned(F.xxhash64(F.col(quoted(key))), 33)), "numbered")
    df = df.withColumn(part, F.shiftright(F.col(place) * parts, 31).cast("int"))
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*groups, part)
        .agg(F.count(F.lit(1)).alias(rank))
        .select(*groups, part, F.coalesce(F.sum(rank).over(earlier), F.lit(0)).alias(before))
    )
    within = Window.partitionBy(*groups, part).orderBy(place, key)
    return (
        df.withColumn(rank, F.row_number().over(within))
        .join(starts, [*groups, part])
        .withColumn(out, (F.col(before) + F.col(rank) - 1).cast("long"))
        .drop(place, part, before, rank)
    )
