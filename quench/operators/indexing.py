"""Dense 0-based row indexes in a global order, without funnelling rows into one partition.

``row_number()`` over an unpartitioned (or coarsely partitioned) window sorts every row in a
single task. Instead the order column is cut into range buckets at approximate quantiles, each
bucket is numbered by its own window, and each bucket's rows are offset by the counts of
the buckets before it (a table of one row per group and bucket, joined back).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quench.session import cut_lineage


def _bucket_expr(value: Column, bounds: list) -> Column:
    """Index of the first bound >= value (0..len(bounds)), as a balanced CASE tree (log-depth)."""

    def build(lo: int, hi: int) -> Column:
        # bucket lies in [lo, hi]
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value <= F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def dense_index(
    df: DataFrame,
    order_by: str,
    partition_by: str | list[str] | None = None,
    index_col: str = "row_index",
    n_buckets: int | None = None,
    accuracy: int = 10000,
    tiebreak: list[str] | None = None,
    count: str | None = None,
) -> DataFrame:
    """Add ``index_col``: 0, 1, ... in ascending ``order_by`` within each ``partition_by`` group.

    ``order_by`` (then ``tiebreak``) should be unique within a group, or equal rows are
    numbered in an arbitrary order. Buckets are ranges of ``order_by`` alone, so equal values
    always share a bucket and the numbering is exact whatever the bucket bounds.
    ``n_buckets`` defaults to the session's shuffle partition count, so each bucket is a
    shuffle partition's worth of rows.

    With a column ``count`` each row of ``df``, a stored table, stands for so many rows, and gets the
    index of the first of them.
    """
    spark = df.sparkSession
    if count is None:
        # Three passes follow (quantiles, bucket counts, numbering): compute the input once.
        df = cut_lineage(df)
    groups = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    if n_buckets is None:
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n_buckets = max(1, n_buckets)
    bounds: list = []
    if n_buckets > 1:
        fractions = [i / n_buckets for i in range(1, n_buckets)]
        row = df.agg(F.percentile_approx(F.col(order_by), fractions, accuracy).alias("q")).first()
        bounds = sorted(set(b for b in (row["q"] or []) if b is not None))
    bucketed = df.withColumn("_bucket", _bucket_expr(F.col(order_by), bounds))
    keys = groups + ["_bucket"]
    counts = bucketed.groupBy(*keys).agg((F.sum(count) if count else F.count(F.lit(1))).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offset_keys = [f"_offset_key_{i}" for i in range(len(keys))]
    offsets = counts.select(
        *(F.col(k).alias(o) for k, o in zip(keys, offset_keys)), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    same = [F.col(k).eqNullSafe(F.col(o)) for k, o in zip(keys, offset_keys)]  # a NULL group keeps its rows
    within = Window.partitionBy(*keys).orderBy(order_by, *(tiebreak or []))
    if count:
        place = F.coalesce(F.sum(count).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1
    else:
        place = F.row_number().over(within)
    numbered = bucketed.withColumn("_rn", place)
    # The window leaves ``numbered`` hash-partitioned and sorted on ``keys``, so this join
    # moves only the offsets (one row per group and bucket); adaptive execution turns it
    # into a broadcast when their measured shuffle output is small.
    return (
        numbered.join(offsets, same)
        .withColumn(index_col, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .drop("_bucket", "_rn", "_offset", *offset_keys)
    )
