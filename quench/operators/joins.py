"""Many-to-one joins that neither broadcast without a size bound nor pile a frequent key up in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest size, in bytes, of a side that is shipped whole to every executor.
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Bytes of a broadcast row beyond its fields: null bits, hash map entry, pointers, the key row's header.
ROW_OVERHEAD_BYTES = 64
# A key with more than this share of the rows is spread over the tasks; there are at most 64 of them.
HEAVY_SHARE = 1 / 64


def size_bound(df: DataFrame) -> int:
    """No less than the bytes that ``df`` takes as a broadcast hash relation.

    Every field takes 8 bytes, text its bytes rounded up besides, keys being held twice; nested
    values take less than four times their JSON text. One aggregate; one number reaches the driver.
    """
    fixed, parts = ROW_OVERHEAD_BYTES + 16 * len(df.columns), []
    for field in df.schema:
        column, kind = F.col("`" + field.name.replace("`", "``") + "`"), field.dataType.typeName()
        if kind in ("string", "binary"):
            parts.append(2 * (F.octet_length(column) + 8))
        elif kind in ("array", "map", "struct"):
            parts.append(4 * F.octet_length(F.to_json(F.struct(column))))
    row = F.lit(fixed).cast("long")
    for part in parts:
        row = row + F.coalesce(part, F.lit(0))
    return int(df.agg(F.sum(row)).first()[0] or 0)


def fits_broadcast(df: DataFrame, max_bytes: int | None = DEFAULT_BROADCAST_MAX_BYTES) -> bool:
    """Whether the size bound of ``df`` is within ``max_bytes``; never with None or 0."""
    return bool(max_bytes) and size_bound(df) <= max_bytes


def heavy_keys(rows: DataFrame, key: str, share: float = HEAVY_SHARE) -> list:
    """The values of ``key`` that more than ``share`` of the rows have: at most 1 / ``share`` of them."""
    counts = rows.groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r[0] for r in counts.where(F.col(key).isNotNull() & (F.col("count") > share * total)).collect()]


def join_unique(rows: DataFrame, table: DataFrame, key: str, small: bool, heavy: list | None = None) -> DataFrame:
    """Left join of ``rows`` to ``table``, which has one row per ``key``; the row count never changes.

    A ``small`` table is broadcast. Otherwise both sides are shuffled by the key and a spread
    value. It is 0 for most rows. Rows with a heavy key (``heavy``, or those that ``heavy_keys``
    finds) are dealt over eight values for each shuffle partition, and the table's rows of these
    few keys repeated for each; rows without a key match nothing and are dealt freely.
    """
    if small:
        return rows.join(F.broadcast(table), key, "left")
    heavy = heavy_keys(rows, key) if heavy is None else heavy
    parts = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = f"_{key}_spread"
    hashed = F.pmod(F.xxhash64(*[F.col(f"`{f.name}`") for f in rows.schema if "map<" not in f.dataType.simpleString()]), F.lit(parts))
    is_heavy: Column = F.col(key).isin(heavy) if heavy else F.lit(False)
    dealt = rows.withColumn(spread, F.when(F.col(key).isNull() | is_heavy, hashed).otherwise(F.lit(0)))
    copies = F.when(is_heavy, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0))).cast("array<long>")
    repeated = table.withColumn(spread, F.explode(copies))
    return dealt.join(repeated, [key, spread], "left").drop(spread)
