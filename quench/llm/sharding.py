"""Shards by jump consistent hashing: a row's shard follows from its key and the shard count.

There is no ring table. As the count of shards grows, a key jumps to ever higher shards at
points its own random sequence fixes, so one more shard only takes rows into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm.common import number_within, quoted, read_documents, text_of

#: Jumps tried for every key; more than this happen to next to none, which then go on.
USUAL_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key of any type. NULL keys share one shard.

    From shard b a key jumps to floor((b + 1) / r), r being a uniform number in (0, 1] drawn
    from the key and b; its shard is the last one below the count. Jumps always go up.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        uniform = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(2**53))
        higher = F.least(F.floor((at + 1) / uniform), F.lit(shards)).cast("long")
        return F.when(at < shards, F.struct(at.alias("shard"), higher.alias("next"))).otherwise(state)

    def jumps(start: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, jump)

    zero = F.lit(0).cast("long")
    state = jumps(F.struct(zero.alias("shard"), zero.alias("next")), min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:
        state = F.transform(F.array(state), lambda s: F.when(s["next"] >= shards, s).otherwise(jumps(s, shards)))[0]
    return state["shard"].cast("int")


def assign_shards(df: DataFrame, key_col: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (the row's place in its shard, gapless from 0) and ``grown_shard`` (with one more shard).

    Rows with equal keys share a shard and take neighbouring slots. Columns of those names are replaced.
    """
    df = df.drop("shard", "slot", "grown_shard").withColumns(
        {"shard": jump_shard(F.col(quoted(key_col)), shards), "grown_shard": jump_shard(F.col(quoted(key_col)), shards + 1)}
    )
    return number_within(df, ["shard"], key_col, "slot")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Spread all documents over shards by their ids; NULL texts count as empty."""
    text = text_of("text")
    docs = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
