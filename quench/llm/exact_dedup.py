"""Exact duplicates: texts are merged in three steps, none of which gathers a large group.

Copies are first combined where they lie, then per digest and salt, then per digest over the
salts. Each step compares whole texts, so texts that only share a digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm.common import quoted, read_documents, text_of
from quench.session import store


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 16,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Documents with the same text form a group, NULL counting as empty; the largest id stays.
    Rows that repeat an id and its text are one document: they are counted each but kept or
    dropped together. Rows without an id stay only where their group has no id at all.
    """
    text = text_of(text_col)
    rows = docs.select(F.col(quoted(id_col)).alias("id"), text.alias("text")).withColumn("digest", digest(F.col("text")))
    salted = (
        rows.groupBy("digest", F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"), "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    # Dealt by the digest alone, so that the texts of one digest also meet for the last count.
    winners = salted.repartition("digest").groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = store(
        winners.groupBy("digest")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count(F.lit(1)).alias("texts"))
        .filter("group_size > 1"),
        "copies",
    )
    shared = groups.filter("texts > 1").select("digest")
    found = rows.select("id", "digest").join(groups.filter("texts = 1").drop("texts"), "digest", "left")
    if not shared.isEmpty():
        unclear = rows.join(shared, "digest", "left_semi")
        by_text = unclear.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        found = found.join(shared, "digest", "left_anti").unionByName(unclear.join(by_text, ["digest", "text"]).drop("text"))
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy group of every document and the one document of it that stays."""
    return find_copies(read_documents(spark, data_dir)).withColumnRenamed("digest", "text_sha256")
