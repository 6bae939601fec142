"""Corpus preparation as one run: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each is written as Parquet in the shared folder and read
again by the next, so a stage that is lost with an executor is recomputed from the last table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm import exact_dedup, packing, quality, secrets, simhash
from quench.llm.common import fresh_names, read_documents, text_of
from quench.session import store


def _row_key() -> Column:
    """Tells rows apart that share a ``doc_id`` but not a text."""
    return F.struct("doc_id", F.xxhash64(text_of("text")).alias("text_hash"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule, NULL and empty texts among them. Repeated rows share one verdict."""
    quality_col, kept = fresh_names(docs, "_quality", "_kept")
    judged = quality.judge_quality(docs, out=quality_col).withColumn(kept, F.col(quality_col)["kept"]).drop(quality_col)
    return store(judged, "judged").where(F.col(kept)).drop(kept)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, keep the one document with the largest id, and one row of it if it is repeated.

    NULL and empty texts are equal; a document without an id stays only if no copy has one.
    """
    (key,) = fresh_names(docs, "_key")
    rows = docs.withColumn(key, _row_key())
    found = exact_dedup.find_copies(rows, id_col=key).where("group_size > 1").groupBy(key, "kept").count()
    found = store(found.where("not kept or count > 1"), "copies")
    rows = rows.join(found.where("not kept").select(key), key, "left_anti")
    repeated = found.where("kept").select(key)
    if not repeated.isEmpty():
        once = rows.join(repeated, key, "left_semi").dropDuplicates([key])
        rows = rows.join(repeated, key, "left_anti").unionByName(once)
    return rows.drop(key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep the one document with the smallest id; one without an id only if none has one.

    Texts without words are one group. Rows that repeat both id and text stay or go together.
    """
    (key,) = fresh_names(docs, "_key")
    rows = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("no_id"), _row_key().alias("row")))
    groups = simhash.group_near_copies(rows, id_col=key, shingle=4, max_bits=4)
    gone = groups.where(F.col(key) != F.col("component_id")).select(key)
    # A merge join, as the ids to drop may be too many for the driver, which builds what is broadcast.
    return rows.join(gone.hint("merge"), key, "left_anti").drop(key)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask likely secrets; ``n_chars``, where there is one, follows the text. All rows stay, other texts as they are."""
    (spans,) = fresh_names(docs, "_secrets")
    ratios = secrets.fit_markov_ratio(secrets.labelled_strings(docs))
    masked = secrets.mask_secrets(secrets.find_secrets(docs, ratios, out=spans), secrets=spans)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars"))
        masked = masked.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return masked.drop(spans)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document's pieces their places in sequences of 2,048 tokens; a NULL or empty text is its end mark alone."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
