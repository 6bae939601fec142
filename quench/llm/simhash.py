"""Near duplicates by SimHash: fingerprints of word shingles that differ in few bits.

To find all pairs within d bits, a fingerprint is cut into d // 2 + 1 segments: two such
fingerprints then differ by at most one bit in some segment. Each fingerprint is indexed once
per bit, by the bit's segment with that bit deleted, so these two meet in an equality join,
and the join itself checks their distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm.common import quoted, read_documents
from quench.llm.components import connected_components
from quench.session import store

BITS = 64
#: Index entries that hold more fingerprints than this are linked by a spanning forest.
LARGE_ENTRY = 1000
#: Fingerprints of such an entry that one task compares with as many others.
BLOCK = 20_000
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 18


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, each counted as often as it occurs.

    A-Z is lower-cased and words end at ASCII white space. A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint 0, as has NULL.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    ends, ones, hash64 = ends[size - 1 :], np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        cut = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([hash64(line[a:b], seed) for a, b in cut], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4) -> DataFrame:
    """``(id, fp)`` per row; the 64 bits of ``fp`` are kept as a signed long."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fp"])

    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").alias("text"))
    return rows.mapInArrow(add, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _segments(max_bits: int) -> list[range]:
    count = max_bits // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:])]


def _mask(bits: range, but: int = -1) -> int:
    return _signed(sum(1 << b for b in bits if b != but))


def _first_meeting(segments: list[range], x: Column, bit: Column) -> Column:
    """Of all entries where two fingerprints meet, take one: the first segment that differs by
    at most a bit, under that bit, or under the segment's first bit if nothing differs."""
    found, before = F.lit(False), F.lit(True)
    for bits in segments:
        part = x.bitwiseAND(F.lit(_mask(bits)).cast("long"))
        here = F.when(part == 0, bit == bits[0]).otherwise(part == F.expr("shiftleft(1L, a.bit)"))
        found = found | (bit.between(bits[0], bits[-1]) & before & here)
        before = before & (F.bit_count(part) > 1)
    return found


def _forest(max_bits: int):
    """Links enough to connect what lies within ``max_bits`` among one task's fingerprints."""

    def link(table: pa.Table) -> pa.Table:
        left = np.unique(table.column("fp").to_numpy()).view(np.uint64)
        a, b = [], []
        while len(left):
            ring, left = left[:1], left[1:]
            while len(ring) and len(left):
                near = np.bitwise_count(left ^ ring[0]) <= max_bits
                a += [ring[0]] * int(near.sum())
                b += left[near].tolist()
                ring, left = np.concatenate((ring[1:], left[near])), left[~near]
        ends = (pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (a, b))
        return pa.table(dict(zip(("a", "b"), ends)))

    return link


def near_links(fingerprints: DataFrame, max_bits: int = 4, large_entry: int = LARGE_ENTRY, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` between the distinct longs of ``fp`` that differ in at most ``max_bits`` bits.

    Each such pair is linked, or, where more than ``large_entry`` fingerprints share an index
    entry, connected through others of the entry; components come out the same, and the
    number of links stays in proportion to the fingerprints.
    """
    segments = _segments(max_bits)
    masks = F.array(*(F.lit(_mask(bits, bit)).cast("long") for bits in segments for bit in bits))
    index = fingerprints.select("fp", F.posexplode(masks).alias("bit", "mask")).select(
        "bit", F.col("fp").bitwiseAND(F.col("mask")).alias("rest"), "fp"
    )
    large = store(index.groupBy("bit", "rest").count().filter(F.col("count") > large_entry), "crowded")
    crowded = not large.isEmpty()
    rare = index.join(large, ["bit", "rest"], "left_anti") if crowded else index
    x = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    meet = (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest")) & (F.col("a.fp") < F.col("b.fp"))
    close = F.bit_count(x) <= max_bits
    if not crowded:
        close = close & _first_meeting(segments, x, F.col("a.bit"))
    links = rare.alias("a").join(rare.alias("b").hint("merge"), meet & close).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))
    if crowded:
        blocks = F.ceil(F.col("count") / block).cast("int")
        own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
        dealt = (
            index.join(large, ["bit", "rest"])
            .withColumn("blocks", blocks)
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        )
        # Two blocks meet in one task, which so holds at most two blocks of an entry.
        links = links.union(dealt.groupBy("bit", "rest", "low", "high").applyInArrow(_forest(max_bits), "a long, b long"))
    return links


def group_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row: the smallest id that links of at most ``max_bits`` bits reach.

    Texts without words all have fingerprint 0 and so are one group. Rows without an id take
    part; a group of none but such has a NULL ``component_id``. Repeated rows all come back.
    """
    rows = store(with_fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = store(rows.groupBy("fp").agg(F.min("id").alias("first_id")), "fingerprints")
    nodes = connected_components(near_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    # Merge joins, as a table that is broadcast is first built in the driver's memory.
    labelled = distinct.join(nodes.hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(least.hint("merge"), "component").select("fp", "component_id")
    return rows.join(groups.hint("merge"), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-copy group of every document, over four-word shingles and four bits."""
    return group_near_copies(read_documents(spark, data_dir))
