"""Best-fit packing of tokenized documents into fixed-length sequences.

The plan is made over the histogram of lengths, which has as many rows as a sequence has
tokens, whatever the number of documents. Documents then take the planned places: those of
one length are ranked, and the rank finds the place.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm.common import number_within, quoted, read_documents
from quench.llm.encoding import default_tokenizer, load_bpe, read_definition

PLACE = "length int, first_rank long, last_rank long, first_sequence long, offset int"


def cut_lengths(tokens: int, limit: int) -> list[int]:
    """The lengths of a document's pieces: one, or, of a longer one, full pieces after a first that takes the rest."""
    first = tokens % limit or limit
    return [first] + [limit] * ((tokens - first) // limit)


def tokenized_pieces(docs: DataFrame, definition: str, limit: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """A row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    A document is the ids of its text, none for a NULL text, then id 0.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(definition)
        for batch in batches:
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                tokens = np.append(bpe.ids(text.as_py() or ""), 0).astype("<u4")
                at = 0
                for n, size in enumerate(cut_lengths(len(tokens), limit)):
                    part = tokens[at : at + size]
                    row.append(i), piece.append(n), start.append(at), length.append(size), crc.append(zlib.crc32(part.tobytes()))
                    ids.append(part.astype(np.int32)) if with_ids else None
                    at += size
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (start, length, crc)]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    more = ", ids array<int>" if with_ids else ""
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long{more}")


def plan_places(histogram: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length, longest first, each where it leaves least room.

    A place is (length, first rank, last rank, first sequence, offset): so many pieces of the
    length, one after another, go at that offset into as many successive sequences. Sequences
    with equal room are handled as ranges, so the plan's size doesn't follow the number of pieces.
    """
    places, sequences = [], 0
    free: dict[int, list[tuple[int, int]]] = {}  # by room left: ranges of sequences, end exclusive
    rooms: list[int] = []  # the keys of free, in order
    for length in sorted(histogram, reverse=True):
        rank, last = 0, histogram[length]
        while rank < last:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                begin, end = free[room].pop()
                take = min(last - rank, end - begin)
                if begin + take < end:
                    free[room].append((begin + take, end))
                if not free[room]:
                    del free[room], rooms[at]
            else:
                # As many of the length as a sequence holds go into new ones; a last one may stay part full.
                room, each = limit, limit // length
                take = max(1, (last - rank) // each)
                begin, sequences = sequences, sequences + take
            places.append((length, rank, rank + take - 1, begin, limit - room))
            rank += take
            if room > length:
                if room - length not in free:
                    bisect.insort(rooms, room - length)
                free.setdefault(room - length, []).append((begin, begin + take))
    return places


def pack(pieces: DataFrame, limit: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns ``id``, ``piece`` and ``length``.

    Sequences hold up to ``limit`` tokens without gaps. Every piece gets a place of its own,
    repeated rows too.
    """
    spark = pieces.sparkSession
    ranked = number_within(pieces.withColumn("_key", F.struct("id", "piece")), ["length"], "_key", "_rank").drop("_key")
    histogram = {row["length"]: row["count"] for row in ranked.groupBy("length").count().collect()}  # at most ``limit`` rows
    plan = F.broadcast(spark.createDataFrame(plan_places(histogram, limit), PLACE).withColumnRenamed("length", "_length"))
    placed = ranked.join(plan, (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
    return placed.withColumn("sequence_id", F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).withColumn(
        "offset", F.col("offset").cast("long")
    ).drop("_length", "_rank", "first_rank", "last_rank", "first_sequence")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of each sequence, for packed pieces that hold their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most ``limit`` tokens."""
    pieces = tokenized_pieces(docs, read_definition(tokenizer or default_tokenizer()), limit)
    return pack(pieces, limit).withColumnRenamed("id", "doc_id")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into as few sequences of 2,048 tokens as best fit finds."""
    return pack_documents(read_documents(spark, data_dir))
