"""Values for every word of every text, each distinct word being handled once.

Texts are cut into blocks. A block sends its distinct words, packed by bucket, to the tasks
that own the buckets; these see each word of the corpus once and send back a value for each.
A word thus moves once per block that has it, however often it occurs.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text in a block, but for a longer single text.
BLOCK_CHARS = 12 << 20
#: Stands between packed words; no UTF-8 text holds this byte.
BREAK = b"\xff"

#: Cuts a text into words, which may be UTF-8 bytes.
Split = Callable[[str], list[str] | list[bytes]]


def _pack_bytes(numbers: np.ndarray) -> bytes:
    """The first byte of all numbers, then the second of all, so that the many empty ones stand together."""
    return zstandard.compress(numbers.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def _unpack_bytes(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Sorted unsigned 64-bit numbers as the steps between them."""
    return _pack_bytes(np.diff(numbers, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    """What ``pack_sorted`` packed."""
    return np.cumsum(_unpack_bytes(data, "u8"), dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Numbers from 0, mostly small."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([kind.itemsize]) + _pack_bytes(np.ascontiguousarray(counts, kind))


def unpack_counts(data: bytes) -> np.ndarray:
    """What ``pack_counts`` packed, in a row."""
    return _unpack_bytes(data[1:], f"u{data[0]}").astype(np.int64)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Runs of rows with a number that a rerun of the task gives them again."""
    numbers, held, size = itertools.count(TaskContext.get().partitionId() << 32), [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            end = int(np.searchsorted(ends, before + BLOCK_CHARS - size, "right"))
            if end <= at and held:
                yield next(numbers), pa.Table.from_batches(held)
                held, size = [], 0
                pa.default_memory_pool().release_unused()
                continue
            end = max(end, at + 1)
            held.append(batch.slice(at, end - at))
            size, at = size + int(ends[end - 1]) - before, end
    if held:
        yield next(numbers), pa.Table.from_batches(held)


class Words:
    """The words of some texts: ``lengths`` of the texts in words, ``places`` of all their words in
    ``distinct``, and where each bucket of ``distinct`` begins."""

    def __init__(self, texts: list[str], split: Split, buckets: int):
        # Text by text, so that the words exist as Python strings for one text at a time.
        found = [pa.array(split(t), pa.string()) for t in texts]
        self.lengths = np.fromiter(map(len, found), np.int64, len(found))
        coded = pa.concat_arrays(found or [pa.array([], pa.string())]).dictionary_encode()
        del found
        words = coded.dictionary.cast(pa.binary()).to_pylist()
        bucket = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
        order = np.argsort(bucket, kind="stable")
        self.distinct = [words[i] for i in order.tolist()]
        self.starts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        self.places = rank[coded.indices.to_numpy()]

    def buckets(self) -> list[tuple[int, int, int]]:
        """The number, start and end of each bucket that has words."""
        return [(i, a, b) for i, (a, b) in enumerate(zip(self.starts.tolist(), self.starts[1:].tolist())) if a < b]


def word_requests(docs: DataFrame, split: Split, buckets: int) -> DataFrame:
    """``(block, bucket, words, counts)``: each block's distinct words and how often rows with ``counted`` have them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for block, rows in blocks(batches):
            words = Words([t or "" for t in rows.column("text").to_pylist()], split, buckets)
            counted = np.repeat(np.array(rows.column("counted").to_pylist(), bool), words.lengths)
            counts = np.bincount(words.places[counted], minlength=len(words.distinct)).astype("<i8")
            dealt = words.buckets()
            columns = [pa.array([block] * len(dealt), pa.int64()), pa.array([i for i, _, _ in dealt], pa.int32())]
            columns.append(pa.array([pack(BREAK.join(words.distinct[a:b])) for _, a, b in dealt], pa.binary()))
            columns.append(pa.array([pack(counts[a:b].tobytes()) for _, a, b in dealt], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["block", "bucket", "words", "counts"])

    return docs.select("text", "counted").mapInArrow(ask, "block long, bucket int, words binary, counts binary")


def answer_words(requests: DataFrame, value: Callable[[dict[bytes, int]], tuple[list, pa.DataType]]) -> DataFrame:
    """``(block, bucket, answer, known, total)``: the values of a block's words, in their order.

    ``value`` gets the distinct words of a bucket with their counts over all blocks and gives
    their values and the values' type. ``known`` and ``total`` are how many of the bucket's
    words have a count and the sum of the counts, on one of its rows, and 0 on the others.
    """

    def reply(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        asked = [unpack(w.as_py()).split(BREAK) for w in table.column("words")]
        totals: dict[bytes, int] = {}
        for words, numbers in zip(asked, table.column("counts")):
            for word, n in zip(words, np.frombuffer(unpack(numbers.as_py()), "<i8").tolist()):
                totals[word] = totals.get(word, 0) + n
        found, kind = value(totals)
        values, place = pa.array(found, kind), dict(zip(totals, itertools.count()))
        answers = []
        for words in asked:
            sink = pa.BufferOutputStream()
            picked = pa.record_batch([values.take(pa.array([place[w] for w in words], pa.int64()))], names=["value"])
            with pa.ipc.new_stream(sink, picked.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(picked)
            answers.append(sink.getvalue().to_pybytes())
        rest = [0] * (len(asked) - 1)
        columns = {"block": table.column("block"), "bucket": table.column("bucket"), "answer": pa.array(answers, pa.binary())}
        known = sum(n > 0 for n in totals.values())
        return pa.table(columns | {"known": pa.array([known, *rest], pa.int64()), "total": pa.array([sum(totals.values()), *rest], pa.int64())})

    return requests.groupBy("bucket").applyInArrow(reply, "block long, bucket int, answer binary, known long, total long")


def finish_texts(docs: DataFrame, answers: DataFrame, split: Split, buckets: int, finish: Callable[..., list[pa.Array]], schema: str, more: DataFrame | None = None) -> DataFrame:
    """A row ``(id, ...)`` per row of ``docs``, which must be the table that the requests came from.

    ``finish`` gets the texts of some rows, their words, and the values of the distinct ones, or
    None if there are none; it gives the columns of ``schema`` after ``id``. With ``more``, a table
    ``(block, bucket, answer)``, it also gets a block's answers from there by bucket.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in blocks(batches):
            sink = pa.BufferOutputStream()
            rows = rows.combine_chunks()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(rows)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "rows"])

    with_more = more is not None
    names = ["id", *(part.split()[0] for part in schema.split(", "))]

    def meet(content: pa.Table, replies: pa.Table) -> pa.Table:
        if content.num_rows != 1:
            raise ValueError("the texts changed between two reads: store them before looking up their words")
        rows = pa.ipc.open_stream(content.column("rows")[0].as_py()).read_all()
        texts = [t or "" for t in rows.column("text").to_pylist()]
        words = Words(texts, split, buckets)
        by_bucket = dict(zip(replies.column("bucket").to_pylist(), replies.column("answer").to_pylist()))
        others = [{-1 - i: by_bucket.pop(i) for i in list(by_bucket) if i < 0}] if with_more else []
        values = [pa.ipc.open_stream(by_bucket[i]).read_all().column("value").combine_chunks() for i, _, _ in words.buckets()]
        if [len(v) for v in values] != [b - a for _, a, b in words.buckets()]:
            raise ValueError("the texts changed between two reads: store them before looking up their words")
        columns = finish(texts, words, pa.concat_arrays(values) if values else None, *others)
        pa.default_memory_pool().release_unused()
        return pa.table(dict(zip(names, [rows.column("id"), *columns])))

    answers = answers.select("block", "bucket", "answer")
    if with_more:
        # Buckets below zero keep them apart from those of the words.
        answers = answers.unionByName(more.select("block", (-1 - F.col("bucket")).alias("bucket"), "answer"))
    content = docs.select("text", "counted", "id").mapInArrow(send, "block long, rows binary")
    kind = docs.schema["id"].dataType.simpleString()
    return content.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(meet, f"id {kind}, {schema}")


def bucket_count(docs: DataFrame) -> int:
    """Twice the session's shuffle partitions, so that a bucket's words fit a task."""
    return 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def texts_to_look_up(docs: DataFrame, id_col: str, text_col: str, counted) -> DataFrame:
    """The columns that the functions above read."""
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"), counted.alias("counted"))
