"""Language-model scores by logistic context mixing over the bits of a text.

A table counts, for the word so far and for the last one to five bytes, how often each byte came
next, and thereby each next bit. It grows with the texts and lies spread over the tasks by the last
three bytes; what follows shorter contexts, a bounded table, is known to all. Their predictions are
combined by weights, a set of them for each longest known context. The weights learn online: each
task goes through all training texts that its part of the table tells of, and the tasks' weights are
averaged by how much each has seen. So does a last table that maps the mixed probability to what
really came. A text's score is the sum over its bits and those of an end mark.

Beside it stands a plain word model, which counts words over the whole corpus.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm import wordtable
from quench.llm.common import quoted, read_documents
from quench.llm.language import id_remainder
from quench.session import store

#: Context lengths in bytes; 0 stands for the word so far.
CONTEXTS = (0, 1, 2, 3, 4, 5)
ORDERS = len(CONTEXTS)
#: Bytes of a window: the longest context and the byte after it, which together fill a 64-bit number.
WINDOW = 8
#: Stands for all texts among the blocks of texts.
ALL_BLOCKS = -1
#: Bytes of text whose windows, on average, fall to one task together.
BUCKET_BYTES = 8 << 20
#: Windows handled at once, so that what is looked up for them stays in the processor's cache.
CHUNK = 1 << 11
#: Never part of UTF-8: it stands before each text and ends it.
END = b"\xff"
RATE = 0.3
#: Windows that the weights learn from in one step.
BATCH = 256
REQUEST_COLUMNS = "block long, bucket int, keys binary, counts binary"
REQUEST = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
STEPS = 24  # of the last table, over probabilities from about e^-12 to e^12


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the lower-cased (A-Z) texts and their ends with those before it that matter, as one number; and the counts of bytes.

    Five bytes before it always matter, and a sixth and seventh only where the word so far goes
    back to them. The others are 0, so that far fewer windows differ.
    """
    gap = END * (WINDOW - 1)
    raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    line = np.frombuffer(gap + gap.join(raw) + gap, np.uint8)
    lengths = np.array([len(r) + 1 for r in raw], np.int64)
    n = len(line) - WINDOW + 1
    packed = np.ndarray((n,), ">u8", line, strides=(1,)).astype(np.uint64)
    inside = (line > 32) & (line < END[0])
    long = inside[1 : n + 1] & inside[2 : n + 2]
    for at in range(3, WINDOW - 1):
        long &= inside[at : n + at]
    packed[~long] &= np.uint64((1 << 48) - 1)
    packed[~inside[:n]] &= np.uint64((1 << 56) - 1)
    # Of the marks between two texts only the first is predicted.
    keep = np.repeat(np.tile([True, False], len(raw)), np.column_stack([lengths, np.full(len(raw), WINDOW - 2)]).ravel())
    return packed[: len(keep)][keep[:n]], lengths


def _word_so_far(before: np.ndarray) -> np.ndarray:
    """The bytes since the last white space or text start, the last seven of a longer word."""
    inside, word = np.ones(len(before), bool), np.zeros(len(before), np.uint64)
    for back in range(WINDOW - 1):
        byte = (before >> np.uint64(8 * back)) & np.uint64(255)
        inside &= (byte > 32) & (byte < END[0])
        word |= np.where(inside, byte, np.uint64(0)) << np.uint64(8 * back)
    return word


def _pairs(packed: np.ndarray) -> list[np.ndarray]:
    """For each context, its bytes and the byte after them as one number per window."""
    word = (_word_so_far(packed >> np.uint64(8)) << np.uint64(8)) | (packed & np.uint64(255))
    return [packed & np.uint64((1 << 8 * (length + 1)) - 1) if length else word for length in CONTEXTS]


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(counts[order], starts).astype(np.int64) if len(keys) else np.zeros(0, np.int64)


def _requests(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """``(block, bucket, keys, counts)``: a bucket has all windows with the same three bytes before the last."""
    bucket = (((keys >> np.uint64(8)) & np.uint64(0xFFFFFF)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    keys, counts, ends = keys[order], counts[order], np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    dealt = [(i, a, b) for i, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist())) if a < b]
    columns = [[block] * len(dealt), [i for i, _, _ in dealt]]
    columns += [[wordtable.pack_sorted(keys[a:b]) for _, a, b in dealt], [wordtable.pack_counts(counts[a:b]) for _, a, b in dealt]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, REQUEST)], schema=REQUEST)


def window_requests(rows: DataFrame, buckets: int) -> DataFrame:
    """Each block's distinct windows, and how often rows with ``counted`` have them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table in wordtable.blocks(batches):
            found = []
            for learned in (True, False):
                texts = (t.as_py() or "" for t, c in zip(table.column("text"), table.column("counted")) if c.as_py() == learned)
                for run in _runs(texts, 1 << 20):
                    packed = windows(run)[0]
                    found.append(_add_up(packed, np.full(len(packed), learned, np.int64)))
            yield _requests(block, *_add_up(*map(np.concatenate, zip(*found))), buckets)

    return rows.select("text", "counted").mapInArrow(ask, REQUEST_COLUMNS)


def _gather(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows of a bucket in order, and how often all blocks together have them."""
    keys = np.concatenate([wordtable.unpack_sorted(k.as_py()) for k in requests.column("keys")])
    return _add_up(keys, np.concatenate([wordtable.unpack_counts(n.as_py()) for n in requests.column("counts")]))


def _pack(keys: np.ndarray, values: bytes) -> bytes:
    start = wordtable.pack_sorted(keys)
    return len(start).to_bytes(8, "little") + start + values


def _unpack(data: bytes) -> tuple[np.ndarray, bytes]:
    end = 8 + int.from_bytes(data[:8], "little")
    return wordtable.unpack_sorted(data[8:end]), data[end:]


def count_contexts(rows: DataFrame, more: np.ndarray, buckets: int) -> DataFrame:
    """``(block, bucket, answer)`` for all texts as one block: the counts of all windows, see ``read_answers``.

    Windows in ``more`` are listed too, with no count of their own.
    """
    listed = _requests(ALL_BLOCKS, *_add_up(more, np.zeros(len(more), np.int64)), buckets).to_pylist()
    requests = window_requests(rows, buckets)
    return _count_windows(requests.unionByName(rows.sparkSession.createDataFrame(listed, REQUEST_COLUMNS)) if listed else requests)


def _count_windows(requests: DataFrame) -> DataFrame:
    def count(table: pa.Table) -> pa.Table:
        keys, counts = _gather(table)
        columns = {"block": pa.array([ALL_BLOCKS], pa.int64()), "bucket": table.column("bucket")[:1]}
        return pa.table(columns | {"answer": pa.array([_pack(keys, wordtable.pack_counts(counts))], pa.binary())})

    return requests.groupBy("bucket").applyInArrow(count, "block long, bucket int, answer binary")


def _read_counts(answers: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for keys, packed in map(_unpack, answers):
        parts.append((keys, wordtable.unpack_counts(packed)))
    return _add_up(*map(np.concatenate, zip(*parts)))


def read_answers(answers: dict[int, bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``context_tables`` of the windows in all these buckets."""
    return context_tables(*_read_counts(answers[i] for i in range(buckets) if i in answers))


def _shared_bits(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For 0 to 8 bits, how often the context of each key went on with a byte that shares so many first bits."""
    sums = np.zeros((9, len(keys)), np.int64)
    for bits in range(9 if len(keys) else 0):
        # In order, bytes that begin with the same bits stand together.
        begun = keys >> np.uint64(8 - bits)
        starts = np.flatnonzero(np.append(True, begun[1:] != begun[:-1]))
        sums[bits] = np.repeat(np.add.reduceat(counts, starts), np.diff(np.append(starts, len(keys))))
    return sums


def _short(place: int, keys: np.ndarray) -> np.ndarray:
    """Whether a context has less than three bytes, so that its windows lie in many buckets."""
    return keys < np.uint64(1 << 24) if place == 0 else np.full(len(keys), CONTEXTS[place] < 3)


def context_tables(
    packed: np.ndarray, counts: np.ndarray, short: list[tuple[np.ndarray, np.ndarray]] | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each context length the keys of the windows in order, and their ``_shared_bits``.

    Those of short contexts come from ``short``, if given.
    """
    for place, pair in enumerate(_pairs(packed)):
        keys, sums = _add_up(pair, counts)
        bits = _shared_bits(keys, sums)
        if short:
            few, (known, told) = _short(place, keys), short[place]
            bits[:, few] = told[:, np.searchsorted(known, keys[few])]
        yield keys, bits


def short_contexts(counted: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """What follows contexts of less than three bytes, as ``context_tables`` has it.

    There are at most as many as three bytes have values, however many texts there are.
    """

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, counts = _read_counts(a.as_py() for a in batch.column("answer"))
            for place, pair in enumerate(_pairs(packed)):
                few = _short(place, pair)
                keys, sums = _add_up(pair[few], counts[few])
                yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([_pack(keys, wordtable.pack_counts(sums))], pa.binary())], names=["place", "answer"])

    def add(table: pa.Table) -> pa.Table:
        keys, sums = _read_counts(a.as_py() for a in table.column("answer"))
        return pa.table({"place": table.column("place")[:1], "answer": pa.array([_pack(keys, wordtable.pack_counts(sums))], pa.binary())})

    parts = counted.select("answer").mapInArrow(select, "place int, answer binary")
    found = {r["place"]: [r["answer"]] for r in parts.groupBy("place").applyInArrow(add, "place int, answer binary").collect()}
    tables = [_read_counts(found.get(place, [])) for place in range(ORDERS)]
    return [(keys, _shared_bits(keys, sums)) for keys, sums in tables]


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def _beliefs(ones: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What counts say for a bit that came ``ones`` times out of ``total``, as a logit, and how often it was seen: 0 never, 1 up to twice, 2 up to 30 times, 3 more."""
    ones, total = ones.astype(np.float64), total.astype(np.float64)
    level = (total > 0).astype(np.int8) + (total > 2) + (total > 30)
    return np.log((ones + 0.2) / (total - ones + 0.2)).astype(np.float32), level.astype(np.int8)


class Beliefs:
    """What the counts say of the bits of each window's last byte."""

    def __init__(self, told: Iterable[tuple[np.ndarray, np.ndarray]]):
        self.tables = []
        for keys, counts in told:
            belief, level = np.zeros((len(keys), 8), np.float32), np.zeros((len(keys), 8), np.int8)
            for place in range(8):  # one at a time, as the steps between take several times the result's memory
                belief[:, place], level[:, place] = _beliefs(counts[place + 1], counts[place])
            self.tables.append((keys, belief, level))

    def of(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all bits of all windows in a row: a belief and a level per context, and the bit."""
        places = [np.searchsorted(keys, pair) for (keys, _, _), pair in zip(self.tables, _pairs(packed))]
        bits = np.unpackbits((packed & np.uint64(255)).astype(np.uint8)).astype(np.float32)
        belief, level = (np.stack([t[part][at].ravel() for t, at in zip(self.tables, places)]) for part in (1, 2))
        return belief * (2 * bits - 1), level, bits


class MixingModel:
    """Mixing weights and the last table; ``log10`` scores windows by what the counts say."""

    def __init__(self):
        self.weights = np.full((ORDERS + 1, 2 * ORDERS), 0.5 / ORDERS)
        self.refined = np.tile(_squash(np.linspace(-12, 12, STEPS + 1)), (ORDERS + 1, 1))
        #: How many bits each set of weights and each cell of the last table has learned from.
        self.seen, self.refined_seen = np.zeros((ORDERS + 1, 1)), np.zeros_like(self.refined)

    @classmethod
    def merged(cls, parts: Iterable[MixingModel]) -> MixingModel:
        """The average of models, each counting by what it has learned from."""
        whole = cls()
        weights, refined = whole.weights * 1e-9, whole.refined * 1e-9
        for part in parts:
            weights += part.weights * part.seen
            refined += part.refined * part.refined_seen
            whole.seen += part.seen
            whole.refined_seen += part.refined_seen
        whole.weights, whole.refined = weights / (whole.seen + 1e-9), refined / (whole.refined_seen + 1e-9)
        return whole

    def _mix(self, belief: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, ...]:
        """Inputs (two per context, the second for often seen contexts only), the longest known context,
        the mixed and the refined probability, and the place in the last table."""
        inputs = np.concatenate([belief, belief * (level == 3)])
        known = np.where(level >= 2, np.arange(1, ORDERS + 1, dtype=np.int8)[:, None], np.int8(0)).max(0)
        # By all sets of weights at once, which is faster than to fetch each bit's own.
        dots = self.weights.astype(np.float32) @ inputs
        dot = np.clip(dots[known, np.arange(dots.shape[1])], -11.99, 11.99)
        at = (dot + 12) * STEPS / 24
        low = at.astype(np.int64)
        part = at - low
        cell, refined = known * np.int64(STEPS + 1) + low, self.refined.astype(np.float32).ravel()
        mapped = refined[cell] * (1 - part) + refined[cell + 1] * part
        return inputs, known, _squash(dot), mapped, low, part

    def learn(self, packed: np.ndarray, times: np.ndarray, told: list[tuple[np.ndarray, np.ndarray]], seed: int = 0) -> None:
        """Go once through windows that came so many ``times``, predicting each batch before learning from it.

        The counts have seen the windows, so each is first taken out of them.
        """
        packed, times = packed[times > 0], times[times > 0]
        if not len(packed):
            return
        # Frequent windows come several times, so that no batch is ruled by one.
        turns = np.ceil(times * len(times) / (4 * times.sum())).astype(np.int64)
        order = np.random.default_rng(seed).permutation(np.repeat(np.arange(len(packed)), turns))
        share, pairs = times / turns, _pairs(packed)
        places = [np.searchsorted(keys, pair) for (keys, _), pair in zip(told, pairs)]
        rows = [np.ascontiguousarray(n.T) for _, n in told]
        for at in range(0, len(order), BATCH):
            some = order[at : at + BATCH]
            counts = np.stack([n[place[some]] for n, place in zip(rows, places)]) - 1
            bit = np.unpackbits((packed[some] & np.uint64(255)).astype(np.uint8)).astype(np.float32)
            belief, level = (x.reshape(ORDERS, -1) for x in _beliefs(counts[:, :, 1:], counts[:, :, :-1]))
            inputs, known, p, _, low, part = self._mix(belief * (2 * bit - 1), level)
            mass = np.repeat(share[some], 8)
            chosen = (known == np.arange(ORDERS + 1)[:, None]) * mass
            self.weights += RATE * ((chosen * (bit - p)) @ inputs.T) / mass.sum()
            self.seen += chosen.sum(axis=1, keepdims=True)
            mass /= mass.mean()
            cells = np.concatenate([known * np.int64(STEPS + 1) + low, known * np.int64(STEPS + 1) + low + 1])
            weight, size = np.concatenate([mass * (1 - part), mass * part]), self.refined.size
            near = np.bincount(cells, weight, size).reshape(self.refined.shape)
            ones = np.bincount(cells, weight * np.tile(bit, 2), size).reshape(self.refined.shape)
            self.refined += (ones - near * self.refined) / (near + 500)
            self.refined_seen += near * share[some].mean()

    def log10(self, packed: np.ndarray, beliefs: Beliefs) -> np.ndarray:
        """The log10 probability of each window's last byte after the others."""
        score = np.zeros(len(packed))
        for at in range(0, len(packed), CHUNK):
            belief, level, bits = beliefs.of(packed[at : at + CHUNK])
            _, _, p, mapped, _, _ = self._mix(belief, level)
            p = np.clip((p + mapped) / 2, 1e-6, 1 - 1e-6)
            score[at : at + CHUNK] = np.log10(np.where(bits > 0, p, 1 - p)).reshape(-1, 8).sum(axis=1, dtype=np.float64)
        return score


def _runs(texts: Iterable[str], limit: int) -> Iterator[list[str]]:
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def fit_mixing_model(counted: DataFrame, short: Broadcast) -> MixingModel:
    """Learn the mixing from all windows of the training texts, bucket by bucket."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, answer in zip(batch.column("bucket").to_pylist(), batch.column("answer")):
                packed, times = _read_counts([answer.as_py()])
                model = MixingModel()
                model.learn(packed, times, list(context_tables(packed, times, short.value)), bucket)
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([pickle.dumps(model)], pa.binary())], names=["bucket", "model"])

    learned = counted.select("bucket", "answer").mapInArrow(learn, "bucket int, model binary").collect()
    return MixingModel.merged(pickle.loads(r["model"]) for r in sorted(learned, key=lambda r: r["bucket"]))


def answer_windows(requests: DataFrame, model: Broadcast, short: Broadcast) -> DataFrame:
    """``(block, bucket, answer)``: the scores of a block's windows, see ``WindowScores``."""

    def reply(table: pa.Table) -> pa.Table:
        packed, counts = _gather(table)
        scores = model.value.log10(packed, Beliefs(context_tables(packed, counts, short.value))).astype(np.float32)
        answers = []
        for asked in table.column("keys"):
            keys = wordtable.unpack_sorted(asked.as_py())
            answers.append(_pack(keys, wordtable.pack_counts(scores[np.searchsorted(packed, keys)].view(np.uint32))))
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "answer": pa.array(answers, pa.binary())})

    return requests.groupBy("bucket").applyInArrow(reply, "block long, bucket int, answer binary")


class WindowScores:
    """The scores of all windows of a block."""

    def __init__(self, answers: Iterable[bytes]):
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.float32))]
        for keys, packed in map(_unpack, answers):
            parts.append((keys, wordtable.unpack_counts(packed).astype(np.uint32).view(np.float32)))
        keys, scores = map(np.concatenate, zip(*parts))
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], scores[order]

    def of_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability and the bytes, end included, of each text."""
        totals, sizes = [np.zeros(0)], [np.zeros(0, np.int64)]
        for run in _runs(texts, 1 << 20):
            found, lengths = windows(run)
            codes, distinct = pd.factorize(found)
            scores = self.scores[np.searchsorted(self.keys, distinct)].astype(np.float64)[codes]
            totals.append(np.add.reduceat(scores, np.cumsum(lengths) - lengths))
            sizes.append(lengths)
        return np.concatenate(totals), np.concatenate(sizes)


def score_documents(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts with models learned from the rows where ``learn`` holds.

    Per row: id, ``n_tokens`` (words and one end), ``n_known`` (of them seen in learning),
    ``train_tokens``, ``base_score`` and ``score`` (log10 probabilities by the word model, with
    one added to every count, and by context mixing) and ``bits_per_byte``. NULL texts are empty.
    """
    learn = F.coalesce(learn, F.lit(False))
    rows, buckets = wordtable.texts_to_look_up(docs, id_col, text_col, learn), wordtable.bucket_count(docs)
    size, ends = rows.agg(F.sum(F.octet_length("text") + 1), F.count_if("counted")).first()
    requests = store(window_requests(rows, 1 + (size or 0) // BUCKET_BYTES), "windows")
    counted = store(_count_windows(requests), "window-counts")
    context = docs.sparkSession.sparkContext
    short = context.broadcast(short_contexts(counted))
    scores = answer_windows(requests, context.broadcast(fit_mixing_model(counted, short)), short)

    def split(text: str) -> list[bytes]:
        return text.encode().lower().split()

    def counts(words: dict[bytes, int]) -> tuple[list, pa.DataType]:
        return list(words.values()), pa.int64()

    def finish(texts: list[str], words: wordtable.Words, found: pa.Array | None, told: dict[int, bytes]) -> list[pa.Array]:
        counts = np.zeros(0) if found is None else found.to_numpy()[words.places]
        ends = np.cumsum(words.lengths)
        known, logs = (np.append(0.0, np.cumsum(x)) for x in (counts > 0, np.log10(counts + 1)))
        score, size = WindowScores(told.values()).of_texts(texts)
        sums = [(x[ends] - x[ends - words.lengths]) for x in (known, logs)]
        return [pa.array(words.lengths), pa.array(sums[0].astype(np.int64)), *map(pa.array, (sums[1], score, size))]

    answers = store(wordtable.answer_words(wordtable.word_requests(rows, split, buckets), counts), "word-counts")
    seen = answers.agg(F.sum("total"), F.sum("known")).first()
    tokens, distinct = (seen[0] or 0) + ends, (seen[1] or 0) + (ends > 0)
    schema = "words long, known long, logs double, score double, size long"
    found = wordtable.finish_texts(rows, answers, split, buckets, finish, schema, scores)
    return found.select(
        F.col("id").alias(id_col),
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + math.log10(ends + 1) - (F.col("words") + 1) * math.log10(tokens + distinct + 1)).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("size")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, holding out a seventh of them from learning."""
    held_out = id_remainder(7) == 2
    scores = score_documents(read_documents(spark, data_dir), ~held_out)
    return scores.withColumn("held_out", held_out)
