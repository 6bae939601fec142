"""Periodic runs: stretches of a text in which the same few words come again and again.

A run with period q and a length of l + q words is a pair of places, q words apart, from which the
next l words are equal, while the words before them differ and so do the words after: a maximal
pair. The texts' suffixes are sorted and their LCP-interval tree is walked; each interval holds
the places that share their next words. Where a pair's distance meets the length limits, it is
the whole run already, so nothing has to be extended or merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.llm.common import quoted

#: Bytes of text whose suffixes are sorted together; a longer text is sorted alone.
BATCH_BYTES = 4 << 20
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def sort_suffixes(codes: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """The places whose next ``shared`` words come again, in suffix order, and the words that each shares with the one before it.

    Sorted by one word, then by two, four and so on; places that stand alone drop out early. Ranks
    of each step are kept, and tell afterwards how many words two neighbours share.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    slots, key = np.arange(n), codes[order]
    rank, steps, words, chosen = np.empty(n + 1, np.int64), [], 1, None
    rank[n] = n
    while True:
        begins = np.append(True, key[1:] != key[:-1]) if len(key) else np.zeros(0, bool)
        first = np.flatnonzero(begins)
        sizes = np.diff(np.append(first, len(key)))
        rank[order[slots]] = np.repeat(slots[first], sizes)
        steps.append(rank.astype(np.int32 if n < 2**31 else np.int64))
        slots = slots[np.repeat(sizes > 1, sizes)]
        if chosen is None and 2 * words > shared:
            chosen = slots
        if not len(slots):
            break
        places = order[slots]
        key = rank[places] * (n + 1) + rank[places + words]
        inner = np.argsort(key, kind="stable")
        order[slots], key, words = places[inner], key[inner], 2 * words
    if chosen is None or not len(chosen):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = order[chosen]
    one, other, common = places[:-1].copy(), places[1:].copy(), np.zeros(len(places), np.int64)
    for power in reversed(range(len(steps))):
        step = (steps[power][one] == steps[power][other]).astype(np.int64) << power
        one, other, common[1:] = one + step, other + step, common[1:] + step
    return places, np.where(common >= shared, common, 0)


def largest_paths(common: list[int]) -> Iterator[list[tuple[int, int, int]]]:
    """The LCP-interval tree, bottom up, as paths: each leads from an interval to its largest part, that one's largest part, and so on.

    An interval is ``(shared words, first, last)`` in suffix order.
    """
    stack: list[tuple[int, int, list]] = [(0, 0, [])]
    for at, shared in enumerate([*common[1:], 0], 1):
        first, done = at - 1, None
        while shared < stack[-1][0]:
            height, first, parts = stack.pop()
            # Of the parts, the largest goes on with this interval's path; the others are complete.
            parts.sort(key=lambda path: path[-1][2] - path[-1][1])
            path = parts.pop() if parts else []
            yield from parts
            path.append((height, first, at - 1))
            done = path
            if shared <= stack[-1][0]:
                stack[-1][2].append(path)
                done = None
        if shared > stack[-1][0]:
            stack.append((shared, first, [done] if done else []))
        elif done:
            stack[-1][2].append(done)
    yield from stack[0][2]


def find_runs(codes: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """``(start, length, period)`` of every run, by start and then period.

    ``codes`` are the words of one or more texts as numbers, no two texts having a number in common.
    """
    shared = min(max(min_words - q, (min_repeats - 1) * q) for q in range(1, min_words + 1))
    places, common = sort_suffixes(codes, shared)
    found: set[tuple[int, int, int]] = set()
    # Places are named by their rank in the text, which keeps the lists short.
    in_text = np.sort(places)
    ranks, places, far = np.searchsorted(in_text, places).tolist(), in_text.tolist(), 4 * len(codes) + 4
    places += [far, -far]  # what the ends of a linked list stand for
    word = codes.tolist() + [-1]
    before, after, end = [0] * len(ranks), [0] * len(ranks), len(ranks)
    for path in largest_paths(common.tolist()):
        _, first, last = path[-1]
        members = sorted(ranks[first : last + 1])
        for left, right in zip([-1, *members], [*members, end]):
            if left >= 0:
                after[left] = right
            if right < end:
                before[right] = left
        # From the whole path down: places outside the largest part meet their neighbours in the text, then leave.
        while path:
            height, first, last = path.pop()
            _, low, high = path[-1] if path else (0, last + 1, last)
            outside = ranks[first:low] + ranks[high + 1 : last + 1]
            for rank in outside:
                for left, right in ((before[rank], rank), (rank, after[rank])):
                    start, other = places[left], places[right]
                    period = other - start
                    length = height + period
                    if length < min_repeats * period or length < min_words:
                        continue
                    # Maximal on both sides: the pair's left words are of different classes, and so are its right words.
                    if word[start - 1] != word[other - 1] and word[start + height] != word[other + height]:
                        found.add((start, length, period))
            for rank in outside:
                left, right = before[rank], after[rank]
                if left >= 0:
                    after[left] = right
                if right < end:
                    before[right] = left
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _find_in_texts(texts: list[bytes], min_words: int, min_repeats: int) -> tuple[list, list, list]:
    """Word count, runs and collapsed text of each text."""
    words = [t.split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(counts) - counts
    coded = pa.concat_arrays([pa.array(w, pa.binary()) for w in words]).dictionary_encode()
    codes = np.repeat(np.arange(len(words)), counts) * max(len(coded.dictionary), 1) + coded.indices.to_numpy()
    runs = find_runs(codes, min_words, min_repeats)
    # Of each run, all but the first period goes.
    gone = np.zeros(len(codes) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    gone = np.cumsum(gone) > 0
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(codes)))
    listed, collapsed = [], []
    for i, own in enumerate(words):
        inside = runs[cuts[i] : cuts[i + 1]]
        listed.append([dict(zip(("start", "length", "period"), r)) for r in (inside - [starts[i], 0, 0]).tolist()])
        if len(inside):
            own = [w for w, drop in zip(own, gone[starts[i] : starts[i] + counts[i]].tolist()) if not drop]
        collapsed.append(b" ".join(own))
    return counts.tolist(), listed, collapsed


def periodic_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_words``, ``runs`` and ``collapsed``, the text without the repetitions.

    Words are longest runs of characters other than ASCII white space. ``runs`` lists every stretch
    of at least ``min_words`` words and at least ``min_repeats`` (2 or more) of its smallest period
    that no neighbouring word continues, as ``(start, length, period)`` in words from 0, by start
    and then period. ``collapsed`` keeps the first period of each run and all words outside, joined
    by one space. A NULL or empty text has no words and no runs; repeated rows each get their own
    answer; an empty table gives an empty one. A text is handled whole, in one task.
    """
    if min_repeats < 2 or min_words < 2:
        raise ValueError("a run has at least two words and two repeats")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < len(texts):
                # Up to the limit, but at least one text.
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BATCH_BYTES, "right")))
                counts, runs, collapsed = _find_in_texts([t or b"" for t in texts.slice(at, end - at).to_pylist()], min_words, min_repeats)
                columns = [batch.column("id").slice(at, end - at), pa.array(counts, pa.int64()), pa.array(runs, RUNS), pa.array(collapsed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "runs", "collapsed"])
                at = end

    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(find, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.select(F.col("id").alias(id_col), "n_words", "runs", F.col("collapsed").cast("string").alias("collapsed"))


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: its id, the number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    ``exponent_milli`` is the thousandfold number of periods in it, rounded down. The four columns
    are NULL where a text has no run.
    """
    first = F.array_sort("runs", lambda a, b: F.when(a.length != b.length, F.signum(b.length - a.length)).when(a.start != b.start, F.signum(a.start - b.start)).otherwise(F.signum(a.period - b.period)).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = F.try_element_at(first, F.lit(1))
    return found.withColumn("longest", longest).select(
        found.columns[0],
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
