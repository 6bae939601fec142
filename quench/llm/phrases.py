"""Phrases whose words come together far more often than each part alone would explain.

Texts are dealt into blocks. A block gives every run of up to five words a fingerprint, which
prefix sums of a polynomial yield without reading the words again, and sends its distinct ones
with their counts. The tasks that add them up send back which are frequent, as pointers into the
block, and only there does a phrase take shape: its words are read from the text and counted once
more as text, so that phrases with a common fingerprint come apart. Rare phrases, nearly all of
them, never exist as text.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quench.llm.common import quoted, read_documents
from quench.llm.wordtable import pack_counts, pack_sorted, unpack_counts, unpack_sorted
from quench.operators.joins import fits_broadcast, join_unique
from quench.session import store

#: Bytes of text in a block, about.
BLOCK_BYTES = 8 << 20
#: Bytes of text for each bucket of fingerprints of one phrase length.
BUCKET_BYTES = 24 << 20
#: Phrases with a common fingerprint cost a look at the text, never a wrong count, so that short ones will do.
PRINT_BITS = 48
#: Ends a piece of text; no phrase crosses it. Never part of UTF-8.
CUT = b"\xff"
#: Stands between packed phrases.
BREAK = b"\xfe"
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", CUT * 10)
#: The polynomial's variable, an odd number, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Block:
    """The words of some texts in order, lower-cased (A-Z), with a cut after each piece."""

    def __init__(self, texts: list[bytes | None], groups: list[str]):
        self.words: list[bytes] = []
        lengths = []
        for text in texts:
            # White space inside a piece is spaces and tabs; all else that split() knows ends a piece.
            found = (text or b"").lower().translate(PIECE_ENDS).replace(CUT, b" \xff ").split()
            self.words += found
            self.words.append(CUT)
            lengths.append(len(found) + 1)
        coded = pa.array(self.words, pa.binary()).dictionary_encode()
        self.codes = coded.indices.to_numpy()
        distinct = coded.dictionary.to_pylist()
        self.cuts = np.append(0, np.cumsum(self.codes == (distinct.index(CUT) if distinct else -1)))
        self.names, of_text = np.unique(np.array(groups, object), return_inverse=True) if groups else (np.zeros(0, object), np.zeros(0, np.int64))
        self.group = np.repeat(of_text, lengths)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        self._seeds = np.fromiter((xxhash.xxh3_64_intdigest(n, seed=1) for n in self.names), np.uint64, len(self.names))
        powers = np.full(len(self.codes) + 1, BASE, np.uint64)
        powers[0] = 1
        # All arithmetic is modulo 2^64.
        self._sums = np.append(np.uint64(0), np.cumsum(hashes[self.codes] * np.cumprod(powers)[:-1]))
        powers[1:] = INVERSE
        self._undo = np.cumprod(powers)

    def word_counts(self) -> dict[str, int]:
        """How many words the texts of each group have."""
        return dict(zip(self.names.tolist(), np.bincount(self.group[np.diff(self.cuts) == 0], minlength=len(self.names)).tolist()))

    def prints(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of all phrases of ``size`` words and their fingerprints, which also depend on the group."""
        if len(self.cuts) <= size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        places = np.flatnonzero(self.cuts[size:] == self.cuts[:-size])
        found = (self._sums[places + size] - self._sums[places]) * self._undo[places] + self._seeds[self.group[places]] * np.uint64(2 * size + 1)
        found = (found ^ (found >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return places, (found ^ (found >> np.uint64(29))) >> np.uint64(64 - PRINT_BITS)

    def count_prints(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct fingerprints of phrases of ``size`` words in order, and how often each comes."""
        prints = np.sort(self.prints(size)[1])
        first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else np.zeros(0, np.int64)
        return prints[first], np.diff(np.append(first, len(prints)))

    def phrases_among(self, wanted: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(fingerprints, places, counts)`` of the distinct phrases with a fingerprint in ``wanted``, which is sorted.

        A place is that of one occurrence. Phrases are told apart by their words.
        """
        places, prints = self.prints(size)
        if not len(wanted) or not len(places):
            return prints[:0], places[:0], places[:0]
        # Most phrases fail a look at a small table and need no search.
        low = np.uint64((1 << 20) - 1)
        known = np.zeros(1 << 20, bool)
        known[wanted & low] = True
        hit = np.flatnonzero(known[prints & low])
        hit = hit[wanted[np.minimum(np.searchsorted(wanted, prints[hit]), len(wanted) - 1)] == prints[hit]]
        keys = [self.group[places[hit]], *(self.codes[places[hit] + word] for word in range(size))]
        order = np.lexsort((*keys, prints[hit]))
        new = np.zeros(len(order), bool)
        new[:1] = True
        for key in (prints[hit], *keys):
            new[1:] |= key[order][1:] != key[order][:-1]
        first = np.flatnonzero(new)
        chosen = hit[order[first]]
        return prints[chosen], places[chosen], np.diff(np.append(first, len(order)))


def _edges(prints: np.ndarray, buckets: int) -> list[int]:
    """Where each bucket, an equal range of fingerprints, begins and ends."""
    limits = np.array([(i << PRINT_BITS) // buckets for i in range(buckets)], np.uint64)
    return np.append(np.searchsorted(prints, limits), len(prints)).tolist()


def frequent_phrases(docs: DataFrame, group: Column, min_count: int, longest: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(group, phrase, count)`` of all phrases of up to ``longest`` words that texts of one group hold ``min_count`` times or more.

    A row without a phrase has the number of all words of its group. Counts are exact.
    """
    text = F.col(quoted(text_col)).cast("string")
    total = docs.agg(F.sum(F.octet_length(text) + 1)).first()[0] or 0
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, buckets = max(parts, total // BLOCK_BYTES), 1 + total // BUCKET_BYTES
    # The block depends on the row alone, however Spark cuts the table; the id spreads copies of a text.
    dealt = F.pmod(F.xxhash64(F.col(quoted(id_col)), text), F.lit(blocks))
    rows = docs.select(dealt.alias("block"), group.alias("group"), text.cast("binary").alias("text"))

    def read(table: pa.Table) -> Block:
        return Block(table.column("text").to_pylist(), table.column("group").to_pylist())

    def ask(table: pa.Table) -> pa.Table:
        block, asked = read(table), []
        for size in range(1, longest + 1):
            prints, counts = block.count_prints(size)
            edges = _edges(prints, buckets)
            asked += [(size * buckets + i, pack_sorted(prints[a:b]), pack_counts(counts[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        number = pa.array([table.column("block")[0].as_py()] * len(asked), pa.int64())
        return pa.table([number, *(pa.array(c, k) for c, k in zip(zip(*asked), (pa.int64(), pa.binary(), pa.binary())))], names=["block", "bucket", "prints", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        asked = [unpack_sorted(p.as_py()) for p in table.column("prints")]
        prints, counts = np.concatenate(asked), np.concatenate([unpack_counts(c.as_py()) for c in table.column("counts")])
        order = np.argsort(prints)
        ranked = prints[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        often = ranked[first[np.add.reduceat(counts[order], first) >= min_count]]
        told = [np.intersect1d(p, often, assume_unique=True) for p in asked]
        answers = pa.array([pack_sorted(p) if len(p) else None for p in told], pa.binary())
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "prints": answers}).filter(pc.is_valid(answers))

    def materialize(texts: pa.Table, told: pa.Table) -> pa.Table:
        block, number = read(texts), texts.column("block")[0].as_py()
        names = [CUT + n.encode() for n in block.names]
        totals = block.word_counts()
        # The sums of words go into buckets below zero, as phrases without words.
        found = [(-1 - number % parts, BREAK.join(names), pack_counts(np.array(list(totals.values()))))]
        wanted = dict(sorted(zip(told.column("bucket").to_pylist(), told.column("prints"))))
        for size in range(1, longest + 1):
            own = [unpack_sorted(p.as_py()) for i, p in wanted.items() if i // buckets == size]
            prints, places, counts = block.phrases_among(np.concatenate(own) if own else np.zeros(0, np.uint64), size)
            texts = [b" ".join(block.words[at : at + size]) + names[g] for at, g in zip(places.tolist(), block.group[places].tolist())]
            edges = _edges(prints, buckets)
            found += [(size * buckets + i, BREAK.join(texts[a:b]), pack_counts(counts[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.binary(), pa.binary()))], names=["bucket", "phrases", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        sums: Counter[bytes] = Counter()
        for phrases, counts in zip(table.column("phrases"), table.column("counts")):
            for phrase, count in zip(phrases.as_py().split(BREAK), unpack_counts(counts.as_py()).tolist()):
                sums[phrase] += count
        kept = [(*key.split(CUT), n) for key, n in sums.items() if n >= min_count or key.startswith(CUT)]
        phrases, groups, counts = zip(*kept) if kept else ((), (), ())
        return pa.table({"group": pa.array(groups, pa.binary()), "phrase": pa.array([p or None for p in phrases], pa.binary()), "count": pa.array(counts, pa.int64())})

    asked = rows.groupBy("block").applyInArrow(ask, "block long, bucket long, prints binary, counts binary")
    told = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, prints binary")
    found = rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(materialize, "bucket long, phrases binary, counts binary")
    summed = found.groupBy("bucket").applyInArrow(add_up, "group binary, phrase binary, count long")
    return summed.groupBy(F.col("group").cast("string").alias("group"), F.col("phrase").cast("string").alias("phrase")).agg(F.sum("count").alias("count"))


def score_phrases(found: DataFrame) -> DataFrame:
    """``(group, phrase, words, a, l, r, n, score)`` of the phrases of two words or more in ``frequent_phrases``.

    A phrase of a occurrences is cut in two in every way; l and r count its parts and n all words.
    The score, 1000 a n / (l r) rounded down, is that of the weakest cut, the earliest of equals.
    """
    known = found.where("phrase is not null")
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    cuts = known.select("group", "phrase", F.col("count").alias("a"), words.alias("words")).where(F.size("words") > 1).select("*", cut)
    cuts = cuts.withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " "))
    cuts = cuts.withColumn("rest", F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " "))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("group", F.col("phrase").alias(part), F.col("count").alias(count)), ["group", part])
    totals = found.where("phrase is null").select("group", F.col("count").alias("n"))
    cuts = join_unique(cuts, totals, "group", fits_broadcast(totals))
    strength = F.expr("(cast(a as decimal(18,0)) * 1000 * cast(n as decimal(15,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    weakest = F.min(F.struct(strength.alias("score"), "cut", "l", "r"))
    scored = cuts.groupBy("group", "phrase", "words", "a", "n").agg(weakest.alias("w"))
    return scored.select("group", "phrase", "words", "a", "w.l", "w.r", "n", "w.score")


def drop_parts(scored: DataFrame, percent: int = 100) -> DataFrame:
    """Leave out phrases inside a longer one that has at least ``percent`` of their occurrences."""
    size = F.size("words")
    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda at: F.array_join(F.slice("words", at, k), " ")))
    )
    parts = scored.where(size > 2).select("group", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    most = parts.groupBy("group", "phrase").agg(F.max("longer").alias("longer"))
    return scored.join(most, ["group", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")


def find_collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, longest: int = 5, percent: int = 100, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, strongest first.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line breaks; words are longest runs of
    characters other than spaces and tabs, and phrases don't cross cuts. Only phrases with
    ``min_count`` occurrences or more count, and none that a longer one has ``percent`` of. See
    ``score_phrases`` for the scores. Equal scores are ordered by count, then by phrase.

    NULL texts are empty and texts without a language form the language ``und``. Repeated rows
    count as often as they come. A table without frequent phrases gives an empty one.
    """
    lang = F.coalesce(F.col(quoted(lang_col)).cast("string"), F.lit("und"))
    found = store(frequent_phrases(docs, lang, min_count, longest, id_col, text_col), "phrases")
    kept = drop_parts(store(score_phrases(found), "scored-phrases"), percent)
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the ``documents`` table."""
    return find_collocations(read_documents(spark, data_dir))
