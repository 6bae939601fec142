"""Language identification: the mix of languages in each text, from character trigrams.

Each word has a likelihood in every language, the product over its letters' trigrams.
Expectation-maximisation finds the shares of languages that explain a text's words best, and a
penalty per language keeps the set of languages small.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm.common import quoted, read_documents

#: Trigrams are hashed into this many classes.
CLASSES = 1 << 16
UNDETERMINED = "und"
EM_STEPS = 8
#: Texts handled together hold about so many characters, but for a longer single one.
BATCH_CHARS = 1 << 21


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per letter of all texts: its trigram's class, whether it begins a word, and its text's number."""
    lowered = [t.lower() for t in texts]
    points = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, np.uint32(32))
    at = np.flatnonzero(letter)
    mixed = (points[at - 1] * np.uint32(0x9E3779B1)) ^ (points[at] * np.uint32(0x85EBCA6B)) ^ (points[at + 1] * np.uint32(0xC2B2AE35))
    text = np.repeat(np.arange(len(lowered)), [len(t) + 1 for t in lowered])
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)).astype(np.intp), ~letter[at - 1], text[at - 1]


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums along the last axis of the runs that begin at ``starts``, the first at 0."""
    total = np.cumsum(values, axis=-1, dtype=np.float64)
    ends = total[..., np.append(starts[1:], values.shape[-1]) - 1]
    return np.diff(ends, axis=-1, prepend=0)


def _grouped(texts: pa.Array, limit: int = BATCH_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts with the first one's place, NULL as empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        value = text.as_py() or ""
        if held and size + len(value) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(value)
        size += len(value)
    if held:
        yield first, held


def trigram_counts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``(lang, gram, n)`` over all texts with a language; each task counts before anything moves."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, texts in _grouped(batch.column(0)):
                grams, _, text = letter_trigrams(texts)
                names, codes = np.unique(langs[first : first + len(texts)], return_inverse=True)
                found = np.bincount(codes[text] * CLASSES + grams, minlength=len(names) * CLASSES).reshape(-1, CLASSES)
                for name, row in zip(names.tolist(), found):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            seen = np.flatnonzero(row)
            columns = [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(row[seen], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    rows = docs.where(F.col(quoted(lang_col)).isNotNull()).select(F.col(quoted(text_col)).alias("text"), F.col(quoted(lang_col)).cast("string").alias("lang"))
    return rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of labelled documents and the log-probability of each trigram class in each.

    The driver receives at most ``CLASSES`` counts for each language.
    """
    counts = trigram_counts(docs, text_col, lang_col).toPandas()
    langs = sorted(set(counts["lang"]))
    table = np.full((len(langs), CLASSES), 0.1)
    if langs:
        table[np.searchsorted(langs, counts["lang"]), counts["gram"]] += counts["n"]
    return langs, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def _mixtures(odds: np.ndarray, words: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of languages and the log-likelihood, per text, after EM steps from ``shares``.

    ``odds`` has a row per language and a column per word, ``words`` counts those of each text.
    """
    starts = np.cumsum(words) - words
    for _ in range(steps):
        each = odds * np.repeat(shares, words, axis=1)
        each /= each.sum(0)
        shares = _sums(each, starts) / words
    return shares, _sums(np.log((odds * np.repeat(shares, words, axis=1)).sum(0)), starts)


def language_shares(texts: list[str], log_probs: np.ndarray) -> np.ndarray:
    """A row of language shares per text, all 0 for a text without letters.

    A text's languages are ranked by one EM step from equal shares. Sets of the first one, two,
    ... of them are then compared by log-likelihood less half the log of the word count, and a
    constant, for each language, much as in the Bayesian criterion, until a set is no better.
    """
    found = np.zeros((len(texts), len(log_probs)))
    grams, begins, text = letter_trigrams(texts)
    if not len(grams) or not len(log_probs):
        return found
    at = np.flatnonzero(begins)
    logs = np.stack([_sums(row.take(grams), at) for row in log_probs])
    odds = np.exp(np.maximum(logs - logs.max(0), -50))
    present, words = np.unique(text[at], return_counts=True)
    first = _sums(odds / odds.sum(0), np.cumsum(words) - words)
    rank = np.argsort(np.argsort(-first, axis=0, kind="stable"), axis=0)
    price = 0.5 * np.log(words + 1.0) + 2
    shares, best, open_texts = np.zeros(first.shape), np.full(len(present), -np.inf), np.arange(len(present))
    for size in range(1, len(log_probs) + 1):
        allowed = (rank[:, open_texts] < size) / size
        tried, likely = _mixtures(odds, words[open_texts], np.maximum(allowed, 1e-300), EM_STEPS if size > 1 else 0)
        better = likely - price[open_texts] * size > best[open_texts]
        odds, open_texts = odds[:, np.repeat(better, words[open_texts])], open_texts[better]
        if not len(open_texts):
            break
        best[open_texts] = likely[better] - price[open_texts] * size
        shares[:, open_texts] = np.where(allowed[:, better] > 0, tried[:, better], 0)
    found[present] = shares.T
    return found


def identify_languages(docs: DataFrame, langs: list[str], log_probs: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score, shares)`` per row: the language with the largest share, the share, and all of them.

    Texts that are NULL or have no letter are ``und`` with score 0. Nothing but the text is looked at.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _grouped(batch.column(1)):
                shares = language_shares(texts, log_probs)
                top = shares.argmax(1) if langs else np.zeros(len(texts), int)
                score = shares.max(1, initial=0)
                names = [langs[t] if s > 0 else UNDETERMINED for t, s in zip(top, score)]
                mix = [[(langs[j], row[j]) for j in np.flatnonzero(row)] for row in shares]
                columns = [batch.column(0).slice(first, len(texts)), pa.array(names), pa.array(np.minimum(score, 1.0)), pa.array(mix, pa.map_(pa.string(), pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "lang_pred", "score", "shares"])

    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double, shares map<string,double>").withColumnRenamed("id", id_col)


def id_remainder(divisor: int, id_col: str = "doc_id") -> Column:
    """A stable split of documents: the CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.coalesce(F.col(quoted(id_col)).cast("string"), F.lit(""))) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, data_dir)
    held_out = id_remainder(5) == 0
    langs, log_probs = fit_languages(docs.where(~held_out))
    return identify_languages(docs, langs, log_probs).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
