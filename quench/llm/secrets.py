"""Secret scans: known key formats, and strings that look random to character Markov models.

Two models give the probability of a string's character pairs, one learned from random strings
and one from ordinary identifiers. A long string is a likely secret when the first explains it
much better than the second.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm.common import WORD_GAP, let, quoted, read_documents, text_of


class Format(NamedTuple):
    """A key format: spans that ``pattern`` finds, whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


FORMATS = (
    Format(
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Format("access", r"AKIA[A-Z0-9]+", 0, 20),
    Format("hex", r"[0-9a-f]+", 0, 24),
)

#: What a random string may consist of; runs of 20 or more are scored.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = Format("random", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", 0, 20)

#: Documents, chosen by a hash of their text, whose known secrets are the samples of random strings.
SECRET_DOCUMENTS = 10_000
#: Those of them whose words are the samples of ordinary identifiers.
WORD_DOCUMENTS = 1_000
#: Natural-log ratio above which a string counts as random.
THRESHOLD = 12.0
#: So many pairs after each character are taken as seen, spread like all characters.
SMOOTHING = 20.0


def spans(text: Column, form: Format) -> Column:
    """All spans of a format: an array of (start, kind, end, value) in code points, end exclusive.

    Splitting a text at the matches gives what lies between them, so the lengths of both, added
    up in turn, are the matches' places.
    """
    value = F.regexp_extract_all(text, F.lit(form.pattern), F.lit(form.group))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(form.kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, form.pattern, -1), F.lit(1), F.size(found))
        pairs = F.arrays_zip(gaps.alias("gap"), found.alias("match"), (value if form.group else found).alias("value"))
        start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))
        return F.aggregate(pairs, start, add, lambda state: state["spans"])

    every = let(F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0)), placed)
    return F.when(text.rlike(form.pattern), F.filter(every, lambda s: F.length(s["value"]) >= form.least)).otherwise(no_spans())


def no_spans() -> Column:
    return F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")


def _long_runs(form: Format) -> Format:
    """The same spans for a format that is one run of characters: a run shorter than ``least`` can't hold one."""
    return form._replace(pattern=f"{form.pattern[:-1]}{{{form.least - (4 if form.kind == 'access' else 0)},}}")


def known_spans(text: Column) -> Column:
    """Spans of the key formats, by start, then in the formats' order."""
    assign, access, hexes = FORMATS
    found = [spans(text, assign), spans(text, _long_runs(access)), spans(text, _long_runs(hexes))]
    return in_order(F.concat(*found))


def in_order(every: Column) -> Column:
    """Spans by start, then in the order of the kinds."""
    kinds = F.array(*(F.lit(form.kind) for form in (*FORMATS, CANDIDATE)))
    ranked = F.transform(every, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s.alias("span")))
    return F.transform(F.sort_array(ranked), lambda r: r["span"])


def _pairs(value: Column) -> Column:
    """A string's neighbouring characters as numbers below ``len(ALPHABET) ** 2``."""
    places = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)

    def pairs(p: Column) -> Column:
        second = F.slice(p, F.lit(2), F.greatest(F.size(p) - 1, F.lit(0)))
        return F.transform(second, lambda b, i: F.get(p, i) * len(ALPHABET) + b)

    return let(places, pairs)


def labelled_strings(docs: DataFrame, text_col: str = "text", secret_docs: int = SECRET_DOCUMENTS, word_docs: int = WORD_DOCUMENTS) -> DataFrame:
    """``(value, random)``: strings labelled by where they stand in a bounded sample of documents.

    The values of known key formats are random; the other words are ordinary identifiers.
    """
    total = max(docs.count(), 1)
    text = text_of(text_col)

    def chosen(sample: int) -> DataFrame:
        share = math.ceil(min(1.0, sample / total) * (1 << 30))
        rows = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < share)
        return rows.select(text.alias("text")).withColumn("spans", known_spans(F.col("text")))

    random = chosen(secret_docs).select(F.explode("spans.value").alias("value"), F.lit(True).alias("random"))
    plain = F.filter(F.split("text", WORD_GAP), lambda w: w.rlike("^[A-Za-z0-9_+/=-]{2,}$"))
    words = chosen(word_docs).where(F.size("spans") == 0).select(F.explode(plain).alias("value"), F.lit(False).alias("random"))
    return random.union(words)


def fit_markov_ratio(labelled: DataFrame) -> list[float]:
    """For each pair of characters, the log of its probability in random strings over that in ordinary ones.

    A pair's probability is that of its second character after the first. Pairs seen seldom lean
    towards how frequent the second character is anywhere, which starts out uniform.
    """
    size = len(ALPHABET)
    counts = np.zeros((2, size, size))
    pairs = labelled.select(F.col("random").cast("int").alias("random"), F.explode(_pairs(F.col("value"))).alias("pair"))
    for row in pairs.where("pair >= 0").groupBy("random", "pair").count().collect():  # at most two rows for each pair of characters
        if row["pair"] < size**2:
            counts[row["random"]][divmod(row["pair"], size)] = row["count"]
    anywhere = (counts.sum(1, keepdims=True) + 1) / (counts.sum((1, 2), keepdims=True) + size)
    logs = np.log((counts + SMOOTHING * anywhere) / (counts.sum(2, keepdims=True) + SMOOTHING))
    return (logs[1] - logs[0]).ravel().tolist()


def log_likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """How much better the model of random strings explains a value of ``ALPHABET`` characters."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.coalesce(F.get(table, pair), F.lit(0.0)))


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", out: str = "secrets", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``out``, the spans of likely secrets by start: (start, kind, end, value).

    Spans of known formats all stay; a random string is added where it overlaps none of them.
    NULL and empty texts have no span.
    """
    text = text_of(text_col)

    def join(known: Column, more: Column) -> Column:
        free = F.filter(
            more,
            lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
            & (log_likelihood_ratio(s["value"], ratios) > threshold),
        )
        return F.when(F.size(more) > 0, in_order(F.concat(known, free))).otherwise(known)

    found = let(known_spans(text), lambda known: let(spans(text, CANDIDATE), lambda more: join(known, more)))
    return docs.withColumn(out, found)


def mask_secrets(docs: DataFrame, text_col: str = "text", secrets: str = "secrets", mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of every span, overlapping ones being one; other texts stay as they are, NULL too."""
    text, name = text_of(text_col), quoted(secrets)

    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        more = F.when(s["start"] >= state["at"], F.array(gap, F.lit(mask))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["parts"], more).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(F.col(name), start, cut, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(F.size(name) > 0, masked).otherwise(F.col(quoted(text_col))))


def _written(every: Column) -> Column:
    return F.array_join(F.transform(every, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely secrets in every document: counts of the known formats, a digest of their spans, and all spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    ratios = fit_markov_ratio(labelled_strings(docs))
    found = find_secrets(docs, ratios).drop("text")
    known = F.filter("secrets", lambda s: s["kind"] != CANDIDATE.kind)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(form.kind) for form in FORMATS]
    return found.select("doc_id", *counts, F.sha2(_written(known), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))
