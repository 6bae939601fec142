"""Quality rules: a table of thresholds compiled into one projection over each text.

Every measure is a built-in expression: counts of words, characters and symbols, the share of
function words, and repeated lines and phrases. A document passes when each rule's measure
lies within its bounds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm.common import fresh_names, let, read_documents, text_of, words_of

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on with as be by this are from or an "
    "der die und das den von zu mit sich des ist im dem nicht ein eine auf für "
    "le la les des et un une du est que qui dans pour pas sur au par avec "
    "el los las del y en que por con para una su no es lo se"
)


class Rule(NamedTuple):
    """Bounds, both included, of one measure; None leaves a side open."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None


#: Texts under 50 words or half made of repeated three-word phrases always fail.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words / n_words", at_most=0.5),
)

RULES = (
    Rule("word_length", "word_chars / n_words", at_least=2, at_most=20),
    Rule("symbols", "n_symbols / n_words", at_most=0.3),
    Rule("stop_words", "n_stop_words / n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines / n_lines", at_most=0.4),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")


def _repeat_words(grams: str) -> Column:
    """Words inside a three-word window that occurs twice or more in the text.

    ``grams`` holds a 64-bit hash of each window. Sorting the hashes with their positions puts
    equal ones side by side; the positions of the repeated ones, in order, then each cover
    three words less what the next one covers.
    """
    placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def repeated(placed: Column) -> Column:
        twice = F.filter(
            placed,
            lambda x, k: F.coalesce(x["g"] == F.get(placed, k + 1)["g"], F.lit(False))
            | ((k > 0) & F.coalesce(x["g"] == F.get(placed, k - 1)["g"], F.lit(False))),
        )
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    none = F.size(F.array_distinct(grams)) == F.size(grams)
    return F.when(none, F.lit(0).cast("long")).otherwise(let(let(placed, repeated), covered))


def with_measures(docs: DataFrame, text_col: str = "text", out: str = "measures") -> DataFrame:
    """Add a struct column ``out`` with the counts in ``MEASURES`` (NULL text: all 0)."""
    text, words, grams, lines = fresh_names(docs, "_text", "_words", "_grams", "_lines", avoid=(out,))
    w, stop = F.col(words), sorted(set(STOP_WORDS.split()))
    df = docs.withColumn(text, text_of(text_col)).withColumn(words, words_of(F.col(text)))
    df = df.withColumns(
        {
            grams: F.transform(
                F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
                lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)),
            ),
            lines: F.filter(F.split(F.col(text), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    counts = {
        "n_words": F.size(w),
        "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": F.length(F.regexp_replace(F.col(text), f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeat_words(grams),
        "n_stop_words": F.size(F.filter(w, lambda x: F.lower(x).isin(stop))),
        "n_lines": F.size(lines),
    }
    measures = F.struct(*(counts[name].cast("long").alias(name) for name in MEASURES))
    return df.withColumn(out, measures).drop(text, words, grams, lines)


def _value(measure: str, measures: Column) -> Column:
    """A measure such as ``n_symbols / n_words``: a count, or a ratio, which is NULL over 0."""
    top, _, bottom = measure.partition(" / ")
    return measures[top] / F.nullif(measures[bottom], F.lit(0)) if bottom else measures[top]


def failed_rules(rules: tuple[Rule, ...], measures: Column) -> Column:
    """The names of the rules that a text breaks. A ratio over nothing, as of an empty text, breaks no rule."""
    checks = []
    for rule in rules:
        value, broken = _value(rule.measure, measures), F.lit(False)
        if rule.at_least is not None:
            broken = broken | (value < rule.at_least)
        if rule.at_most is not None:
            broken = broken | (value > rule.at_most)
        checks.append(F.when(broken, F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def judge_quality(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, out: str = "quality") -> DataFrame:
    """Add a struct column ``out``: the measures, ``base_failed``, ``failed`` (names of broken rules) and ``kept``.

    Rows, repeated ones too, are judged one by one and all stay; NULL and empty texts have no
    word and fail. Store the result before filtering by the verdict: Spark moves a filter down
    into the projection, where it would compute the words again for every count.
    """

    def verdict(m: Column) -> Column:
        base, more = failed_rules(BASE_RULES, m), failed_rules(rules, m)
        return F.struct(
            *(m[name].alias(name) for name in MEASURES),
            (F.size(base) > 0).alias("base_failed"),
            F.concat(base, more).alias("failed"),
            ((F.size(base) == 0) & (F.size(more) == 0)).alias("kept"),
        )

    (measures,) = fresh_names(docs, "_measures", avoid=(out,))
    return with_measures(docs, text_col, measures).withColumn(out, verdict(F.col(measures))).drop(measures)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: its counts, the broken rules and whether it is fit for training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "quality.*")
