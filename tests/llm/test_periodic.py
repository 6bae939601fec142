"""Periodic runs against a plain search of every period."""

import hashlib
import random

import numpy as np
import pytest

from quench.llm.periodic import find_runs, periodic_runs, summarize_runs


def plain_runs(words, min_words=6, min_repeats=4):
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + q
                stretch = words[start : start + length]
                if i > start and length >= max(min_words, min_repeats * q) and all(stretch[p:] != stretch[:-p] for p in range(1, q)):
                    found.append((start, length, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (4, 3), (12, 2)])
def test_runs_of_random_words(limits):
    rng = random.Random(str(limits))
    for _ in range(500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 60))]
        if len(words) > 9 and rng.random() < 0.6:
            period, start = rng.randint(1, 6), rng.randrange(len(words))
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        assert [tuple(r) for r in find_runs(np.array(words, np.int64), *limits).tolist()] == plain_runs(words, *limits)


# Made up for the test: repeats with and without a remainder, runs inside runs, odd white space and characters.
TEXTS = [
    None, "", " \n ", "one", "a a a a a", "a a a a a a", "x a b a b a b a b a y", "a b c " * 5 + "a b", "a a a a a a b " * 6,
    "a\tb\na  b\x0ba b a b", "é 日本 é 日本 é 日本 é 日本 ß", "A a A a A a", "w\x00 w\x00 w\x00 w\x00 w\x00 w\x00", "start " + "z " * 5000 + "end",
    "a b a b a b a b", "a b a b a b a b",
]


def test_texts_end_to_end(spark):
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(TEXTS)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    short = {r.doc_id: r for r in summarize_runs(periodic_runs(docs)).collect()}
    assert len(found) == len(short) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 100 else [(1, 5000, 1)]
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        collapsed = b" ".join(w for j, w in enumerate(words) if j not in gone)
        assert (found[i].n_words, [tuple(r) for r in found[i].runs], found[i].collapsed) == (len(words), runs, collapsed.decode())
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        assert (short[i].n_runs, short[i].start, short[i].length, short[i].period) == (len(runs), *longest)
        assert short[i].exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert short[i].runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert short[i].collapsed_sha256 == hashlib.sha256(collapsed).hexdigest()
    assert periodic_runs(docs.where("false")).count() == 0
