"""Phrase mining against a plain count of all phrases."""

import collections
import random
import re

import numpy as np

from quench.llm.phrases import Block, find_collocations, score_phrases


def plain_collocations(rows, min_count, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= count[p[i : i + k]]}
        listed = []
        for phrase, a in often.items():
            if phrase not in inside:
                score, k = min((1000 * a * total[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                listed.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(listed)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(found)


def test_collocations(spark):
    # Made up for the test: words that often follow each other, odd characters, copies and missing values.
    rng = random.Random(5)
    words = ["New", "york", "city", "the", "a", "É", "日本", "x\x1cy", "%"]
    rows = [("en", None), (None, "the the the the the the"), ("en", ""), ("en", " ,;.\n"), ("de", "New York City. " * 40)]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "!"]) for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "de", None]), text))
    rows += [rows[-1]] * 30
    docs = spark.createDataFrame([(i % 250, *r, "z") for i, r in enumerate(rows)], "doc_id long, lang string, text string, count string")
    for min_count, top in ((5, 1000), (20, 7)):
        found = find_collocations(docs, min_count=min_count, top=top)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, min_count, top)
    assert find_collocations(docs.where("false")).count() == 0


def test_phrases_with_one_fingerprint_stay_apart():
    class Colliding(Block):
        def prints(self, size):
            places, prints = super().prints(size)
            return places, prints % np.uint64(3)

    texts = ["a b a b c", "b a. a b c a", None, "c a b"]
    found = collections.Counter()
    block = Colliding([t and t.encode() for t in texts], ["x", "x", "y", "y"])
    for size in (1, 2, 3):
        _, places, counts = block.phrases_among(np.arange(3, dtype=np.uint64), size)
        for at, n in zip(places.tolist(), counts.tolist()):
            found[block.names[block.group[at]], tuple(block.words[at : at + size])] += n
    plain = collections.Counter()
    for group, text in zip("xxyy", texts):
        for piece in (text or "").encode().split(b"."):
            words = piece.split()
            plain.update((group, tuple(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert found == plain


def test_scores_are_exact_for_huge_counts(spark):
    a, l, r, n = 123_456_789_012_345, 923_456_789_012_347, 823_456_789_012_349, 99_999_999_999_999_9
    found = spark.createDataFrame([("en", "x y", a), ("en", "x", l), ("en", "y", r), ("en", None, n)], "group string, phrase string, count long")
    assert score_phrases(found).first().score == 1000 * a * n // (l * r)
