"""Each operator against a plain Python version, over small rows that include odd ones."""

import collections
import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quench.llm import bpe, chat, exact_dedup, language, packing, quality, scoring, secrets, sharding, simhash
from quench.llm.components import connected_components
from quench.llm.encoding import default_tokenizer, load_bpe, read_definition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the tests: prose with a repeated line, copies, near copies, markup, and odd texts.
LONG = " ".join(f"the word{i} of and to{i % 7}" for i in range(300))
TEXTS = [
    None, "", " \n\t ", "one", "one", "One two three", "a b c a b c a b c", "line x\nline x\nother\n\nline x", LONG, LONG,
    LONG + " more", LONG.replace("word150", "changed"), "### $$$ <b> & | %", "é ñ 日本語 😀 x", "x" * 5000, "a\x00b \x0b c\x1cd", "  two  spaces  ",
    "say <|endoftext|> now", "the " * 60,
]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use themselves.
    rows = [(i, t, "en", i, "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, _rank int, words string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def text(i):
    return TEXTS[i] or ""


def test_quality_counts(docs, empty):
    found = {r.doc_id: r.quality for r in quality.judge_quality(docs).collect()}
    for i in range(len(TEXTS)):
        words = WORD.findall(text(i))
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text(i).split("\n") if WORD.search(x)]
        q = found[i]
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", text(i)))
        assert q.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (q.kept and q.base_failed)
    assert quality.judge_quality(empty).count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda t: F.length(t).cast("string")])
def test_exact_copies_even_where_digests_collide(docs, empty, digest):
    groups = collections.defaultdict(list)
    for i in range(len(TEXTS)):
        groups[text(i)].append(i)
    found = exact_dedup.find_copies(docs, digest=digest).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        group = groups[text(r.doc_id)]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
    assert exact_dedup.find_copies(empty).count() == 0


def test_links_are_found_once_and_nothing_is_broadcast(spark, docs):
    calls = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            calls.add(batch.num_rows)
            yield batch

    links = spark.createDataFrame([(1, 2), (2, 3), (7, 7)], "a long, b long").mapInArrow(count, "a long, b long")
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7)}
    assert calls.value == 3
    assert "Broadcast" not in simhash.group_near_copies(docs)._jdf.queryExecution().executedPlan().toString()


def test_fingerprints_and_components(docs, empty):
    found = {r.doc_id: r for r in simhash.group_near_copies(docs).collect()}
    prints = np.array([simhash.fingerprint(TEXTS[i]) for i in range(len(TEXTS))], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    label = np.arange(len(TEXTS))
    for _ in TEXTS:
        label = np.array([label[near[i]].min() for i in range(len(TEXTS))])
    assert all(found[i].component_id == label[i] and int(found[i].fingerprint, 16) == int(prints[i]) for i in range(len(TEXTS)))
    assert found[8].component_id == found[11].component_id
    assert simhash.group_near_copies(empty).count() == 0


@pytest.mark.parametrize("large_entry", [1000, 5])
def test_links_find_every_close_pair(spark, large_entry):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for k in (0, 1, 2, 3, 4, 5, 6)]
    prints = np.unique(np.concatenate([base ^ f for f in flips]))
    df = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fp long")
    links = simhash.near_links(df, 4, large_entry, 4)
    got = {r.node: r.component for r in connected_components(links).collect()}
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    for _ in range(20):
        label = np.array([label[near[i]].min() for i in range(len(prints))])
    signed = prints.view(np.int64).tolist()
    same = collections.defaultdict(set)
    for i, x in enumerate(signed):
        same[label[i]].add(got.get(x, x))
    assert all(len(v) == 1 for v in same.values()) and len(set().union(*same.values())) == len(same)


def test_secret_spans_and_masks(spark, empty):
    # Made up for the test; none of these is a real credential.
    key = "q7Zx9KfL2mVt8RbN4cWy6PdH"
    rows = [(1, f'é token = "{"ab12" * 8}" end'), (2, "AKIA" + "Z9" * 8 + " x"), (3, f"see {key} here"), (4, "token=abc secret:"), (5, None), (6, "thetionandtheoftheringthetion")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    words = spark.createDataFrame([(w, False) for w in ["the", "and", "tion", "thering", "ofthe", "hetion"] * 50], "value string, random boolean")
    letters, rng = list(secrets.ALPHABET[:62]), np.random.default_rng(2)
    words = words.union(spark.createDataFrame([("".join(rng.choice(letters, 30)), True) for _ in range(100)], words.schema))
    ratios = secrets.fit_markov_ratio(words)
    found = secrets.find_secrets(df, ratios)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found.collect()}
    assert spans == {1: [("assign", 2, 43), ("hex", 11, 43)], 2: [("access", 0, 20)], 3: [("random", 4, 28)], 4: [], 5: [], 6: []}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(found).collect()}
    assert masked[1] == 'é [secret]" end' and masked[3] == "see [secret] here" and masked[5] is None and masked[4] == rows[3][1]
    assert secrets.find_secrets(empty, ratios).count() == 0 and len(secrets.fit_markov_ratio(secrets.labelled_strings(empty))) == len(secrets.ALPHABET) ** 2


def test_packing_places_every_token(docs, empty):
    definition = read_definition(default_tokenizer())
    pieces = packing.pack(packing.tokenized_pieces(docs, definition, 64, with_ids=True), 64)
    rows = pieces.collect()
    by_sequence = collections.defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= math.ceil(total / 64) + 1
    assert packing.packed_sequences(pieces).selectExpr("sum(size(ids))").first()[0] == total
    assert packing.pack(packing.tokenized_pieces(empty, definition, 64), 64).count() == 0


def test_bpe_round_trip(docs, empty):
    from tokenizers import Tokenizer

    tokenizer, definition = Tokenizer.from_file(default_tokenizer()), read_definition(default_tokenizer())
    rows = bpe.decode_ids(bpe.encode_texts(docs, definition), definition).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.ids == tokenizer.encode(text(r.doc_id), add_special_tokens=False).ids and r.text == text(r.doc_id)
    assert bpe.encode_texts(empty, definition).count() == 0


def test_long_runs_of_white_space_are_encoded():
    from tokenizers import Tokenizer

    definition = read_definition(default_tokenizer())
    tokenizer, found, split = Tokenizer.from_str(definition), load_bpe(definition), bpe.word_splitter(definition)
    # Made up for the test.
    for t in ("a b" + " " * 2_000_000 + "c d", "a" + "\n" * 2_000_000, " " * 2_000_000 + "<|endoftext|>\n" + "\n" * 1_200_000 + "x"):
        expected = tokenizer.encode(t, add_special_tokens=False).ids
        assert found.ids(t).tolist() == expected
        assert [i for w in split(t) for i in ([found.special[w]] if w in found.special else found.word_ids(w))] == expected


def test_shards_only_move_into_a_new_one(spark, empty):
    keys = spark.range(3000).withColumnRenamed("id", "doc_id").union(spark.createDataFrame([(None,), (5,)], "doc_id long"))
    for shards in (1, 7, 100):
        rows = sharding.assign_shards(keys, "doc_id", shards).collect()
        assert all(r.grown_shard in (r.shard, shards) for r in rows)
        slots = collections.defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
        assert max(map(len, slots.values())) < 2.2 * len(rows) / shards + 10
    assert sharding.assign_shards(empty, "doc_id", 4).count() == 0


def test_languages_and_mixtures(spark, empty):
    # Made up: two languages with syllables of their own.
    rng = np.random.default_rng(1)
    make = lambda parts, n: " ".join("".join(rng.choice(parts, 3)) for _ in range(n))
    one, two = ["ka", "to", "mi", "ru"], ["schl", "ung", "eib", "ost"]
    rows = [(i, make(one if i % 2 else two, 40), "aa" if i % 2 else "bb") for i in range(40)]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    langs, table = language.fit_languages(train)
    odd = [(1, make(one, 30)), (2, make(two, 30)), (3, make(one, 60) + " " + make(two, 40)), (4, None), (5, "12 + 3"), (6, "")]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), langs, table).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert abs(found[3].shares["aa"] - 0.6) < 0.05 and found[1].score > 0.99
    assert language.identify_languages(empty, *language.fit_languages(empty)).count() == 0


def test_chat_reads_back_and_lists_attachments(spark, empty):
    # Made up for the test: texts that hold control strings.
    parts = [("text", "a <b> \\ </turn>\n", None, None), ("image", None, "img-1", [56.0, 29.0]), ("audio", None, "clip", [2.0]), ("text", "<image 1>", None, None)]
    df = spark.createDataFrame([(1, 2, "assistant", parts), (1, 1, "user", None), (1, None, None, [("document", None, "d", [3.0])])], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(df, parts_col="parts").first()
    turns = chat.read_turns(row.formatted)
    assert turns == [("", "<document 1>"), ("user", ""), ("assistant", "a <b> \\ </turn>\n<image 2><audio 3><image 1>")]
    assert [(a.number, a.ref, a.tokens) for a in row.attachments] == [(1, "d", 2400), (2, "img-1", 4), (3, "clip", 50)] and row.expanded_tokens == 2454
    span = row.loss_spans[0]
    assert chat.unescape(row.formatted[span.start : span.end]) == turns[2][1]
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.digest_conversations(chat.format_conversations(none)).count() == 0


def test_scores_match_a_word_count_and_prefer_known_text(docs, empty):
    learn = F.col("doc_id") != 9
    found = {r.doc_id: r for r in scoring.score_documents(docs, learn).collect()}
    tokens = {i: text(i).encode().lower().split() + [None] for i in range(len(TEXTS))}
    seen = collections.Counter(t for i, words in tokens.items() if i != 9 for t in words)
    total = sum(seen.values())
    for i, words in tokens.items():
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert found[9].score == pytest.approx(found[8].score) and found[9].bits_per_byte < found[13].bits_per_byte
    assert scoring.score_documents(empty, learn).count() == 0


def test_context_counts_are_exact_however_many_there_are(docs):
    rows = docs.selectExpr("doc_id AS id", "text", "doc_id <> 9 AS counted")
    answers = scoring.count_contexts(rows, np.zeros(0, np.uint64), 3).collect()
    seen = collections.Counter()
    for i in range(len(TEXTS)):
        line = b"\xff" * 7 + text(i).encode().lower() + b"\xff"
        seen.update((n, line[at - n : at], line[at]) for at in range(7, len(line)) for n in range(1, 6) if i != 9)
    after = collections.defaultdict(list)
    for (n, before, byte), count in seen.items():
        after[n, before].append((byte, count))
    checked = set()
    for block in {r.block for r in answers}:
        told = list(scoring.read_answers({r.bucket: r.answer for r in answers if r.block == block}, 3))
        for n in range(1, 6):
            for key, counts in zip(told[n][0].tolist(), told[n][1].T.tolist()):
                *before, byte = key.to_bytes(n + 1, "big")
                assert counts == [sum(c for b, c in after[n, bytes(before)] if b >> 8 - k == byte >> 8 - k) for k in range(9)]
                checked.add((n, bytes(before), byte))
    assert checked == set(seen)


def test_mixing_weights_learn_from_every_training_text(spark):
    # Made up for the test: random letters.
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("abcde "), 5_000)) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, i % 6 > 0) for i, t in enumerate(texts)], "id long, text string, counted boolean")
    counted = scoring.count_contexts(rows, np.zeros(0, np.uint64), 4).cache()
    short = spark.sparkContext.broadcast(scoring.short_contexts(counted))
    model = scoring.fit_mixing_model(counted, short)
    assert model.seen.sum() == pytest.approx(8 * 50 * 5_001)


def test_words_of_plain_texts_are_those_of_the_pattern():
    rng = np.random.default_rng(6)
    for _ in range(20_000):
        text = "".join(rng.choice(list("ab  \n\n\t\xa0\0é."), size=rng.integers(0, 9)))
        assert bpe.split_words(text) == bpe.WORD.findall(text), repr(text)
    assert bpe.split_words("a b\nc d. ") == ["a", " b", "\n", "c", " d.", " "]
