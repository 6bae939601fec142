"""Each stage of the corpus pipeline on small rows, and the whole of it on a table."""

import collections
import itertools
import resource

import pytest
from tables import sf_dir

import corpus_pipeline
from quench.llm import chat, quality, simhash
from quench.llm.common import read_documents

SCHEMA = "doc_id long, text string, n_chars int, _key string, _kept string, _quality string, _secrets string, `a.b` string"
PROSE = " ".join(f"the word{i} of place{i}" for i in range(200))
OTHER = " ".join(f"a river{i} by town{i}" for i in range(150))
# Made up for the test, as is the password: copies, near copies, repeated rows, and an id with two texts.
TEXTS = [
    (1, PROSE), (2, PROSE), (2, PROSE), (3, PROSE + " more"), (3, OTHER), (4, OTHER), (5, None), (6, ""), (None, OTHER), (None, "alone here"),
    (None, "alone here"), (7, OTHER + " password = hunter2hunter2"), (8, "x" * 3000), (9, "\n \t"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, len(t or ""), *"kqvsd") for i, t in TEXTS], SCHEMA)


def rows_of(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_quality_stage_keeps_what_passes(spark, docs):
    kept = corpus_pipeline.keep_good_texts(spark, docs, "")
    judged = quality.judge_quality(docs.select("doc_id", "text")).collect()
    assert rows_of(kept) == sorted(((r.doc_id, r.text) for r in judged if r.quality.kept), key=str) != []
    assert kept.columns == docs.columns


def test_one_row_of_each_text_stays(spark, docs):
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    best = collections.defaultdict(list)
    for i, text in TEXTS:
        best[text or ""].append(i)
    want = [(max((i for i in ids if i is not None), default=None), text) for text, ids in best.items()]
    assert sorted(((i, t or "") for i, t in rows_of(kept)), key=str) == sorted(want, key=str)
    assert kept.columns == docs.columns


def test_near_copies_are_dropped_without_a_broadcast(spark, docs):
    plan = corpus_pipeline.drop_near_copies(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan


def test_one_document_of_each_near_group_stays(spark, docs):
    unique = corpus_pipeline.drop_exact_copies(spark, docs, "")
    rows = rows_of(unique)
    prints = [simhash.fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a, b in itertools.product(range(len(rows)), repeat=2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    kept = rows_of(corpus_pipeline.drop_near_copies(spark, unique, ""))
    assert len(kept) == len(set(group)) < len(rows)
    for g in set(group):
        members = [r for r, own in zip(rows, group) if own == g]
        (stays,) = [r for r in members if r in kept]
        assert stays[0] == min((i for i, _ in members if i is not None), default=None)


def test_secrets_are_masked_and_other_texts_stay(spark, docs):
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    found = {(r.doc_id, r.text): r.n_chars for r in masked.collect()}
    assert masked.columns == docs.columns and masked.count() == len(TEXTS)
    (secret,) = [text for i, text in found if i == 7]
    assert "hunter2" not in secret and secret.startswith(OTHER) and found[7, secret] == len(secret)
    assert {(i, t) for i, t in TEXTS if i not in (7, 8)} <= set(found)
    assert corpus_pipeline.mask_secrets(spark, docs.drop("n_chars"), "").count() == len(TEXTS)


def test_stages_take_empty_tables(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0, name


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_the_whole_pipeline(spark, sf):
    packed = corpus_pipeline.run(spark, sf_dir(sf)).collect()
    ids = {r.doc_id for r in packed}
    assert ids and ids <= {r.doc_id for r in read_documents(spark, sf_dir(sf)).collect()}
    ends = collections.defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048


def test_a_very_long_turn_reads_back_in_little_memory():
    text = "a <b> \\ long turn </turn>\n" * 400_000
    formatted = chat.format_turns([{"role": "user", "parts": [{"type": "text", "text": text}]}])["formatted"]
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert chat.read_turns(formatted) == [("user", text)]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 300_000  # kB
