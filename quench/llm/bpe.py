"""BPE encoding through a table of distinct words, and decoding through a table of pieces."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm import wordtable
from quench.llm.common import quoted, read_documents
from quench.llm.encoding import SPACE, default_tokenizer, load_bpe, read_definition

#: A run of other characters with one space before it, or white space: no merge crosses these cuts.
WORD = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: White space that few texts hold.
RARE_SPACE = [c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c) and c not in " \n"]

#: Texts decoded at once.
DECODE_ROWS = 256


def split_words(text: str) -> list[str]:
    """What ``WORD`` finds in a text, by plain string functions where all white space is single spaces and line ends."""
    if "\0" not in text and not any(c in text for c in RARE_SPACE):
        cut = text.replace(" ", "\0 ").replace("\n", "\0\n\0")
        if " \0" not in cut and "\0\0" not in cut:
            return cut.strip("\0").split("\0") if text else []
    return WORD.findall(text)


def word_splitter(definition: str) -> wordtable.Split:
    """Cuts a text into words that can be encoded one by one, special tokens being words of their own."""

    def split(text: str) -> list[str]:
        special = load_bpe(definition).special
        if not any(s in text for s in special):
            return split_words(text)
        parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text)
        return [w for p in parts for w in ([p] if p in special else split_words(p))]

    return split


def _decode(ids: pa.ListArray, definition: str) -> Iterator[str]:
    """The texts that lists of ids stand for, through the tokenizer's table of pieces; bytes that are no UTF-8 become U+FFFD."""
    pieces = load_bpe(definition).piece_table
    # A few texts at a time, which bounds the memory that their pieces take.
    for at in range(0, len(ids), DECODE_ROWS):
        some = ids.slice(at, DECODE_ROWS)
        parts = pa.ListArray.from_arrays(pc.subtract(some.offsets, some.offsets[0]), pieces.take(some.flatten()))
        yield from (t.as_py().decode("utf-8", "replace") for t in pc.binary_join(parts, b""))


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", decoded: str | None = None) -> DataFrame:
    """``(id, ids)`` per row: the token ids of whole texts, none for a NULL or empty one.

    ``decoded`` names a further column for the text that the ids give when decoded again. It is
    made where the ids are, by the process that has the vocabulary already.
    """
    rows, split, buckets = wordtable.texts_to_look_up(docs, id_col, text_col, F.lit(False)), word_splitter(definition), wordtable.bucket_count(docs)

    def encode(words: dict[bytes, int]) -> tuple[list, pa.DataType]:
        bpe = load_bpe(definition)
        texts = (w.decode() for w in words)
        return [[bpe.special[t]] if t in bpe.special else bpe.word_ids(t) for t in texts], pa.list_(pa.int32())

    def join(texts: list[str], words: wordtable.Words, ids: pa.Array | None) -> list[pa.Array]:
        if ids is None:
            found = pa.array([[]] * len(texts), pa.list_(pa.int32()))
        else:
            picked = ids.take(pa.array(words.places))
            found = pa.ListArray.from_arrays(picked.offsets.take(pa.array(np.cumsum([0, *words.lengths]))), picked.values)
        return [found, pa.array(_decode(found, definition), pa.string())] if decoded else [found]

    answers = wordtable.answer_words(wordtable.word_requests(rows, split, buckets), encode)
    schema = "ids array<int>" + (f", {decoded} string" if decoded else "")
    return wordtable.finish_texts(rows, answers, split, buckets, join, schema).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, definition: str, ids_col: str = "ids", out: str = "text") -> DataFrame:
    """Add ``out``, the text that the ids stand for; bytes that are no UTF-8 become U+FFFD."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DECODE_ROWS) for b in batches for at in range(0, b.num_rows, DECODE_ROWS)):
            texts = pa.array(_decode(batch.column(ids_col), definition), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, out])

    rows = encoded.drop(out).withColumn(ids_col, F.coalesce(F.col(quoted(ids_col)), F.array().cast("array<int>")))
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{columns}, {quoted(out)} string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token counts, and digests of the ids and the text."""
    definition = read_definition(tokenizer or default_tokenizer())
    decoded = encode_texts(read_documents(spark, data_dir), definition, decoded="text")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
