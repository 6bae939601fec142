r"""Chat formatting: conversations of typed parts as one marked text each.

A turn is ``<turn ROLE>CONTENT</turn>`` and a line break. Within a role or a text, ``\``, ``<``
and ``>`` get a ``\`` before them, so control strings there can't end a turn and reading back
gives the text as it was. Images, audio and documents become numbered placeholders such as
``<image 1>``, their references and the tokens they will take being listed beside the text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.llm.common import quoted

#: A content part; ``size`` is pixels (width, height), seconds or pages by its type.
PART = "struct<type:string,text:string,ref:string,size:array<double>>"
FORMATTED = pa.schema(
    [
        ("formatted", pa.string()),
        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("attachments", pa.list_(pa.struct([("number", pa.int32()), ("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))),
        ("expanded_tokens", pa.int64()),
    ]
)
SQL_FORMATTED = (
    "formatted string, loss_spans array<struct<start:long,end:long>>, "
    "attachments array<struct<number:int,type:string,ref:string,tokens:long>>, expanded_tokens long"
)
# Possessive repeats, as the pattern never has to step back: otherwise each character of a long text takes memory.
TURN = re.compile(r"<turn ((?:[^\\<>]++|\\.)*+)>((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class PartVisitor:
    """Turns each part into text, by its type, and lists the attachments in order."""

    patch = 28  # pixels that one image token covers, each way
    tokens_per_second = 25
    tokens_per_page = 800

    def __init__(self):
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> str:
        visitor = getattr(self, f"visit_{part['type'] or 'text'}", None)
        if visitor is None:
            raise ValueError(f"unknown content part type {part['type']!r}")
        return visitor(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        width, height = (part["size"] or [0, 0])[:2]
        return self._attach(part, math.ceil(width / self.patch) * math.ceil(height / self.patch))

    def visit_audio(self, part: dict) -> str:
        return self._attach(part, math.ceil(sum(part["size"] or []) * self.tokens_per_second))

    def visit_document(self, part: dict) -> str:
        return self._attach(part, math.ceil(sum(part["size"] or []) * self.tokens_per_page))

    def _attach(self, part: dict, tokens: int) -> str:
        number = len(self.attachments) + 1
        self.attachments.append({"number": number, "type": part["type"], "ref": part["ref"], "tokens": tokens})
        return f"<{part['type']} {number}>"


def format_turns(turns: list[dict]) -> dict:
    """One conversation: its text, the places of what the assistant says, and its attachments."""
    visitor, pieces, at, spans = PartVisitor(), [], 0, []
    for turn in turns:
        head = f"<turn {escape(turn['role'] or '')}>"
        content = "".join(map(visitor.visit, turn["parts"] or []))
        if turn["role"] == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(content)})
        pieces += [head, content, "</turn>\n"]
        at += len(head) + len(content) + len("</turn>\n")
    tokens = sum(a["tokens"] for a in visitor.attachments)
    return {"formatted": "".join(pieces), "loss_spans": spans, "attachments": visitor.attachments, "expanded_tokens": tokens}


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", parts_col: str | None = None) -> DataFrame:
    """A row per conversation with its formatted text, loss spans, attachments and their tokens.

    Content is the parts in ``parts_col`` or else the one text in ``text_col``; NULL is empty.
    Turns are ordered by number, NULL first, equal numbers by role and content; repeated rows are
    repeated turns. A conversation becomes one text, so its turns meet in one task.
    """
    text = F.struct(F.lit("text"), F.col(quoted(text_col)).cast("string"), F.lit(None), F.lit(None))
    parts = F.col(quoted(parts_col)) if parts_col else F.array(text)
    said = F.struct(
        F.col(quoted(turn_col)).alias("turn"), F.col(quoted(role_col)).cast("string").alias("role"), parts.cast(f"array<{PART}>").alias("parts")
    )
    grouped = turns.groupBy(F.col(quoted(conv_col)).alias("id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.RecordBatch.from_pylist([format_turns(t.as_py()) for t in batch.column(1)], schema=FORMATTED)
            yield pa.RecordBatch.from_arrays([batch.column(0), *made.columns], names=["id", *FORMATTED.names])

    return grouped.mapInArrow(render, f"id {grouped.schema['id'].dataType.simpleString()}, {SQL_FORMATTED}").withColumnRenamed("id", conv_col)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation; placeholders stay as they are."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def digest_conversations(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What reading back gives: turns, text under the loss mask, and lengths, as counts and SHA-256 digests."""
    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(text)))
            columns = [pa.array(list(c)) for c in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", *(p.split()[0] for p in schema.split(", "))])

    rows = formatted.select(F.col(quoted(conv_col)).alias("id"), "formatted", "loss_spans")
    return rows.mapInArrow(digest, f"id {rows.schema['id'].dataType.simpleString()}, {schema}").withColumnRenamed("id", conv_col)
