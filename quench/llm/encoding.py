"""Byte-level BPE encoding of whole texts with a public tokenizer file."""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken

#: How byte-level BPE cuts a text into words before merging; merges never cross a cut.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as the pattern sees it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The pattern's look-ahead fails on runs of white space of about a million characters; shorter ones than this are safe.
LONG_RUN = 400_000
LONG_SPACE = re.compile(f"(?<![{SPACE}])[{SPACE}]{{{LONG_RUN},}}")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_character() -> dict[str, int]:
    """Tokenizer files write each byte as a printable character: itself, or the next free one from U+0100."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe:
    """The vocabulary of a tokenizer file, with ids for texts and bytes for ids."""

    def __init__(self, definition: str):
        found = json.loads(definition)
        byte = _byte_of_character()
        special = {t["content"]: t["id"] for t in found["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in found["model"]["vocab"].items() if t not in special}
        self.special = special
        self.pieces = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._ranks = ranks

    @functools.cached_property
    def piece_table(self) -> pa.Array:
        """The bytes of each id, at its place."""
        return pa.array([self.pieces.get(i, b"") for i in range(max(self.pieces) + 1)], pa.binary())

    @functools.cached_property
    def _space_bpe(self) -> tiktoken.Encoding:
        """Takes a run of white space as one word, however long it is."""
        return tiktoken.Encoding("white_space", pat_str=r"\s+", mergeable_ranks=self._ranks, special_tokens={})

    def ids(self, text: str):
        """The ids of a text, strings of special tokens included, as an array of unsigned 32-bit numbers."""
        if len(text) < LONG_RUN or not LONG_SPACE.search(text):
            return self._bpe.encode_to_numpy(text, allowed_special="all")
        parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text) if self.special else [text]
        return np.concatenate([np.array([self.special[p]] if p in self.special else self.word_ids(p), np.uint32) for p in parts])

    def word_ids(self, word: str) -> list[int]:
        """The ids of a text that holds no special token."""
        if len(word) < LONG_RUN:
            return self._bpe.encode_ordinary(word)
        ids, at = [], 0
        for run in LONG_SPACE.finditer(word):
            # The last character of a run belongs to what follows it.
            end = run.end() - (run.end() < len(word))
            ids += self._bpe.encode_ordinary(word[at : run.start()]) + self._space_bpe.encode_ordinary(word[run.start() : end])
            at = end
        return ids + self._bpe.encode_ordinary(word[at:])


@functools.lru_cache(maxsize=2)
def load_bpe(definition: str) -> ByteBpe:
    """The vocabulary of a tokenizer definition, read once in each Python process."""
    return ByteBpe(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer file, which goes to the tasks: executors needn't see the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
