"""Encoding texts with a tokenizer file, many texts of one task at a time.

A tokenizer first cuts a text into words, numbers, punctuation and blanks, and
then works on each piece alone. So a text is cut the same way here, and every
Python worker remembers the ids of the pieces it has met. Its memory is bounded:
pieces not met for a while are forgotten.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tidemark.llm.flat import texts

#: Letters and numbers among the characters that are cut here.
LETTERS, NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-\u024f", "0-9²³¹¼½¾"
#: Any other character. Texts with one are encoded as a whole, as normalising may join or change such characters.
OTHERS = re.compile("[^\x00-\x1b\x20-\x84\x86-\u012f\u0131-\u024f\u2010-\u2027\u2030-\u205e\u20ac]")
#: Pieces of a text, by the pattern of the tokenizer file. The first is that of byte-level files, where blanks are
#: pieces too; the second belongs to files that lower-case texts and drop blanks.
CUTS = {
    "ByteLevel": re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+"),
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+": re.compile(
        rf"'[sS]|'[tT]|'[rR][eE]|'[vV][eE]|'[mM]|'[lL][lL]|'[dD]|[{LETTERS}]+|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+"
    ),
}
_REMEMBERED = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _cut_of(path: str) -> re.Pattern | None:
    """The pattern of ``CUTS`` that a tokenizer file cuts texts by, if any."""
    with open(path, encoding="utf-8") as file:
        first = json.load(file)["pre_tokenizer"] or {}
    if first.get("type") == "Sequence":
        first = first["pretokenizers"][0]
    return CUTS.get(first.get("pattern", {}).get("Regex") or (first.get("type") if first.get("use_regex") and not first.get("add_prefix_space") else None))


class _Pieces(dict[str, bytes]):
    """Ids of pieces; new ones are taken from ``older``, or else made."""

    def __init__(self, make: Callable[[str], bytes], older: dict[str, bytes]) -> None:
        self.make, self.older = make, older

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.older.get(piece) or self.make(piece)
        return ids


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers, without added special tokens.

    They equal those of the tokenizer's own ``encode``. Strings of special
    tokens within a text get their ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cut = _cut_of(path)
        special = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([OTHERS.pattern, *special]))
        self.recent = _Pieces(self._ids, {})

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def encode(self, batch: list[str]) -> list[bytes]:
        """The ids of each text of ``batch``."""
        if len(self.recent) > _REMEMBERED:
            self.recent = _Pieces(self._ids, dict(self.recent))
        get = self.recent.__getitem__
        return [self._ids(x) if self.cut is None or self.whole.search(x) else b"".join(map(get, self.cut.findall(x))) for x in batch]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def encoded(column: pa.Array, path: str) -> Iterator[tuple[int, list[bytes]]]:
    """The ids of a text column in slices: number of the first row, ids of each row. A null is an empty text."""
    for part in texts(column, 1 << 20):
        yield part.first, encoder(path).encode([x or "" for x in column.slice(part.first, len(part)).to_pylist()])
