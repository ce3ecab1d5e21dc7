"""Token ids of a byte-level BPE tokenizer, fast enough to tokenize a corpus."""

from __future__ import annotations

import json
from functools import lru_cache

import regex
import tiktoken

#: How this kind of tokenizer splits a text into pieces; merges never cross a piece.  The usual pattern
#: also keeps the last of several white-space characters for the next word, by a lookahead that makes the
#: split slow.  Cutting the text at such places first has the same effect.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
_WIDE_SPACE = regex.compile(r"\p{White_Space}+(?=\p{White_Space}\P{White_Space})")


def _stand_ins() -> dict[str, int]:
    """The byte that each character of the vocabulary file stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for U+0100 onwards.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BpeEncoder:
    """Encodes texts with the vocabulary of a tokenizer file (JSON) that uses byte-level BPE."""

    def __init__(self, description: str):
        parsed = json.loads(description)
        special = {token["content"]: token["id"] for token in parsed.get("added_tokens", [])}
        bytes_of = _stand_ins()
        ranks = {
            bytes(bytes_of[c] for c in token): number
            for token, number in parsed["model"]["vocab"].items()
            if token not in special
        }
        self._plain = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._special = special
        self._at_special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def _cut(self, text: str) -> list[int]:
        """The ids of a text without special tokens."""
        ids, at = [], 0
        for found in _WIDE_SPACE.finditer(text):
            ids += self._plain(text[at : found.end()])
            at = found.end()
        return ids + self._plain(text[at:]) if at else self._plain(text)

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the text of a special token gives that token."""
        ids, at = [], 0
        if self._at_special:
            for found in self._at_special.finditer(text):
                ids += [*self._cut(text[at : found.start()]), self._special[found[0]]]
                at = found.end()
        return ids + self._cut(text[at:]) if at else self._cut(text)


@lru_cache(maxsize=2)
def encoder(description: str) -> BpeEncoder:
    """The encoder of a tokenizer file's text, built once in each worker."""
    return BpeEncoder(description)
