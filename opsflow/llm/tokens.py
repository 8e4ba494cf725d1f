"""Token ids of whole texts by a byte-level BPE tokenizer.

The tokenizer is a JSON file of the ``tokenizers`` library. ``tiktoken`` applies its merges, which gives the same ids several
times faster.
"""

from __future__ import annotations

import json
import sys
from array import array
from pathlib import Path

import tiktoken

# How a byte-level tokenizer cuts texts before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Only white space of several characters needs the slow part of the pattern, which looks ahead.
_LOOK_AHEAD = r"\s+(?!\S)|"
_LONG_GAPS = ("  ", " \n", "\n ", "\n\n", *map(chr, [0x09, *range(0x0B, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
ID_BYTES = 4


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary: visible ones for themselves, others from U+0100 on in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a byte-level BPE tokenizer file. Special tokens are left out: in a text, their names are ordinary text.

    Raises ValueError if the tokens aren't numbered in the order of their merges, since merging by number would then be wrong.
    """
    model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the tokens of {path} aren't numbered in the order of their merges")
    byte, made = _byte_alphabet(), set(merged)
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if i in made or len(token) == 1}


class TokenIds:
    """Ids of texts as little-endian unsigned 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        self._any, self._simple = (
            tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for pattern in (SPLIT_PATTERN, SPLIT_PATTERN.replace(_LOOK_AHEAD, ""))
        )

    def of_text(self, text: str) -> bytes:
        encoding = self._any if any(gap in text for gap in _LONG_GAPS) else self._simple
        ids = array("I", encoding.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()
