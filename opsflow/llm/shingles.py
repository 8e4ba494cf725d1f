"""Word shingles of whole texts as 64-bit hashes, worked out for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from opsflow.session import ship_by_value

ship_by_value(__name__)

CHUNK_BYTES = 4_000_000
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word: a polynomial over its bytes, read off running sums."""
    word = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers(_BASE, len(data)), dtype=np.uint64)])
    back = powers(pow(_BASE, -1, 2**64), len(data) + 1)
    return start, mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def _chunks(texts: list[str | None], limit: int) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        data = (text or "").encode()
        if part and size + len(data) > limit:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data)
    if part:
        yield part


def shingle_chunks(texts: list[str | None], words: int, limit: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of consecutive texts: (hashes, ends), text i having hashes[ends[i-1]:ends[i]].

    A text of fewer than ``words`` words has one shingle of all its words; one without words has none.
    """
    for part in _chunks(texts, limit):
        data = np.frombuffer(b" ".join(part) + b" ", dtype=np.uint8)
        text_end = np.cumsum([len(x) + 1 for x in part])
        start, hashes = _word_hashes(data)
        text = np.searchsorted(text_end, start, side="right")
        n = len(start)
        first = np.concatenate([[True], text[1:] != text[:-1]]) if n else np.zeros(0, bool)
        total, full = np.zeros(n, np.uint64), np.zeros(n, bool)
        for k in range(words):
            same = np.zeros(n, bool)
            same[: max(0, n - k)] = text[: max(0, n - k)] == text[min(k, n) :]
            later = np.zeros(n, np.uint64)
            later[: max(0, n - k)] = hashes[min(k, n) :]
            total += np.where(same, mix(later + np.uint64(k + 1)), np.uint64(0)) * np.uint64(2 * k + 3)
            full = same
        keep = full | first
        yield mix(total[keep]), np.searchsorted(text[keep], np.arange(len(part)), side="right")
