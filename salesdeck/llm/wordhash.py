"""Words of many texts found and hashed at once on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xD6E8FEB86659FD93)
SLICE = 2_000_000  # bytes worked on at once; a longer text is a slice of its own


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2^64."""
    grown = []
    for factor in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        grown.append(np.cumprod(steps))
    return grown[0], grown[1]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal bytes have equal hashes."""
    power, inverse = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def slices(texts: Iterable[bytes], size: int = SLICE) -> Iterator[list[bytes]]:
    """The texts in runs of about ``size`` bytes, none of them cut."""
    held, total = [], 0
    for text in texts:
        if held and total + len(text) > size:
            yield held
            held, total = [], 0
        held.append(text)
        total += len(text) + 1
    if held:
        yield held


class Words:
    """The words of ``texts``: runs of bytes that ``is_word`` marks.

    Has the joined ``data``, ``starts`` and ``ends`` of each word in it, its
    ``hashes``, and ``first``, the number of the first word of each text and,
    at the end, of all words. Byte 10 must not be a word byte.
    """

    def __init__(self, texts: list[bytes], is_word: np.ndarray):
        self.joined = b"\n".join(texts) + b"\n"
        self.data = np.frombuffer(self.joined, np.uint8)
        flags = np.zeros(len(self.data) + 1, np.int8)
        flags[1:] = is_word[self.data]
        edges = np.flatnonzero(np.diff(flags))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.first = np.searchsorted(self.starts, offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words that start a run of ``width`` words within one
        text, and the hashes of these runs."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for k in range(width):
            total = (total + self.hashes[k:k + n]) * np.uint64(BASE)
        text_of = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        at = np.flatnonzero(text_of[:n] == text_of[width - 1:])
        return at, mix(total[at])

    def text(self, low: int, high: int) -> str:
        """The words from ``low`` to before ``high``, joined by single spaces."""
        return b" ".join(self.joined[s:e] for s, e in zip(self.starts[low:high], self.ends[low:high])).decode(
            "utf-8", "replace")
