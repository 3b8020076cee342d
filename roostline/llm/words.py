"""Hashes of words and word shingles, computed for whole Arrow batches with NumPy.

A word is a run of bytes other than separators, with A-Z lower-cased. The
separators are ASCII white space, unless a caller adds punctuation.
Texts are hashed in blocks that end between words, so memory depends on the
block and on the longest single word, not on the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2**64
SPACES = b" \t\n\r\x0b\x0c"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers (xor-shift and multiply rounds)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@cache
def _byte_values(separators: bytes) -> np.ndarray:
    """What each byte adds to a word's hash; only separators add 0."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(MULTIPLIER, BLOCK_BYTES)
_INVERSES = _powers(pow(MULTIPLIER, -1, 1 << 64), BLOCK_BYTES)


def _block_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each word of one block of byte values; separators between words add nothing."""
    n = len(values)
    powers = _POWERS if n <= BLOCK_BYTES else _powers(MULTIPLIER, n)
    inverses = _INVERSES if n <= BLOCK_BYTES else _powers(pow(MULTIPLIER, -1, 1 << 64), n)
    sums = np.add.reduceat(values * powers[:n], starts)
    return mix(sums * inverses[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the offset at which each text begins; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the position at which each text's words begin (one more than texts)."""
    data, bounds = text_bytes(texts)
    values_of = _byte_values(separators)
    separates = values_of == 0
    hashes, starts_of = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    at = 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data) and not separates[data[end]]:  # go on to the end of the word, or of its text
            ahead = data[end : end + 4096]
            space = np.flatnonzero(separates[ahead])
            stop = end + (int(space[0]) if len(space) else len(ahead))
            bound = bounds[np.searchsorted(bounds, end)]
            if bound <= stop:
                end = int(bound)
                break
            end = stop
        block = data[at:end]
        letters = ~separates[block]
        first = letters.copy()
        first[1:] &= ~letters[:-1]
        inner = bounds[(bounds >= at) & (bounds < end)] - at
        first[inner] = letters[inner]  # a text begins a new word even without a space before it
        starts = np.flatnonzero(first)
        if len(starts):
            hashes.append(_block_hashes(values_of[block], starts))
            starts_of.append(starts + at)
        at = end
    starts = np.concatenate(starts_of)
    return np.concatenate(hashes), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words count as one run, none as no run."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(MULTIPLIER) + words[k : k + len(total)]
    return np.unique(mix(total + np.uint64(width)))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, see ``shingles``."""
    words, begins = word_hashes(texts)
    for a, b in zip(begins[:-1], begins[1:]):
        yield shingles(words[a:b], size)
