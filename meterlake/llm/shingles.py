"""Hashed word shingles of whole texts, computed with numpy over blocks of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
#: Odd, so that its powers have inverses modulo 2**64.
BASE = 0x100000001B3


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that nearby inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


def blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``BLOCK_BYTES``."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text)
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """A hash for every word of each text: words are parted by ASCII white space, A-Z counts as a-z."""
    buffer = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    gap = (buffer == 32) | ((buffer >= 9) & (buffer <= 13))
    codes = buffer.astype(np.uint64)
    codes[(buffer >= 65) & (buffer <= 90)] += np.uint64(32)
    running = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers(BASE, len(codes)), out=running[1:])
    start = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    end = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    hashes = mix((running[end] - running[start]) * powers(pow(BASE, -1, 2**64), len(codes))[start])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.split(hashes, np.searchsorted(start, ends[:-1], side="right"))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; of all words, if there are fewer; none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(found)])
    return np.unique(found)


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """``shingle_set`` of every text, in order."""
    for block in blocks(texts):
        for words in word_hashes(block):
            yield shingle_set(words, size)
