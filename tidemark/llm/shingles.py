"""Word shingles of whole Arrow batches as 64-bit hashes, computed with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A document's shingles are its runs of ``width`` consecutive words; a document
with fewer words has one shingle, its whole word sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    if n:
        p[0] = 1
    return np.multiply.accumulate(p)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch, and for each text the index of its
    first word (one more entry than texts). A null text has no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_SPACE[raw]
    begins = inside.copy()
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(raw))]
    begins[1:] &= ~inside[:-1]
    begins[cut] = inside[cut]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[cut - 1] = inside[cut - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # Difference of prefix sums, shifted back to the word's own start.
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(raw)), out=total[1:])
    words = mix((total[end] - total[start]) * _powers(_BASE_INVERSE, len(raw) + 1)[start]
                + (end - start).astype(np.uint64))
    return words, np.searchsorted(start, offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, first = word_hashes(texts)
    n = max(0, len(words) - width + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        runs = mix(runs * _BASE + words[k:k + n])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        elif b > a:
            h = np.full(1, b - a, dtype=np.uint64)
            for k in range(a, b):
                h = mix(h * _BASE + words[k:k + 1])
            out.append(h)
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
