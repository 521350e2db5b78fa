"""Words and word shingles of a column of texts, hashed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled in slices of bounded size; a text
longer than a slice makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, SHINGLE_WORDS + 1, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64, up to 2**bits."""
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


@dataclass
class TextSlice:
    """Consecutive texts: rows ``first`` to ``last`` of the column, their bytes,
    where each text begins in them, and the hashed words."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray

    def count_bytes(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


def text_slices(texts: pa.Array, lower: bool = False) -> Iterator[TextSlice]:
    """Cut a column of texts (null: empty) into slices and hash their words,
    with A-Z folded to a-z on request."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        part = data[offsets[first]:offsets[last]]
        part = _LOWER[part] if lower else part
        bounds = offsets[first:last + 1] - offsets[first]
        yield TextSlice(first, last, part, bounds, *_hash_words(part, bounds))
        first = last


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]  # a word also ends where its text ends
    touching = edges[inside[edges] & inside[edges + 1]]
    begins[touching] = ends[touching] = True
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _powers(max(20, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * power[:len(data)])])
    return mix((sums[ends] - sums[begins]) * inverse[begins]), np.searchsorted(begins, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word windows of each text, in order, and where each
    text's begin. A shorter text with words has its whole sequence as one."""
    width, n = SHINGLE_WORDS, np.diff(bounds)
    counts = np.where(n >= width, n - width + 1, (n > 0).astype(n.dtype))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(out_bounds[-1], np.uint64)
    if len(words) >= width:
        windows = sum(words[k:len(words) - width + 1 + k] * _PLACES[k] for k in range(width))
        row = np.repeat(np.arange(len(n)), n)[:len(windows)]
        whole = np.arange(width, len(words) + 1) <= bounds[row + 1]
        long_rows = np.repeat(n >= width, counts)
        out[long_rows] = windows[whole]
    for row in np.flatnonzero((n > 0) & (n < width)):
        own = words[bounds[row]:bounds[row + 1]]
        out[out_bounds[row]] = np.sum(np.append(own * _PLACES[:len(own)], _PLACES[width] << np.uint64(len(own))))
    return mix(out), out_bounds
