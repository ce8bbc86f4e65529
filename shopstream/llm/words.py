"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than the six ASCII white-space ones; A-Z are
lower-cased and nothing else is. Arrays hold the words of all texts in order,
with a count per text beside them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shopstream.llm.documents import joined_bytes, offsets, padded

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[65:91] += 32
_CLASS[9:14] = 32

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)  # masks of n bytes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a fixed permutation of them)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum runs of ``counts`` values each; empty runs give 0."""
    out = np.zeros(len(counts), dtype=values.dtype)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full])
    return out


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(bytes, starts, ends, words per text)``; the bytes are lower-cased, with a
    space after each text."""
    ended = padded(texts, "", " ")
    data = _CLASS[joined_bytes(ended)]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    counts = np.diff(np.searchsorted(starts, offsets(ended)))
    return data, starts, ends, counts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of words of each text."""
    data, starts, ends, counts = word_spans(texts)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    lengths = ends - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weights = mix((np.arange(lengths.max(), dtype=np.uint64) + np.uint64(1)) * _SPREAD)
    letters = data[data != 32].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * weights[place], np.cumsum(lengths) - lengths)), counts


def block_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, with other hashes: eight bytes are taken at once, in less than half
    the time."""
    data, starts, ends, counts = word_spans(texts)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    block_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix((block_at[starts] & _FIRST[np.minimum(lengths, 8)])
                 + lengths.astype(np.uint64) * _SPREAD)
    long = np.flatnonzero(lengths > 8)
    if len(long):
        n = (lengths[long] - 1) >> 3  # further blocks
        first = np.cumsum(n) - n
        place = np.arange(n.sum()) - np.repeat(first, n) + 1
        at = np.repeat(starts[long], n) + 8 * place
        blocks = block_at[at] & _FIRST[np.minimum(np.repeat(ends[long], n) - at, 8)]
        hashes[long] = mix(hashes[long] + np.add.reduceat(
            mix(blocks + place.astype(np.uint64) * _SPREAD), first))
    return hashes, counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray,
                   size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and their number per text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    if not len(words):
        return np.zeros(0, dtype=np.uint64), np.zeros_like(counts)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    length = np.minimum(counts, size)
    keep = place <= (counts - length)[text]
    rolled = np.zeros(len(words), dtype=np.uint64)
    for step in range(size):
        # What wraps around at the end lies beyond the text and is not used.
        rolled = rolled * _SPREAD + np.where(step < length[text], np.roll(words, -step),
                                             np.uint64(1))
    return mix(rolled[keep]), np.where(counts > 0, counts - length + 1, 0)
