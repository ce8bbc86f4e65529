"""Words of many texts at once, compared as they are written.

A word is a run of characters other than the six ASCII white-space ones; letter case
counts. Arrays hold the words of all texts in order, with a count per text beside them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shopstream.llm.documents import joined_bytes, offsets, padded
from shopstream.llm.words import mix

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(bytes, starts, ends, ends of the texts)``: the texts one after another, each with
    a line feed behind it, and where their words lie."""
    ended = padded(texts, "", "\n")
    data = joined_bytes(ended)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_BLANK[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return data, edges[::2], edges[1::2], offsets(ended)[1:]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; no span may be empty."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    weights = mix((np.arange(lengths.max(), dtype=np.uint64) + np.uint64(1)) * _SPREAD)
    letters = data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * weights[place], first))


def window_hashes(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on, and of the text they lie in; the
    last ``size - 1`` words of all begin no window and are left out."""
    n = max(len(words) - size + 1, 0)
    rolled = mix(text[:n].astype(np.uint64) + np.uint64(1))
    for step in range(size):
        rolled = rolled * _SPREAD + words[step:step + n]
    return mix(rolled)


def repeated_windows(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Marks each word that lies in a window of ``size`` words found twice or more in
    its text, the first one included; ``text`` numbers each word's text."""
    starts = np.flatnonzero(text[size - 1:] == text[:max(len(text) - size + 1, 0)])
    hashes = window_hashes(words, text, size)[starts]
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(ranked), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    found = starts[order[twice]]
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    steps[found] += 1
    np.subtract.at(steps, found + size, 1)
    return np.cumsum(steps[:-1]) > 0
