"""Benchmark passages in documents, found by greedy string tiling.

Five-word shingles (a running Karp-Rabin hash) that a document shares with a test
item seed the matches. The longest match becomes a tile, matches that overlap it
are trimmed, and so on; an item counts as leaked when tiles cover enough of its
words, in whatever order its parts appear.

The benchmark goes to the tasks in blocks of bounded size, so each document is
judged where it lies and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import documents
from shopstream.llm.words import shingle_hashes, word_hashes

SEED_WORDS = 5
_LEAKS = "doc_id bigint, item_id bigint, coverage double, tiles int, longest_tile int"
_SIEVE_BITS = 22
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE)])


def _matches(item: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(words, item place, text place)`` of every common run of ``length`` words or more that
    can't be extended.

    A run starts only where different words stand before it, so words repeated over and over
    make as many runs as there are places, not pairs of places.
    """
    kinds = np.unique(np.concatenate([item, text]), return_inverse=True)[1] + 1
    seeds = [shingle_hashes(words, np.array([len(words)]), length)[0] for words in (item, text)]
    seed = np.unique(np.concatenate(seeds), return_inverse=True)[1]
    n, width = len(seeds[0]), len(kinds) + 2
    # Nothing stands before a first word; that differs from every word, and from the other's.
    before_item = np.r_[0, kinds[:n - 1]]
    before_text = np.r_[width - 1, kinds[len(item):len(item) + len(seeds[1]) - 1]]
    key = seed[n:] * width + before_text
    order = np.argsort(key, kind="stable")
    key, own = key[order], seed[:n] * width + before_item
    low, high = (np.searchsorted(key, seed[:n] * width + end) for end in (0, width))
    cuts = np.searchsorted(key, own), np.searchsorted(key, own + 1)
    first = np.concatenate([low, cuts[1]])
    count = np.concatenate([cuts[0], high]) - first
    i = np.repeat(np.tile(np.arange(n), 2), count)
    t = order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
    # Sums of words times powers tell whether two runs are equal, whatever their length.
    power = _powers(max(len(item), len(text)))
    sums = [np.r_[np.uint64(0), np.cumsum(words * power[:len(words)])] for words in (item, text)]
    least, most = np.full(len(i), length), np.minimum(len(item) - i, len(text) - t)
    while (least < most).any():
        middle = (least + most + 1) // 2
        same = ((sums[0][i + middle] - sums[0][i]) * power[t]
                == (sums[1][t + middle] - sums[1][t]) * power[i])
        least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
    return least, i, t


def tile(item: np.ndarray, text: np.ndarray,
         length: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(item place, text place, words)`` of two texts, given as word hashes."""
    words, i, t = (found.tolist() for found in _matches(item, text, length))
    matches = list(zip((-n for n in words), i, t, strict=True))
    heapify(matches)
    item_free, text_free = np.ones(len(item), dtype=bool), np.ones(len(text), dtype=bool)
    tiles, left = [], len(item)
    while matches and left >= length:
        size, i, t = heappop(matches)
        free = item_free[i:i - size] & text_free[t:t - size]
        if free.all():
            tiles.append((i, t, -size))
            item_free[i:i - size] = text_free[t:t - size] = False
            left += size
            continue
        edges = np.flatnonzero(np.diff(np.r_[False, free, False]))
        for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if stop - start >= length:
                heappush(matches, (start - stop, i + start, t + start))
    return tiles


@dataclass
class Items:
    """A block of test items: their words, and their shingles in hash order."""

    ids: list[int]
    words: np.ndarray
    n_words: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Items:
        hashes, counts = word_hashes(pa.array(texts, pa.string()))
        seeds, n_seeds = shingle_hashes(hashes, counts, SEED_WORDS)
        item = np.repeat(np.arange(len(ids)), n_seeds)
        place = np.arange(len(seeds)) - np.repeat(np.cumsum(n_seeds) - n_seeds, n_seeds)
        order = np.argsort(seeds, kind="stable")
        return cls(ids, hashes, counts, seeds[order], item[order], place[order])

    def leaks(self, texts: pa.Array, coverage: float) -> list[tuple]:
        """``(text number, item id, coverage, tiles, longest tile)`` of leaked items."""
        if not hasattr(self, "sieve"):
            self.sieve = np.zeros(1 << _SIEVE_BITS, dtype=bool)
            self.sieve[self.seeds >> np.uint64(64 - _SIEVE_BITS)] = True
        words, n_words = word_hashes(texts)
        shingles, counts = shingle_hashes(words, n_words, SEED_WORDS)
        hits = np.flatnonzero(self.sieve[shingles >> np.uint64(64 - _SIEVE_BITS)])
        text, shared = np.searchsorted(np.cumsum(counts), hits, side="right"), shingles[hits]
        order = np.lexsort((shared, text))
        text, shared = text[order], shared[order]
        new = np.r_[True, (np.diff(text) != 0) | (shared[1:] != shared[:-1])][:len(text)]
        text, shared = text[new], shared[new]  # one that a text repeats counts once here
        low = np.searchsorted(self.seeds, shared, side="left")
        n = np.searchsorted(self.seeds, shared, side="right") - low
        if not n.sum():
            return []
        seed = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        text, item = np.repeat(text, n), self.item[seed]
        order = np.lexsort((item, text))
        cuts = np.flatnonzero(np.diff(text[order]) | np.diff(item[order])) + 1
        text_ends, item_ends = np.cumsum(n_words), np.cumsum(self.n_words)
        found = []
        for rows in np.split(order, cuts):
            a, b = int(item[rows[0]]), int(text[rows[0]])
            n_item = int(self.n_words[a])
            size = min(SEED_WORDS, n_item)
            within = len(np.unique(self.place[seed[rows]][:, None] + np.arange(size)))
            if within < coverage * n_item:  # all tiles lie within the shared seeds
                continue
            tiles = tile(self.words[item_ends[a] - n_item:item_ends[a]],
                         words[text_ends[b] - n_words[b]:text_ends[b]], size)
            covered = sum(t[2] for t in tiles) / n_item
            if covered >= coverage:
                found.append((b, self.ids[a], covered, len(tiles), max(t[2] for t in tiles)))
        return found


def item_blocks(benchmark: DataFrame, most_bytes: int = 32 << 20) -> Iterator[Items]:
    """The benchmark's items (``item_id``, ``text``) in blocks of bounded text size."""
    rows = (benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
            .select(F.col("item_id").cast("bigint"), F.col("text")))
    ids, texts, size = [], [], 0
    for item_id, text in rows.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text)
        if size >= most_bytes:
            yield Items.of(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Items.of(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """One row per document and test item whose tiles cover ``coverage`` of the item's words.

    Null and empty texts, and items without words or id, leak nothing. An item of
    fewer than five words matches only a text that is the same words. Repeated
    rows give repeated results.
    """
    rows = documents.texts(docs)
    found = docs.sparkSession.createDataFrame([], _LEAKS)
    for items in item_blocks(benchmark):
        def run(batches, items=items):
            for part in documents.slices(batches):
                leaks = items.leaks(part.column("text"), coverage)
                if leaks:
                    text, item, covered, tiles, longest = zip(*leaks, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(text)), pa.array(item, pa.int64()),
                         pa.array(covered), pa.array(tiles, pa.int32()),
                         pa.array(longest, pa.int32())],
                        names=["doc_id", "item_id", "coverage", "tiles", "longest_tile"])
        found = found.unionByName(rows.mapInArrow(run, _LEAKS))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """The documents, all columns as they are, that hold no test item."""
    documents.ship_package(docs.sparkSession.sparkContext.applicationId)
    for items in item_blocks(benchmark):
        def run(batches, items=items):
            for part in documents.slices(batches):
                text = part.column("text").fill_null("")
                keep = np.ones(part.num_rows, dtype=bool)
                keep[[leak[0] for leak in items.leaks(text, coverage)]] = False
                yield part.filter(pa.array(keep))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
