"""Canonical length-limited Huffman codes over token ids, for blocks of numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EVERY = 128  # tokens between two checkpoints of a block


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits, by package-merge.

    ``counts`` are positive and ascending. Each round pairs the cheapest items
    of the round before and merges the pairs with the symbols; how many symbols
    stand among the first items of each round gives the lengths.
    """
    n = len(counts)
    if n == 1:
        return np.ones(1, dtype=np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols have no codes of {longest} bits")
    packages, rounds = np.zeros(0, dtype=np.int64), []
    for _ in range(longest):
        items = np.concatenate([counts, packages])
        order = np.argsort(items, kind="stable")
        rounds.append(order < n)
        items = items[order][:len(items) // 2 * 2]
        packages = items[::2] + items[1::2]
    lengths, chosen = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_symbol in reversed(rounds):
        symbols = int(is_symbol[:chosen].sum())
        lengths[:symbols] += 1
        chosen = 2 * (chosen - symbols)
    return lengths


@dataclass
class Code:
    """A canonical code: ids ordered by (length, id), and the length of each."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_counts(cls, ids: np.ndarray, counts: np.ndarray) -> Code:
        """The best code for ids that occur ``counts`` times."""
        ids, counts = np.asarray(ids, np.int64), np.asarray(counts, np.int64)
        order = np.lexsort((ids, counts))
        longest = max(12, int(max(len(ids) - 1, 1)).bit_length() + 2)
        lengths = code_lengths(counts[order], longest)
        by_length = np.lexsort((ids[order], lengths))
        return cls(ids[order][by_length], lengths[by_length])

    def prepared(self) -> Code:
        """Build the tables for encoding and decoding (once per task)."""
        if hasattr(self, "longest"):
            return self
        self.longest = int(self.lengths.max())
        room = np.int64(1) << (self.longest - self.lengths)
        self.code_of = np.zeros(int(self.ids.max()) + 1, dtype=np.uint64)
        self.length_of = np.zeros(int(self.ids.max()) + 1, dtype=np.int64)
        firsts = np.cumsum(room) - room
        self.code_of[self.ids] = (firsts >> (self.longest - self.lengths)).astype(np.uint64)
        self.length_of[self.ids] = self.lengths
        self.symbol_at = np.zeros(1 << self.longest, dtype=np.uint32)
        self.length_at = np.ones(1 << self.longest, dtype=np.int64)
        self.symbol_at[:int(room.sum())] = np.repeat(self.ids, room)
        self.length_at[:int(room.sum())] = np.repeat(self.lengths, room)
        return self

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of a block, and the bit offset of every ``EVERY``-th token."""
        lengths = self.length_of[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        if not len(ids):
            return b"", starts
        # Each code lies in one 32-bit word or two; no two codes share a bit, so sums join them.
        shift = (64 - lengths - (starts & 31)).astype(np.uint64)
        placed = self.code_of[ids] << shift
        word, n_words = starts >> 5, int(ends[-1] >> 5) + 2
        high = np.bincount(word, weights=(placed >> np.uint64(32)).astype(float),
                           minlength=n_words)
        low = np.bincount(word + 1, weights=(placed & np.uint64(0xFFFFFFFF)).astype(float),
                          minlength=n_words)
        packed = (high + low).astype(np.uint64).astype(">u4").tobytes()
        return packed[:(int(ends[-1]) + 7) // 8], starts[::EVERY]

    def decode(self, payload: bytes, checkpoints: np.ndarray, n_tokens: int) -> np.ndarray:
        """The ids of a block: all stretches between checkpoints advance together,
        one table look-up per token."""
        if not n_tokens:
            return np.zeros(0, dtype=np.uint32)
        data = np.frombuffer(payload + bytes(8), dtype=np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = checkpoints.astype(np.int64)
        out = np.empty((len(at), EVERY), dtype=np.uint32)
        drop, last = np.uint32(32 - self.longest), len(window) - 1
        for step in range(min(EVERY, n_tokens)):
            bits = window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)
            seen = bits >> drop
            out[:, step] = self.symbol_at[seen]
            at = at + self.length_at[seen]
        return out.ravel()[:n_tokens]
