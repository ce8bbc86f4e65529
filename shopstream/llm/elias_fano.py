"""Elias-Fano sequences of ascending integers in numpy arrays.

The low bits of each value are stored as they are, and the high bits in unary: the
i-th set bit stands at (high bits of value i) + i. So a value takes about two bits more
than its low ones, and a whole sequence is read back at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

STEPS = 4  # looked through before the whole sequence is searched


@dataclass
class EliasFano:
    """``low`` bits, and unary ``high`` bits as 64-bit words."""

    low: np.ndarray
    high: np.ndarray
    shift: int

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode strictly ascending non-negative ``values``."""
        n = len(values)
        top = int(values[-1]) if n else 0
        shift = min(32, max(0, (top // max(n, 1)).bit_length() - 1))
        places = (values >> shift) + np.arange(n)
        size = ((top >> shift) + n) // 64 + 2
        bits = np.zeros(size * 64, dtype=bool)
        bits[places] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        kind = np.uint16 if shift <= 16 else np.uint32
        return cls((values & ((1 << shift) - 1)).astype(kind), high, shift)

    @cached_property
    def _bits(self) -> np.ndarray:
        return np.unpackbits(self.high.astype("<u8").view(np.uint8), bitorder="little").view(bool)

    @cached_property
    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(self._bits) - np.arange(len(self.low))
        return (high << self.shift) | self.low.astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value in the sequence, or -1.

        The h-th clear bit ends the values whose high bits are h, mostly one or two, so these
        are looked through; only where many crowd together the whole sequence is searched.
        """
        if not len(self.low):
            return np.full(len(values), -1)
        clear = np.flatnonzero(~self._bits)
        starts = np.zeros(len(clear) + 1, dtype=np.int64)
        starts[1:] = clear - np.arange(len(clear))
        # Negative values become great ones, and nothing stands behind the last clear bit.
        high = np.minimum(values.view(np.uint64) >> np.uint64(self.shift),
                          np.uint64(len(clear) - 1)).view(np.int64)
        place, stop = starts[high], starts[high + 1]
        low = (values & ((1 << self.shift) - 1)).astype(self.low.dtype)
        held = np.append(self.low, self.low[-1:])
        behind = np.flatnonzero((held[place] < low) & (place < stop))
        for _ in range(STEPS):
            place[behind] += 1
            at = place[behind]
            behind = behind[(held[at] < low[behind]) & (at < stop[behind])]
        if len(behind):
            place[behind] = np.searchsorted(self.values, values[behind])
        return np.where((place < stop) & (held[place] == low), place, -1)
