"""A minimal perfect hash over 64-bit keys, built level by level with numpy.

Each level spreads its keys over a bit array.  A key alone in its slot is
placed there; the others move on to the next, smaller level.  A key's number
is the count of occupied slots before its own, so n keys get the numbers 0 to
n - 1 at about three bits per key.
"""

from __future__ import annotations

import numpy as np

from lexigram.llm.words import mix

SLOTS_PER_KEY = 1.5


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0xD6E8FEB8)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers for a fixed set of distinct keys."""

    def __init__(self, sizes: list[int], occupied: np.ndarray) -> None:
        self.sizes = sizes
        self.occupied = occupied
        self._before = np.concatenate([[0], np.cumsum(occupied, dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = int(len(keys) * SLOTS_PER_KEY) + 8
            slots = _slots(keys, len(sizes), size)
            taken = np.bincount(slots, minlength=size)
            sizes.append(size)
            levels.append(taken == 1)
            keys = keys[taken[slots] > 1]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    @classmethod
    def load(cls, sizes: list[int], bits: bytes) -> PerfectHash:
        unpacked = np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(sizes))
        return cls(list(sizes), unpacked.astype(bool))

    def dump(self) -> bytes:
        return np.packbits(self.occupied).tobytes()

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 or a foreign number for keys outside the set."""
        numbers = np.full(len(keys), -1)
        open_keys, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + _slots(keys[open_keys], level, size)
            found = self.occupied[at]
            numbers[open_keys[found]] = self._before[at[found]]
            open_keys = open_keys[~found]
            base += size
        return numbers
