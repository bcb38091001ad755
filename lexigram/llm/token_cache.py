"""Token ids of words already seen, shared by the tasks of one Python worker."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType

import numpy as np

MAX_ENTRIES = 1 << 21


class TokenCache:
    """Token ids by 64-bit text hash, in flat arrays.

    ``ids`` starts with the given reserved ids; entry i has ``sizes[i]`` ids from
    ``firsts[i]`` on.
    """

    def __init__(self, reserved: tuple[int, ...] = ()) -> None:
        self.reserved = reserved
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.firsts, self.sizes = np.zeros((2, 0), np.int64)
        self.ids = np.array(self.reserved, np.uint32)

    def entries(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The entry of every hash.

        ``encode`` gets the positions of one example of each new hash and returns
        all their ids and the number of ids of each.
        """
        if len(self.hashes) > MAX_ENTRIES:
            self.clear()
        distinct, example = np.unique(hashes, return_index=True)
        if len(self.hashes):
            near = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
            new = self.hashes[near] != distinct
            distinct, example = distinct[new], example[new]
        if len(distinct):
            ids, sizes = encode(example)
            hashes_now = np.concatenate([self.hashes, distinct])
            order = np.argsort(hashes_now)
            self.hashes = hashes_now[order]
            self.firsts = np.concatenate([self.firsts, len(self.ids) + np.cumsum(sizes) - sizes])[order]
            self.sizes = np.concatenate([self.sizes, sizes])[order]
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        return np.searchsorted(self.hashes, hashes)


def kept_by_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returned for ``name`` when this Python worker first asked.

    Functions sent to a worker start with fresh globals in every task, so what
    should outlast a task is kept in a module of its own.
    """
    kept = sys.modules.setdefault("lexigram_kept_by_worker", ModuleType("lexigram_kept_by_worker")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]
