"""Counts of word sequences in a burstable trie of hash tables.

Words are 64-bit ids.  A sequence of up to three words is filed under its path, 16 bits that
depend on its first two words, so a pair and all its continuations lie in the same place.  The
trie starts as one hash table; a table that outgrows ``BURST`` sequences bursts into one table for
each value of the next path bits.  Whole subtrees leave the trie as sorted runs.

All columns are NumPy arrays and whole batches are added at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from churnscope.llm.hashing import mix

BURST = 1 << 16
PATH_BITS, DIGIT_BITS = 16, 4
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]

Columns = tuple[np.ndarray, np.ndarray, np.ndarray]  # first, second and third word; 0 where there is none


def paths(words: Columns) -> np.ndarray:
    return (mix(words[0] * _ODD[0] + words[1] * _ODD[1]) >> np.uint64(64 - PATH_BITS)).astype(np.uint16)


def hashed(words: Columns) -> np.ndarray:
    """One hash for each whole sequence."""
    return mix(words[0] * _ODD[0] + words[1] * _ODD[1] + mix(words[2] * _ODD[2]))


class Table:
    """Hash table with open addressing; at most two thirds full."""

    def __init__(self, size: int = 1024):
        self.words = tuple(np.zeros(size, np.uint64) for _ in range(3))
        self.counts = np.zeros(size, np.int64)
        self.used = 0

    def add(self, words: Columns, counts: np.ndarray) -> None:
        if 3 * (self.used + len(counts)) > 2 * len(self.counts):
            old, size = self.entries(), len(self.counts)
            while 3 * (self.used + len(counts)) > 2 * size:
                size *= 2
            self.__init__(size)
            self._put(*old)
        self._put(words, counts)

    def _put(self, words: Columns, counts: np.ndarray) -> None:
        last = np.int64(len(self.counts) - 1)
        place = hashed(words).astype(np.int64) & last
        while len(place):
            # Of several sequences that meet at a free place, the last takes it and the others move on.
            free = self.counts[place] == 0
            mine = np.ones(len(place), bool)
            for own, given in zip(self.words, words):
                own[place[free]] = given[free]
                mine &= own[place] == given
            np.add.at(self.counts, place[mine], counts[mine])
            rest = ~mine
            words, counts, place = tuple(w[rest] for w in words), counts[rest], (place[rest] + 1) & last
        self.used = np.count_nonzero(self.counts)

    def entries(self) -> tuple[Columns, np.ndarray]:
        held = np.flatnonzero(self.counts)
        return tuple(w[held] for w in self.words), self.counts[held]


class Trie:
    def __init__(self) -> None:
        self.children: list[Trie | Table] = [Table() for _ in range(1 << DIGIT_BITS)]
        self.used = 0

    def add(self, words: Columns, counts: np.ndarray) -> None:
        path = paths(words)
        order = np.argsort(path, kind="stable")
        self._deal(tuple(w[order] for w in words), counts[order], path[order], PATH_BITS - DIGIT_BITS)

    def _deal(self, words: Columns, counts: np.ndarray, path: np.ndarray, shift: int) -> None:
        """Add sequences in path order; ``shift`` is how many path bits lie below this node's digit."""
        ends = np.searchsorted((path >> np.uint16(shift)) & np.uint16(15), np.arange(17))
        for digit, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            if start == end:
                continue
            part = tuple(w[start:end] for w in words), counts[start:end]
            child = self.children[digit]
            if isinstance(child, Table):
                child.add(*part)
                if child.used > BURST and shift:
                    burst = Trie()
                    held, n = child.entries()
                    at = paths(held)
                    order = np.argsort(at, kind="stable")
                    burst._deal(tuple(w[order] for w in held), n[order], at[order], shift - DIGIT_BITS)
                    self.children[digit] = burst
            else:
                child._deal(*part, path[start:end], shift - DIGIT_BITS)
        self.used = sum(c.used for c in self.children)

    def entries(self) -> tuple[Columns, np.ndarray]:
        found = [c.entries() for c in self.children]
        return tuple(np.concatenate([f[0][i] for f in found]) for i in range(3)), np.concatenate([f[1] for f in found])

    def spill(self, keep: int) -> Iterator[tuple[Columns, np.ndarray]]:
        """Take out the largest subtrees until no more than ``keep`` sequences are left."""
        for digit in sorted(range(len(self.children)), key=lambda d: -self.children[d].used):
            if self.used <= keep:
                return
            taken, self.children[digit] = self.children[digit], Table()
            self.used -= taken.used
            yield taken.entries()
