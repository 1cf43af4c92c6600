"""Sorting of suffixes by hash-compared merges.

A polynomial hash of every prefix of a buffer gives the hash of any stretch at once, so the common
extension of two suffixes is found by binary search and a comparison takes a logarithm of its length.
Runs are merged by finding each suffix's place in the other run; all groups and all suffixes of a level
go through the same array operations. Neighbours are compared byte by byte in the end, and a group that a
hash collision has put out of order is sorted again as plain text.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0xD1342543DE82EF95


@cache
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """base ** i and base ** -i modulo 2 ** 64 for an odd base."""
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        powers = np.full(size, factor, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class Suffixes:
    """Suffixes of ``data``, of which only the first ``length`` bytes count; all must be that long."""

    def __init__(self, data: bytes, length: int, base: int = BASE):
        size = 1 << max(10, (len(data) + 1).bit_length())
        powers, self.inverse = _powers(size, base)
        codes = np.random.default_rng(0).integers(1, 1 << 63, 256, np.int64).astype(np.uint64)
        self.text, self.length = np.frombuffer(data, np.uint8), length
        self.prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[self.text] * powers[:len(data)], out=self.prefixes[1:])
        padded = data + bytes(8)
        self.eights = np.ndarray((len(data) + 1,), ">u8", padded, strides=(1,))

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes from a and from b have in common, by their hashes."""
        from_a, from_b, at_a, at_b = self.prefixes[a], self.prefixes[b], self.inverse[a], self.inverse[b]
        whole = (self.prefixes[a + self.length] - from_a) * at_a == (self.prefixes[b + self.length] - from_b) * at_b
        common = np.full(len(a), self.length)
        apart = np.flatnonzero(~whole)
        a, b, from_a, from_b, at_a, at_b = (x[apart] for x in (a, b, from_a, from_b, at_a, at_b))
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length - 1)
        for _ in range(self.length.bit_length()):
            middle = (low + high + 1) >> 1
            same = (self.prefixes[a + middle] - from_a) * at_a == (self.prefixes[b + middle] - from_b) * at_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
            high = np.maximum(low, high)
        common[apart] = low
        return common

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether the suffix from a comes before that from b (where ``or_equal``, also if they are equal)."""
        common = self.extension(a, b)
        at = np.minimum(common, self.length - 1)
        return np.where(common == self.length, or_equal, self.text[a + at] < self.text[b + at])

    def compared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the suffix from a is less than, equal to or greater than that from b, byte by byte."""
        result, open_ = np.zeros(len(a), np.int8), np.arange(len(a))
        for at in range(0, self.length, 8):
            at = max(0, min(at, self.length - 8))
            x, y = self.eights[a[open_] + at], self.eights[b[open_] + at]
            if self.length < 8:
                x, y = x >> np.uint64(64 - 8 * self.length), y >> np.uint64(64 - 8 * self.length)
            result[open_] = np.where(x < y, -1, np.where(x > y, 1, 0))
            open_ = open_[x == y]
        return result

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(order, same): the suffixes from ``starts`` sorted within their groups, equal ones in the given
        order, and whether each equals the one before it. ``groups`` must not fall."""
        first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[first, len(groups)])
        begin, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
        place, order, width = np.arange(len(starts)) - begin, np.arange(len(starts)), 1
        while len(sizes) and width < sizes.max():
            live = np.flatnonzero(size > width)
            at, base, left = place[live], begin[live], (place[live] // width) % 2 == 0
            other = np.where(left, at // width + 1, at // width - 1) * width
            low, high = np.minimum(other, size[live]), np.minimum(other + width, size[live])
            own, floor = starts[order[live]], low.copy()
            for _ in range(width.bit_length()):
                searched = np.flatnonzero(low < high)
                middle = (low[searched] + high[searched]) >> 1
                # Equal suffixes of the left run stay before those of the right one.
                passed = self.before(starts[order[base[searched] + middle]], own[searched], ~left[searched])
                low[searched] = np.where(passed, middle + 1, low[searched])
                high[searched] = np.where(passed, high[searched], middle)
            new = np.where(left, at, at - width) + low - floor
            merged = order.copy()
            merged[base + new] = order[live]
            order, width = merged, width * 2
        same = np.zeros(len(starts), bool)
        if len(starts) > 1:
            inner = np.flatnonzero(groups[1:] == groups[:-1])
            signs = self.compared(starts[order[inner]], starts[order[inner + 1]])
            same[inner + 1] = signs == 0
            # Contradictory comparisons can also send two suffixes to one place.
            lost = np.bincount(order, minlength=len(order)) == 0
            for group in np.unique(np.r_[begin[inner[signs > 0]], begin[lost]]).tolist():
                self._sort_plainly(starts, order, same, slice(group, group + size[group]))
        return order, same

    def _sort_plainly(self, starts: np.ndarray, order: np.ndarray, same: np.ndarray, group: slice) -> None:
        texts = {i: self.text[starts[i]:starts[i] + self.length].tobytes() for i in range(group.start, group.stop)}
        order[group] = sorted(texts, key=texts.__getitem__)
        same[group] = [False] + [texts[a] == texts[b] for a, b in zip(order[group].tolist(), order[group].tolist()[1:])]
