"""Sorting positions of a text by what follows them, with polynomial hashes.

Two positions are compared by the length of their common extension, which a binary
search over prefix hashes finds in a logarithmic number of steps, and then by one
byte.  A merge sort does this for all positions of many small groups at once.
Hashes can collide, so the finished order is checked against the bytes; a wrong one
is made anew from the bytes alone.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x5851F42D4C957F2D)


class Suffixes:
    """Positions of ``data`` compared by their next ``length`` bytes, which must exist."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        powers = np.full(len(data) + 1, BASE)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:-1], out=self.sums[1:])

    def _hash(self, at: np.ndarray, length: int) -> np.ndarray:
        # Multiplied up to the same power of the base wherever the bytes stand.
        return (self.sums[at + length] - self.sums[at]) * self.powers[len(self.data) - at]

    def hashes(self, at: np.ndarray) -> np.ndarray:
        return self._hash(at, self.length)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the next ``length`` bytes agree, by binary search over the hashes."""
        equal = self.hashes(a) == self.hashes(b)
        found = np.where(equal, self.length, 0)
        step = 1 << (self.length.bit_length() - 1)
        while step and not equal.all():
            fits = np.flatnonzero(found + step <= self.length)
            at_a, at_b = a[fits] + found[fits], b[fits] + found[fits]
            found[fits[self._hash(at_a, step) == self._hash(at_b, step)]] += step
            step >>= 1
        return found

    def precedes(self, a: np.ndarray, b: np.ndarray, if_equal: np.ndarray) -> np.ndarray:
        shared = self.common(a, b)
        last = np.minimum(shared, self.length - 1)
        return np.where(shared == self.length, if_equal, self.data[a + last] < self.data[b + last])

    def sort(self, at: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The order that sorts the positions ``at`` within each run of equal ``groups``."""
        first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        size = np.diff(np.r_[first, len(at)])
        begin, end = np.repeat(first, size), np.repeat(first + size, size)
        order, width = np.arange(len(at)), 1
        while width < size.max(initial=0):
            place = np.flatnonzero(end - begin > width)
            inside = place - begin[place]
            run = inside // width
            low = begin[place] + (run ^ 1) * width
            high = np.minimum(low + width, end[place])
            low = np.minimum(low, high)
            other, later, mine = low.copy(), run % 2 == 1, at[order[place]]
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                # The earlier run's positions stay in front of equal ones.
                before = self.precedes(at[order[middle]], mine[open_], later[open_])
                low[open_[before]] = middle[before] + 1
                high[open_[~before]] = middle[~before]
            target = begin[place] + (run - run % 2) * width + inside % width + (low - other)
            moved = order.copy()
            moved[target] = order[place]
            order, width = moved, width * 2
        return order

    def words(self, at: np.ndarray) -> list[np.ndarray]:
        """The next ``length`` bytes as whole numbers that sort as the bytes do; the last ones overlap."""
        return [head(self.data, at + min(k, self.length - 8)) for k in range(0, self.length, 8)]


def head(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as one number that sorts as they do."""
    found = np.zeros(len(at), np.uint64)
    for k in range(8):
        found = (found << np.uint64(8)) | data[at + k]
    return found


def _ordered(words: list[np.ndarray], groups: np.ndarray) -> tuple[np.ndarray, bool]:
    """Which neighbours are equal, and whether none stands in front of a smaller one."""
    equal, right = groups[1:] == groups[:-1], True
    for word in words:
        right = right and not (equal & (word[1:] < word[:-1])).any()
        equal = equal & (word[1:] == word[:-1])
    return equal, right


def held_earlier(data: np.ndarray, at: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes (8 or more) at each position also stand at one with a smaller owner."""
    found = np.zeros(len(at), bool)
    if not len(at):
        return found
    suffixes = Suffixes(data, length)
    # Equal strings have equal hashes, so one whose hash has a single owner needs no sorting.
    hashes = suffixes.hashes(at)
    order = np.argsort(hashes)
    first = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
    several = np.minimum.reduceat(owners[order], first) < np.maximum.reduceat(owners[order], first)
    order = order[np.repeat(several, np.diff(np.r_[first, len(at)]))]
    if not order.size:
        return found
    heads = head(data, at[order])
    by_head = np.argsort(heads, kind="stable")
    order, heads = order[by_head], heads[by_head]
    order = order[suffixes.sort(at[order], heads)]
    equal, right = _ordered(suffixes.words(at[order]), heads)
    if not right:  # a collision
        order = order[np.lexsort(suffixes.words(at[order])[::-1])]
        heads = head(data, at[order])
        equal, _ = _ordered(suffixes.words(at[order]), heads)
    first = np.flatnonzero(np.r_[True, ~equal])
    least = np.repeat(np.minimum.reduceat(owners[order], first), np.diff(np.r_[first, len(order)]))
    found[order] = owners[order] > least
    return found
