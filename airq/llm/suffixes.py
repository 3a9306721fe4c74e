"""Suffix sorting by hashes.

Polynomial hashes of all prefixes give the hash of any span in constant time.
A binary search over them finds how far two suffixes agree, so one comparison
takes a logarithmic number of steps however long the common part is.
"""

from __future__ import annotations

import numpy as np

from airq.llm.arrays import BYTE_CODE, INVERSE, powers, prefix_hashes


class Suffixes:
    """Suffixes of one byte array, compared over their first `limit` bytes."""

    def __init__(self, data: np.ndarray, limit: int) -> None:
        self.data, self.limit = data, limit
        self.prefix = prefix_hashes(BYTE_CODE[data])
        self.scale = powers(INVERSE, len(data) + 1)

    def agree(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[a + length] - self.prefix[a]) * self.scale[a] == (self.prefix[b + length] - self.prefix[b]) * self.scale[b]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of each pair of suffixes, `limit` at most."""
        same = np.full(len(a), self.limit)
        rest = np.flatnonzero(~self.agree(a, b, self.limit))
        a, b = a[rest], b[rest]
        low, high = np.zeros(len(rest), np.int64), np.full(len(rest), self.limit)
        for _ in range(self.limit.bit_length()):  # they agree up to low, and differ before high
            middle = (low + high) // 2
            equal = self.agree(a, b, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle)
        same[rest] = low
        return same

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as suffix a comes before, with or after suffix b."""
        same = self.common(a, b)
        at = np.minimum(same, self.limit - 1)
        sign = np.sign(self.data[a + at].astype(np.int16) - self.data[b + at])
        return np.where(same == self.limit, 0, sign)

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Order of the suffixes at `starts` within their groups: a merge sort of all groups at once."""
        order = np.argsort(groups, kind="stable")
        sizes = np.unique(groups, return_counts=True)[1]
        base = np.repeat(np.cumsum(sizes) - sizes, sizes)
        size = np.repeat(sizes, sizes)
        place = np.arange(len(order)) - base
        width = 1
        while width < sizes.max(initial=0):
            pair = place // (2 * width) * (2 * width)
            right = place - pair >= width
            sibling = np.where(right, pair, pair + width)
            count = np.clip(size - sibling, 0, width)
            live = np.flatnonzero(count)
            low, high = np.zeros(len(live), np.int64), count[live]
            own, first, late = starts[order[live]], (base + sibling)[live], right[live]
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                sign = self.compare(starts[order[first[open_] + middle]], own[open_])
                before = (sign < 0) | (late[open_] & (sign == 0))
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            rank = np.zeros(len(order), np.int64)
            rank[live] = low
            moved = base + pair + (place - pair - width * right) + rank
            order[moved] = order.copy()
            width *= 2
        return order

    def verified(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair really agrees byte by byte over `limit`, so that equal hashes of different bytes don't count."""
        views = np.lib.stride_tricks.sliding_window_view(self.data, self.limit)
        out = np.empty(len(a), bool)
        for i in range(0, len(a), 20_000):
            out[i : i + 20_000] = (views[a[i : i + 20_000]] == views[b[i : i + 20_000]]).all(axis=1)
        return out
