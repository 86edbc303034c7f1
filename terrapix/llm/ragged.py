"""Flat arrays of variable-length items, gathered without a Python loop."""

from __future__ import annotations

import numpy as np

_ITEMS_AT_ONCE = 1 << 18


class Ragged:
    """Items of the given lengths, one after the other in ``values``."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.values, self.lengths = values, lengths
        self.starts = np.cumsum(lengths) - lengths

    @classmethod
    def from_bytes(cls, items: list[bytes], dtype) -> Ragged:
        """Items given by the bytes of their values."""
        lengths = np.fromiter(map(len, items), np.int64, len(items)) // np.dtype(dtype).itemsize
        return cls(np.frombuffer(b"".join(items), dtype), lengths)

    def take(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The items at ``index`` joined into one flat array, and the positions where items end (0 first)."""
        lengths = self.lengths[index]
        ends = np.zeros(len(index) + 1, np.int64)
        np.cumsum(lengths, out=ends[1:])
        joined = np.empty(ends[-1], self.values.dtype)
        for at in range(0, len(index), _ITEMS_AT_ONCE):  # the places to copy from take more room than the values
            part = slice(at, at + _ITEMS_AT_ONCE)
            first, last = ends[at], ends[min(at + _ITEMS_AT_ONCE, len(index))]
            source = np.repeat(self.starts[index[part]] - ends[:-1][part], lengths[part])
            source += np.arange(first, last)
            joined[first:last] = self.values[source]
        return joined, ends
