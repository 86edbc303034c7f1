"""K-d trees over the letter counts of words.

A word becomes a vector of COUNTS numbers: how often each letter occurs.
Letters whose code points are equal modulo COUNTS share a number. One inserted
letter raises one number by 1; one replaced letter raises one and lowers
another, or changes nothing. Words that are one edit apart are therefore at
most 2 apart in the sum of differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

COUNTS = 32


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """The vectors of words of equal length, given as one row of code points each."""
    rows = np.repeat(np.arange(len(codes)) * COUNTS, codes.shape[1])
    return np.bincount(rows + codes.ravel() % COUNTS, minlength=len(codes) * COUNTS).reshape(-1, COUNTS)


class CountTree:
    """Halves space again and again at a count, until a leaf has at most ``leaf_size`` of the given vectors.

    Leaves cover all space, so vectors that the tree wasn't built from have a
    leaf as well. Vectors that are all equal share a leaf of any size.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int) -> None:
        self.splits: list[tuple[int, int, int, int]] = []  # dimension, highest count on the low side, and both children
        self.leaves = 0
        self.root = self._build(vectors, leaf_size)

    def _build(self, vectors: np.ndarray, leaf_size: int) -> int:
        """The number of a split, or of a leaf counted down from -1."""
        if len(vectors) > leaf_size:
            dimension = int(np.argmax(vectors.var(axis=0)))
            counts = vectors[:, dimension]
            if counts.min() < counts.max():
                highest = min(int(np.median(counts)), int(counts.max()) - 1)
                at = len(self.splits)
                self.splits.append((0, 0, 0, 0))
                low = counts <= highest
                self.splits[at] = (dimension, highest, self._build(vectors[low], leaf_size), self._build(vectors[~low], leaf_size))
                return at
        self.leaves += 1
        return -self.leaves

    def within(self, vectors: np.ndarray, rise: int, fall: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf (from 0) with the rows of ``vectors`` that can reach its box.

        A row may raise its counts by ``rise`` in all and lower them by
        ``fall``; with 0 and 0 each row is only in the leaf that holds it.
        """
        none = np.zeros(len(vectors), np.int64)
        todo = [(self.root, np.arange(len(vectors)), none, none, {}, {})]
        while todo:
            node, rows, up, down, least, most = todo.pop()
            if not len(rows):
                continue
            if node < 0:
                yield -1 - node, rows
                continue
            dimension, highest, low, high = self.splits[node]
            counts = vectors[rows, dimension]
            # How far the box is grows only in the dimension whose side has just moved.
            further = np.maximum(counts - highest, 0) - np.maximum(counts - most.get(dimension, counts), 0)
            fits = down + further <= fall
            todo.append((low, rows[fits], up[fits], (down + further)[fits], least, most | {dimension: highest}))
            further = np.maximum(highest + 1 - counts, 0) - np.maximum(least.get(dimension, counts) - counts, 0)
            fits = up + further <= rise
            todo.append((high, rows[fits], (up + further)[fits], down[fits], least | {dimension: highest + 1}, most))
