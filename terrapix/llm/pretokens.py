"""Splitting texts into the pre-tokens that byte-level BPE encodes separately.

The split pattern never looks back, and no match runs from a visible character
into white space. A text can therefore be cut in front of white space, each
distinct piece split by the pattern once, and the results joined.
"""

from __future__ import annotations

import re

import numpy as np
import regex

from terrapix.llm.ragged import Ragged

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_split = regex.compile(SPLIT_PATTERN)
_pieces = regex.compile(r"\s*\S+|\s+")
_other_space = re.compile("[\t\x0b\x0c\r\x1c-\x1f\x85\xa0  -     　]")


class _Numbers(dict):
    """Numbers new keys in the order they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class PretokenChunk:
    """The distinct pre-tokens of some texts and, unless only those are wanted, each text as positions among them."""

    def __init__(self, with_positions: bool = True) -> None:
        self.with_positions = with_positions
        self._after_space, self._whole = _Numbers(), _Numbers()  # pieces without their space, and as they are
        self._texts: list[np.ndarray] = []  # numbers of pieces; those of whole ones count down from -1
        self.n_chars = 0

    def add(self, text: str | None) -> None:
        """Add one text; null counts as empty."""
        text = text or ""
        self.n_chars += len(text)
        # Usual texts have single spaces and line breaks only, which str.split cuts fastest.
        pieces = text.replace("\n", " \n").split(" ")
        if "" in pieces or "\n" in pieces or _other_space.search(text):
            whole, pieces = _pieces.findall(text), []
        else:
            whole = [pieces.pop(0)]
        if not self.with_positions:
            self._whole |= dict.fromkeys(whole)
            self._after_space |= dict.fromkeys(pieces)
            return
        numbers = np.empty(len(whole) + len(pieces), np.int32)
        numbers[: len(whole)] = [-1 - self._whole[piece] for piece in whole]
        numbers[len(whole) :] = np.fromiter(map(self._after_space.__getitem__, pieces), np.int32, len(pieces))
        self._texts.append(numbers)

    def pieces(self) -> tuple[list[str], list[np.ndarray]]:
        """The distinct pieces that texts were cut into, and for each text the positions of its pieces in that list."""
        spaced = [piece if piece[0] == "\n" else " " + piece for piece in self._after_space]
        return spaced + list(self._whole), [np.where(text < 0, len(spaced) - 1 - text, text) for text in self._texts]

    def split(self) -> tuple[list[str], list[np.ndarray]]:
        """The distinct pre-tokens, and for each text the positions of its pre-tokens in that list.

        The list is the same with and without positions.
        """
        pieces, texts = self.pieces()
        # These begin with white space and end without, so they can be split in one go.
        joined = pieces[: len(self._after_space)]
        found = _split.findall("".join(joined))
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        last = np.searchsorted(ends, np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined))), "right")
        others = [_split.findall(piece) for piece in self._whole]
        for parts in others:
            found += parts
        number = _Numbers()
        numbers = np.fromiter(map(number.__getitem__, found), np.uint32, len(found))
        by_piece = Ragged(numbers, np.append(np.diff(last, prepend=0), np.array([len(parts) for parts in others], np.int64)))
        return list(number), [by_piece.take(text)[0] for text in texts]
