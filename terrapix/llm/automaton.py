"""Byte automata from regular expressions: subset construction, then minimisation.

The expressions may hold literals, classes, groups, alternatives and the
quantifiers ``? * + {m} {m,} {m,n}``, over bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BYTES = frozenset(range(256))


@dataclass(frozen=True)
class Chars:
    bytes: frozenset[int]


@dataclass(frozen=True)
class Sequence:
    parts: tuple


@dataclass(frozen=True)
class Choice:
    parts: tuple


@dataclass(frozen=True)
class Repeat:
    part: object
    least: int
    most: int | None


class _Parser:
    def __init__(self, pattern: str, ignore_case: bool) -> None:
        self.rest, self.ignore_case = list(pattern), ignore_case

    def next_is(self, char: str) -> bool:
        if self.rest and self.rest[0] == char:
            self.rest.pop(0)
            return True
        return False

    def choice(self):
        parts = [self.sequence()]
        while self.next_is("|"):
            parts.append(self.sequence())
        return parts[0] if len(parts) == 1 else Choice(tuple(parts))

    def sequence(self):
        parts = []
        while self.rest and self.rest[0] not in "|)":
            parts.append(self.quantified(self.atom()))
        return Sequence(tuple(parts))

    def quantified(self, part):
        if self.next_is("?"):
            return Repeat(part, 0, 1)
        if self.next_is("*"):
            return Repeat(part, 0, None)
        if self.next_is("+"):
            return Repeat(part, 1, None)
        if self.next_is("{"):
            end = self.rest.index("}")
            least, comma, most = "".join(self.rest[:end]).partition(",")
            del self.rest[: end + 1]
            return Repeat(part, int(least), int(most or least) if most or not comma else None)
        return part

    def char(self) -> int:
        char = self.rest.pop(0)
        if char != "\\":
            return ord(char)
        char = self.rest.pop(0)
        if char == "x":
            return int(self.rest.pop(0) + self.rest.pop(0), 16)
        return ord(char)

    def chars(self, found: set[int]) -> Chars:
        if self.ignore_case:
            found |= {ord(chr(b).swapcase()) for b in found if b < 128}
        return Chars(frozenset(found))

    def atom(self):
        if self.next_is("("):
            inner = self.choice()
            self.rest.pop(0)
            return inner
        if not self.next_is("["):
            return self.chars({self.char()})
        negated, found = self.next_is("^"), set()
        while not self.next_is("]"):
            first = last = self.char()
            if len(self.rest) > 1 and self.rest[0] == "-" and self.rest[1] != "]":
                self.rest.pop(0)
                last = self.char()
            found |= set(range(first, last + 1))
        return self.chars(set(_BYTES - found) if negated else found)


def parse(pattern: str, ignore_case: bool = False):
    """The syntax tree of ``pattern``."""
    return _Parser(pattern, ignore_case).choice()


def reverse(tree):
    """The tree that matches the same strings read backwards."""
    if isinstance(tree, Sequence):
        return Sequence(tuple(reverse(p) for p in reversed(tree.parts)))
    if isinstance(tree, Choice):
        return Choice(tuple(map(reverse, tree.parts)))
    if isinstance(tree, Repeat):
        return Repeat(reverse(tree.part), tree.least, tree.most)
    return tree


class _States:
    """A nondeterministic automaton; a state has free moves, or moves on one set of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def new(self, free=(), move=None) -> int:
        self.free.append(list(free))
        self.moves.append(move)
        return len(self.free) - 1

    def before(self, tree, after: int) -> int:
        """A state from which ``tree`` leads to the state ``after``."""
        if isinstance(tree, Chars):
            return self.new(move=(tree.bytes, after))
        if isinstance(tree, Sequence):
            for part in reversed(tree.parts):
                after = self.before(part, after)
            return after
        if isinstance(tree, Choice):
            return self.new([self.before(p, after) for p in tree.parts])
        if tree.most is None:
            loop = self.new([after])
            self.free[loop].append(self.before(tree.part, loop))
            after = loop
        else:
            end = after
            for _ in range(tree.most - tree.least):
                after = self.new([self.before(tree.part, after), end])
        for _ in range(tree.least):
            after = self.before(tree.part, after)
        return after

    def reach(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return frozenset(found)


class Automaton:
    """The least deterministic automaton that tells which of ``trees`` match.

    ``moves[state + byte]`` is the next state; states are multiples of 256,
    accepting ones come last (from ``accepting`` on), and ``matches[state]``
    is the set of matching trees as a bit mask. With ``anywhere`` a match may
    begin at any byte, else only at the first one.
    """

    def __init__(self, trees: list, anywhere: bool = False) -> None:
        nfa = _States()
        ends = {nfa.new(): 1 << i for i in range(len(trees))}
        start = nfa.reach([nfa.before(tree, end) for tree, end in zip(trees, ends)])
        # Bytes that no expression tells apart share a column.
        columns: dict[tuple, int] = {}
        sets = list(dict.fromkeys(m[0] for m in nfa.moves if m))
        column_of = [columns.setdefault(tuple(b in s for s in sets), len(columns)) for b in range(256)]
        samples = [column_of.index(c) for c in range(len(columns))]
        number, order, rows = {start: 0}, [start], []
        for state in order:
            row = []
            for byte in samples:
                to = {m[1] for m in (nfa.moves[s] for s in state) if m and byte in m[0]}
                target = nfa.reach(to) | start if anywhere else nfa.reach(to)
                if target not in number:
                    number[target] = len(order)
                    order.append(target)
                row.append(number[target])
            rows.append(row)
        table = np.array(rows)
        accepts = np.array([sum(ends.get(s, 0) for s in state) for state in order])
        # States that accept alike and lead to like states merge until no class splits.
        classes = np.unique(accepts, return_inverse=True)[1]
        while True:
            split = np.unique(np.column_stack([classes, classes[table]]), axis=0, return_inverse=True)[1].ravel()
            if split.max() == classes.max():
                break
            classes = split
        sample = np.array([np.flatnonzero(classes == c)[0] for c in range(classes.max() + 1)])
        rank = np.argsort(np.argsort(accepts[sample] > 0, kind="stable"))
        least = np.empty((len(sample), len(samples)), np.int64)
        least[rank] = rank[classes[table[sample]]]
        self.moves: list[int] = (least[:, column_of] * 256).ravel().tolist()
        self.matches = {int(r) * 256: int(accepts[s]) for r, s in zip(rank, sample) if accepts[s]}
        self.accepting = min(self.matches)
        self.start = int(rank[classes[0]]) * 256
        # No match can follow from here; an automaton that may begin anywhere has no such state.
        self.dead = int(rank[classes[number[frozenset()]]]) * 256 if frozenset() in number else -1

    def longest(self, data: bytes, at: int) -> int:
        """Where the longest match that begins at ``at`` ends, or -1."""
        state, moves = self.start, self.moves
        end = at if state >= self.accepting else -1
        for position in range(at, len(data)):
            state = moves[state + data[position]]
            if state >= self.accepting:
                end = position + 1
            elif state == self.dead:
                break
        return end
