"""Many regular expressions compiled into one deterministic automaton that reads a text byte by byte.

Patterns are the plain kind: characters, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{m}``. Python's own
parser reads them; subset construction makes them deterministic together, and states that behave alike are
merged. The result is one transition array for all rules: the next state for each state and byte.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np


class Automaton(NamedTuple):
    """``steps[state, byte]`` is the next state, ``found[state]`` the bits of the rules that end there."""

    steps: np.ndarray
    found: np.ndarray


class _States:
    """A non-deterministic automaton under construction: byte moves and free moves by state."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def new(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, items, start: int, fold: bool) -> int:
        """Adds a parsed pattern from ``start`` on; returns its end."""
        for kind, value in items:
            if kind in (op.LITERAL, op.IN, op.ANY):
                end = self.new()
                self.moves[start].append((_bytes(kind, value, fold), end))
                start = end
            elif kind is op.SUBPATTERN:
                start = self.add(value[3], start, fold)
            elif kind is op.BRANCH:
                end = self.new()
                for branch in value[1]:
                    self.free[self.add(branch, start, fold)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start, fold)
                if most is op.MAXREPEAT:
                    loop, end = self.new(), self.new()
                    self.free[start].append(loop)
                    self.free[self.add(inner, loop, fold)].append(loop)
                    self.free[loop].append(end)
                    start = end
                else:
                    ends = [start]
                    for _ in range(most - least):
                        ends.append(self.add(inner, ends[-1], fold))
                    for early in ends[:-1]:
                        self.free[early].append(ends[-1])
                    start = ends[-1]
            else:
                raise ValueError(f"not supported in a rule: {kind}")
        return start


def _bytes(kind, value, fold: bool) -> frozenset[int]:
    if kind is op.ANY:
        return frozenset(range(256)) - {10}
    found: set[int] = set()
    negated = False
    for part, x in [(kind, value)] if kind is op.LITERAL else value:
        if part is op.NEGATE:
            negated = True
        elif part is op.LITERAL:
            found.add(x)
        elif part is op.RANGE:
            found.update(range(x[0], x[1] + 1))
        else:
            raise ValueError(f"not supported in a class: {part}")
    if max(found, default=0) > 127:
        raise ValueError("rules are made of ASCII characters")
    if fold:
        found |= {ord(other) for x in found for other in (chr(x).lower(), chr(x).upper())}
    return frozenset(range(256)) - found if negated else frozenset(found)


def compile_rules(patterns: list[tuple[str, bool]]) -> Automaton:
    """One automaton that finds every rule anywhere; each pattern comes with whether letters match in either case."""
    states, start = _States(), None
    start = states.new()
    ends = {}
    for bit, (pattern, fold) in enumerate(patterns):
        ends[states.add(_parser.parse(pattern), start, fold)] = 1 << bit

    def closed(some: set[int]) -> frozenset[int]:
        todo = list(some)
        while todo:
            for other in states.free[todo.pop()]:
                if other not in some:
                    some.add(other)
                    todo.append(other)
        return frozenset(some)

    # Bytes that every class treats alike share a column while the states are built.
    classes = {moved for moves in states.moves for moved, _ in moves}
    kinds: dict[tuple[bool, ...], int] = {}
    kind_of = np.array([kinds.setdefault(tuple(byte in some for some in classes), len(kinds)) for byte in range(256)])
    sample = [int(np.flatnonzero(kind_of == k)[0]) for k in range(len(kinds))]

    first = closed({start})
    numbers, rows, todo = {first: 0}, [], [first]
    for own in todo:  # grows while new sets of states turn up
        row = []
        moves = [move for state in own for move in states.moves[state]]
        for byte in sample:
            after = closed({start, *(to for some, to in moves if byte in some)})
            if after not in numbers:
                numbers[after] = len(todo)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    steps = np.array(rows)
    found = np.array([sum({ends[state] for state in own if state in ends}) for own in todo])

    # States stay apart while what they find, or where a byte leads from them, differs.
    group = np.unique(found, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[steps]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, one = np.unique(group, return_index=True)
    # The first state comes first.
    order = np.argsort(one)
    rank = np.argsort(order)
    return Automaton(rank[group[steps[one[order]]]][:, kind_of].astype("int32"), found[one[order]])
