"""One deterministic automaton that finds the matches of many rules in a single pass over bytes.

Each rule's pattern becomes a nondeterministic automaton. Subset construction turns all of them
together into one whose states say, for every rule, which match is under way; equivalent states are
merged, and what is left is an array of 256 successors per state. A state also says which rules'
matches ended just before the byte that led to it. Where a match began is read off a second
automaton of the rule that runs backwards from the end.

Matches are those of a regular-expression search: leftmost, as long as possible, and without
overlap within a rule. Patterns may use literals, classes, groups, alternatives and repetition. A
match, once complete, must stay complete with each byte it takes in, as with a pattern that ends in
a repeated class; other patterns are refused when the automaton is built.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

# A byte that no UTF-8 text holds; it ends any match at the end of a text.
END = 0xFF
OUTPUT = 256


class Pattern:
    """A nondeterministic automaton: steps by byte set, and steps that read nothing."""

    def __init__(self, pattern: str):
        self.steps: list[tuple[int, frozenset[int], int]] = []
        self.free: list[tuple[int, int]] = []
        self.size = 2
        self._add(re._parser.parse(pattern.encode("ascii")), 0, 1, False)

    def _state(self) -> int:
        self.size += 1
        return self.size - 1

    def _read(self, start: int, end: int, values: set[int], any_case: bool) -> None:
        if any_case:
            values = values | {ord(f(chr(v))) for v in values if v < 128 for f in (str.lower, str.upper)}
        self.steps.append((start, frozenset(values) - {END}, end))

    def _add(self, parsed, start: int, end: int, any_case: bool) -> None:
        at = start
        for op, value in parsed:
            name, then = str(op), self._state()
            if name == "LITERAL":
                self._read(at, then, {value}, any_case)
            elif name == "IN":
                values, negated = set(), False
                for kind, v in value:
                    if str(kind) == "NEGATE":
                        negated = True
                    elif str(kind) == "LITERAL":
                        values.add(v)
                    elif str(kind) == "RANGE":
                        values.update(range(v[0], v[1] + 1))
                    else:
                        raise ValueError(f"unsupported class item {kind}")
                self._read(at, then, set(range(256)) - values if negated else values, any_case)
            elif name == "SUBPATTERN":
                self._add(value[3], at, then, any_case or bool(value[1] & re.IGNORECASE))
            elif name == "BRANCH":
                for branch in value[1]:
                    self._add(branch, at, then, any_case)
            elif name == "MAX_REPEAT":
                least, most, part = value
                for _ in range(least):
                    after = self._state()
                    self._add(part, at, after, any_case)
                    at = after
                if str(most) == "MAXREPEAT":
                    loop = self._state()
                    self.free += [(at, loop), (loop, then)]
                    self._add(part, loop, loop, any_case)
                else:
                    for _ in range(most - least):
                        after = self._state()
                        self.free.append((at, then))
                        self._add(part, at, after, any_case)
                        at = after
                    self.free.append((at, then))
            else:
                raise ValueError(f"unsupported pattern item {name}")
            at = then
        self.free.append((at, end))

    def backwards(self) -> Pattern:
        other = object.__new__(Pattern)
        swap = {0: 1, 1: 0}
        other.size = self.size
        other.steps = [(swap.get(b, b), values, swap.get(a, a)) for a, values, b in self.steps]
        other.free = [(swap.get(b, b), swap.get(a, a)) for a, b in self.free]
        return other

    def compiled(self) -> tuple[frozenset[int], dict[int, list[tuple[frozenset[int], frozenset[int]]]]]:
        """The states that lie open at the start, and per state its byte sets with the states then open."""
        def closed(state: int) -> frozenset[int]:
            found, todo = {state}, [state]
            while todo:
                a = todo.pop()
                for b in free.get(a, ()):
                    if b not in found:
                        found.add(b)
                        todo.append(b)
            return frozenset(found & (reading | {1}))

        free: dict[int, list[int]] = {}
        for a, b in self.free:
            free.setdefault(a, []).append(b)
        reading = {a for a, _, _ in self.steps}
        steps: dict[int, list[tuple[frozenset[int], frozenset[int]]]] = {}
        for a, values, b in self.steps:
            steps.setdefault(a, []).append((values, closed(b)))
        return closed(0), steps


class Search:
    """The states of the search for one rule: threads by age, the oldest first, while none is complete."""

    def __init__(self, pattern: Pattern):
        self.open, self.steps = pattern.compiled()
        if 1 in self.open:
            raise ValueError("a rule must not match nothing")
        self.start = (self.open,)
        self.step = cache(self._step)

    def moved(self, threads: frozenset[int], byte: int) -> frozenset[int]:
        return frozenset().union(*(then for a in threads for values, then in self.steps.get(a, ()) if byte in values))

    def _step(self, state: tuple[frozenset[int], ...], byte: int) -> tuple[tuple[frozenset[int], ...], bool]:
        """The next state, and whether a match ended before ``byte``."""
        if 1 in state[0]:
            on = self.moved(state[0], byte)
            if 1 in on:
                return (on,), False
            if on:
                raise ValueError("a complete match must stay complete while it grows")
            return self.step(self.start, byte)[0], True
        groups, seen = [], set()
        for threads in state:
            on = self.moved(threads, byte) - seen
            if 1 in on:
                if groups:
                    raise ValueError("a match must not be complete before one that began earlier")
                return (on,), False
            if on:
                groups.append(on)
                seen |= on
        return (*groups, self.open - seen), False


class Automaton:
    """The combined automaton of ``patterns``; ``find`` yields (rule index, start, end) in bytes."""

    def __init__(self, patterns: Sequence[str]):
        parsed = [Pattern(p) for p in patterns]
        searches = [Search(p) for p in parsed]
        self.reverse = [Search(p.backwards()) for p in parsed]
        self.back: list[dict] = [{} for _ in parsed]
        # Bytes that no pattern tells apart need be followed only once.
        sets = list({values for p in parsed for _, values, _ in p.steps})
        kinds: dict[tuple[bool, ...], list[int]] = {}
        for byte in range(256):
            kinds.setdefault(tuple(byte in values for values in sets), []).append(byte)
        groups = list(kinds.values())

        first = (tuple(s.start for s in searches), ())
        numbers, order, rows = {first: 0}, [first], []
        for states, _ in order:  # grows while it is read
            row = []
            for group in groups:
                stepped = [s.step(state, group[0]) for s, state in zip(searches, states)]
                node = (tuple([s for s, _ in stepped]), tuple([i for i, (_, ended) in enumerate(stepped) if ended]))
                if node not in numbers:
                    numbers[node] = len(order)
                    order.append(node)
                row.append(numbers[node])
            rows.append(row)
        self.unmerged = len(rows)

        # States stay apart as long as their output, or the class of a successor, differs.
        outputs = sorted({ended for _, ended in order})
        classes, count, successors = np.array([outputs.index(ended) for _, ended in order]), 0, np.array(rows)
        while classes.max() + 1 != count:
            count = classes.max() + 1
            before = classes
            for column in successors.T:
                classes = np.unique(classes * count + before[column], return_inverse=True)[1]
        self.states: list[list] = [[None] * 256 + [()] for _ in range(count)]
        classes = classes.tolist()
        for (_, ended), own, row in zip(order, classes, rows):
            self.states[own][OUTPUT] = ended
            for group, successor in zip(groups, row):
                for byte in group:
                    self.states[own][byte] = self.states[classes[successor]]
        self.first = self.states[classes[0]]

    def _begin(self, rule: int, data: bytes, low: int, end: int) -> int:
        """The first byte, not before ``low``, of the longest match that ends at ``end``."""
        search, known = self.reverse[rule], self.back[rule]
        threads, begin = search.open, end
        for at in range(end - 1, low - 1, -1):
            key = threads, data[at]
            if (on := known.get(key)) is None:
                on = known[key] = search.moved(threads, data[at])
            if not on:
                break
            if 1 in on:
                begin = at
            threads = on
        return begin

    def find(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        state, ends = self.first, []
        for at, byte in enumerate(data):
            state = state[byte]
            if state[256]:
                ends.append((at, state[256]))
        if ended := state[END][OUTPUT]:
            ends.append((len(data), ended))
        low = [0] * len(self.reverse)
        for end, rules in ends:
            for rule in rules:
                yield rule, self._begin(rule, data, low[rule], end), end
                low[rule] = end
