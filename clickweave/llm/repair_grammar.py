"""Cheapest repairs of role sequences, computed on a grammar that many sequences share.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns by turns. A conversation is a sequence of symbols, one per
turn. Re-Pair replaces the most frequent pair of neighbouring symbols by a new
one, again and again, so what sequences have in common becomes one rule.

Each symbol has a min-plus transfer matrix: for every state of the repaired
conversation before and after its turns, the least cost and the edits of that
cost. A rule's matrix is the product of its two parts, so it is computed once
for all places where the rule occurs. Edits are ropes, which share their parts.

Of edits with equal cost, the ASCII-least win. Insertions belong to the turn
that follows them, so no edits of one stretch are a proper prefix of others for
it, and the order of two parts decides the order of the whole.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from heapq import heapify, heappop, heappush

START, SYSTEM, USER, ASSISTANT = range(4)  # the last turn of the repaired conversation so far
STATES = range(4)
ROLES = "sua"
GONE = 0  # the symbol of a turn that must be deleted

COST = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
# The state after a turn of a role; missing where the turn may not follow.
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
         (USER, "a"): ASSISTANT}
# The only role that an inserted or changed turn can have in each state.
NEXT_ROLE = {START: "u", SYSTEM: "u", ASSISTANT: "u", USER: "a"}
# Insertions that complete a conversation.
ENDINGS = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}

BASE, MODULUS = 1_000_003, (1 << 61) - 1
FLAT = 64  # shorter ropes are one string


def symbol(initial: str, truncated: bool) -> int:
    """The symbol of a turn that may stay, by the initial of its role."""
    return 1 + 2 * (ROLES.find(initial) if initial else -1) % 8 + truncated


class Rope:
    """A string as a tree of shared parts, with a hash to tell equal parts."""

    __slots__ = ("length", "hash", "text", "left", "right")

    def __init__(self, text: str | None = None, left: Rope | None = None, right: Rope | None = None):
        self.text, self.left, self.right = text, left, right
        if text is None:
            self.length = left.length + right.length
            self.hash = (left.hash * pow(BASE, right.length, MODULUS) + right.hash) % MODULUS
        else:
            self.length, self.hash = len(text), 0
            for letter in text:
                self.hash = (self.hash * BASE + ord(letter)) % MODULUS

    def __add__(self, other: Rope) -> Rope:
        if not self.length or not other.length:
            return self if self.length else other
        if self.length + other.length <= FLAT:
            return Rope(self.text + other.text)
        return Rope(None, self, other)

    def __str__(self) -> str:
        parts, todo = [], [self]
        while todo:
            rope = todo.pop()
            if rope.text is None:
                todo += (rope.right, rope.left)
            else:
                parts.append(rope.text)
        return "".join(parts)

    def __lt__(self, other: Rope) -> bool:
        own, others = [self], [other]
        while own and others:
            a, b = own.pop(), others.pop()
            if a.length == b.length and a.hash == b.hash:
                continue
            if a.text is None and (a.length >= b.length or b.text is not None):
                own += (a.right, a.left)
                others.append(b)
            elif b.text is None:
                others += (b.right, b.left)
                own.append(a)
            else:
                n = min(a.length, b.length)
                if a.text[:n] != b.text[:n]:
                    return a.text < b.text
                if a.length > n:
                    own.append(Rope(a.text[n:]))
                if b.length > n:
                    others.append(Rope(b.text[n:]))
        return bool(others)


Entry = tuple[int, Rope]                 # cost and edits
Vector = list["Entry | None"]            # by state after; None where it can't be reached
Matrix = list[Vector]                    # by state before


def _keep_least(entries: Vector, state: int, cost: int, left: Rope, right: Rope) -> None:
    old = entries[state]
    if old is None or cost < old[0]:
        entries[state] = cost, left + right
    elif cost == old[0]:
        edits = left + right
        if edits < old[1]:
            entries[state] = cost, edits


def advance(before: Vector, matrix: Matrix) -> Vector:
    """The least edits up to each state after a stretch, from those before it."""
    after: Vector = [None] * 4
    for entry, row in zip(before, matrix):
        if entry:
            for state, step in enumerate(row):
                if step:
                    _keep_least(after, state, entry[0] + step[0], entry[1], step[1])
    return after


def product(first: Matrix, second: Matrix) -> Matrix:
    return [advance(row, second) for row in first]


@lru_cache(maxsize=None)
def turn_matrix(of: int) -> Matrix:
    """The matrix of one turn: insertions before it, then what is done to it. There are nine symbols."""
    extra = TRUNCATED_COST * ((of - 1) % 2)
    initial = "sua?"[(of - 1) // 2]
    matrix: Matrix = []
    for before in STATES:
        row: Vector = [None] * 4
        state, inserted = before, ""
        while len(inserted) <= 2:  # more insertions only lead back to the same states
            spent = COST["I"] * len(inserted)
            steps = [("D", state, COST["D"])]
            if of != GONE:
                steps.append(("R", AFTER[state, NEXT_ROLE[state]], COST["R"] + extra))
                if (state, initial) in AFTER:
                    steps.append(("K", AFTER[state, initial], COST["K"] + extra))
            for edit, after, cost in steps:
                _keep_least(row, after, spent + cost, Rope(inserted), Rope(edit))
            state, inserted = AFTER[state, NEXT_ROLE[state]], inserted + "I"
        matrix.append(row)
    return matrix


def compress(sequences: list[bytes]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Re-Pair: rules (the pair that each new symbol from 256 on stands for) and the rewritten sequences."""
    symbols: list[int] = []
    for sequence in sequences:
        symbols += sequence
        symbols.append(-1)  # no pair crosses the end of a sequence
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    places: defaultdict[tuple[int, int], set[int]] = defaultdict(set)
    for i in range(len(symbols) - 1):
        if symbols[i] >= 0 and symbols[i + 1] >= 0:
            places[symbols[i], symbols[i + 1]].add(i)
    queue = [(-len(where), pair) for pair, where in places.items() if len(where) > 1]
    heapify(queue)
    rules: list[tuple[int, int]] = []
    while queue:
        count, pair = heappop(queue)
        where = places[pair]
        if len(where) != -count:  # has changed since it was queued
            if len(where) > 1:
                heappush(queue, (-len(where), pair))
            continue
        new = 256 + len(rules)
        rules.append(pair)
        touched = set()
        for i in sorted(where):
            j = after[i]
            if symbols[i] != pair[0] or symbols[j] != pair[1]:
                continue  # overlaps the place before
            h, k = before[i], after[j]
            if h >= 0 and symbols[h] >= 0:
                places[symbols[h], pair[0]].discard(h)
                places[symbols[h], new].add(h)
                touched.add((symbols[h], new))
            if symbols[k] >= 0:
                places[pair[1], symbols[k]].discard(j)
                places[new, symbols[k]].add(i)
                touched.add((new, symbols[k]))
            symbols[i], symbols[j] = new, -2
            after[i], before[k] = k, i
        del places[pair]
        for other in touched:
            if len(places[other]) > 1:
                heappush(queue, (-len(places[other]), other))
    rewritten, i = [], 0
    for _ in sequences:
        own = []
        while symbols[i] != -1:
            own.append(symbols[i])
            i = after[i]
        rewritten.append(own)
        i += 1
    return rules, rewritten


def matrices(sequences: list[bytes]) -> dict[bytes, Matrix]:
    """The transfer matrix of each of these sequences of symbols, which may not be empty."""
    distinct = sorted(set(sequences))
    rules, rewritten = compress(distinct)
    known = {s: turn_matrix(s) for s in range(1 + 2 * 4)}
    for i, (left, right) in enumerate(rules):
        known[256 + i] = product(known[left], known[right])
    found = {}
    for sequence, own in zip(distinct, rewritten):
        level = [known[s] for s in own]
        while len(level) > 1:
            level = [product(*level[i:i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        found[sequence] = level[0]
    return found


def finish(entries: Vector) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, from the least edits up to each last state."""
    return min((entry[0] + COST["I"] * len(ENDINGS[state]), str(entry[1]) + ENDINGS[state])
               for state, entry in enumerate(entries) if entry)
