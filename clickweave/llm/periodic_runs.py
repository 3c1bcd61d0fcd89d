"""Periodic runs of words within documents: stretches that repeat with a fixed period.

A run is a stretch of at least twelve words that has a period of at most half
its length, and that no neighbouring word extends. Runs are found word by word
in the suffix automaton of the document:

* The suffixes that end at a word are a path to the root in the tree of the
  automaton's suffix links. Every state remembers where its strings ended last.
* The next word recolours its whole path with its own position. States of one
  old position are one segment of the path, kept as a splay tree, so a
  recolouring meets few segments (the access operation of link-cut trees).
* A segment of old position p, whose longest string has n words, says that the
  last n words also ended at p. If they lie at most n words apart, they form a
  square: the text has that distance as its period. The square is extended to
  its run.

Twelve words with a period of at most half of them repeat six words in a row.
So the automaton is built only for stretches made of six-word strings that
occur again in the same stretch; no run lies outside of them.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.tables import text_or_empty

MIN_WORDS = 12
REPEATED = MIN_WORDS // 2  # words in a row that every run repeats

Run = tuple[int, int, int]  # first word, words, period


def link_tree(words: list[int]) -> tuple[array, array, array]:
    """The suffix automaton of ``words``: suffix links, longest string lengths, and each prefix's state.

    State 1 is the root; 0 stands for none.
    """
    link, longest, ends = array("i", [0, 0]), array("i", [-1, 0]), array("i")
    follow: list[dict[int, int]] = [{}, {}]
    last = 1
    for word in words:
        state = len(link)
        link.append(1)
        longest.append(longest[last] + 1)
        follow.append({})
        at = last
        while at and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at:
            to = follow[at][word]
            if longest[to] != longest[at] + 1:
                copy = len(link)
                link.append(link[to])
                longest.append(longest[at] + 1)
                follow.append(follow[to].copy())
                link[to] = copy
                while at and follow[at].get(word) == to:
                    follow[at][word] = copy
                    at = link[at]
                to = copy
            link[state] = to
        ends.append(state)
        last = state
    return link, longest, ends


class Path:
    """The link tree as paths of one colour each; recolours the path from a state to the root.

    Each path is a splay tree ordered by depth. ``up`` holds a node's parent in
    it, or for its top node the state that the path hangs from. The top node
    has the colour of its path.
    """

    def __init__(self, link: array):
        self.up = array("i", link)
        self.up[1] = 0
        self.left, self.right = array("i", bytes(4 * len(link))), array("i", bytes(4 * len(link)))
        self.colour = array("i", [-1]) * len(link)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if left[z] == y:
            left[z] = x
        elif right[z] == y:
            right[z] = x
        if left[y] == x:
            moved = left[y] = right[x]
            right[x] = y
        else:
            moved = right[y] = left[x]
            left[x] = y
        if moved:
            up[moved] = y
        up[y], up[x] = x, z

    def _splay(self, x: int) -> None:
        """Makes ``x`` the top of its path's tree, which keeps its colour."""
        up, left, right = self.up, self.left, self.right
        top = x
        while (y := up[top]) and (left[y] == top or right[y] == top):
            top = y
        colour = self.colour[top]
        while (y := up[x]) and (left[y] == x or right[y] == x):
            z = up[y]
            if z and (left[z] == y or right[z] == y):
                self._rotate(y if (left[z] == y) == (left[y] == x) else x)
            self._rotate(x)
        self.colour[x] = colour

    def recolour(self, state: int, colour: int) -> Iterator[tuple[int, int]]:
        """(deepest state, old colour) of each segment between ``state`` and the root."""
        below, x = 0, state
        while x:
            self._splay(x)
            old = self.colour[x]
            if old >= 0:
                yield x, old
            cut_off = self.right[x]
            if cut_off:
                self.colour[cut_off] = old
            self.right[x] = below
            below, x = x, self.up[x]
        self._splay(state)
        self.colour[state] = colour


def runs_of(words: list[int]) -> list[Run]:
    """All runs of a sequence of words, each with its smallest period."""
    link, longest, ends = link_tree(words)
    path = Path(link)
    found: list[Run] = []
    reaches: dict[int, int] = {}  # by period: where its latest run ends
    for at, state in enumerate(ends):
        for deepest, before in path.recolour(state, at):
            period = at - before
            if longest[deepest] >= period and reaches.get(period, 0) <= at:
                start, end = before - longest[deepest] + 1, at + 1
                while end < len(words) and words[end] == words[end - period]:
                    end += 1
                reaches[period] = end
                if end - start >= MIN_WORDS:
                    found.append((start, end - start, period))
    return found


def repeating_stretches(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of stretches made of six-word strings that occur again in the same stretch."""
    todo = [(0, len(ids))]
    while todo:
        start, end = todo.pop()
        n = end - start - REPEATED + 1
        if end - start < MIN_WORDS:
            continue
        mixed = np.zeros(n, np.uint64)
        for i in range(REPEATED):
            mixed = (mixed ^ ids[start + i:start + i + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        order = np.argsort(mixed, kind="stable")
        same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
        steps = np.zeros(end - start + 1, np.int64)
        again = np.zeros(n, bool)
        again[order[same]] = again[order[same + 1]] = True
        steps[:n] += again
        steps[REPEATED:] -= again
        inside = np.diff(np.concatenate([[0], np.cumsum(steps[:-1]) > 0, [0]]))
        parts = list(zip(start + np.flatnonzero(inside == 1), start + np.flatnonzero(inside == -1)))
        if parts == [(start, end)]:
            yield start, end
        else:
            todo += parts


def document_runs(words: list[bytes]) -> list[Run]:
    """The runs of a document's words by start, then period."""
    if len(words) < MIN_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    ids = np.fromiter([numbers.setdefault(w, len(numbers)) for w in words], np.uint64, len(words))
    if len(numbers) > len(words) - REPEATED:  # a run repeats at least six words
        return []
    return sorted((int(start) + s, n, period) for start, end in repeating_stretches(ids)
                  for s, n, period in runs_of(ids[start:end].tolist()))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


FIELDS = [("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()),
                                                                ("period", pa.int64())]))),
          ("collapsed_sha256", pa.string()), ("text", pa.string())]


def find_runs(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """doc_id, n_words, runs, collapsed_sha256 and text of every row of ``docs``.

    ``runs`` has start, length and period of each run, by start, then period.
    ``text`` holds the words that no run repeats, joined by one space;
    ``with_text=False`` leaves it null and returns only its digest. Null and
    empty texts have no words, no runs and an empty text. Other columns are
    ignored; repeated rows are treated one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                rows = []
                for text in part["text"].cast(pa.binary()):
                    words = text.as_py().split()
                    runs = document_runs(words)
                    kept = b" ".join(without_repeats(words, runs))
                    rows.append((len(words), [dict(zip(("start", "length", "period"), r)) for r in runs],
                                 sha256(kept).hexdigest(), kept.decode() if with_text else None))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *[pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), FIELDS)]],
                    ["doc_id", *[name for name, _ in FIELDS]])

    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
             "collapsed_sha256 string, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the longest of them (the first of these, the shortest period), and digests."""
    found = find_runs(docs, with_text=False)
    top = F.element_at(F.sort_array(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    return found.withColumn("top", F.when(F.size("runs") > 0, top)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("top.start").alias("start"),
        (-F.col("top.shorter")).alias("length"), F.col("top.period").alias("period"),
        F.floor(-1000 * F.col("top.shorter") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), "collapsed_sha256")
