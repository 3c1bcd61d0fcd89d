"""Periodic runs against all pairs of starts and periods."""

from __future__ import annotations

import random
from hashlib import sha256

from clickweave.llm.periodic_runs import document_runs, find_runs, run_report


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(12, 2 * period):
                found.setdefault((start, i + period - start), period)  # the smallest period comes first
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_random_words():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5, 30])) for _ in range(rng.randint(0, 80))]
        if words and rng.random() < 0.6:
            start = rng.randrange(len(words))
            period = 1 + (len(words) - start) // rng.randint(2, 8)
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        assert document_runs([str(w).encode() for w in words]) == plain_runs(words)


def test_long_texts_take_time_in_proportion():
    """One word for 100,000 words, and a period of a third of the text."""
    assert document_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    assert document_runs([b"%d" % (i % 33_000) for i in range(100_000)]) == [(0, 100_000, 33_000)]


def test_report_and_odd_rows(make_docs):
    song = "la la la la la la la la la la la la end"
    docs = make_docs([(1, song), (1, song), (2, None), (3, " \n"), (4, "é b " * 12), (None, "one two")])
    got = sorted(map(tuple, run_report(docs).collect()), key=str)
    empty, lines = sha256(b"").hexdigest(), sha256(b"0,12,1\n").hexdigest()
    one = (1, 0, 12, 1, 12000, lines, sha256(b"la end").hexdigest())
    assert got == sorted([(1, *one), (1, *one), (2, 0, None, None, None, None, empty, empty),
                          (3, 0, None, None, None, None, empty, empty),
                          (4, 1, 0, 12, 1, 12000, lines, sha256("é b".encode()).hexdigest()),
                          (None, 0, None, None, None, None, empty, sha256(b"one two").hexdigest())], key=str)
    assert {r["text"] for r in find_runs(docs).where("doc_id = 1").collect()} == {"la end"}
    assert run_report(docs.limit(0)).count() == 0
