"""Similarity classes and link counts against all pairs compared in plain Python."""

from __future__ import annotations

import random

import pytest

from clickweave.llm import ngram_join
from clickweave.llm.components import components
from clickweave.sources.tables import read_table


def by_hand(pairs):
    sets = []
    for _, text in pairs:
        words = (text or "").encode().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {()})
    n, links, root = len(pairs), [0] * len(pairs), list(range(len(pairs)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in range(n):
        for j in range(i):
            if min(len(sets[i]), len(sets[j])) < 0.8 * max(len(sets[i]), len(sets[j])):
                continue
            both = len(sets[i] & sets[j])
            if both >= 0.8 * (len(sets[i]) + len(sets[j]) - both):
                links[i] += 1
                links[j] += 1
                root[top(i)] = top(j)
    key = lambda i: (i is None, i or 0)
    first = {}
    for i, (doc_id, _) in enumerate(pairs):
        first[top(i)] = min(first.get(top(i), doc_id), doc_id, key=key)
    return sorted(((d, first[top(i)], links[i]) for i, (d, _) in enumerate(pairs)), key=str)


def results(df):
    return sorted(((r["doc_id"], r["class_id"], r["n_links"]) for r in df.collect()), key=str)


@pytest.fixture
def pairs():
    """Made-up texts: copies with a few changed words, so that some pairs reach the threshold."""
    dice = random.Random(7)
    made = []
    for group in range(6):
        base = [f"w{dice.randrange(500)}" for _ in range(200)]
        for _ in range(3 + 12 * (group == 0)):
            words = [f"x{dice.random()}" if dice.random() < 0.012 else w for w in base]
            made.append((len(made), " ".join(words)))
    return made + [(100, None), (101, ""), (102, " \n"), (103, "one two"), (104, "one\ttwo"), (105, "two one"),
                   (None, "one two"), (7, made[7][1]), (7, made[7][1]), (7, "other text under the same id"),
                   (106, "again " * 50_000), (107, "again " * 40)]


@pytest.mark.parametrize("block", [1000, 4])
def test_classes_and_links(make_docs, pairs, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    assert results(ngram_join.similarity_classes(make_docs(pairs))) == by_hand(pairs)


def test_table(spark, sf0001):
    pairs = [tuple(r) for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    assert results(ngram_join.ngram_join_job(spark, sf0001)) == by_hand(pairs)


def test_one_document_of_each_class_stays(make_docs, pairs):
    docs = make_docs(pairs)
    kept = ngram_join.one_of_each_class(docs)
    assert kept.columns == docs.columns
    classes = {c for _, c, _ in by_hand(pairs)}
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted(classes, key=str)
    assert ngram_join.one_of_each_class(make_docs([])).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)} | {300: 300, 301: 300}
