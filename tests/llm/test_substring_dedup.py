"""Removed byte ranges against a plain count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from clickweave.llm import substring_dedup
from clickweave.sources.tables import read_table


def by_hand(pairs):
    texts = [(i, (t or "").encode()) for i, t in pairs]
    seen = Counter(hash(t[p:p + 200]) for _, t in texts for p in range(len(t) - 199))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - 199):
            if seen[hash(t[p:p + 200])] > 1:
                gone[p:p + 200] = True
        spans = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def results(df):
    return sorted(((r["doc_id"], r["n_bytes"], r["n_bytes"] - len(r["kept"]), len(r["spans"]) // 2,
                    hashlib.sha256(r["kept"]).hexdigest()) for r in df.collect()), key=str)


@pytest.fixture
def pairs():
    """Made-up texts that share passages around the length limit, copies, and repeated parts."""
    dice = random.Random(3)
    new = lambda n: "".join(dice.choices("abcdeé fghij", k=n))
    passages = [new(190), new(250), new(700)]
    made = [(i, new(150) + dice.choice(passages) + new(90) + dice.choice(passages)[:230] + new(40)) for i in range(60)]
    exact = "".join(dice.choices("klmno", k=199))
    made += [(60, "1" + exact + "2"), (61, "3" + exact + "4"), (62, "5" + exact + "2")]
    copy = new(900)
    made += [(i, copy[:i * 7 % 800] + "#" + copy[i * 7 % 800:]) for i in range(70, 100)]
    return made + [(100, None), (101, ""), (102, "x" * 200), (103, "x" * 201), (104, "ab " * 500), (105, copy),
                   (None, new(300)), (106, "same row " + passages[2]), (106, "same row " + passages[2]),
                   (107, new(3000) + copy)]


@pytest.mark.parametrize("many, buffer", [(2000, 1 << 20), (3, 1500)])
def test_repeated_passages(make_docs, pairs, monkeypatch, many, buffer):
    monkeypatch.setattr(substring_dedup, "MANY", many)
    monkeypatch.setattr(substring_dedup, "BUFFER", buffer)
    assert results(substring_dedup.without_repeats(make_docs(pairs))) == by_hand(pairs)


def test_table(spark, make_docs, sf0001):
    pairs = [tuple(r) for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    got = substring_dedup.substring_dedup_job(spark, sf0001).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(pairs)
    assert substring_dedup.without_repeats(make_docs([])).count() == 0


def test_segments_cover_every_window_once(pairs):
    texts = [t.encode() for _, t in pairs if t]
    own, start, _, reach, _, _ = substring_dedup.segments(texts)
    windows = Counter((o, s + k) for o, s, n in zip(own, start, reach) for k in range(n - 199))
    assert windows == Counter((i, p) for i, t in enumerate(texts) for p in range(len(t) - 199))
