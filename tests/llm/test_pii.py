"""Personal data against the plain patterns. All numbers and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweave.llm import pii
from clickweave.sources.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def by_hand(text):
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if passes(kind, m[0])]


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("a@.-1259 +()é\n"), max_size=60) | st.from_regex(PATTERNS["card"])
       | st.lists(st.sampled_from(["4111 1111 1111 1111", "a.b@c.de", "@", "1.2.3.4", ".", " ", "+1 (437) 555-0689", "0"]))
       .map("".join))
def test_patterns(text):
    assert pii.base_spans(text) == by_hand(text)


def test_table(spark, sf001):
    texts = dict(map(tuple, read_table(spark, sf001, "documents").select("doc_id", "text").collect()))
    for r in pii.pii_job(spark, sf001).collect():
        base = by_hand(texts[r["doc_id"]])
        joined = [f"{k}:{a}:{b}" for k, a, b in base]
        assert r["base_sha256"] == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in pii.KINDS] == [sum(x[0] == k for x in base) for k in pii.KINDS]
        assert set(joined) <= set(r["spans"].split(",")) | {""}


def test_distant_mentions_are_labelled_alike(spark, sf001):
    weights = pii.learn(read_table(spark, sf001, "documents"))
    text = "Call +1 (437) 555-0689 now. " + "Some words in between. " * 50 + "Ask at (437) 555-0689, room 12, in 2017."
    added = pii.added_spans(text, pii.base_spans(text), weights)
    assert [(k, text[a:b]) for k, a, b in added] == [("phone", "(437) 555-0689")]
    clean = "Room 12 of 2017 has 4.0 stars and 1,250 visitors."
    assert pii.added_spans(clean, pii.base_spans(clean), weights) == []


def test_evidence_reaches_every_mention():
    weights = pii.Weights(np.zeros((0, 15)), np.zeros((0, 2, 5)), np.zeros(0, int))  # only links tell labels
    weights.links[:] = 0, 6
    text = "Call +14375550689 now. " + "Some words, then 5550689 again. " * 80
    chance = pii.marginals(pii.Field(text, pii.base_spans(text)), weights)
    assert (chance[:, pii.KINDS.index("phone") + 1] > 0.95).all()


@pytest.mark.parametrize("text, loose", [
    ("a@b.co 5550 x 12 x 5550 77", 0.001),  # links form a tree, so messages are exact
    ("a@b.co 5550 12 5550 77", 0.1),        # and a loop
])
def test_probabilities_of_small_texts(text, loose):
    """Against the sum over all labellings of the text."""
    weights = pii.Weights(np.zeros((0, 15)), np.zeros((0, 2, 5)), np.zeros(0, int))
    weights.tokens = np.random.default_rng(8).normal(0, 0.7, weights.tokens.shape)
    weights.links[:] = 0.6, 1.1
    field = pii.Field(text, pii.base_spans(text))
    own = field.features @ weights.tokens
    total = np.zeros_like(own)
    for labels in itertools.product(range(own.shape[1]), repeat=len(own)):
        labels = np.array(labels)
        if (labels == field.labels)[field.fixed].all():
            alike = labels[field.links[:, 0]] == labels[field.links[:, 1]]
            score = own[np.arange(len(own)), labels].sum() + weights.links[field.links[:, 2]][alike].sum()
            total[np.arange(len(own)), labels] += np.exp(score)
    exact = total / total.sum(axis=1, keepdims=True)
    assert np.abs(pii.marginals(field, weights) - exact).max() < loose


def test_numbers_that_fail_the_check_digit_are_no_cards():
    weights = pii.Weights(np.zeros((0, 15)), np.zeros((0, 2, 5)), np.zeros(0, int))
    weights.links[:] = 0, 9
    text = "Paid with 4111111111111111, not 5111111111111111, card 1111111."
    added = pii.added_spans(text, pii.base_spans(text), weights)
    assert [(k, text[a:b]) for k, a, b in added] == [("card", "1111111")]


def test_odd_rows_and_redaction(make_docs):
    long = "9" * 200_000 + " " + "a" * 200_000 + "@"
    docs = make_docs([(1, None), (2, ""), (3, "mail a@b.co, ip 10.0.0.1!"), (3, "mail a@b.co, ip 10.0.0.1!"),
                      (None, "x@y.zz"), (4, long), (5, "+4111111111111111")])
    found = {r["doc_id"]: r["spans"] for r in pii.find(docs).collect()}
    assert found == {1: "", 2: "", 3: "email:5:11,ip:16:24", None: "email:0:6", 4: "", 5: "card:1:17"}
    clean = pii.redact(docs)
    assert clean.columns == docs.columns
    texts = [r["text"] for r in clean.collect()]
    assert texts == [None, "", *["mail [EMAIL], ip [IP]!"] * 2, "[EMAIL]", long, "+[CARD]"]
    assert pii.find(make_docs([])).count() == 0 and pii.redact(make_docs([])).count() == 0
