"""Best-fit packing: every token in one place, and as few sequences as the lengths allow."""

from __future__ import annotations

import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickweave.llm.best_fit import SEQUENCE, cut, pack_whole, plan


def fewest(lengths: list[int]) -> int:
    """The least number of sequences for a few pieces, by trying all places."""
    best = len(lengths)

    def go(i: int, gaps: list[int]) -> None:
        nonlocal best
        if len(gaps) >= best:
            return
        if i == len(lengths):
            best = len(gaps)
            return
        for at in {gap: k for k, gap in enumerate(gaps) if gap >= lengths[i]}.values():
            go(i + 1, gaps[:at] + [gaps[at] - lengths[i]] + gaps[at + 1:])
        go(i + 1, gaps + [SEQUENCE - lengths[i]])

    go(0, [])
    return best


def checked_plan(counts: Counter) -> int:
    """The number of sequences, after a check that each piece has one place in a sequence it fits."""
    used = Counter()
    sequences = plan(counts)
    for lengths, times in sequences:
        assert sum(lengths) <= SEQUENCE and times > 0
        for length in lengths:
            used[length] += times
    assert used == counts
    return sum(times for _, times in sequences)


def test_few_pieces_need_hardly_more_than_the_fewest():
    rng = random.Random(1)
    more = 0
    for _ in range(150):
        lengths = sorted((rng.randint(1, SEQUENCE) if rng.random() < 0.5 else rng.choice([512, 683, 1024])
                          for _ in range(rng.randint(1, 8))), reverse=True)
        more += checked_plan(Counter(lengths)) - fewest(lengths)
    assert more <= 5


@pytest.mark.parametrize("draw,slack", [
    (lambda rng: min(SEQUENCE, int(rng.lognormvariate(5.5, 1.2)) + 1), 1.001),
    (lambda rng: rng.choice([1500, 3, 545]), 1.4),  # a third of all pieces has one length
])
def test_many_pieces_fill_their_sequences(draw, slack):
    rng = random.Random(2)
    counts = Counter(draw(rng) for _ in range(200_000))
    assert checked_plan(counts) <= slack * sum(k * n for k, n in counts.items()) / SEQUENCE + 1


def test_only_longer_documents_are_cut():
    assert [cut(n) for n in (1, 2048, 2049, 4096)] == [[(0, 1)], [(0, 2048)], [(0, 1), (1, 2048)], [(0, 2048), (2048, 2048)]]


def test_every_token_has_one_place(make_docs):
    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(4)
    texts = [None, "", "", "same text", "same text", "ü <|endoftext|> \n\n"] + [
        " ".join(rng.choices(["word", "größe", "12", "\n", "!"], k=rng.choice([3, 400, 1500, 6000]))) for _ in range(40)]
    docs = make_docs(list(enumerate(texts))).repartition(5)
    rows = pack_whole(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    sequences, own = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        own.setdefault(r["doc_id"], []).append(r)
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for n, r in enumerate(own[doc_id]):
            assert (r["piece"], r["start"]) == (n, at)
            assert r["ids_crc32"] == crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids) and len(own[doc_id]) == -(-len(ids) // SEQUENCE)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= SEQUENCE
    assert pack_whole(docs.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
