"""Encoding, decoding and packing against the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickweave.llm import byte_bpe, packing
from clickweave.sources.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
ODD = ["", None, " ", "  a  b ", "a\n\nb \n c\r\n", "it's we'll I'M '", "x" * 30_000, "ab " * 9000 + " ",
       "日本語のテキスト、です。", "naïve　café x²³ ٣٤", "<|endoftext|> x", "a\x1cb \x85 c", "𐍈 👩‍👩‍👧 \U0001fae9",
       "՘a ꟎1 ⃁", "word.\nNext line. \nThird\tend\n"]


@pytest.fixture(scope="module")
def library():
    v = byte_bpe.vocabulary(open(RANKS, "rb").read())
    return tiktoken.Encoding("t", pat_str=byte_bpe.PIECES, mergeable_ranks=v.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab e'st1\n\t é日. ")) | st.text())
def test_any_text_encodes_as_the_library_does(text):
    v = byte_bpe.vocabulary(open(RANKS, "rb").read())
    library = tiktoken.Encoding("t", pat_str=byte_bpe.PIECES, mergeable_ranks=v.ranks, special_tokens={})
    text = text.encode("utf-8", "ignore").decode()
    assert np.frombuffer(v.cache.pack(text), np.int32).tolist() == library.encode_ordinary(text)


def test_encode_and_decode(spark, make_docs, sf0001, library):
    for docs in (make_docs(list(enumerate(ODD))), read_table(spark, sf0001, "documents")):
        texts = [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]
        got = {r["doc_id"]: r for r in byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()}
        for i, text in texts:
            assert got[i]["token_ids"] == library.encode_ordinary(text), text[:100]
            assert got[i]["decoded"] == text.encode()
    assert byte_bpe.encode(make_docs([]), RANKS).count() == 0


def test_encoding_digests(spark, sf0001, library):
    texts = dict(map(tuple, read_table(spark, sf0001, "documents").select("doc_id", "text").collect()))
    for r in byte_bpe.byte_bpe_job(spark, sf0001, FOLDER).collect():
        ids = library.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_packing(spark, make_docs, sf0001):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for docs in (make_docs(list(enumerate(ODD))), read_table(spark, sf0001, "documents")):
        ids = {r["doc_id"]: np.array(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1], "<u4")
               for r in docs.select("doc_id", "text").collect()}
        pieces, sequences = defaultdict(list), defaultdict(list)
        for r in packing.pack(docs, path).collect():
            pieces[r["doc_id"]].append(r)
            sequences[r["sequence_id"]].append(r)
        assert pieces.keys() == ids.keys()
        for i, own in pieces.items():
            at = 0
            for r in sorted(own, key=lambda r: r["start"]):
                assert r["start"] == at and r["doc_tokens"] == len(ids[i]) and r["length"] > 0
                assert r["ids_crc32"] == crc32(ids[i][at:at + r["length"]].tobytes())
                at += r["length"]
            assert at == len(ids[i])
        padding = 0
        for own in sequences.values():
            at = 0
            for r in sorted(own, key=lambda r: r["offset"]):
                assert r["offset"] == at
                at += r["length"]
            assert at <= 2048
            padding += 0 if at & (at - 1) == 0 else 2048 - at
        assert padding == 0
    assert packing.pack(make_docs([]), path).count() == 0


def test_windows_are_filled_and_groups_balanced():
    rests = [packing.Piece(i, 0, b"\0" * 4 * n, n) for i, n in enumerate([1, 5, 300, 700, 900, 1500, 2047] * 40)]
    full, left = packing.fill(list(rests))
    assert all(sum(map(len, w)) == 2048 for w in full) and sum(map(len, left)) < 2048
    assert sum(len(p) for w in full for p in w) + sum(map(len, left)) == sum(map(len, rests))
    order = packing.balanced(full)
    costs = [sum(len(p) ** 2 for w in order[i:i + 16] for p in w) for i in range(0, len(order) // 16 * 16, 16)]
    assert max(costs) < 1.3 * min(costs)
