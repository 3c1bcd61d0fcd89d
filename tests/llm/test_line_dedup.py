"""Line removal against a plain Python version, with many partitions and common lines."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from clickweave.llm import line_dedup
from clickweave.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(pairs):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    rank = lambda i: -(2**63) if i is None else i
    holders = defaultdict(set)
    for i, text in pairs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(rank(i))
    out = []
    for i, text in pairs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == rank(i)]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture
def pairs():
    common, accents = "A very common line that nearly every document has", "É" * 39 + "x"
    made = [(i, f"own line {i} " * 5 + f"\n  {common.upper() if i % 2 else common}\t\n{accents}\nshort") for i in range(300)]
    made += [(i, "\n".join([f"a line shared by few documents, number {i // 4}"] * 3)) for i in range(300, 340)]
    made += [(i, "\n".join([f"a line shared by five documents, number {i // 5}"] * 3)) for i in range(340, 380)]
    return made + [(400, None), (401, ""), (402, "\n\n"), (None, common), (403, common), (403, common),
                   (403, common + "\nmore"), (404, "É" * 38 + "x"), (405, common + "\n" * 20_000 + common)]


def digests(spark, docs):
    rows = line_dedup.without_repeated_lines(docs).collect()
    return sorted(((r["row"]["doc_id"], (r["row"]["text"] or "").count("\n") + 1, r["n_dropped"],
                    hashlib.sha256(r["kept_text"].encode()).hexdigest()) for r in rows), key=str)


@pytest.mark.parametrize("partitions", [1, 40])
def test_lines_of_many_documents(spark, make_docs, pairs, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert digests(spark, make_docs(pairs)) == by_hand(pairs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_table_and_empty_table(spark, make_docs, sf0001):
    pairs = [tuple(r) for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, line_dedup.line_dedup_job(spark, sf0001).collect()), key=str) == by_hand(pairs)
    assert line_dedup.without_repeated_lines(make_docs([])).count() == 0


def test_cleaned_documents_keep_their_columns(make_docs, pairs):
    docs = make_docs(pairs)
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(pairs)
    assert all(r["n_chars"] == len(r["text"]) for r in cleaned.collect())
