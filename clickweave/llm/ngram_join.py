"""Similarity join of documents on their word 5-grams, with Bayesian pruning.

Documents of at least 0.8 Jaccard similarity are linked, and linked documents
form a class. Texts with equal words are one node of the join from the start.

1. MinHash bands find nodes that may be similar. Nodes that share a band are
   connected, which puts every possible pair into one candidate group.
2. Inside a group, MinHash values are compared a few at a time. A pair is
   dropped as soon as the posterior probability that it reaches the threshold
   falls below a small tolerance. The remaining pairs are verified exactly.
3. Links are counted where they are found. Only the counts and one edge per
   node leave a task, never the pairs. Large groups are compared in blocks, so
   a task holds at most two blocks of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.components import components
from clickweave.llm.tables import SPACE_RUN, documents, text_or_empty, written

SHINGLE = 5
THRESHOLD = 0.8
# A pair at the threshold shares none of the bands with probability
# (1 - 0.8^5)^30 = 7e-6, and more similar pairs with less.
BANDS, BAND_ROWS = 30, 5
HASHES = BANDS * BAND_ROWS
STEP = 10           # MinHash values compared at a time
TOLERANCE = 1e-6    # posterior probability below which a pair is dropped
BLOCK = 1000        # nodes of a group held side by side
BLOCK_CHARS = 32_000_000  # and their characters
FILTER_BITS = 1 << 24

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 2**63, HASHES, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_WEIGHTS = _RANDOM.integers(1, 2**63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """64-bit hashes of words, kept for the most recent vocabulary."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def shingles(text: str) -> np.ndarray:
    """Distinct hashes of a text's runs of five words; a shorter text has one run."""
    words = text.encode().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - SHINGLE + 1)
    mixed = np.zeros(runs, np.uint64)
    for i, weight in enumerate(_WEIGHTS[:len(words)]):
        mixed += hashes[i:i + runs] * weight
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * _WEIGHTS[0])


def min_hashes(own: np.ndarray) -> np.ndarray:
    """The signature of a set of shingles, in slices so that long texts need little memory."""
    return np.min([(own[i:i + 4096] * _FACTORS >> np.uint64(32)).min(axis=1)
                   for i in range(0, len(own), 4096)], axis=0).astype(np.uint32)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = []
        for text in batch["text"]:
            own = shingles(text.as_py())
            if len(own):
                bands = min_hashes(own).reshape(BANDS, BAND_ROWS)
                keys.append([xxhash.xxh64_intdigest(band.tobytes(), i) - 2**63 for i, band in enumerate(bands)])
            else:
                keys.append([])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["node"], batch["chars"], pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "node", "chars", "bands"])


def node() -> Column:
    """Names the words of a text, whatever white space is between them."""
    return F.unhex(F.md5(F.btrim(F.regexp_replace(text_or_empty(), SPACE_RUN, " "))))


@lru_cache(maxsize=1)
def least_matches() -> np.ndarray:
    """Fewest equal MinHash values, of the first n compared, with which a pair goes on.

    With a uniform prior, m equal values of n leave a similarity of at least t
    the posterior probability that n + 1 draws of chance t succeed at most m
    times.
    """
    needed = np.zeros(HASHES + 1, int)
    for n in range(STEP, HASHES + 1, STEP):
        chance = 0.0
        for m in range(n + 1):
            chance += comb(n + 1, m) * THRESHOLD**m * (1 - THRESHOLD)**(n + 1 - m)
            if chance >= TOLERANCE:
                needed[n] = m
                break
    return needed


def similar_pairs(texts: list[str], blocks: list[int]) -> Iterator[tuple[int, int]]:
    """Index pairs of similar texts: all of them within one block, else those across two."""
    sets = [shingles(t) for t in texts]
    signatures = np.array([min_hashes(s) for s in sets])
    sizes, block = np.array([len(s) for s in sets]), np.array(blocks)
    exact = [None] * len(texts)
    across = block.min() != block.max()
    for i in range(len(texts) - 1):
        rest = np.arange(i + 1, len(texts))
        near = np.minimum(sizes[rest], sizes[i]) >= THRESHOLD * np.maximum(sizes[rest], sizes[i])
        rest = rest[near & (block[rest] != block[i])] if across else rest[near]
        matches = np.zeros(len(rest), int)
        for n in range(0, HASHES, STEP):
            if not len(rest):
                break
            matches += (signatures[rest, n:n + STEP] == signatures[i, n:n + STEP]).sum(axis=1)
            go_on = matches >= least_matches()[n + STEP]
            rest, matches = rest[go_on], matches[go_on]
        for j in rest.tolist():
            for k in (i, j):
                if exact[k] is None:
                    exact[k] = set(sets[k].tolist())
            both = len(exact[i] & exact[j])
            if both >= THRESHOLD * (len(exact[i]) + len(exact[j]) - both):
                yield i, j


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by group and pair of blocks, to each linked node's count and a neighbour class."""
    def rows():
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                yield from batch.slice(i, 256).to_pylist()

    for _, group in groupby(rows(), lambda r: (r["root"], r["left"], r["right"])):
        own = list(group)
        links, root = [0] * len(own), list(range(len(own)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i, j in similar_pairs([r["text"] for r in own], [r["block"] for r in own]):
            links[i] += own[j]["copies"]
            links[j] += own[i]["copies"]
            root[top(i)] = top(j)
        found = [i for i, n in enumerate(links) if n]
        yield pa.RecordBatch.from_arrays(
            [pa.array([own[i]["node"] for i in found], pa.binary()),
             pa.array([own[top(i)]["node"] for i in found], pa.binary()),
             pa.array([links[i] for i in found], pa.int64())], ["a", "b", "links"])


def likely_among(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """All rows whose ``keys`` occur in ``wanted``, and few others.

    A Bloom filter of fixed size, as a table of 64-bit words: at most
    FILTER_BITS / 64 rows, so it can always be broadcast. When it fills up,
    more rows pass than needed, but none is lost.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    word, mask = F.shiftright("bit", 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit") % 64)
    words = wanted.select(bit.alias("bit")).groupBy(word.alias("word")).agg(F.bit_or(mask).alias("mask"))
    return (rows.withColumn("bit", bit).withColumn("word", word).join(F.broadcast(words), "word")
            .where(F.col("mask").bitwiseAND(mask) != 0).select(*rows.columns))


def similarity_classes(docs: DataFrame) -> DataFrame:
    """doc_id, node, root, class_id and n_links of every row of ``docs``.

    ``n_links`` is the number of other rows with a similarity of at least
    THRESHOLD, copies included, and ``class_id`` the smallest doc_id that is
    connected through links; ``node`` and ``root`` name its text and its class. Texts with the same words are copies; so are null
    texts and those without words. A null doc_id comes after all others.
    Other columns are ignored; an empty table gives an empty result.
    """
    keyed = written(
        docs.select(F.col("doc_id").cast("bigint"), node().alias("node"), text_or_empty().alias("text"),
                    F.length(text_or_empty()).cast("bigint").alias("chars"))
        .mapInArrow(_band_keys, "doc_id bigint, node binary, chars bigint, bands array<bigint>"), "bands")
    copies = keyed.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"),
                                       F.max("chars").alias("chars"))

    # Short ids suffice here: two nodes that share one only share a candidate group.
    short_id = F.xxhash64("node").alias("b")
    bands = keyed.select(short_id, F.explode("bands").alias("band"))
    shared = (bands.groupBy("band").agg(F.min("b").alias("a"), F.max("b").alias("last"))
              .where("a != last").select("band", "a"))
    groups = components(bands.join(shared, "band").select("a", "b")).withColumnRenamed("node", "b")
    candidates = written(groups.join(copies.select("*", short_id), "b").drop("b"), "candidates")

    sizes = candidates.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("chars") / BLOCK_CHARS), F.lit(1)).cast("int").alias("blocks"))
    placed = (candidates.join(sizes, "root")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    # One row of each candidate text has to move; nearly all others stay where they are.
    rows = docs.select(F.col("doc_id").cast("bigint").alias("first_id"), text_or_empty().alias("text"))
    texts = (likely_among(rows, candidates, ["first_id"]).withColumn("node", node())
             .join(placed.withColumnRenamed("first_id", "id"), "node")
             .where(F.col("first_id").eqNullSafe(F.col("id")))
             .groupBy("node", "root", "block", "blocks", "copies").agg(F.first("text").alias("text")))
    # Each node meets every block of its group once; one block alone meets itself.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = written(
        texts.withColumn("other", other)
        .select("root", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                "block", "node", "copies", "text")
        .repartition(parts, "root", "left", "right").sortWithinPartitions("root", "left", "right")
        .mapInArrow(_links, "a binary, b binary, links bigint"), "links")

    classes = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classed = (copies.drop("chars").join(classes, "node", "left").join(counts, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    ids = classed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return (keyed.select("doc_id", "node").join(classed.join(ids, "root"), "node")
            .select("doc_id", "node", "root", "class_id",
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their class, columns unchanged.

    Where several rows share that doc_id, one of them stays.
    """
    first = (similarity_classes(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
             .groupBy("root", "class_id").agg(F.min("node").alias("node")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), node().alias("node"))
    return (rows.join(first, "node").where(F.col("row.doc_id").eqNullSafe(F.col("class_id")))
            .groupBy("node", "class_id").agg(F.first("row").alias("row")).select("row.*"))


def ngram_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return similarity_classes(documents(spark, data_dir)).select("doc_id", "class_id", "n_links")
