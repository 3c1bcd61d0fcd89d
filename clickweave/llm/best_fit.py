"""Best-fit packing of whole documents into training sequences, by exact complements.

Which documents share a sequence depends on their lengths alone, and a length
is at most 2048. So the packing is planned on the number of pieces of every
length: a table of at most 2048 rows, however large the corpus.

1. Every document becomes one piece, or several when it is longer than a sequence.
2. For each length, the planner looks for one, two or three other lengths that
   fill the rest of the sequence exactly. It uses such a combination as often as
   the counts allow. What finds no exact complement is packed by best fit.
3. The plan says which places of which sequences hold pieces of each length.
   Pieces of one length are numbered across all tasks, and the n-th piece takes
   the n-th such place.

Nothing but counts reaches the driver, and no task holds more than its own pieces.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.llm.packing import encoding
from clickweave.llm.tables import documents, written

SEQUENCE = 2048
END_OF_DOCUMENT = 0

PIECES = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
          ("ids_crc32", pa.int64()), ("nth", pa.int64())]
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, nth bigint"


def cut(length: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full sequences, after a first piece with what is over."""
    first = length % SEQUENCE or min(length, SEQUENCE)
    return [(0, first)] + [(at, SEQUENCE) for at in range(first, length, SEQUENCE)]


class Stock:
    """How many pieces of each length are left, with an index of the sums of two of them."""

    def __init__(self, counts: dict[int, int]):
        self.left = np.zeros(SEQUENCE + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.pairs = None  # by sum: whether two available lengths have it

    def take(self, lengths: tuple[int, ...]) -> int:
        """Uses a combination as often as the counts allow; returns how often."""
        uses = Counter(lengths)
        times = min(int(self.left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            self.left[length] -= times * n
            if self.left[length] < 2:
                self.pairs = None
        return times

    def pair(self, total: int) -> tuple[int, int] | None:
        """Two available lengths with this sum, the longer one as long as possible."""
        if total < 2:
            return None
        low = np.arange(1, total // 2 + 1)
        both = (self.left[low] > 0) & (self.left[total - low] > (low * 2 == total))
        at = int(both.argmax()) + 1
        return (total - at, at) if both[at - 1] else None

    def triple(self, total: int) -> tuple[int, int, int] | None:
        """Three available lengths with this sum, one of them as long as possible."""
        if self.pairs is None:
            has = (self.left > 0).astype(np.float64)
            size = 4 * SEQUENCE
            self.pairs = np.fft.irfft(np.fft.rfft(has, size) ** 2, size)[:SEQUENCE + 1] > 0.5
        longest = np.arange(total - 2, 0, -1)
        for a in longest[(self.left[longest] > 0) & self.pairs[total - longest]].tolist():
            self.left[a] -= 1
            rest = self.pair(total - a)
            self.left[a] += 1
            if rest:
                return (a, *rest)
        return None

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that fill ``gap`` exactly."""
        if gap == 0:
            return ()
        if self.left[gap]:
            return (gap,)
        return self.pair(gap) or self.triple(gap)


def plan(counts: dict[int, int]) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in them, how many such sequences), for pieces of the given counts."""
    stock, sequences = Stock(counts), []
    for length in range(SEQUENCE, 0, -1):
        while stock.left[length]:
            stock.left[length] -= 1  # the piece itself can't fill its own gap
            others = stock.complement(SEQUENCE - length)
            stock.left[length] += 1
            if others is None:
                break
            sequences.append(((length, *others), stock.take((length, *others))))
    for length in range(SEQUENCE, 0, -1):
        while stock.left[length]:
            lengths, gap = [], SEQUENCE
            best = length
            while best:
                lengths.append(best)
                stock.left[best] -= 1
                gap -= best
                fitting = np.flatnonzero(stock.left[1:gap + 1])
                best = int(fitting[-1]) + 1 if len(fitting) else 0
            np.add.at(stock.left, lengths, 1)
            sequences.append((tuple(lengths), stock.take(tuple(lengths))))
    return sequences


def places(sequences: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length, rows (first number, sequence, offset): from that number on, pieces take these places.

    The piece after the first one takes the same offset of the next sequence, and so on.
    """
    rows: dict[int, list[tuple[int, int, int]]] = {}
    used: Counter[int] = Counter()
    sequence = 0
    for lengths, times in sequences:
        offset = 0
        for length in lengths:
            rows.setdefault(length, []).append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def pieces(docs: DataFrame, rank_path: str) -> DataFrame:
    """Every document's pieces; ``nth`` numbers those of one length within a task."""
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks.value).encode_ordinary
        seen: Counter[int] = Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = array("I", encode(text.as_py() or "")).tobytes() + end
                for i, (start, length) in enumerate(cut(len(ids) // 4)):
                    rows.append((doc_id, i, start, length, crc32(ids[4 * start:4 * (start + length)]), seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), PIECES)], [name for name, _ in PIECES]
            ) if rows else pa.RecordBatch.from_pylist([], pa.schema(PIECES))

    return (docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECE_SCHEMA)
            .withColumn("task", F.spark_partition_id()))


def pack_whole(docs: DataFrame, rank_path: str) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset of every piece of ``docs``.

    A document is its token ids and one END_OF_DOCUMENT, so null and empty
    texts are one token long. Only documents longer than a sequence are cut.
    Repeated rows are packed one by one; other columns are ignored; an empty
    table gives no pieces.
    """
    cut_up = written(pieces(docs, rank_path), "pieces")
    per_task = cut_up.groupBy("task", "length").agg(F.count("*").alias("n"))
    # One row per length, so at most SEQUENCE rows.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    spots = cut_up.sparkSession.sparkContext.broadcast(places(plan(counts)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "number"))
            sequence, offset = np.empty_like(length), np.empty_like(length)
            for value in np.unique(length).tolist():
                own, spot = length == value, spots.value[value]
                row = spot[np.searchsorted(spot[:, 0], number[own], "right") - 1]
                sequence[own] = row[:, 1] + number[own] - row[:, 0]
                offset[own] = row[:, 2]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    return (cut_up.join(before, ["task", "length"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))
            .mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                               "sequence_id bigint, offset bigint"))


def best_fit_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in as few sequences of at most 2048 tokens as whole documents allow."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_whole(documents(spark, data_dir), path)
