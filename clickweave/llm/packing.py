"""Packing of tokenized documents into training sequences, by context-size tiers.

A document first gives full windows. What is left of it goes to the smallest
tier that holds it (2048, 1024, 512 or 256 tokens). Long windows are filled
from the shorter tiers, the best fit first, and the last gap with a cut piece,
so windows are full. Full windows are then dealt to step groups whose
attention costs are balanced.

Every task packs the documents it reads, in buffers of bounded size, so
nothing is shuffled and no id leaves its task. Only the last few tokens of a
task can leave a short sequence; those are cut at powers of two and need no
padding either.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.byte_bpe import PIECES, ranks_of
from clickweave.llm.tables import documents

WINDOW = 2048
TIERS = (256, 512, 1024, 2048)
END_OF_DOCUMENT = 1
BUFFER_TOKENS = 2_000_000  # packed at a time by a task
STEP_SEQUENCES = 16        # sequences of a step group

FIELDS = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
          ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
          ("tier", pa.int64()), ("step_group", pa.int64())]
SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, " \
         "sequence_id bigint, offset bigint, tier bigint, step_group bigint"


@lru_cache(maxsize=2)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks_of(rank_file), special_tokens={})


class Piece:
    """A run of one document's ids, packed as little-endian 32-bit numbers."""

    __slots__ = ("doc_id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id, start: int, ids: bytes, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids and the rest."""
        return (Piece(self.doc_id, self.start, self.ids[:4 * length], self.doc_tokens),
                Piece(self.doc_id, self.start + length, self.ids[4 * length:], self.doc_tokens))


def windows_of(piece: Piece) -> tuple[list[list[Piece]], Piece | None]:
    """The full windows of a document, and what is left of it."""
    full = []
    while len(piece) >= WINDOW:
        head, piece = piece.cut(WINDOW)
        full.append([head])
    return full, piece if len(piece) else None


def fill(rests: list[Piece]) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows from the rests of documents, and pieces too few to fill another.

    The longest rest opens a window. The longest one that fits its gap follows,
    until none fits; then the shortest is cut to close the gap.
    """
    tiers: dict[int, list[Piece]] = {t: [] for t in TIERS}
    for piece in rests:
        tiers[next(t for t in TIERS if len(piece) <= t)].append(piece)
    for members in tiers.values():
        members.sort(key=len)
    left, full = sum(map(len, rests)), []

    def take(gap: int) -> Piece | None:
        for tier in reversed(TIERS):
            at = bisect_right(tiers[tier], gap, key=len)
            if at:
                return tiers[tier].pop(at - 1)
        return None

    while left >= WINDOW:
        window, gap = [], WINDOW
        while gap:
            piece = take(gap)
            if piece is None:
                source = next(members for members in tiers.values() if members)
                piece, rest = source.pop(0).cut(gap)
                home = tiers[next(t for t in TIERS if len(rest) <= t)]
                home.insert(bisect_right(home, len(rest), key=len), rest)
            window.append(piece)
            gap -= len(piece)
        full.append(window)
        left -= WINDOW
    return full, [p for members in tiers.values() for p in members]


def close(rests: list[Piece]) -> list[list[Piece]]:
    """The last pieces, fewer than a window, as sequences of power-of-two lengths."""
    left, short = sum(map(len, rests)), []
    while left:
        size = 1 << (left.bit_length() - 1)
        sequence, gap = [], size
        while gap:
            piece = rests.pop()
            if len(piece) > gap:
                piece, rest = piece.cut(gap)
                rests.append(rest)
            sequence.append(piece)
            gap -= len(piece)
        short.append(sequence)
        left -= size
    return short


def balanced(full: list[list[Piece]]) -> list[list[Piece]]:
    """Windows in an order whose consecutive step groups have like attention costs.

    The cost of a window is the sum of its squared piece lengths. Windows are
    dealt by falling cost to the groups, forth and back.
    """
    groups = [[] for _ in range(-(-len(full) // STEP_SEQUENCES))]
    full = sorted(full, key=lambda w: -sum(len(p) ** 2 for p in w))
    for i, window in enumerate(full):
        turn, at = divmod(i, len(groups))
        groups[at if turn % 2 == 0 else -1 - at].append(window)
    return [w for group in groups for w in group]


def pack(docs: DataFrame, rank_path: str) -> DataFrame:
    """One row per piece: where each run of a document's ids lies.

    Every document is its ids followed by one END_OF_DOCUMENT, so null and
    empty texts are one token. ``sequence_id`` names a sequence across all
    tasks. Repeated rows are packed one by one; other columns are ignored; an
    empty table gives no pieces.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks.value).encode_ordinary
        first_id = TaskContext.get().partitionId() << 33
        done = 0
        full: list[list[Piece]] = []
        rests: list[Piece] = []

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal done
            out = []
            for i, sequence in enumerate(sequences, done):
                tier = next(t for t in TIERS if sum(map(len, sequence)) <= t)
                offset = 0
                for p in sequence:
                    out.append((p.doc_id, p.start, len(p), crc32(p.ids), p.doc_tokens, first_id + i, offset,
                                tier, first_id + i // STEP_SEQUENCES))
                    offset += len(p)
            done += len(sequences)
            columns = list(zip(*out)) or [()] * len(FIELDS)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, (_, kind) in zip(columns, FIELDS)], [name for name, _ in FIELDS])

        held = 0
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for doc_id, text in zip(ids, batch["text"]):
                packed = array("I", encode(text.as_py() or "")).tobytes() + end
                own, rest = windows_of(Piece(doc_id, 0, packed, len(packed) // 4))
                full += own
                if rest:
                    rests.append(rest)
                held += len(packed) // 4
                if held >= BUFFER_TOKENS:
                    more, rests = fill(rests)
                    yield rows(balanced(full + more))
                    full, held = [], 0
        more, rests = fill(rests)
        yield rows(balanced(full + more) + close(rests))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCHEMA)


def packing_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into windows of 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(documents(spark, data_dir), path)
