"""Byte-level BPE encoding and decoding of whole texts from a rank file.

A piece's merges are found with a segment tree over its byte positions. A leaf
holds the rank of the pair that starts there, and the root the leftmost pair
of the lowest rank. A merge changes the leaves of its live neighbours only, so
a piece of n bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.tables import documents
from clickweave.llm.token_cache import Recent, TokenCache

# How a text is split into pieces, which are then merged separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")  # with a space before them, these are one piece
ROWS = 256  # documents whose ids are held at a time

NONE = 1 << 62
FAN_OUT = 32  # most words are shorter, so their tree has one level


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece. Every single byte must have a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    rank_of = ranks.get
    # Rank and position in one number: the minimum is the leftmost of the lowest rank.
    leaves = [NONE] * n
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            leaves[i] = rank * n + i
    # Each node of the tree holds the minimum of FAN_OUT nodes below it.
    levels = [leaves]
    while len(levels[-1]) > FAN_OUT:
        below = levels[-1]
        levels.append([min(below[i:i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    inner = list(zip(levels, levels[1:]))
    top = levels[-1]

    end_of = list(range(1, n + 1))  # by the start of a live token
    start_before = list(range(-1, n))
    while (best := min(top)) != NONE:
        left = best % n
        right = end_of[left]
        end = end_of[left] = end_of[right]
        start_before[end] = left
        before = start_before[left]
        # The pairs that start at these tokens have changed; the right one is gone.
        leaves[right] = NONE
        rank = rank_of(piece[left:end_of[end]]) if end < n else None
        leaves[left] = NONE if rank is None else rank * n + left
        if before >= 0:
            rank = rank_of(piece[before:end])
            leaves[before] = NONE if rank is None else rank * n + before
        if inner:
            for at in (right, left, before) if before >= 0 else (right, left):
                for below, above in inner:
                    at //= FAN_OUT
                    above[at] = min(below[at * FAN_OUT:(at + 1) * FAN_OUT])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end_of[i]]])
        i = end_of[i]
    return ids


class _StandIns(dict):
    """A character of the same class for each one beyond ASCII.

    Unicode versions differ in which code points are letters or numbers. The
    classes of the library that defines the encoding decide.
    """

    def __init__(self):
        super().__init__({i: i for i in range(128)})
        one_byte = {bytes([i]): i for i in range(256)}
        self.classes = [(stand_in, tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=one_byte,
                                                     special_tokens={}))
                        for pattern, stand_in in ((r"\p{L}", 0xE9), (r"\p{N}", 0xB2), (r"\s", 0x3000))]

    def __missing__(self, code: int) -> int:
        self[code] = next((s for s, c in self.classes if c.encode_ordinary(chr(code))), 0xAC)
        return self[code]


def ranks_of(rank_file: bytes) -> dict[bytes, int]:
    """The tokens of a rank file, one base64 token and its rank on each line."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Vocabulary:
    """Ranks, their bytes, and a cached encoder, from the lines of a rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = ranks_of(rank_file)
        by_rank = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary())
        self.pieces = regex.compile(PIECES)
        self.stand_ins = _StandIns()
        self.cache = TokenCache(self.encode)
        self.merged = Recent()

    def encode(self, text: str) -> bytes:
        if LETTERS.fullmatch(text, 1) and text[0] == " ":
            return self.merge(text)  # one piece, which the cache of words holds
        if text.isascii():
            pieces = self.pieces.findall(text)
        else:
            pieces = [text[m.start():m.end()] for m in self.pieces.finditer(text.translate(self.stand_ins))]
        return b"".join([self.merged.get(piece) or self.recall(piece) for piece in pieces])

    def recall(self, piece: str) -> bytes:
        if LETTERS.fullmatch(piece, 1) and piece[0] == " ":
            return self.cache[piece[1:]]
        return self.merged.keep(piece, self.merged.older.get(piece) or self.merge(piece))

    def merge(self, piece: str) -> bytes:
        return array("i", merge(piece.encode(), self.ranks)).tobytes()

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The joined bytes of each row's ids; none for a null row."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise KeyError("an id is not in the vocabulary")
        ends = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1) if len(tokens) else np.zeros(1, np.int64)
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        offsets = ends[np.concatenate([[0], np.cumsum(counts)])]
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), tokens.buffers()[2]]).cast(pa.binary())


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """doc_id and token_ids (array of int) of each row's whole text.

    Null and empty texts have no ids. Repeated rows are encoded one by one,
    other columns are ignored, and an empty table gives an empty result. The
    rank file is read once, here, and its bytes travel with the job.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = vocabulary(ranks.value).cache.pack
        for batch in _slices(batches):
            packed = [pack(text or "") for text in batch["text"].to_pylist()]
            offsets = list(accumulate((len(p) // 4 for p in packed), initial=0))
            ids = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(packed))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)],
                ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, token_ids array<int>")


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with the bytes of each row's ids as ``decoded``.

    The bytes are those of the text for ids from ``encode``; other ids may
    give bytes that are no valid text, and unknown ids are an error.
    """
    with open(rank_path, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = vocabulary(ranks.value).decode
        for batch in _slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["token_ids"], back(batch["token_ids"])],
                ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(
        run, "doc_id bigint, token_ids array<int>, decoded binary")


def byte_bpe_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both results."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return decode(encode(documents(spark, data_dir), path), path).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
