"""Removal of long lines that many documents share, keeping one document's copy.

Only hashes of lines move: they are range-partitioned by hash and document, so
that one very common line spreads over many partitions, and sorted by hash,
document and position. Each partition then streams its lines in that order and
keeps the first document of every hash. The result is a compressed bitmap of
kept lines for each document that loses some, not its text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from clickweave.llm.tables import documents, text_or_empty
from clickweave.sources.tables import workspace_root

MIN_CHARS = 40      # shorter lines always stay
MIN_DOCUMENTS = 5   # so do lines of fewer documents
SPACE = b" \t\n\x0b\x0c\r"

KEYS = ["hash", "hash2"]
LINE_SCHEMA = "hash bigint, hash2 bigint, doc bigint, text_key bigint, line int"


def document_key() -> list[Column]:
    """A row's document and text; a null doc_id counts as the smallest id."""
    return [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc"),
            F.xxhash64(text_or_empty()).alias("text_key")]


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, lines, counts = [], [], []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            before = len(lines)
            for at, line in enumerate(text.split(b"\n")):
                key = line.strip(SPACE)
                if len(key) >= MIN_CHARS and (key.isascii() or len(key.decode()) >= MIN_CHARS):
                    hashes.append(blake2b(key.lower(), digest_size=16).digest())
                    lines.append(at)
            counts.append(len(lines) - before)
        both = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        owners = np.repeat(np.arange(batch.num_rows), counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy()), batch["doc"].take(pa.array(owners)),
             batch["text_key"].take(pa.array(owners)), pa.array(lines, pa.int32())],
            [*KEYS, "doc", "text_key", "line"])


def _spanning(ordered: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """Documents and first document of each hash that lies in several partitions.

    Such a hash ends one partition and starts the next, so there are fewer of
    them than partitions, whatever the data.
    """
    spark = ordered.sparkSession
    key = F.struct(*KEYS)
    ends = (ordered.groupBy(F.spark_partition_id().alias("part"))
            .agg(F.min(key).alias("first"), F.max(key).alias("last")).collect())
    met = Counter(k for r in ends for k in {tuple(r["first"]), tuple(r["last"])})
    shared = [k for k, n in met.items() if n > 1]
    if not shared:
        return {}
    rows = (ordered.join(F.broadcast(spark.createDataFrame(shared, "hash bigint, hash2 bigint")), KEYS)
            .groupBy(*KEYS, "doc").count()
            .groupBy(*KEYS).agg(F.count("*").alias("n"), F.max("doc").alias("first")).collect())
    return {(r["hash"], r["hash2"]): (r["n"], r["first"]) for r in rows}


def _repeated(batches: Iterator[pa.RecordBatch], spanning: dict[tuple[int, int], tuple[int, int]],
              ) -> Iterator[pa.RecordBatch]:
    """The lines to drop, from lines in order.

    The last hash of a batch may go on in the next. Its lines wait until it
    ends or has enough documents, so only a few documents' lines ever wait.
    """
    known = dict(spanning)  # hash: its number of documents and the first of them
    waiting = np.empty((0, 5), np.int64)
    for batch in chain(batches, [None]):
        rows = waiting
        if batch is not None:
            rows = np.concatenate([waiting, np.column_stack(
                [batch[c].to_numpy(zero_copy_only=False) for c in (*KEYS, "doc", "text_key", "line")])])
        if not len(rows):
            continue
        changed = np.concatenate([np.ones((1, 3), bool), rows[1:, :3] != rows[:-1, :3]])
        new_hash = changed[:, 0] | changed[:, 1]
        starts = np.flatnonzero(new_hash)
        n_docs = np.add.reduceat(new_hash | changed[:, 2], starts, dtype=np.int64)
        first = rows[starts, 2]
        for i in {0, len(starts) - 1}:
            n_docs[i], first[i] = known.get(tuple(rows[starts[i], :2].tolist()), (n_docs[i], first[i]))
        end = len(rows)
        if batch is not None:
            last = tuple(rows[-1, :2].tolist())
            if last not in known and n_docs[-1] < MIN_DOCUMENTS:
                end = starts[-1]
            else:
                known = spanning | {last: (n_docs[-1], first[-1])}
        waiting = rows[end:]
        run = np.cumsum(new_hash) - 1
        dropped = rows[:end][((n_docs[run] >= MIN_DOCUMENTS) & (rows[:, 2] != first[run]))[:end]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(dropped[:, 2]), pa.array(dropped[:, 3]), pa.array(dropped[:, 4].astype(np.int32))],
            ["doc", "text_key", "line"])


@F.pandas_udf(BinaryType())
def _bitmap(lines: pd.Series) -> pd.Series:
    def pack(dropped: np.ndarray) -> bytes:
        keep = np.ones((dropped.max() // 8 + 1) * 8, bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return lines.map(pack)


def kept_line_bitmaps(docs: DataFrame) -> DataFrame:
    """doc, text_key, n_dropped and keep for each document that loses lines.

    ``keep`` is a zlib-compressed bit per line, 1 for a line that stays; lines
    after its end stay as well. Lines are compared without outer white space
    and ASCII case. Lines of MIN_CHARS characters found in MIN_DOCUMENTS
    documents stay only in the document with the largest id. Repeated rows
    count as one document and share a bitmap; null and empty texts lose
    nothing; other columns are ignored.
    """
    spark = docs.sparkSession
    workspace_root(spark)  # sets the checkpoint folder
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(*document_key(), text_or_empty().alias("text"))
        .mapInArrow(_hash_lines, LINE_SCHEMA)
        .repartitionByRange(parts, *KEYS, F.desc("doc"))
        .sortWithinPartitions(*KEYS, F.desc("doc"), "text_key", "line")
        .checkpoint()  # the same partitions serve both passes below
    )
    known = _spanning(ordered)
    return (
        ordered.mapInArrow(lambda batches: _repeated(batches, known), "doc bigint, text_key bigint, line int")
        .groupBy("doc", "text_key").agg(F.collect_set("line").alias("lines"))
        .select("doc", "text_key", F.size("lines").cast("bigint").alias("n_dropped"),
                _bitmap("lines").alias("keep"))
    )


@F.pandas_udf(StringType())
def _kept_text(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    def kept(text: str | None, bitmap: bytes | None) -> str | None:
        if text is None:
            return None
        lines = text.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return "\n".join([x for i, x in enumerate(lines) if i >= len(keep) or keep[i]])
    return pd.Series([kept(t, b) for t, b in zip(texts, bitmaps)], dtype=object)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``row`` (the document's own columns), ``kept_text`` and ``n_dropped`` of every row."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *document_key())
    joined = rows.join(kept_line_bitmaps(docs), ["doc", "text_key"], "left")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    cut = _kept_text(F.when(F.col("keep").isNotNull(), text), "keep")  # other texts stay in the JVM
    return joined.select("row", F.coalesce(cut, text).alias("kept_text"),
                         F.coalesce("n_dropped", F.lit(0).cast("bigint")).alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines gone from ``text`` and ``n_chars`` set anew."""
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}
    return without_repeated_lines(docs).select(
        *[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines, dropped lines, and the digest of what stays."""
    return without_repeated_lines(documents(spark, data_dir).select("doc_id", "text")).select(
        "row.doc_id",
        (F.regexp_count(F.coalesce("row.text", F.lit("")), F.lit("\n")) + 1).cast("bigint").alias("n_lines"),
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
