"""Removal of long byte strings that occur more than once, by sorted suffixes.

A window is LENGTH bytes at any position; every byte of a window that starts
anywhere else too is removed. Sorting all suffixes would find the windows, but
moves many times the corpus. Two facts make that needless:

* Equal windows have their least-hashed gram, the key, at the same place.
  Neighbouring windows mostly share that gram, so a text falls into segments
  of windows around one, about one for every 85 bytes. Range-partitioned by
  key and sorted, segments whose key no neighbour shares hold no repeated
  window.
* Segments with equal bytes repeat as a whole.

Only where segments with one key differ are their suffixes compared: their
bytes are range-partitioned by key with sampled splitters, and each bucket
sorts its suffixes by several keys in turn, going on only with ties. A key
with very many different segments is dealt to several buckets, and what these
find is compared across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from clickweave.llm.line_dedup import document_key
from clickweave.llm.tables import documents, text_or_empty, written

LENGTH = 200
GRAM = 32
TOKEN = 40          # bytes of each sort key of a suffix; LENGTH is a multiple
BUFFER = 1 << 20    # bytes hashed at a time
MANY = 2000         # different segments of one key that a bucket takes

_DICE = np.random.default_rng(31)
_BYTES = _DICE.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = "key bigint, digest bigint, doc bigint, text_key bigint, start bigint, length bigint, reach bigint"
_RANGE = "doc bigint, text_key bigint, start bigint, stop bigint"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Hashes:
    """64-bit hashes of any stretch of a buffer, whatever its position."""

    power, inverse = np.empty(0, np.uint64), np.empty(0, np.uint64)

    def __init__(self, data: bytes):
        n = len(data)
        if len(Hashes.power) <= n:
            Hashes.power = _powers(_BASE, 2 * n + 1)
            Hashes.inverse = _powers(pow(_BASE, -1, 2**64), 2 * n + 1)
        values = _BYTES[np.frombuffer(data, np.uint8)] * Hashes.power[:n]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        x = (self.sums[start + length] - self.sums[start]) * Hashes.inverse[start]
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def segments(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Part, start, length, reach, key and digest of all segments of windows in some texts.

    Equal segments in a row, as in a text that repeats one word, become one
    that reaches over all of them.
    """
    data = b"".join(parts)
    if len(data) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    hashes = Hashes(data)
    grams = hashes.of(np.arange(len(data) - GRAM + 1), GRAM)
    # The position in the low bits makes the minimum name its place, the first of equals.
    bits = np.uint64(len(grams).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    part = np.repeat(np.arange(len(parts)), sizes)
    inside = part[:len(least)] == part[LENGTH - 1:]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (part[1:len(least)] != part[:len(least) - 1])])
    new[1:] |= inside[1:] != inside[:-1]
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(least))
    starts, stops = starts[inside[starts]], stops[inside[starts]]
    lengths = stops - starts + LENGTH - 1
    own = part[starts]
    key = grams[(least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)].view(np.int64)
    digest = hashes.of(starts, lengths).view(np.int64)
    first = np.ones(len(starts), bool)
    first[1:] = ((own[1:] != own[:-1]) | (key[1:] != key[:-1]) | (digest[1:] != digest[:-1])
                 | (lengths[1:] != lengths[:-1]) | (starts[1:] != stops[:-1]))
    last = np.append(np.flatnonzero(first)[1:], len(first)) - 1 if len(first) else np.flatnonzero(first)
    reach = stops[last] - starts[first] + LENGTH - 1
    return own[first], (starts - (ends - sizes)[own])[first], lengths[first], reach, key[first], digest[first]


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: list[bytes] = []
    owners: list[tuple[int, int, int]] = []

    def cut() -> pa.RecordBatch:
        own, start, length, reach, key, digest = segments(parts)
        doc, text_key, offset = np.array(owners, np.int64).reshape(-1, 3)[own].T
        columns = [key, digest, doc, text_key, start + offset, length, reach]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns],
                                          ["key", "digest", "doc", "text_key", "start", "length", "reach"])

    held = 0
    for batch in batches:
        docs, keys = batch["doc"].to_pylist(), batch["text_key"].to_pylist()
        for doc, text_key, text in zip(docs, keys, batch["text"].cast(pa.binary())):
            text = text.as_py()
            # Parts of a very long text overlap, so that each window lies in one.
            for at in range(0, max(1, len(text) - LENGTH + 1), BUFFER):
                parts.append(text[at:at + BUFFER + LENGTH - 1])
                owners.append((doc, text_key, at))
                held += len(parts[-1])
                if held >= BUFFER:
                    yield cut()
                    parts, owners, held = [], [], 0
    if parts:
        yield cut()


def _with_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of segments sorted by key, those next to one with the same key, and repeating ones.

    The ends of a batch stay in any case: their neighbours may lie in another
    batch or bucket. Later steps count exactly.
    """
    for batch in batches:
        key = batch["key"].to_numpy()
        if len(key):
            same = key[1:] == key[:-1]
            keep = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            keep |= (key == key[0]) | (key == key[-1]) | (batch["reach"].to_numpy() > batch["length"].to_numpy())
            yield batch.filter(pa.array(keep))


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each document's wanted segments, in batches of limited size."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            text = row["text"].cast(pa.binary())[0].as_py()
            wanted = pa.RecordBatch.from_struct_array(row["wanted"].flatten())
            cuts = [text[a:a + n] for a, n in zip(wanted["start"].to_pylist(), wanted["length"].to_pylist())]
            n = len(cuts)
            yield pa.RecordBatch.from_arrays(
                [wanted["key"], wanted["bucket"], wanted["split"], wanted["alone"],
                 pa.repeat(row["doc"][0], n), pa.repeat(row["text_key"][0], n), wanted["start"],
                 pa.array(cuts, pa.binary())],
                ["key", "bucket", "split", "alone", "doc", "text_key", "start", "bytes"])


def repeated_windows(hashes: Hashes, starts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the windows that another one of their group equals, and their ties' numbers.

    A multikey sort: windows are sorted by their first TOKEN bytes, ties by
    the next ones, and so on.
    """
    at = np.arange(len(starts))
    for depth in range(0, LENGTH, TOKEN):
        key = hashes.of(starts[at] + depth, TOKEN)
        order = np.lexsort((key, group))
        at, group, key = at[order], group[order], key[order]
        if not len(at):
            break
        group = np.cumsum(np.concatenate([[0], (group[1:] != group[:-1]) | (key[1:] != key[:-1])]))
        ties = np.bincount(group)[group] > 1
        at, group = at[ties], group[ties]
    return at, group


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of sorted segments, a few whole groups at a time.

    Rows without a digest are ranges to remove. Of groups dealt to several
    buckets, each different window also gives a row with its digest.
    """
    held: list[dict] = []

    def resolve(rows: list[dict]) -> pa.RecordBatch:
        sizes = np.array([len(r["bytes"]) for r in rows])
        windows = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(rows)), windows)
        first = np.concatenate([[0], np.cumsum(windows)[:-1]])
        offset = np.arange(len(row)) - first[row]
        starts = offset + (np.cumsum(sizes) - sizes)[row]
        hashes = Hashes(b"".join([r["bytes"] for r in rows]))
        groups = [(r["key"], r["bucket"]) for r in rows]
        number = np.cumsum([0] + [a != b for a, b in zip(groups, groups[1:])])
        at, tie = repeated_windows(hashes, starts, number[row])
        repeats = np.zeros(len(row), bool)
        repeats[at] = True
        alone = np.array([r["alone"] for r in rows])
        split = np.array([r["split"] for r in rows])
        # Runs of repeated windows in one segment become one range.
        hit = np.flatnonzero(repeats & alone[row])
        new = np.concatenate([[True], (np.diff(hit) != 1) | (row[hit[1:]] != row[hit[:-1]])])[:len(hit)]
        begin = hit[new]
        end = hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else hit
        once = np.ones(len(row), bool)
        once[at] = np.concatenate([[True], tie[1:] != tie[:-1]])[:len(at)]
        dealt = np.flatnonzero(once & split[row])
        a = np.concatenate([begin, dealt])
        b = np.concatenate([end, dealt])
        base = np.array([(r["doc"], r["text_key"], r["start"]) for r in rows], np.int64)[row[a]]
        digest = np.concatenate([np.zeros(len(begin), np.int64), hashes.of(starts[dealt], LENGTH).view(np.int64)])
        return pa.RecordBatch.from_arrays(
            [pa.array(base[:, 0].copy()), pa.array(base[:, 1].copy()), pa.array(base[:, 2] + offset[a]),
             pa.array(base[:, 2] + offset[b] + LENGTH), pa.array(digest, mask=np.arange(len(a)) < len(begin)),
             pa.array(np.array([r["key"] for r in rows], np.int64)[row[a]])],
            ["doc", "text_key", "start", "stop", "digest", "key"])

    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            for r in batch.slice(at, 1000).to_pylist():
                if size >= BUFFER and (r["key"], r["bucket"]) != (held[-1]["key"], held[-1]["bucket"]):
                    yield resolve(held)
                    held, size = [], 0
                held.append(r)
                size += len(r["bytes"])
    if held:
        yield resolve(held)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """doc, text_key, start and stop of byte ranges that cover all repeated windows; they may overlap."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    found = written(
        texts.mapInArrow(_segment_rows, _SEGMENT)
        .repartitionByRange(parts, "key", "digest").sortWithinPartitions("key", "digest")
        .mapInArrow(_with_neighbour, _SEGMENT), "segments")

    contents = found.groupBy("key", "digest", "length").agg(
        F.sum(F.when(F.col("reach") > F.col("length"), 2).otherwise(1)).alias("n"), F.min(F.struct("doc", "text_key", "start")).alias("at"))
    whole = (found.join(contents.where("n > 1"), ["key", "digest", "length"])
             .select("doc", "text_key", "start", (F.col("start") + F.col("reach")).alias("stop")))

    # Keys with different segments, of which one or more occur only once.
    mixed = contents.groupBy("key").agg(F.count("*").alias("variants"), F.min("n").alias("fewest")).where(
        "variants > 1 and fewest = 1")
    buckets = F.ceil(F.col("variants") / MANY)
    wanted = (contents.join(mixed, "key")
              .select("at.*", "key", "length", F.pmod(F.xxhash64("digest"), buckets).alias("bucket"),
                      (buckets > 1).alias("split"), (F.col("n") == 1).alias("alone"))
              .groupBy("doc", "text_key")
              .agg(F.collect_list(F.struct("key", "bucket", "split", "alone", "start", "length")).alias("wanted")))
    # Repeated rows are copies, so one of them supplies the bytes.
    compared = written(
        texts.join(wanted, ["doc", "text_key"])
        .mapInArrow(_cut_segments, "key bigint, bucket bigint, split boolean, alone boolean, doc bigint, "
                                   "text_key bigint, start bigint, bytes binary")
        .repartitionByRange(parts, "key", "bucket").sortWithinPartitions("key", "bucket")
        .mapInArrow(_compare, f"{_RANGE}, digest bigint, key bigint"), "compared")
    dealt = compared.where("digest is not null")
    across = dealt.join(dealt.groupBy("key", "digest").count().where("count > 1"), ["key", "digest"])
    columns = ["doc", "text_key", "start", "stop"]
    return whole.union(compared.where("digest is null").select(columns)).union(across.select(columns))


@F.pandas_udf(ArrayType(LongType()))
def _merged(ranges: pd.Series) -> pd.Series:
    """Start and end of each maximal range, one after the other."""
    def merge(pairs) -> list[int]:
        out: list[int] = []
        for start, stop in sorted((r["start"], r["stop"]) for r in pairs):
            if out and start <= out[-1]:
                out[-1] = max(out[-1], stop)
            else:
                out += [start, stop]
        return out
    return ranges.map(merge)


@F.pandas_udf(BinaryType())
def _rest(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def keep(text: str | None, bounds) -> bytes | None:
        if text is None:
            return None
        data = text.encode()
        edges = [0, *bounds, len(data)]
        return b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])
    return pd.Series([keep(t, s) for t, s in zip(texts, spans)], dtype=object)


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, spans (removed starts and ends in turn) and kept bytes of every row.

    Texts are UTF-8 bytes and matches never cross documents. Null and empty
    texts lose nothing; repeated rows repeat each other; other columns are
    ignored; an empty table gives an empty result.
    """
    ranges = (repeated_ranges(docs).groupBy("doc", "text_key")
              .agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
              .select("doc", "text_key", _merged("ranges").alias("spans")))
    rows = docs.select("doc_id", *document_key(), text_or_empty().alias("text"))
    cut = _rest(F.when(F.col("spans").isNotNull(), F.col("text")), "spans")  # other texts stay in the JVM
    return rows.join(ranges, ["doc", "text_key"], "left").select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array().cast("array<bigint>")).alias("spans"),
        F.coalesce(cut, F.col("text").cast("binary")).alias("kept"))


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's removed bytes and the digest of what stays."""
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("spans") / 2).cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
