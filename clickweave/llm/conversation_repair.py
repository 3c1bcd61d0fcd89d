"""Repair of damaged conversations: lost, empty, repeated or cut-off turns and wrong roles.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns by turns. Edits keep, change the role of, delete or insert
turns at least cost (see :mod:`clickweave.llm.repair_grammar`).

A conversation may be longer than a task can hold, so its turns are sorted
across tasks. Each batch of turns becomes one transfer matrix per conversation
in it. The matrices are then multiplied in order, which gives the edits of the
whole conversation. Last, the edits run over the turns, which stream by.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.repair_grammar import (
    AFTER,
    GONE,
    NEXT_ROLE,
    START,
    Rope,
    advance,
    finish,
    matrices,
    symbol,
)
from clickweave.llm.tables import written

SPACE = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")  # a turn's first fault counts
LEGAL = {"su", "ua", "au"}                    # initials of neighbouring roles
ROLE_NAMES = {"u": "user", "a": "assistant"}

PARTS = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
    ("truncated", pa.int64()), ("illegal", pa.int64()), ("turns", pa.int64()), ("first_turn", pa.int64()),
    ("last_turn", pa.int64()), ("first_role", pa.string()), ("last_role", pa.string()),
    ("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string()))])
PART_SCHEMA = ("conv_id bigint, part bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
               "turns bigint, first_turn bigint, last_turn bigint, first_role string, last_role string, "
               "costs array<bigint>, edits array<string>")
REPORT = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), *[(f, pa.int64()) for f in FAULTS],
                    ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
REPORT_SCHEMA = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                 "cost bigint, audit string")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, place, role and text, written once; ``place`` keeps the given order within a turn."""
    return written(conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.monotonically_increasing_id().alias("place"),
        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]), "turns")


def faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, place, the initial of the role and the first fault (an index of FAULTS, else null)."""
    bare = F.btrim(F.col("text"), F.lit(SPACE))
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    own = F.struct("turn", "place")
    marked = turns.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"),
                          (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("cut"),
                          digest.alias("digest"))
    repeated = (marked.groupBy("conv_id", "digest").agg(F.min(own).alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    return marked.join(repeated, ["conv_id", "digest"], "left").select(
        "conv_id", "turn", "place", "initial",
        F.when(F.col("blank"), 0).when(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(own), 1)
        .when(F.col("cut"), 2).alias("fault"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures and transfer matrix of each conversation's turns in a batch; turns come in order."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"].to_numpy(zero_copy_only=False)
        turn, initial, fault, place = (batch[c].to_pylist() for c in ("turn", "initial", "fault", "part"))
        symbols = bytes(GONE if f in (0, 1) else symbol(r, f == 2) for r, f in zip(initial, fault))
        starts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        spans = list(zip(starts, starts[1:]))
        known = matrices([symbols[a:b] for a, b in spans])
        rows = []
        for a, b in spans:
            known_turns = [t for t in turn[a:b] if t is not None]
            entries = [e for row in known[symbols[a:b]] for e in row]
            rows.append({
                "conv_id": int(ids[a]), "part": place[a], **{name: fault[a:b].count(i) for i, name in enumerate(FAULTS)},
                "illegal": sum(x + y not in LEGAL for x, y in zip(initial[a:b], initial[a + 1:b])),
                "turns": len(set(known_turns)), "first_turn": min(known_turns, default=None),
                "last_turn": max(known_turns, default=None), "first_role": initial[a], "last_role": initial[b - 1],
                "costs": [e and e[0] for e in entries], "edits": [e and str(e[1]) for e in entries]})
        yield pa.RecordBatch.from_pylist(rows, PARTS)


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its parts, which come in order."""
    parts = (row for batch in batches for i in range(0, batch.num_rows, 256) for row in batch.slice(i, 256).to_pylist())
    done = []
    for conv_id, own in groupby(parts, lambda row: row["conv_id"]):
        best, totals = [(0, Rope("")), None, None, None], dict.fromkeys((*FAULTS, "illegal", "turns"), 0)
        first = last = last_role = None
        for row in own:
            entries = [None if c is None else (c, Rope(e)) for c, e in zip(row["costs"], row["edits"])]
            best = advance(best, [entries[i:i + 4] for i in range(0, 16, 4)])
            for name in totals:
                totals[name] += row[name]
            if last_role is not None:
                totals["illegal"] += last_role + row["first_role"] not in LEGAL
            if row["first_turn"] is not None:
                totals["turns"] -= row["first_turn"] == last
                first, last = row["first_turn"] if first is None else first, row["last_turn"]
            last_role = row["last_role"]
        turns = totals.pop("turns")
        cost, audit = finish(best)
        done.append({"conv_id": conv_id, "gaps": 0 if first is None else last - first + 1 - turns, **totals,
                     "cost": cost, "audit": audit})
        if len(done) == 1000:
            yield pa.RecordBatch.from_pylist(done, REPORT)
            done = []
    yield pa.RecordBatch.from_pylist(done, REPORT)


def repair_report(turns: DataFrame) -> DataFrame:
    """Figures and edits of every conversation of :func:`ordered_turns`.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault, ``illegal`` the neighbouring
    turns whose roles don't follow each other. ``audit`` has one letter per
    edit: K(eep), R(ole changed), D(elete), I(nsert).
    """
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        faults(turns).repartitionByRange(parts, "conv_id", "turn", "place")
        .sortWithinPartitions("conv_id", "turn", "place")
        .select("conv_id", "turn", "initial", "fault", F.monotonically_increasing_id().alias("part"))
        .mapInArrow(_parts, PART_SCHEMA)
        .repartition(parts, "conv_id").sortWithinPartitions("conv_id", "part")
        .mapInArrow(_combined, REPORT_SCHEMA))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's edits, then its turns in order, to its repaired turns."""
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])
    edits, at, last, state, position = "", 0, 0, START, 0
    for batch in batches:
        out = []

        def add(conv_id: int, edit: str, initial: str, role: str, text: str) -> None:
            nonlocal state, position
            state = AFTER[state, initial]
            out.append({"conv_id": conv_id, "position": position, "edit": edit, "role": role, "text": text})
            position += 1

        def insert(conv_id: int) -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                add(conv_id, "I", NEXT_ROLE[state], ROLE_NAMES[NEXT_ROLE[state]], "")
                at += 1

        for i in range(0, batch.num_rows, 256):
            for row in batch.slice(i, 256).to_pylist():
                if row["audit"] is not None:
                    edits, at, state, position = row["audit"], 0, START, 0
                    last = len(edits.rstrip("I"))  # insertions from here on end the conversation
                    continue
                insert(row["conv_id"])
                edit = edits[at]
                at += 1
                if edit == "K":
                    add(row["conv_id"], edit, row["role"][:1], row["role"], row["text"])
                elif edit == "R":
                    add(row["conv_id"], edit, NEXT_ROLE[state], ROLE_NAMES[NEXT_ROLE[state]], row["text"])
                if at == last:
                    insert(row["conv_id"])
            yield pa.RecordBatch.from_pylist(out, schema)
            out.clear()


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """conv_id, position, edit, role and text of every turn after repair, in order within each task.

    A conversation's turns stream through one task, which holds only its edits.
    """
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edits = report.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit(-1).cast("bigint").alias("place"),
                          F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "audit")
    return (turns.withColumn("audit", F.lit(None).cast("string")).unionByName(edits)
            .repartition(parts, "conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "place")
            .mapInArrow(_edited, "conv_id bigint, position bigint, edit string, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        ids, hashes = [], []
        for conv_id, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text"))):
            if position == 0:
                if digest:
                    ids.append(current)
                    hashes.append(digest.hexdigest())
                current, digest = conv_id, sha256()
            digest.update(("\n" * (position > 0) + f"{role}:{text}").encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())],
                                         ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_pydict({"conv_id": [current], "repaired_sha256": [digest.hexdigest()]})


def repair(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and a digest of the repaired turns.

    Turns are taken by ``turn``, null first; rows of one turn keep the order in
    which they are read. A null role or text counts as one space. A conversation
    whose turns all go has the digest of an empty text. Other columns are
    ignored; an empty table gives no rows.
    """
    turns = ordered_turns(conversations)
    report = written(repair_report(turns), "repairs")
    digests = repaired_turns(turns, report).mapInArrow(_digests, "conv_id bigint, repaired_sha256 string")
    return report.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
