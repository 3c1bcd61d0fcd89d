"""Sessions from one pass along the events in order, however busy an account is.

Global session numbers follow the order of user and time. Once events are sorted
that way over all tasks, a session's number is how many sessions were opened up to
it, so each task numbers its own events in one pass. What a task can't know is how
its first event follows the task before. That takes one small row per task, and
events are shuffled once. The sort may cut anywhere, even within one account's
second, so no account has to fit into a task, and a pass holds one batch at a time.

Session summaries use the same idea as a combiner: each task merges the events it
reads into intervals of activity, and only those are shuffled.

The passes run on Arrow batches, because a running state along a task's rows has no
form in SQL that would not first gather an account in one task. Events must have a
user and a timestamp.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.schema import EVENT_COLUMNS
from clickweave.sources.tables import workspace_root

EVENT_ORDER = ("user_id", "timestamp", "behavior_type", "item_id")
TASK_EDGES = "_task int, _user bigint, _before bigint, _user_before bigint, _since bigint, _opens boolean"


def _numbering(gap: int):
    """The pass that follows each event's user and time through one task."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        task = TaskContext.get().partitionId()
        user_before = ts_before = None
        opened = nth = 0  # sessions opened in this task, and by the current user
        for batch in batches:
            if not batch.num_rows:
                continue
            user, ts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("user_id", "timestamp"))
            head = user_before is None
            same = user == np.append(user[0] if head else user_before, user[:-1])
            since = ts - np.append(ts[0] if head else ts_before, ts[:-1])
            opens = ~same | (since > gap)
            total = opened + np.cumsum(opens)
            # What had been opened when the row's user began, from the last row that changed the user.
            began = np.where(same, -1, total - 1)
            if same[0]:
                began[0] = opened - nth
            own = total - np.maximum.accumulate(began)
            unknown = np.zeros(len(ts), bool)
            unknown[0] = head
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(ts), task, np.int32)), pa.array(since, mask=~same | unknown),
                 pa.array(opens, mask=unknown), pa.array(total), pa.array(own)],
                [*batch.schema.names, "_task", "_since", "_opens", "_opened", "_nth"])
            user_before, ts_before, opened, nth = user[-1], ts[-1], int(total[-1]), int(own[-1])

    return run


def _task_edges(numbered: DataFrame, gap: int) -> DataFrame:
    """How each task's first event follows the tasks before: one row per task."""
    spark = numbered.sparkSession
    ends = numbered.groupBy("_task").agg(
        F.min(F.struct("user_id", "timestamp")).alias("first"),
        F.max(F.struct("user_id", "timestamp", "_nth")).alias("last"),
        F.max("_opened").alias("opened")).orderBy("_task").collect()
    edges, before, user, ts, of_user = [], 0, None, None, 0
    for e in ends:
        since = e["first"]["timestamp"] - ts if e["first"]["user_id"] == user else None
        opens = since is None or since > gap
        of_user = (of_user if since is not None else 0) + opens
        before += opens
        edges.append((e["_task"], e["first"]["user_id"], before, of_user, since, opens))
        before += e["opened"]
        # The first user's sessions go on counting; a later user's count is the task's own.
        of_user = e["last"]["_nth"] + (of_user if e["last"]["user_id"] == e["first"]["user_id"] else 0)
        user, ts = e["last"]["user_id"], e["last"]["timestamp"]
    return spark.createDataFrame(edges, TASK_EDGES)


def number_sessions(dedup: DataFrame, gap: int) -> DataFrame:
    """Deduplicated events in order of user and time, with their place among sessions.

    Adds ``timediff`` (seconds since the user's previous event, null on the
    first), ``is_new_session``, ``session_seq`` (from 1 within the user) and
    ``session_number`` (from 1 over all users, by user id, then time). Writing
    the result keeps the order, within and across files.
    """
    ordered = dedup.select(*EVENT_COLUMNS).orderBy(*EVENT_ORDER)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ordered.schema)
    workspace_root(dedup.sparkSession)
    # The checkpoint runs the pass once, straight into shared storage; caching the events as well would only cost time.
    numbered = ordered.mapInArrow(
        _numbering(gap), schema + ", _task int, _since bigint, _opens boolean, _opened bigint, _nth bigint").checkpoint()
    edges = _task_edges(numbered, gap).select(
        "_task", "_user", "_before", "_user_before",
        F.col("_since").alias("_head_since"), F.col("_opens").alias("_head_opens"))
    is_head = F.col("_opens").isNull()
    # One row per task, so the broadcast side stays small at any size of the log.
    return numbered.join(F.broadcast(edges), "_task").select(
        *EVENT_COLUMNS,
        F.when(is_head, F.col("_head_since")).otherwise(F.col("_since")).alias("timediff"),
        F.coalesce("_opens", "_head_opens").alias("is_new_session"),
        (F.col("_nth") + F.when(F.col("user_id") == F.col("_user"), F.col("_user_before")).otherwise(0))
        .alias("session_seq"),
        (F.col("_opened") + F.col("_before")).alias("session_number"))


def _merging(scope: tuple[str, ...], gap: int):
    """The pass that merges a task's intervals, holding back those of the latest user."""

    def merged(table):
        import numpy as np
        import pyarrow as pa

        keys = [table[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in scope]
        start, end = (table[c].to_numpy() for c in ("_start", "_end"))
        order = np.lexsort((start, *reversed(keys)))
        start, end = start[order], end[order]
        cut = np.ones(len(order), bool)
        cut[1:] = start[1:] - end[:-1] > gap
        for key in keys:
            cut[1:] |= np.diff(key[order]) != 0
        at = np.flatnonzero(cut)
        columns = {c: table[c].take(pa.array(order[at])) for c in scope}
        columns |= {"_start": start[at], "_end": np.maximum.reduceat(end, at)}
        for name in table.column_names[len(scope) + 2:]:
            columns[name] = np.add.reduceat(table[name].to_numpy()[order], at)
        return pa.table(columns, schema=table.schema)

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            latest = batch.column("user_id")[-1]
            rows = pa.Table.from_batches([batch])
            rows = merged(rows if held is None else pa.concat_tables([held, rows]))
            of_latest = pc.equal(rows["user_id"], latest)
            held = rows.filter(of_latest)
            yield from rows.filter(pc.invert(of_latest)).to_batches()
        if held is not None:
            yield from held.to_batches()

    return run


def activity_pieces(events: DataFrame, scope_cols, gap: int, counts: dict | None = None) -> DataFrame:
    """Stretches of activity with no gap above ``gap``, as far as each task sees them.

    ``events`` should come in order of user and time: then a session is one
    piece, or one more for each task that it reaches into. In any other order
    there are more pieces, and the sessions made from them are the same.
    ``counts`` maps names to event predicates to count.
    """
    scope = tuple(scope_cols)
    rows = events.select(
        *scope, F.col("timestamp").alias("_start"), F.col("timestamp").alias("_end"),
        F.lit(1).cast("long").alias("_events"),
        *[F.coalesce(pred.cast("long"), F.lit(0).cast("long")).alias(name) for name, pred in (counts or {}).items()])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_merging(scope, gap), schema)


def join_pieces(pieces: DataFrame, scope_cols, gap: int, counts: dict | None = None) -> DataFrame:
    """One row per session from :func:`activity_pieces`, with the columns of ``session_summary``."""
    scope = tuple(scope_cols)
    in_order = Window.partitionBy(*scope).orderBy("_start", "_end")
    until = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("_start") - until <= gap, 0).otherwise(1)
    return (
        pieces.withColumn("_new", opens)
        .withColumn("session_seq", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*scope, "session_seq")
        .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
             F.sum("_events").alias("behavior_num"), *[F.sum(name).alias(name) for name in counts or {}])
        .select(*scope, "session_seq", "session_start", "session_end", "behavior_num",
                (F.col("session_end") - F.col("session_start")).alias("session_duration"), *(counts or {}))
    )
