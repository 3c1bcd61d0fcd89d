"""Inactivity-gap sessions that stay parallel for very active accounts.

A session is a maximal run of a scope's events (a user, or a user and a
behaviour type) in which consecutive events are at most ``gap`` seconds
apart. The textbook plan, ``lag`` plus a running sum over
``Window.partitionBy(scope)``, sends every event of one account to one task,
and one crawler account may hold a third of the log. Sessions and their
summaries therefore come from passes along ordered events (``ordered.py``).

:func:`slice_sessions` is for jobs that go on working with parts of a session.
It counts events per scope and second, so an hour has at most 3,600 rows however
busy the account, and splits the seconds into fixed time slices:

1. Within each (scope, slice) a window finds the gap to the previous second
   with events and numbers the slice's *pieces*: runs that no gap above the
   timeout cuts.
2. Pieces are aggregated to (start, end, events). They are few per scope:
   at most one per slice plus one per session, and a scope has at most
   ``span / gap`` sessions, so the count is bounded by time, not volume.
3. A window over each scope's pieces, in time order, decides whether a piece
   continues the previous piece's session and numbers the sessions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.functions.expressions import slice_start
from clickweave.operators.ordered import activity_pieces, join_pieces, number_sessions
from clickweave.schema import SESSIONIZED_COLUMNS
from clickweave.sources.tables import checkpoint

USER_SCOPE = ("user_id",)
BEHAVIOR_SCOPE = ("user_id", "behavior_type")


def scope_columns(scope: str) -> tuple[str, ...]:
    """``"user"`` or ``"behavior"`` to the columns a session is cut within."""
    if scope == "user":
        return USER_SCOPE
    if scope == "behavior":
        return BEHAVIOR_SCOPE
    raise ValueError(f"unknown session scope {scope!r}; use 'user' or 'behavior'")


@dataclass
class SlicedSessions:
    """Intermediate results of the sliced sessionization."""

    seconds: DataFrame  # per scope and second: _prev second, _slice and _piece
    pieces: DataFrame  # one row per piece, with session_seq and stitching info
    scope: tuple[str, ...]


def slice_sessions(events: DataFrame, scope_cols, gap: int,
                   slice_seconds: int = DEFAULT.slice_seconds,
                   counts: dict | None = None, materialize: bool = False) -> SlicedSessions:
    """Steps 1 to 3 of the module docstring, over deduplicated events.

    ``counts`` maps a name to a Boolean event predicate; each piece then
    carries how many of its events match, so sessions can sum it.

    With ``materialize`` the seconds and the pieces are checkpointed
    (reliably, under ``spark.checkpoint.dir``) for callers that use them in
    several branches, so counting and windows run once.
    """
    scope_cols = tuple(scope_cols)
    counts = counts or {}
    in_slice = Window.partitionBy(*scope_cols, "_slice").orderBy("timestamp")
    running = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ts = F.col("timestamp")
    marked = (
        events.groupBy(*scope_cols, "timestamp")
        .agg(F.count(F.lit(1)).alias("_events"),
             *[F.count_if(pred).alias(name) for name, pred in counts.items()])
        .withColumn("_slice", slice_start(ts, slice_seconds))
        .withColumn("_prev", F.lag("timestamp").over(in_slice))
        .withColumn(
            "_piece",
            F.sum(
                F.when(F.col("_prev").isNull() | (ts - F.col("_prev") > gap), 1).otherwise(0)
            ).over(running),
        )
    )
    if materialize:
        marked = checkpoint(marked)
    pieces = marked.groupBy(*scope_cols, "_slice", "_piece").agg(
        F.min("timestamp").alias("_p_start"),
        F.max("timestamp").alias("_p_end"),
        F.sum("_events").alias("_p_events"),
        *[F.sum(name).alias(name) for name in counts],
    )
    in_scope = Window.partitionBy(*scope_cols).orderBy("_slice", "_piece")
    prev_end = F.lag("_p_end").over(in_scope)
    pieces = (
        pieces.withColumn("_gap_before", F.col("_p_start") - prev_end)
        .withColumn(
            "_p_opens", F.col("_gap_before").isNull() | (F.col("_gap_before") > gap)
        )
        .withColumn(
            "session_seq",
            F.sum(F.col("_p_opens").cast("long")).over(
                in_scope.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )
    if materialize:
        pieces = checkpoint(pieces)
    return SlicedSessions(marked, pieces, scope_cols)


def session_summary(events: DataFrame, scope_cols, gap: int, counts: dict | None = None) -> DataFrame:
    """One row per session: first and last timestamp, events and duration.

    Columns: scope columns, ``session_seq`` (from 1 in time order within the
    scope), ``session_start``, ``session_end``, ``behavior_num``,
    ``session_duration``, plus one count per entry of ``counts``.
    """
    in_order = events.orderBy("user_id", "timestamp")
    return join_pieces(activity_pieces(in_order, scope_cols, gap, counts), scope_cols, gap, counts)


def event_gaps(dedup: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each event with its user's previous timestamp and the gap to it (null on the first)."""
    return number_sessions(dedup, cfg.gap_seconds).select(
        "user_id", "item_id", "behavior_type", "timestamp",
        (F.col("timestamp") - F.col("timediff")).alias("prev_timestamp"), "timediff")


def gap_counts(dedup: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """``gap`` and ``events``: how many events follow their user's previous one after that gap.

    The first event of each user has a null gap.
    """
    return number_sessions(dedup, cfg.gap_seconds).groupBy(F.col("timediff").alias("gap")).agg(
        F.count(F.lit(1)).alias("events"))


def sessionize(dedup: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per-user sessions with ``timediff``, ``is_new_session`` and a global id, in order of user and time.

    ``timediff`` is the gap to the user's previous event (null on the first,
    not reset at session starts). ``session_id`` is the decimal text of a
    dense counter 1..N over all sessions ordered by user id, then time.
    """
    return number_sessions(dedup, cfg.gap_seconds).withColumn(
        "session_id", F.col("session_number").cast("string")).select(*SESSIONIZED_COLUMNS)


def session_stats(sessionized: DataFrame) -> DataFrame:
    """Rows, sessions and events per session (2 decimals) of a session table.

    Sessions are counted from ``is_new_session`` (each opens exactly one),
    which avoids a distinct over ``session_id``.
    """
    counts = sessionized.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_new_session")).alias("session_count"),
    )
    return _with_average(counts)


def session_counts(dedup: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The figures of :func:`session_stats`, from session summaries and without numbering sessions."""
    return _with_average(session_summary(dedup, USER_SCOPE, cfg.gap_seconds).agg(
        F.coalesce(F.sum("behavior_num"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("session_count")))


def _with_average(counts: DataFrame) -> DataFrame:
    from clickweave.functions.expressions import fixed_decimals

    return counts.select(
        "total_rows",
        "session_count",
        F.when(
            F.col("session_count") > 0,
            fixed_decimals(F.col("total_rows") / F.col("session_count"), 2),
        )
        .otherwise(F.lit(0.0))
        .alias("avg_events_per_session"),
    )
