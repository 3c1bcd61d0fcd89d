"""Streaming jobs over the arrival stream, each of (spark, data_dir).

Each job streams the arrival table through its checkpoint into
batch-partitioned tables under the shared workspace (see
:mod:`clickweave.streaming.arrivals`), runs the stream a second time as a
restart would (which finds nothing new), and returns the final result read
back from those tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.config import DEFAULT
from clickweave.operators import sessions
from clickweave.schema import EVENT_COLUMNS, KEY_COLUMNS
from clickweave.sources.tables import fresh_path
from clickweave.streaming import arrivals as A

STREAM_COLUMNS = ["seq_no", "arrival_ts", "collector", *EVENT_COLUMNS]
MESSAGE_SCHEMA = A.MESSAGE_SCHEMA


# Oracle SQL: redeliveries removed, the validity rule, and the arrival lag.
MESSAGES_CTE = """
msgs AS (SELECT DISTINCT * FROM behavior_stream),
vmsgs AS (SELECT *, epoch_us(arrival_ts) / 1000000.0 - "timestamp" AS lag FROM msgs
  WHERE user_id > 0 AND behavior_type IN ('pv', 'fav', 'cart', 'buy')
    AND "timestamp" BETWEEN 1483200000 AND 1514764799)"""

STREAM_INGEST_DEDUP_SQL = "SELECT DISTINCT * FROM behavior_stream"
STREAM_EVENT_DEDUP_SQL = "WITH " + MESSAGES_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id, behavior_type, "timestamp"
        ORDER BY arrival_ts, seq_no) AS rn FROM vmsgs)
SELECT seq_no, arrival_ts, user_id, item_id, category_id, behavior_type, "timestamp" FROM r WHERE rn = 1"""
STREAM_HOURLY_COUNTS_SQL = "WITH " + MESSAGES_CTE + """
SELECT to_timestamp(floor("timestamp" / 3600) * 3600) AS window_start, behavior_type,
  count(*) AS events, count(DISTINCT user_id) AS users
FROM vmsgs WHERE lag <= 7200 GROUP BY ALL"""
STREAM_LATE_QUARANTINE_SQL = "WITH " + MESSAGES_CTE + """,
t AS (SELECT m.seq_no, CASE WHEN v.seq_no IS NULL THEN 'invalid' WHEN v.lag > 7200 THEN 'late' END AS reason,
        epoch_us(m.arrival_ts) / 1000000.0 - m."timestamp" AS lag_seconds
      FROM msgs m LEFT JOIN vmsgs v ON m.seq_no = v.seq_no)
SELECT * FROM t WHERE reason IS NOT NULL"""
STREAM_ARRIVAL_LAG_SQL = """
WITH per AS (SELECT collector, seq_no, count(*) AS copies,
    max(epoch_us(arrival_ts) / 1000000.0 - "timestamp") AS lag FROM behavior_stream GROUP BY ALL)
SELECT collector, count(*) AS messages, count(*) FILTER (WHERE lag > 7200) AS late_messages,
  max(lag) AS max_lag_seconds, CAST(sum(copies - 1) AS BIGINT) AS redeliveries
FROM per GROUP BY collector"""
STREAM_ACTIVE_USERS_SLIDING_SQL = "WITH " + MESSAGES_CTE + """,
w AS (SELECT user_id, CAST(floor("timestamp" / 900) * 900 AS BIGINT) - k * 900 AS s
      FROM vmsgs, (VALUES (0), (1), (2), (3)) t(k))
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 3600) AS window_end,
  count(DISTINCT user_id) AS active_users
FROM w GROUP BY s"""
STREAM_RUNNING_FUNNEL_SQL = "WITH " + MESSAGES_CTE + """
SELECT count(DISTINCT user_id) FILTER (WHERE behavior_type = 'pv') AS pv_users,
  count(DISTINCT user_id) FILTER (WHERE behavior_type IN ('fav', 'cart')) AS fav_cart_users,
  count(DISTINCT user_id) FILTER (WHERE behavior_type = 'buy') AS buy_users
FROM vmsgs"""
STREAM_SESSION_WINDOWS_SQL = "WITH " + MESSAGES_CTE + """,
g AS (SELECT user_id, "timestamp", "timestamp" - lag("timestamp") OVER (PARTITION BY user_id
        ORDER BY "timestamp") AS d FROM vmsgs),
n AS (SELECT *, sum(CASE WHEN d IS NULL OR d > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id
        ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM g)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events
FROM n GROUP BY user_id, s"""
STREAM_BOT_ALERTS_SQL = "WITH " + MESSAGES_CTE + """,
e AS (SELECT DISTINCT user_id, item_id, behavior_type, "timestamp" FROM vmsgs),
g AS (SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY user_id, behavior_type
        ORDER BY "timestamp", item_id NULLS FIRST) AS d FROM e),
n AS (SELECT *, sum(CASE WHEN d IS NULL OR d > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id,
        behavior_type ORDER BY "timestamp", item_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS s FROM g),
ss AS (SELECT user_id, behavior_type, min("timestamp") AS session_start, max("timestamp") AS session_end,
         count(*) AS events FROM n GROUP BY user_id, behavior_type, s)
SELECT * FROM ss WHERE session_end - session_start > 28800 AND events >= 10"""


def _new_only(handler, root: str):
    """``handler`` for the messages of a batch that no earlier batch had."""
    return lambda batch, batch_id: handler(A.new_messages(batch, batch_id, root), batch_id)


def _run(spark: SparkSession, data_dir: str, job: str, handler, dedup: bool = True):
    """Stream the arrivals through ``handler`` twice (start, then restart)."""
    root = fresh_path(spark, job)
    write = _new_only(handler(root), root) if dedup else handler(root)
    for _ in range(2):
        A.run_until_caught_up(A.read_arrivals(spark, data_dir), write, os.path.join(root, "_checkpoint"))
    return root


# stream_ingest_dedup ----------------------------------------------------------

def ingest(spark: SparkSession, folder: str, root: str, pattern: str | None = None) -> DataFrame:
    """Store the messages landed so far under ``folder``, each once; restartable on ``root``."""
    A.run_until_caught_up(A.read_arrivals(spark, folder, pattern=pattern), _new_only(lambda *_: None, root),
                          os.path.join(root, "_checkpoint"))
    return A.read_parts(spark, os.path.join(root, "messages"), MESSAGE_SCHEMA).select(*STREAM_COLUMNS)


def stream_ingest_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message appended once to an event table, across restarts."""
    root = fresh_path(spark, "stream_ingest_dedup")
    ingest(spark, data_dir, root)
    return ingest(spark, data_dir, root)


# stream_event_dedup -----------------------------------------------------------

def stream_event_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages reduced to one per event key, from the earliest arrival."""
    first = F.min(F.struct("arrival_ts", "seq_no", "category_id")).alias("_first")

    def handler(root):
        def write(batch: DataFrame, batch_id: int) -> None:
            part = batch.where(A.valid_message()).groupBy(*KEY_COLUMNS).agg(first)
            A.write_batch(part, os.path.join(root, "firsts"), batch_id)
        return write

    root = _run(spark, data_dir, "stream_event_dedup", handler)
    schema = ("user_id bigint, item_id bigint, behavior_type string, timestamp bigint, "
              "_first struct<arrival_ts: timestamp, seq_no: bigint, category_id: bigint>")
    parts = A.read_parts(spark, os.path.join(root, "firsts"), schema)
    return parts.groupBy(*KEY_COLUMNS).agg(F.min("_first").alias("f")).select(
        F.col("f.seq_no").alias("seq_no"), F.col("f.arrival_ts").alias("arrival_ts"),
        "user_id", "item_id", F.col("f.category_id").alias("category_id"),
        "behavior_type", "timestamp",
    )


# stream_hourly_counts ---------------------------------------------------------

def stream_hourly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly (event time) events and users per behaviour; late rows routed aside."""
    def handler(root):
        def write(batch: DataFrame, batch_id: int) -> None:
            valid = batch.where(A.valid_message())
            late = valid.where(A.is_late())
            A.write_batch(late.select(*STREAM_COLUMNS), os.path.join(root, "late_rows"), batch_id)
            on_time = valid.where(~A.is_late()).withColumn(
                "window_start", F.window(A.event_time(), "1 hour").start)
            part = on_time.groupBy("window_start", "behavior_type", "user_id").agg(
                F.count(F.lit(1)).alias("events"))
            A.write_batch(part, os.path.join(root, "hourly"), batch_id)
        return write

    root = _run(spark, data_dir, "stream_hourly_counts", handler)
    parts = A.read_parts(spark, os.path.join(root, "hourly"),
                         "window_start timestamp, behavior_type string, user_id bigint, events bigint")
    per_user = parts.groupBy("window_start", "behavior_type", "user_id").agg(
        F.sum("events").alias("events"))
    return per_user.groupBy("window_start", "behavior_type").agg(
        F.sum("events").cast("long").alias("events"), F.count(F.lit(1)).alias("users"))


# stream_late_quarantine -------------------------------------------------------

def stream_late_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid or late messages written to a side table; valid on-time ones to the main one."""
    def handler(root):
        def write(batch: DataFrame, batch_id: int) -> None:
            reason = F.when(~A.valid_message(), F.lit("invalid")).when(A.is_late(), F.lit("late"))
            tagged = batch.withColumn("reason", reason)
            side = tagged.where(F.col("reason").isNotNull()).select(
                "seq_no", "reason", A.lag_seconds().alias("lag_seconds"))
            A.write_batch(side, os.path.join(root, "rejected"), batch_id)
            A.write_batch(tagged.where(F.col("reason").isNull()).select(*STREAM_COLUMNS),
                          os.path.join(root, "accepted"), batch_id)
        return write

    root = _run(spark, data_dir, "stream_late_quarantine", handler)
    return A.read_parts(spark, os.path.join(root, "rejected"),
                        "seq_no bigint, reason string, lag_seconds double")


# stream_arrival_lag -----------------------------------------------------------

def stream_arrival_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector: messages, late messages, worst lag and redeliveries."""
    def handler(root):
        def write(batch: DataFrame, batch_id: int) -> None:
            part = batch.groupBy("collector", "seq_no").agg(
                F.count(F.lit(1)).alias("copies"),
                F.max(A.lag_seconds()).alias("lag"),
            )
            A.write_batch(part, os.path.join(root, "messages"), batch_id)
        return write

    # Redeliveries are what this job measures, so the stream is not deduplicated.
    root = _run(spark, data_dir, "stream_arrival_lag", handler, dedup=False)
    parts = A.read_parts(spark, os.path.join(root, "messages"),
                         "collector string, seq_no bigint, copies bigint, lag double")
    per_message = parts.groupBy("collector", "seq_no").agg(
        F.sum("copies").alias("copies"), F.max("lag").alias("lag"))
    return per_message.groupBy("collector").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag") > float(A.LATE_AFTER_SECONDS)).alias("late_messages"),
        F.max("lag").alias("max_lag_seconds"),
        F.sum(F.col("copies") - 1).cast("long").alias("redeliveries"),
    )


# stream_active_users_sliding --------------------------------------------------

def stream_active_users_sliding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users in one-hour event-time windows sliding every 15 minutes."""
    def handler(root):
        def write(batch: DataFrame, batch_id: int) -> None:
            windows = batch.where(A.valid_message()).select(
                F.window(A.event_time(), "1 hour", "15 minutes").alias("w"), "user_id")
            part = windows.select(F.col("w.start").alias("window_start"),
                                  F.col("w.end").alias("window_end"), "user_id").distinct()
            A.write_batch(part, os.path.join(root, "window_users"), batch_id)
        return write

    root = _run(spark, data_dir, "stream_active_users_sliding", handler)
    parts = A.read_parts(spark, os.path.join(root, "window_users"),
                         "window_start timestamp, window_end timestamp, user_id bigint")
    return parts.groupBy("window_start", "window_end").agg(
        F.count_distinct("user_id").alias("active_users"))


# stream_running_funnel --------------------------------------------------------

SNAPSHOT_SCHEMA = "pv_users bigint, fav_cart_users bigint, buy_users bigint, batch_id bigint"


def _funnel_snapshot_handler(root: str):
    """foreachBatch handler: previous snapshot plus this batch's first stage arrivals."""
    snapshots = os.path.join(root, "snapshots")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrivals = batch.agg(
            F.count_if(F.col("stage") == "pv").alias("pv"),
            F.count_if(F.col("stage") == "fav_cart").alias("fav_cart"),
            F.count_if(F.col("stage") == "buy").alias("buy"),
        )
        # The previous snapshot is one row of three counts.
        previous = A.read_parts(session, snapshots, SNAPSHOT_SCHEMA, keep_batch_id=True) \
            .where(F.col("batch_id") < batch_id) \
            .agg(F.max_by(F.struct("pv_users", "fav_cart_users", "buy_users"), "batch_id").alias("p")) \
            .first()["p"]
        base = previous.asDict() if previous is not None else {}
        snapshot = arrivals.select(
            *[(F.lit(base.get(f"{c}_users") or 0).cast("long") + F.col(c)).alias(f"{c}_users")
              for c in ("pv", "fav_cart", "buy")],
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        A.write_batch(snapshot, snapshots, batch_id)
    return write


def stream_running_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent funnel counts, a snapshot emitted after every micro-batch.

    A streaming ``dropDuplicates`` on (user, stage) keeps, in the state
    store, every user's stages seen so far, so each batch passes on only the
    first arrival of a user at a stage. A batch's snapshot is the previous
    snapshot plus those arrivals, so the work per batch follows the batch,
    not the stream so far.
    """
    root = fresh_path(spark, "stream_running_funnel")
    for _ in range(2):
        run_running_funnel(spark, data_dir, root)
    return latest_funnel_snapshot(spark, root)


def run_running_funnel(spark: SparkSession, folder: str, root: str, pattern: str | None = None) -> None:
    """Process the arrivals landed so far under ``folder``; restartable on ``root``."""
    b = F.col("behavior_type")
    stage = F.when(b == "pv", "pv").when(b.isin("fav", "cart"), "fav_cart").when(b == "buy", "buy")
    firsts = (
        A.read_arrivals(spark, folder, pattern=pattern)
        .where(A.valid_message())
        .select("user_id", stage.alias("stage"))
        .dropDuplicates(["user_id", "stage"])
    )
    A.run_until_caught_up(firsts, _funnel_snapshot_handler(root), os.path.join(root, "_checkpoint"))


def latest_funnel_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The funnel counts of the last processed micro-batch."""
    snaps = A.read_parts(spark, os.path.join(root, "snapshots"), SNAPSHOT_SCHEMA, keep_batch_id=True)
    latest = snaps.agg(F.max_by(F.struct("pv_users", "fav_cart_users", "buy_users"),
                                F.col("batch_id")).alias("s"))
    return latest.select(
        F.coalesce(F.col("s.pv_users"), F.lit(0)).cast("long").alias("pv_users"),
        F.coalesce(F.col("s.fav_cart_users"), F.lit(0)).cast("long").alias("fav_cart_users"),
        F.coalesce(F.col("s.buy_users"), F.lit(0)).cast("long").alias("buy_users"),
    )


# stream_session_windows and stream_bot_alerts ---------------------------------

SESSION_SCHEMA = "user_id bigint, session_start bigint, session_end bigint, events bigint"
ALERT_SCHEMA = "user_id bigint, behavior_type string, session_start bigint, batch_id bigint"


def merge_sessions(parts: DataFrame, scope: tuple[str, ...], gap: int, **more: Column) -> DataFrame:
    """Sessions joined wherever at most ``gap`` seconds lie between them.

    ``more`` names further aggregates of the joined ones. A scope has at most one session per ``gap`` seconds, so a window over its
    sessions is bounded by time, not by the number of events.
    """
    in_order = Window.partitionBy(*scope).orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.col("session_start") - before > gap)
    return (
        parts.withColumn("_opens", opens.cast("int"))
        .withColumn("_number", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*scope, "_number")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
             F.sum("events").alias("events"), *[column.alias(name) for name, column in more.items()])
        .select(*scope, "session_start", "session_end", "events", *more)
    )


def _update_sessions(events: DataFrame, batch_id: int, root: str, scope: tuple[str, ...]) -> DataFrame:
    """Add a batch's events to the stored sessions; returns all sessions of the scopes it touched.

    New events only extend or join sessions, so earlier messages are not read
    again. The sessions are written with the batch id and read back.
    """
    new = sessions.session_summary(events, scope, DEFAULT.gap_seconds).select(
        *scope, "session_start", "session_end", F.col("behavior_num").alias("events"))
    touched = events.select(*scope).distinct()
    stored = current_stream_sessions(events.sparkSession, root, scope, before=batch_id)
    both = stored.join(touched, list(scope), "left_semi").unionByName(new)
    table = os.path.join(root, "sessions")
    A.write_batch(merge_sessions(both, scope, DEFAULT.gap_seconds), table, batch_id)
    return events.sparkSession.read.schema(_session_schema(scope)).parquet(A.batch_folder(table, batch_id))


def _session_schema(scope: tuple[str, ...]) -> str:
    return SESSION_SCHEMA + (", behavior_type string" if "behavior_type" in scope else "")


def current_stream_sessions(spark: SparkSession, root: str, scope: tuple[str, ...] = sessions.USER_SCOPE,
                            before: int | None = None) -> DataFrame:
    """Each scope's sessions from the latest batch that touched it (``before`` a batch)."""
    parts = A.read_parts(spark, os.path.join(root, "sessions"), _session_schema(scope) + ", batch_id bigint",
                         keep_batch_id=True)
    if before is not None:
        parts = parts.where(F.col("batch_id") < before)
    latest = parts.groupBy(*scope).agg(F.max("batch_id").alias("batch_id"))
    return parts.join(latest, [*scope, "batch_id"]).select(*scope, "session_start", "session_end", "events")


def run_stream_sessions(spark: SparkSession, folder: str, root: str, pattern: str | None = None) -> None:
    """Process the arrivals landed so far under ``folder``; restartable on ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _update_sessions(batch.where(A.valid_message()), batch_id, root, sessions.USER_SCOPE)

    A.run_until_caught_up(A.read_arrivals(spark, folder, pattern=pattern), _new_only(write, root),
                          os.path.join(root, "_checkpoint"))


def stream_session_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 30-minute-gap sessions over all valid messages, late ones included."""
    root = fresh_path(spark, "stream_session_windows")
    for _ in range(2):
        run_stream_sessions(spark, data_dir, root)
    return current_stream_sessions(spark, root)


def _alerted(found: DataFrame, alerts: DataFrame, how: str) -> DataFrame:
    """Sessions with (``left_semi``) or without (``left_anti``) an alert whose start lies inside."""
    a = alerts.select("user_id", "behavior_type", F.col("session_start").alias("_at"))
    inside = ((found["user_id"] == a["user_id"]) & (found["behavior_type"] == a["behavior_type"])
              & a["_at"].between(found["session_start"], found["session_end"]))
    return found.join(a, inside, how)


def _is_abnormal():
    span = F.col("session_end") - F.col("session_start")
    return (span > DEFAULT.abnormal_duration_seconds) & (F.col("events") >= DEFAULT.abnormal_min_events)


def run_bot_alerts(spark: SparkSession, folder: str, root: str, pattern: str | None = None) -> None:
    """Alert on the arrivals landed so far under ``folder``; restartable on ``root``."""
    scope = sessions.BEHAVIOR_SCOPE
    alerts = os.path.join(root, "alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        # A client's retry has a new seq_no but is the same event.
        events = A.store_new(batch.where(A.valid_message()), batch_id, os.path.join(root, "events"),
                             KEY_COLUMNS, F.col("timestamp"), MESSAGE_SCHEMA)
        found = _update_sessions(events, batch_id, root, scope).where(_is_abnormal())
        earlier = A.read_parts(spark, alerts, ALERT_SCHEMA, keep_batch_id=True).where(F.col("batch_id") < batch_id)
        A.write_batch(_alerted(found, earlier, "left_anti").select(*scope, "session_start"), alerts, batch_id)

    A.run_until_caught_up(A.read_arrivals(spark, folder, pattern=pattern), _new_only(write, root),
                          os.path.join(root, "_checkpoint"))


def alerted_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions that alerts were raised for, as they stand now."""
    alerts = A.read_parts(spark, os.path.join(root, "alerts"), ALERT_SCHEMA, keep_batch_id=True)
    return _alerted(current_stream_sessions(spark, root, sessions.BEHAVIOR_SCOPE), alerts, "left_semi")


def stream_bot_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per abnormal behaviour session among deduplicated valid messages.

    A session that grows or joins another keeps its alert: one whose start
    lies inside the session stands for it.
    """
    root = fresh_path(spark, "stream_bot_alerts")
    for _ in range(2):
        run_bot_alerts(spark, data_dir, root)
    return alerted_sessions(spark, root)
