"""The final event table kept current from the stream: events of normal users, with their sessions.

A late event can join sessions or make a user abnormal, so rows that are
already written have to follow. The table is stored by calendar day (UTC) of
the events. A batch works out which days it touches and writes these anew; all
other days stay in the folders of earlier batches. The state after a batch is a
small file that says which batch wrote each day last, so a reader sees a whole
batch or nothing of it.

Events only ever add to sessions, so a user who is abnormal once stays so.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import DEFAULT
from clickweave.functions.expressions import slice_start
from clickweave.operators import sessions
from clickweave.operators.dedup import dedup_events
from clickweave.schema import EVENT_COLUMNS, KEY_COLUMNS
from clickweave.sources import files
from clickweave.sources.tables import fresh_path
from clickweave.streaming import arrivals as A
from clickweave.streaming.session_updates import add_events, no_sessions, step_schema

FINAL = ("user_id bigint, item_id bigint, category_id bigint, behavior_type string, timestamp bigint, "
         "session_start bigint")
ARRIVED = A.MESSAGE_SCHEMA + ", batch_id bigint, day int"

STREAM_FINAL_EVENTS_SQL = """
WITH e AS (SELECT user_id, item_id, min(category_id) AS category_id, behavior_type, "timestamp" FROM behavior_stream
  WHERE user_id > 0 AND behavior_type IN ('pv', 'fav', 'cart', 'buy') AND "timestamp" BETWEEN 1483200000 AND 1514764799
  GROUP BY user_id, item_id, behavior_type, "timestamp"),
g AS (SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS u,
  "timestamp" - lag("timestamp") OVER (PARTITION BY user_id, behavior_type ORDER BY "timestamp") AS b FROM e),
n AS (SELECT *, sum(CASE WHEN u IS NULL OR u > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id
    ORDER BY "timestamp") AS us, sum(CASE WHEN b IS NULL OR b > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id,
    behavior_type ORDER BY "timestamp") AS bs FROM g),
abnormal AS (SELECT user_id FROM n GROUP BY user_id, behavior_type, bs
  HAVING max("timestamp") - min("timestamp") > 28800 AND count(*) >= 10)
SELECT user_id, item_id, category_id, behavior_type, "timestamp",
  min("timestamp") OVER (PARTITION BY user_id, us) AS session_start
FROM n WHERE user_id NOT IN (SELECT user_id FROM abnormal)"""


def _state(root: str, batch_id: int) -> str:
    return os.path.join(root, "states", f"{batch_id}.json")


def _days_spanned(df: DataFrame) -> DataFrame:
    """The days between session_start and session_end."""
    first, last = (F.floor(F.col(c) / 86400).cast("int") for c in ("session_start", "session_end"))
    return df.select(F.explode(F.sequence(first, last)).alias("day"))


def _with_sessions(events: DataFrame, current: DataFrame) -> DataFrame:
    """Events with the start of the session they lie in.

    Joined by user and time slice: sessions are longer apart than a few per
    slice allow, so a very active user is spread over slices and rows don't multiply.
    """
    width = DEFAULT.slice_seconds
    slices = F.sequence(slice_start("session_start", width), slice_start("session_end", width), F.lit(width))
    parts = current.select("user_id", "session_start", "session_end", F.explode(slices).alias("slice"))
    return (events.withColumn("slice", slice_start("timestamp", width)).join(parts, ["user_id", "slice"])
            .where(F.col("timestamp").between(F.col("session_start"), F.col("session_end")))
            .select(*EVENT_COLUMNS, "session_start"))


def run_final_events(spark: SparkSession, folder: str, root: str, pattern: str | None = None) -> None:
    """Bring the table under ``root`` up to date with the arrivals landed so far; restartable."""
    arrived = os.path.join(root, "arrived")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        state = json.loads(files.read_text(session, _state(root, batch_id - 1)) or "{}") if batch_id else {}

        def step(name: str, scope: tuple[str, ...], events: DataFrame) -> DataFrame:
            """The sessions of ``scope`` after this batch, stored for the next one."""
            path = os.path.join(root, name)
            before = (session.read.schema(step_schema(scope)).parquet(A.batch_folder(path, batch_id - 1))
                      if state else no_sessions(session, scope))
            A.write_batch(add_events(before, events, scope), path, batch_id)
            return session.read.schema(step_schema(scope)).parquet(A.batch_folder(path, batch_id))

        # A known event may still arrive with a smaller category, so all messages are kept.
        valid = batch.where(A.valid_message()).withColumn("day", F.floor(F.col("timestamp") / 86400).cast("int"))
        A.write_days(valid, A.batch_folder(arrived, batch_id))
        stored = session.read.schema(ARRIVED).parquet(arrived).where(F.col("batch_id") <= batch_id)
        own = {r["day"] for r in stored.where(F.col("batch_id") == batch_id).select("day").distinct().collect()}
        first_seen = stored.where(F.col("day").isin(sorted(own))).groupBy(*KEY_COLUMNS).agg(
            F.min("batch_id").alias("batch_id")).where(F.col("batch_id") == batch_id)

        by_user = step("user_sessions", sessions.USER_SCOPE, first_seen)
        by_behavior = step("behavior_sessions", sessions.BEHAVIOR_SCOPE, first_seen)
        long = F.col("session_end") - F.col("session_start") > DEFAULT.abnormal_duration_seconds
        abnormal = by_behavior.where(long & (F.col("events") >= DEFAULT.abnormal_min_events))
        users = abnormal.select("user_id").distinct()

        # Sessions that may have a new start, and all sessions of users who may have turned abnormal.
        current = by_user.where("session_end IS NOT NULL")
        turned = abnormal.where("change IS NOT NULL").select("user_id").distinct()
        moved = _days_spanned(current.where("change IS NOT NULL")).union(
            _days_spanned(current.join(turned, "user_id", "left_semi")))
        days = sorted(own | {r["day"] for r in moved.distinct().collect()})

        events = dedup_events(stored.where(F.col("day").isin(days))).join(users, "user_id", "left_anti")
        A.write_days(_with_sessions(events, current).withColumn("day", F.floor(F.col("timestamp") / 86400).cast("int")),
                     A.batch_folder(os.path.join(root, "final"), batch_id))
        files.write_text(session, _state(root, batch_id), json.dumps(
            {**state, "last": batch_id, **{str(day): batch_id for day in days}}))

    A.run_until_caught_up(A.read_arrivals(spark, folder, pattern=pattern), write, os.path.join(root, "_checkpoint"))


def read_final_events(spark: SparkSession, root: str) -> DataFrame:
    """The table after the last finished batch: each day from the batch that wrote it last."""
    done = files.count_files(spark, os.path.join(root, "states"))
    state = json.loads(files.read_text(spark, _state(root, done - 1))) if done else {}
    state.pop("last", None)
    if not state:
        return spark.createDataFrame([], FINAL)
    written = spark.read.schema(FINAL + ", batch_id bigint, day int").parquet(os.path.join(root, "final"))
    newest = F.create_map(*[F.lit(int(x)) for item in state.items() for x in item])
    return written.where(F.col("batch_id") == newest[F.col("day")]).drop("batch_id", "day")


def stream_final_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated stream events of users who aren't abnormal, with their session's start."""
    root = fresh_path(spark, "stream_final_events")
    for _ in range(2):  # a restart finds nothing new
        run_final_events(spark, data_dir, root)
    return read_final_events(spark, root)
