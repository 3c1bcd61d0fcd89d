"""Sessions as a table that changes with every batch of events, and the changes themselves.

:func:`add_events` takes the sessions so far and new events, and gives one table
with both results: all sessions as they are now, those that are gone, and what
changed. One shuffle on the user does it, and the next step reads this table.

:func:`changes_by_date` gives the changes of many dates at once. Messages far
apart in time never meet in a session, so a date only has to be compared with
the one before where both have messages of the same stretch of activity. All
other sessions are not touched, however many dates follow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.config import DEFAULT
from clickweave.operators import sessions
from clickweave.sources import files
from clickweave.sources.tables import fresh_path
from clickweave.streaming import arrivals as A
from clickweave.streaming.jobs import merge_sessions

STREAM_SESSION_UPDATES_SQL = """
WITH m AS (SELECT DISTINCT user_id, "timestamp", seq_no, CAST(epoch_us(arrival_ts) // 86400000000 AS INTEGER) AS d
  FROM behavior_stream WHERE user_id > 0 AND behavior_type IN ('pv', 'fav', 'cart', 'buy')
    AND "timestamp" BETWEEN 1483200000 AND 1514764799),
days AS (SELECT DISTINCT CAST(epoch_us(arrival_ts) // 86400000000 AS INTEGER) AS day FROM behavior_stream),
g AS (SELECT day, user_id, "timestamp", "timestamp" - lag("timestamp") OVER (PARTITION BY day, user_id
        ORDER BY "timestamp") AS gap FROM days JOIN m ON d <= day),
n AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY day, user_id
        ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM g),
state AS (SELECT day, user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events
  FROM n GROUP BY day, user_id, s),
earlier AS (SELECT a.day AS next_day, s.* FROM state s JOIN days a
  ON s.day = (SELECT max(b.day) FROM days b WHERE b.day < a.day))
SELECT DATE '1970-01-01' + coalesce(s.day, e.next_day) AS batch_date, coalesce(s.user_id, e.user_id) AS user_id,
  coalesce(s.session_start, e.session_start) AS session_start, s.session_end, s.events,
  CASE WHEN e.day IS NULL THEN 'new' WHEN s.day IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM state s FULL JOIN earlier e
  ON s.day = e.next_day AND s.user_id = e.user_id AND s.session_start = e.session_start
WHERE s.session_end IS DISTINCT FROM e.session_end OR s.events IS DISTINCT FROM e.events"""


def step_schema(scope: tuple[str, ...]) -> str:
    columns = {"user_id": "bigint", "behavior_type": "string"}
    return (", ".join(f"{c} {columns[c]}" for c in scope)
            + ", session_start bigint, session_end bigint, events bigint, change string")


def no_sessions(spark: SparkSession, scope: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame([], step_schema(scope))


def add_events(before: DataFrame, events: DataFrame, scope: tuple[str, ...], gap: int = DEFAULT.gap_seconds) -> DataFrame:
    """The step after ``before`` with new events: sessions with what happened to each.

    ``change`` is null for a session that stays as it was, else ``new``,
    ``changed`` or ``removed``. A session whose start moves earlier, or that
    joins an earlier one, is removed under its old start, and its end and
    events are null.
    """
    added = sessions.session_summary(events, scope, gap).select(
        *scope, "session_start", "session_end", F.col("behavior_num").alias("events"), F.lit(False).alias("old"))
    known = before.where(~F.col("change").eqNullSafe("removed")).select(
        *scope, "session_start", "session_end", "events", F.lit(True).alias("old"))
    merged = merge_sessions(known.unionByName(added), scope, gap, starts=F.collect_list(F.when(F.col("old"), F.col("session_start"))),
                            grown=~F.bool_and("old"))
    now = F.struct(
        F.col("session_start"), F.col("session_end"), F.col("events"),
        F.when(F.col("grown") | (F.size("starts") > 1),
               F.when(F.array_contains("starts", F.col("session_start")), "changed").otherwise("new")).alias("change"))
    gone = F.transform(F.array_remove("starts", F.col("session_start")), lambda start: F.struct(
        start.alias("session_start"), F.lit(None).cast("bigint").alias("session_end"),
        F.lit(None).cast("bigint").alias("events"), F.lit("removed").alias("change")))
    return merged.select(*scope, F.explode(F.concat(F.array(now), gone)).alias("s")).select(*scope, "s.*")


CHANGES = step_schema(sessions.USER_SCOPE) + ", day int"


def changes_by_date(before: DataFrame | None, events: DataFrame, first: int, gap: int = DEFAULT.gap_seconds) -> DataFrame:
    """What each ``day`` of ``events`` creates, changes or removes among the users' sessions.

    ``before`` has the sessions as they were before the day ``first``.
    """
    pieces = sessions.session_summary(events, ("user_id", "day"), gap).select(
        "user_id", "day", "session_start", "session_end", F.col("behavior_num").alias("events"))
    if before is not None:
        pieces = pieces.unionByName(before.select(
            "user_id", F.lit(first - 1).alias("day"), "session_start", "session_end", "events"))

    # Stretches are the sessions that all days give together. A user has few, as in merge_sessions.
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    until = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretch = Window.partitionBy("user_id", "stretch")
    as_of = (
        pieces.withColumn("opens", F.when(F.col("session_start") - until <= gap, 0).otherwise(1))
        .withColumn("stretch", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("days", F.array_sort(F.collect_set("day").over(stretch)))
        .where(F.element_at("days", -1) >= first)
        .withColumn("nth", F.explode(F.sequence(F.array_position("days", F.col("day")).cast("int"), F.size("days"))))
    )
    states = merge_sessions(as_of, ("user_id", "stretch", "nth"), gap, days=F.first("days"))

    same_start = Window.partitionBy("user_id", "stretch", "session_start").orderBy("nth")
    earlier = F.lag(F.struct("nth", "session_end", "events")).over(same_start)
    stays = F.lead("nth").over(same_start).eqNullSafe(F.col("nth") + 1)
    now = F.struct(
        F.element_at("days", F.col("nth")).alias("day"), F.col("session_end"), F.col("events"),
        F.when(~F.col("earlier.nth").eqNullSafe(F.col("nth") - 1), "new")
        .when((F.col("earlier.session_end") != F.col("session_end")) | (F.col("earlier.events") != F.col("events")),
              "changed").alias("change"))
    gone = F.struct(
        F.get("days", F.col("nth")).alias("day"), F.lit(None).cast("bigint").alias("session_end"),
        F.lit(None).cast("bigint").alias("events"),
        F.when(~F.col("stays") & (F.col("nth") < F.size("days")), "removed").alias("change"))
    return (states.withColumn("earlier", earlier).withColumn("stays", stays)
            .select("user_id", "session_start", F.inline(F.array(now, gone)))
            .where(F.col("change").isNotNull() & (F.col("day") >= first))
            .select("user_id", "session_start", "session_end", "events", "change", "day"))


def _sessions_before(spark: SparkSession, changes: str, first: int) -> DataFrame | None:
    """The sessions as the changes of all days before ``first`` leave them."""
    if not files.exists(spark, changes):
        return None
    last = F.max_by(F.struct("session_end", "events"), "day").alias("last")
    return (spark.read.schema(CHANGES).parquet(changes).where(F.col("day") < first)
            .groupBy("user_id", "session_start").agg(last)
            .select("user_id", "session_start", "last.*").where("session_end IS NOT NULL"))


def run_session_updates(spark: SparkSession, folder: str, root: str, pattern: str | None = None) -> None:
    """Process the arrivals landed so far under ``folder``, by arrival date (UTC).

    Restartable on ``root``. When messages of an earlier date land later, that
    date and those after it are done again.
    """
    changes, messages = os.path.join(root, "changes"), os.path.join(root, "messages")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = A.new_messages(batch, batch_id, root)
        first = new.agg(F.floor(F.min(F.unix_seconds("arrival_ts")) / 86400).cast("int").alias("day")).first()["day"]
        if first is None:
            return
        stored = A.read_parts(session, messages, A.MESSAGE_SCHEMA + ", batch_id bigint, day int", keep_batch_id=True)
        events = stored.where((F.col("day") >= first) & A.valid_message())
        # A day with valid messages always changes a session, so every day that is done again is replaced.
        (changes_by_date(_sessions_before(session, changes, first), events, first)
         .hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(changes))

    A.run_until_caught_up(A.read_arrivals(spark, folder, pattern=pattern), write, os.path.join(root, "_checkpoint"))


def read_updates(spark: SparkSession, root: str) -> DataFrame:
    """The sessions that each arrival date created, changed or removed."""
    return A.read_parts(spark, os.path.join(root, "changes"), CHANGES).select(
        F.date_from_unix_date("day").alias("batch_date"), "user_id", "session_start", "session_end", "events", "change")


def stream_session_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each arrival date, the sessions it created, changed or removed."""
    root = fresh_path(spark, "stream_session_updates")
    for _ in range(2):  # a restart finds nothing new
        run_session_updates(spark, data_dir, root)
    return read_updates(spark, root)
