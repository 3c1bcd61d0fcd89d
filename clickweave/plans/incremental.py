"""Incremental updates of the event tables with stream arrivals, each of (spark, data_dir).

Inserts only add rows whose key the table lacks (a null-safe anti join), so
a repeated update adds nothing. Tables that change existing rows are
rewritten as a new complete version (:mod:`clickweave.sources.versioned`),
and a day-partitioned table replaces only the day it rebuilds.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.config import DEFAULT
from clickweave.functions.expressions import business_day, is_valid_event
from clickweave.operators import dedup, funnel, sessions
from clickweave.plans import core
from clickweave.schema import EVENT_COLUMNS, EVENT_SCHEMA, KEY_COLUMNS, SESSIONIZED_COLUMNS
from clickweave.sources import versioned
from clickweave.sources.tables import fresh_path, read_table

STREAM_VALID_CTE = """
svalid AS (
  SELECT user_id, item_id, category_id, behavior_type, "timestamp" FROM behavior_stream
  WHERE user_id > 0 AND behavior_type IN ('pv', 'fav', 'cart', 'buy')
    AND "timestamp" BETWEEN 1483200000 AND 1514764799
)"""


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five event columns of each distinct stream message (redeliveries once)."""
    stream = read_table(spark, data_dir, "behavior_stream")
    return stream.dropDuplicates(["seq_no"]).select(*EVENT_COLUMNS)


def valid_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_events(spark, data_dir).where(is_valid_event(DEFAULT))


def _null_safe_keys(left: DataFrame, right: DataFrame, keys):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def insert_new_events(table: str, source: DataFrame) -> int:
    """Append source events whose key the table lacks; returns rows added.

    The table is partitioned by business day. The source is reduced to one
    row per key (smallest category) first; the anti join is null-safe (a
    null item id matches a null item id) and also matches on the day, which
    the timestamp decides; only the day partitions the source touches are read.
    """
    spark = source.sparkSession
    candidates = dedup.dedup_events(source).withColumn("day", business_day("timestamp")).alias("s")
    # At most one value per calendar day, so this list is small by construction;
    # filtering on it prunes the target to the touched day partitions.
    days = [r.day for r in candidates.select("day").distinct().collect()]
    current = spark.read.parquet(table).where(F.col("day").isin(days))
    keys = KEY_COLUMNS + ["day"]
    fresh = candidates.join(current.alias("t"), _null_safe_keys(candidates, current, keys), "left_anti")
    staged = fresh_path(spark, "incremental_staging")
    fresh.select(*EVENT_COLUMNS, F.lit("stream").alias("source"), "day").write.parquet(staged)
    added = spark.read.parquet(staged)
    n = added.count()
    if n:
        added.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table)
    return n


def write_event_table(events: DataFrame, table: str, source: str) -> None:
    """Create a day-partitioned event table tagged with where its rows came from.

    Rebalancing by day gives each day as many files as its size needs.
    """
    events.withColumn("source", F.lit(source)).withColumn("day", business_day("timestamp")) \
        .hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(table)


# merge_stream_into_events ---------------------------------------------------

MERGE_STREAM_INTO_EVENTS_SQL = "WITH " + core.DEDUP_EVENTS_CTE + "," + STREAM_VALID_CTE + """,
sdedup AS (SELECT user_id, item_id, min(category_id) AS category_id, behavior_type, "timestamp"
           FROM (SELECT DISTINCT * FROM (SELECT seq_no, user_id, item_id, category_id, behavior_type,
             "timestamp" FROM behavior_stream) WHERE user_id > 0
             AND behavior_type IN ('pv', 'fav', 'cart', 'buy') AND "timestamp" BETWEEN 1483200000 AND 1514764799)
           GROUP BY user_id, item_id, behavior_type, "timestamp")
SELECT *, 'log' AS source FROM dedup
UNION ALL
SELECT s.*, 'stream' FROM sdedup s WHERE NOT EXISTS (SELECT 1 FROM dedup d WHERE
  d.user_id IS NOT DISTINCT FROM s.user_id AND d.item_id IS NOT DISTINCT FROM s.item_id
  AND d.behavior_type IS NOT DISTINCT FROM s.behavior_type AND d."timestamp" IS NOT DISTINCT FROM s."timestamp")"""


def merge_stream_into_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated log events plus stream events they lack, merged twice (idempotent)."""
    table = fresh_path(spark, "merge_stream_into_events")
    write_event_table(core.deduplicated(spark, data_dir), table, "log")
    for _ in range(2):
        insert_new_events(table, valid_stream_events(spark, data_dir))
    return spark.read.parquet(table).select(*EVENT_COLUMNS, "source")


# upsert_user_stage_flags ----------------------------------------------------

UPSERT_USER_STAGE_FLAGS_SQL = "WITH " + core.VALID_EVENTS_CTE + "," + STREAM_VALID_CTE + """,
allv AS (SELECT * FROM valid UNION ALL SELECT * FROM svalid)
SELECT user_id, bool_or(behavior_type = 'pv') AS has_pv,
  bool_or(behavior_type IN ('fav', 'cart')) AS has_fav_cart, bool_or(behavior_type = 'buy') AS has_buy
FROM allv GROUP BY user_id"""


def upsert_flags(current: DataFrame, events: DataFrame) -> DataFrame:
    """Add new users and switch flags on (never off) from new events."""
    new = funnel.user_stage_flags(events).select(
        "user_id", *[F.col(c).alias("_n_" + c) for c in funnel.FLAG_COLUMNS])
    merged = current.join(new, "user_id", "full")
    return merged.select(
        "user_id",
        *[(F.coalesce(F.col(c), F.lit(False)) | F.coalesce(F.col("_n_" + c), F.lit(False))).alias(c)
          for c in funnel.FLAG_COLUMNS],
    )


def upsert_user_stage_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user funnel flags from the log, updated in place with the stream (twice)."""
    root = fresh_path(spark, "upsert_user_stage_flags")
    versioned.write_next(funnel.user_stage_flags(core.valid_events(spark, data_dir)), root)
    for _ in range(2):
        current = versioned.read_current(spark, root)
        versioned.write_next(upsert_flags(current, valid_stream_events(spark, data_dir)), root)
    return versioned.read_current(spark, root)


# overwrite_day_partition ----------------------------------------------------

REBUILT_DAY = datetime.date(2017, 11, 25)
_DAY = "(DATE '1970-01-01' + CAST(floor((\"timestamp\" + 28800) / 86400) AS INTEGER))"

OVERWRITE_DAY_PARTITION_SQL = "WITH " + core.DEDUP_EVENTS_CTE + "," + STREAM_VALID_CTE + """,
sv AS (SELECT user_id, item_id, category_id, behavior_type, "timestamp" FROM (SELECT DISTINCT * FROM
  behavior_stream) WHERE user_id > 0 AND behavior_type IN ('pv', 'fav', 'cart', 'buy')
  AND "timestamp" BETWEEN 1483200000 AND 1514764799),
d AS (SELECT *, """ + _DAY + """ AS day FROM dedup),
rebuilt AS (SELECT user_id, item_id, min(category_id) AS category_id, behavior_type, "timestamp",
    """ + _DAY + """ AS day
  FROM (SELECT * FROM valid UNION ALL SELECT * FROM sv) WHERE """ + _DAY + """ = DATE '2017-11-25'
  GROUP BY user_id, item_id, behavior_type, "timestamp")
SELECT * FROM d WHERE day <> DATE '2017-11-25' UNION ALL SELECT * FROM rebuilt"""


def rebuild_day(table: str, events: DataFrame, day: datetime.date) -> None:
    """Replace one day partition of a day-partitioned table, leaving the others."""
    rows = dedup.dedup_events(events.where(business_day("timestamp") == F.lit(day)))
    rows.withColumn("day", business_day("timestamp")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)


def overwrite_day_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A day-partitioned event table with one day rebuilt from log plus stream (twice)."""
    table = fresh_path(spark, "overwrite_day_partition")
    core.deduplicated(spark, data_dir).withColumn("day", business_day("timestamp")) \
        .hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(table)
    both = core.valid_events(spark, data_dir).unionByName(valid_stream_events(spark, data_dir))
    for _ in range(2):
        rebuild_day(table, both, REBUILT_DAY)
    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(table).select(
        *EVENT_COLUMNS, "day")


# incremental_sessionize -----------------------------------------------------

def incremental_sessionize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionized table updated in place with stream events; equals a full recomputation.

    New events are inserted into the deduplicated table (only keys it
    lacks), and the session table is rebuilt from it as a new version, since
    one new event can shift every later global session id. A repeated update
    inserts nothing and rebuilds the same table.
    """
    events_table, sessions_root = (fresh_path(spark, "incremental_sessionize") for _ in range(2))
    write_event_table(core.deduplicated(spark, data_dir), events_table, "log")
    new = stream_events(spark, data_dir).where(is_valid_event(DEFAULT))
    for attempt in ("first", "again"):
        added = insert_new_events(events_table, new)
        # The event table was just written, so the first pass always cuts it anew.
        if added or attempt == "first":
            dedup_df = spark.read.parquet(events_table).select(*EVENT_COLUMNS)
            versioned.write_next(sessions.sessionize(dedup_df), sessions_root)
    return versioned.read_current(spark, sessions_root).select(*SESSIONIZED_COLUMNS)


LOG_AND_STREAM_SQL = (
    "(SELECT user_id, item_id, category_id, behavior_type, \"timestamp\" FROM behavior_log "
    "UNION ALL SELECT user_id, item_id, category_id, behavior_type, \"timestamp\" FROM "
    "(SELECT DISTINCT * FROM behavior_stream))"
)
INCREMENTAL_SESSIONIZE_SQL = core.SESSIONIZE_SQL.replace("FROM behavior_log", "FROM " + LOG_AND_STREAM_SQL)
