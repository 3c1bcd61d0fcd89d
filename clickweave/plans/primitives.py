"""Single-operator jobs of the batch job, each of (spark, data_dir).

These expose the building blocks on their own (one filter, the event gaps,
per-event session numbers, the ordered session file, the union of behaviour
parts) so each can be checked and timed separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import DEFAULT
from clickweave.operators import cleaning, sessions
from clickweave.operators.ordered import number_sessions
from clickweave.plans import core
from clickweave.schema import EVENT_COLUMNS
from clickweave.sources import sinks
from clickweave.sources.tables import fresh_path, read_log

_LOG = "SELECT user_id, item_id, category_id, behavior_type, \"timestamp\" FROM behavior_log"

FILTER_TIME_RANGE_SQL = _LOG + ' WHERE "timestamp" BETWEEN 1483200000 AND 1514764799'
FILTER_BEHAVIOR_SQL = _LOG + " WHERE behavior_type IN ('pv', 'fav', 'cart', 'buy')"
FILTER_VALID_USER_SQL = _LOG + " WHERE user_id > 0"
ROW_COUNT_SQL = "SELECT count(*) AS rows FROM behavior_log"


def filter_time_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose timestamp lies within the inclusive 2017 bounds."""
    return read_log(spark, data_dir).where(
        F.col("timestamp").between(DEFAULT.min_ts, DEFAULT.max_ts))


def filter_behavior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose behaviour is exactly one of the four names."""
    return read_log(spark, data_dir).where(F.col("behavior_type").isin(*DEFAULT.behaviors))


def filter_valid_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with a positive user id."""
    return read_log(spark, data_dir).where(F.col("user_id") > 0)


def row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the log."""
    return read_log(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))


# select_behavior / union_partitions -----------------------------------------

SELECT_BEHAVIOR_SQL = "WITH " + core.VALID_EVENTS_CTE + " SELECT * FROM valid WHERE behavior_type = 'buy'"
UNION_PARTITIONS_SQL = core.CLEAN_EVENTS_SQL


def _staged(spark: SparkSession, data_dir: str, job: str) -> str:
    folder = fresh_path(spark, job)
    sinks.write_partitioned_events(core.valid_events(spark, data_dir), folder)
    return folder


def select_behavior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases read from the behaviour-split staging folder (only that part is scanned)."""
    folder = _staged(spark, data_dir, "select_behavior")
    return cleaning.select_behavior(sinks.read_partitioned_events(spark, folder), "buy")


def union_partitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All behaviour parts of the staging folder as one table, in the fixed column order."""
    folder = _staged(spark, data_dir, "union_partitions")
    return sinks.read_partitioned_events(spark, folder)


# event_gaps / session_seq / sort_events -------------------------------------

EVENT_GAPS_SQL = "WITH " + core.USER_SESSIONS_CTE + """
SELECT user_id, item_id, behavior_type, "timestamp", "timestamp" - timediff AS prev_timestamp, timediff
FROM gaps"""

SESSION_SEQ_SQL = "WITH " + core.USER_SESSIONS_CTE + """
SELECT user_id, item_id, behavior_type, "timestamp", is_new_session, session_seq FROM numbered"""

SORT_EVENTS_SQL = core.SESSIONIZE_SQL


def event_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated event with its user's previous timestamp and the gap to it."""
    return sessions.event_gaps(core.deduplicated(spark, data_dir))


def session_seq_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated event with its session start flag and the user's session number."""
    numbered = number_sessions(core.deduplicated(spark, data_dir), DEFAULT.gap_seconds)
    return numbered.select("user_id", "item_id", "behavior_type", "timestamp", "is_new_session",
                           F.col("session_seq").cast("long"))


def sort_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionized events written sorted by user and time, read back in file order."""
    folder = fresh_path(spark, "sort_events")
    ordered = sessions.sessionize(core.deduplicated(spark, data_dir))
    ordered.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select(*EVENT_COLUMNS, "timediff", "is_new_session",
                                             "session_id")
