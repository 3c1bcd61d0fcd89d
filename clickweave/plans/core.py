"""Jobs of the batch behaviour-log job, one per question, each of (spark, data_dir).

Each job reads the tables it needs from ``data_dir`` and returns a
DataFrame. Jobs whose result is a written table write it under the shared
workspace (``spark.checkpoint.dir``) and return the table read back.

Next to each job is DuckDB SQL that states the same result by the plainest
route (for example a global running sum for session ids); the tests run
both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.operators import anomaly, cleaning, dedup, funnel, sessions
from clickweave.schema import EVENT_SCHEMA, SESSIONIZED_COLUMNS, SESSIONIZED_SCHEMA
from clickweave.sources.tables import fresh_path, read_log, read_table

# Shared SQL steps: valid events, then one row per key with the smallest category.
VALID_EVENTS_CTE = """
valid AS (
  SELECT user_id, item_id, category_id, behavior_type, "timestamp" FROM behavior_log
  WHERE user_id > 0 AND behavior_type IN ('pv', 'fav', 'cart', 'buy')
    AND "timestamp" BETWEEN 1483200000 AND 1514764799
)"""
DEDUP_EVENTS_CTE = VALID_EVENTS_CTE + """,
dedup AS (
  SELECT user_id, item_id, min(category_id) AS category_id, behavior_type, "timestamp"
  FROM valid GROUP BY user_id, item_id, behavior_type, "timestamp"
)"""
USER_SESSIONS_CTE = DEDUP_EVENTS_CTE + """,
gaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (
    PARTITION BY user_id ORDER BY "timestamp", behavior_type, item_id NULLS FIRST) AS timediff
  FROM dedup
),
flagged AS (SELECT *, coalesce(timediff > 1800, true) AS is_new_session FROM gaps),
numbered AS (
  SELECT *, CAST(sum(CASE WHEN is_new_session THEN 1 ELSE 0 END) OVER (
    PARTITION BY user_id ORDER BY "timestamp", behavior_type, item_id NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_seq
  FROM flagged
),
user_sessions AS (
  SELECT user_id, session_seq, min("timestamp") AS session_start, max("timestamp") AS session_end,
    count(*) AS behavior_num, max("timestamp") - min("timestamp") AS session_duration
  FROM numbered GROUP BY user_id, session_seq
)"""
BEHAVIOR_SESSIONS_CTE = DEDUP_EVENTS_CTE + """,
bgaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (
    PARTITION BY user_id, behavior_type ORDER BY "timestamp", item_id NULLS FIRST) AS d
  FROM dedup
),
bnumbered AS (
  SELECT *, CAST(sum(CASE WHEN d IS NULL OR d > 1800 THEN 1 ELSE 0 END) OVER (
    PARTITION BY user_id, behavior_type ORDER BY "timestamp", item_id NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_seq
  FROM bgaps
),
behavior_sessions AS (
  SELECT user_id, behavior_type, session_seq, min("timestamp") AS session_start,
    max("timestamp") AS session_end, count(*) AS behavior_num,
    max("timestamp") - min("timestamp") AS session_duration
  FROM bnumbered GROUP BY user_id, behavior_type, session_seq
),
abnormal AS (
  SELECT * FROM behavior_sessions WHERE session_duration > 28800 AND behavior_num >= 10
)"""
BEHAVIORS_VALUES = "(VALUES ('pv', 1), ('fav', 2), ('cart', 3), ('buy', 4)) AS b(behavior_type, pos)"


def valid_events(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    return cleaning.clean_events(read_log(spark, data_dir), cfg)


def deduplicated(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    return dedup.dedup_events(valid_events(spark, data_dir, cfg))


def write_events(df: DataFrame, path: str) -> DataFrame:
    """Write an event table as Parquet (replacing it) and read it back."""
    df.write.mode("overwrite").parquet(path)
    schema = SESSIONIZED_SCHEMA if "session_id" in df.columns else EVENT_SCHEMA
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)


# clean_events ---------------------------------------------------------------

CLEAN_EVENTS_SQL = "WITH " + VALID_EVENTS_CTE + " SELECT * FROM valid"


def clean_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid behaviour events with their five columns unchanged."""
    return valid_events(spark, data_dir)


# cleaning_stats -------------------------------------------------------------

CLEANING_STATS_SQL = """
WITH c AS (
  SELECT count(*) AS raw_rows,
    count(*) FILTER (WHERE user_id > 0 AND behavior_type IN ('pv', 'fav', 'cart', 'buy')
      AND "timestamp" BETWEEN 1483200000 AND 1514764799) AS valid_rows
  FROM behavior_log
)
SELECT raw_rows, valid_rows, raw_rows - valid_rows AS filtered_rows,
  CASE WHEN raw_rows > 0 THEN CAST(printf('%.4f', (raw_rows - valid_rows) / raw_rows * 100) AS DOUBLE)
  ELSE 0.0 END AS filtered_ratio
FROM c"""


def cleaning_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid and filtered rows of the log and the filtered percentage."""
    return cleaning.cleaning_stats(read_log(spark, data_dir))


# behavior_counts ------------------------------------------------------------

BEHAVIOR_COUNTS_SQL = "WITH " + VALID_EVENTS_CTE + """
SELECT b.behavior_type, CAST(count(v.user_id) AS BIGINT) AS rows
FROM """ + BEHAVIORS_VALUES + """ LEFT JOIN valid v ON v.behavior_type = b.behavior_type
GROUP BY b.behavior_type, b.pos ORDER BY b.pos"""


def behavior_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per behaviour, all four behaviours listed."""
    return cleaning.behavior_counts(valid_events(spark, data_dir))


# dedup_events ---------------------------------------------------------------

DEDUP_EVENTS_SQL = "WITH " + DEDUP_EVENTS_CTE + " SELECT * FROM dedup"


def dedup_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated valid events, written as Parquet and read back."""
    return write_events(deduplicated(spark, data_dir), fresh_path(spark, "dedup_events"))


# dedup_stats ----------------------------------------------------------------

DEDUP_STATS_SQL = "WITH " + DEDUP_EVENTS_CTE + """,
per AS (
  SELECT b.behavior_type, b.pos,
    (SELECT count(*) FROM valid v WHERE v.behavior_type = b.behavior_type) AS rows_before,
    (SELECT count(*) FROM dedup d WHERE d.behavior_type = b.behavior_type) AS rows_after
  FROM """ + BEHAVIORS_VALUES + """
),
allrows AS (
  SELECT behavior_type, pos, rows_before, rows_after FROM per
  UNION ALL SELECT 'all', 5, (SELECT count(*) FROM valid), (SELECT count(*) FROM dedup)
)
SELECT behavior_type, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after,
  CAST(rows_before - rows_after AS BIGINT) AS dup_count,
  CASE WHEN rows_before > 0 THEN CAST(printf('%.4f', (rows_before - rows_after) / rows_before * 100) AS DOUBLE)
  ELSE 0.0 END AS dup_ratio
FROM allrows ORDER BY pos"""


def dedup_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after dedup and duplicate percentage, per behaviour and total."""
    return dedup.dedup_stats(valid_events(spark, data_dir))


# sessionize -----------------------------------------------------------------

SESSIONIZE_SQL = "WITH " + DEDUP_EVENTS_CTE + """,
gaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (
    PARTITION BY user_id ORDER BY "timestamp", behavior_type, item_id NULLS FIRST) AS timediff
  FROM dedup
),
flagged AS (SELECT *, coalesce(timediff > 1800, true) AS is_new_session FROM gaps)
SELECT user_id, item_id, category_id, behavior_type, "timestamp", timediff, is_new_session,
  CAST(CAST(sum(CASE WHEN is_new_session THEN 1 ELSE 0 END) OVER (
    ORDER BY user_id, "timestamp", behavior_type, item_id NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS VARCHAR) AS session_id
FROM flagged"""


def sessionized(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    return sessions.sessionize(deduplicated(spark, data_dir, cfg), cfg)


def sessionize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionized events with global session ids, written ordered by user and time."""
    dedup_df = write_events(deduplicated(spark, data_dir), fresh_path(spark, "sessionize"))
    ordered = sessions.sessionize(dedup_df, DEFAULT)
    return write_events(ordered, fresh_path(spark, "sessionize")).select(
        *SESSIONIZED_COLUMNS)


# session_stats --------------------------------------------------------------

SESSION_STATS_SQL = "WITH " + USER_SESSIONS_CTE + """,
c AS (SELECT (SELECT count(*) FROM dedup) AS total_rows, (SELECT count(*) FROM user_sessions) AS session_count)
SELECT CAST(total_rows AS BIGINT) AS total_rows, CAST(session_count AS BIGINT) AS session_count,
  CASE WHEN session_count > 0 THEN CAST(printf('%.2f', total_rows / session_count) AS DOUBLE)
  ELSE 0.0 END AS avg_events_per_session
FROM c"""


def session_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionized rows, sessions and mean events per session."""
    return sessions.session_counts(deduplicated(spark, data_dir))


# user_stage_flags / funnel_counts / funnel_report / distinct_users ----------

USER_STAGE_FLAGS_SQL = "WITH " + DEDUP_EVENTS_CTE + """
SELECT user_id, bool_or(behavior_type = 'pv') AS has_pv,
  bool_or(behavior_type IN ('fav', 'cart')) AS has_fav_cart, bool_or(behavior_type = 'buy') AS has_buy
FROM dedup GROUP BY user_id"""

FUNNEL_COUNTS_SQL = "WITH " + DEDUP_EVENTS_CTE + """
SELECT CAST(count(DISTINCT user_id) FILTER (WHERE behavior_type = 'pv') AS BIGINT) AS pv_count,
  CAST(count(DISTINCT user_id) FILTER (WHERE behavior_type IN ('fav', 'cart')) AS BIGINT) AS fav_cart_count,
  CAST(count(DISTINCT user_id) FILTER (WHERE behavior_type = 'buy') AS BIGINT) AS buy_count
FROM dedup"""

FUNNEL_REPORT_SQL = """
WITH c AS (""" + FUNNEL_COUNTS_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT 1 AS stage_order, 'pv' AS stage, pv_count AS users, '100.0000' AS step_rate_pct,
  '100.0000' AS overall_rate_pct FROM c
UNION ALL SELECT 2, 'fav_cart', fav_cart_count,
  CASE WHEN pv_count > 0 THEN printf('%.4f', fav_cart_count / pv_count * 100) ELSE '0.0000' END,
  CASE WHEN pv_count > 0 THEN printf('%.4f', fav_cart_count / pv_count * 100) ELSE '0.0000' END FROM c
UNION ALL SELECT 3, 'buy', buy_count,
  CASE WHEN fav_cart_count > 0 THEN printf('%.4f', buy_count / fav_cart_count * 100) ELSE '0.0000' END,
  CASE WHEN pv_count > 0 THEN printf('%.4f', buy_count / pv_count * 100) ELSE '0.0000' END FROM c
ORDER BY stage_order"""

DISTINCT_USERS_SQL = "WITH " + VALID_EVENTS_CTE + """
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM valid"""


def stage_flags(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    return funnel.user_stage_flags(valid_events(spark, data_dir, cfg))


def user_stage_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ever viewed, ever saved or carted, ever bought."""
    return stage_flags(spark, data_dir)


def funnel_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reaching each funnel stage, stages counted independently."""
    return funnel.funnel_counts(stage_flags(spark, data_dir))


def funnel_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row funnel with step and overall rates as 4-decimal text."""
    # Dedup never removes a user from a behaviour, so the flags come straight
    # from the valid events and the dedup shuffle is skipped.
    flags = funnel.user_stage_flags(valid_events(spark, data_dir))
    return funnel.funnel_report(funnel.funnel_counts(flags))


def distinct_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users among the deduplicated events (equal to the valid events)."""
    return valid_events(spark, data_dir).agg(F.count_distinct("user_id").alias("users"))


# session summaries and abnormal users ---------------------------------------

SESSION_SUMMARY_SQL = "WITH " + BEHAVIOR_SESSIONS_CTE + " SELECT * FROM behavior_sessions"
SESSION_SUMMARY_USER_SCOPE_SQL = "WITH " + USER_SESSIONS_CTE + " SELECT * FROM user_sessions"
ABNORMAL_SESSIONS_SQL = "WITH " + BEHAVIOR_SESSIONS_CTE + " SELECT * FROM abnormal"
ABNORMAL_SESSION_COUNTS_SQL = "WITH " + BEHAVIOR_SESSIONS_CTE + """
SELECT b.behavior_type, CAST(count(a.user_id) AS BIGINT) AS abnormal_sessions
FROM """ + BEHAVIORS_VALUES + """ LEFT JOIN abnormal a ON a.behavior_type = b.behavior_type
GROUP BY b.behavior_type, b.pos ORDER BY b.pos"""
ABNORMAL_USERS_SQL = "WITH " + BEHAVIOR_SESSIONS_CTE + " SELECT DISTINCT user_id FROM abnormal"
ABNORMAL_USERS_USER_SCOPE_SQL = "WITH " + USER_SESSIONS_CTE + """
SELECT DISTINCT user_id FROM user_sessions WHERE session_duration > 28800 AND behavior_num >= 10"""
ABNORMAL_STATS_SQL = "WITH " + BEHAVIOR_SESSIONS_CTE + """,
c AS (SELECT (SELECT count(DISTINCT user_id) FROM abnormal) AS a, (SELECT count(DISTINCT user_id) FROM dedup) AS g)
SELECT CAST(a AS BIGINT) AS abnormal_user_count, CAST(g AS BIGINT) AS global_users,
  CASE WHEN g > 0 THEN CAST(printf('%.4f', a / g * 100) AS DOUBLE) ELSE 0.0 END AS abnormal_ratio
FROM c"""


def behavior_session_summary(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    return anomaly.scoped_sessions(deduplicated(spark, data_dir, cfg), cfg, "behavior")


def session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions cut within each user and behaviour: start, end, events, duration."""
    return behavior_session_summary(spark, data_dir)


def session_summary_user_scope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions cut across all of a user's behaviours: start, end, events, duration."""
    return sessions.session_summary(deduplicated(spark, data_dir), sessions.USER_SCOPE,
                                    DEFAULT.gap_seconds)


def abnormal_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour sessions that are both long and busy."""
    return anomaly.abnormal_sessions(behavior_session_summary(spark, data_dir))


def abnormal_session_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal sessions per behaviour type, all four listed."""
    return anomaly.abnormal_session_counts(abnormal_sessions_job(spark, data_dir))


def abnormal_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least one abnormal behaviour session."""
    return anomaly.abnormal_users(abnormal_sessions_job(spark, data_dir))


def abnormal_users_user_scope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with an abnormal session when sessions span all their behaviours."""
    cfg = DEFAULT.with_(abnormal_scope="user")
    found = anomaly.abnormal_sessions(anomaly.scoped_sessions(deduplicated(spark, data_dir), cfg), cfg)
    return anomaly.abnormal_users(found)


def abnormal_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal users, all users and the abnormal percentage."""
    dedup_df = deduplicated(spark, data_dir)
    bots = anomaly.abnormal_users(anomaly.abnormal_sessions(anomaly.scoped_sessions(dedup_df)))
    users = dedup_df.select("user_id").distinct()
    return anomaly.abnormal_stats(bots, users)


# exclude_users --------------------------------------------------------------

EXCLUDE_USERS_SQL = "WITH " + VALID_EVENTS_CTE + """
SELECT * FROM valid WHERE user_id NOT IN (SELECT user_id FROM blocked_users WHERE user_id IS NOT NULL)"""


def exclude_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events minus every event of a user on the blocklist."""
    listed = read_table(spark, data_dir, "blocked_users")
    return anomaly.exclude_users(valid_events(spark, data_dir), listed)
