"""Monitoring, tuning, estimate and blocklist jobs, each of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.config import DEFAULT
from clickweave.operators import anomaly, blocklist, estimates, sessions, tuning
from clickweave.plans import core
from clickweave.plans.analytics import DAY_SQL
from clickweave.sources import versioned
from clickweave.sources.tables import fresh_path, read_log, read_table, stored_path

# -- sweeps -------------------------------------------------------------------

SESSION_GAP_SWEEP_SQL = "WITH " + core.USER_SESSIONS_CTE + """,
g AS (SELECT * FROM (VALUES (300), (900), (1800), (3600), (7200)) t(gap_seconds))
SELECT CAST(gap_seconds AS BIGINT) AS gap_seconds,
  (SELECT count(*) FROM gaps WHERE timediff IS NULL OR timediff > g.gap_seconds) AS sessions,
  (SELECT count(*) FROM dedup) / (SELECT count(*) FROM gaps WHERE timediff IS NULL OR timediff > g.gap_seconds)
    AS avg_events
FROM g"""


def session_gap_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and mean events per session for several inactivity timeouts."""
    return tuning.session_gap_sweep(core.deduplicated(spark, data_dir))


def abnormal_threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal users under several duration and event thresholds, both scopes."""
    return tuning.abnormal_threshold_sweep(core.deduplicated(spark, data_dir))


ABNORMAL_THRESHOLD_SWEEP_SQL = "WITH " + core.USER_SESSIONS_CTE.replace("WITH ", "") + """,
bgaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (
    PARTITION BY user_id, behavior_type ORDER BY "timestamp", item_id NULLS FIRST) AS d
  FROM dedup
),
bnumbered AS (
  SELECT *, sum(CASE WHEN d IS NULL OR d > 1800 THEN 1 ELSE 0 END) OVER (
    PARTITION BY user_id, behavior_type ORDER BY "timestamp", item_id NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_seq
  FROM bgaps
),
bs AS (
  SELECT user_id, max("timestamp") - min("timestamp") AS session_duration, count(*) AS behavior_num
  FROM bnumbered GROUP BY user_id, behavior_type, session_seq
),
allsess AS (
  SELECT 'behavior' AS scope, user_id, session_duration, behavior_num FROM bs
  UNION ALL SELECT 'user', user_id, session_duration, behavior_num FROM user_sessions
),
grid AS (
  SELECT * FROM (VALUES ('behavior'), ('user')) s(scope),
    (VALUES (14400), (28800), (57600)) d(min_duration), (VALUES (5), (10), (20)) e(min_events)
)
SELECT g.scope, CAST(g.min_duration AS BIGINT) AS min_duration, CAST(g.min_events AS BIGINT) AS min_events,
  (SELECT count(DISTINCT user_id) FROM allsess a WHERE a.scope = g.scope
     AND a.session_duration > g.min_duration AND a.behavior_num >= g.min_events) AS abnormal_users
FROM grid g"""


# -- value checks and estimates -----------------------------------------------

def invalid_behavior_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid behaviour strings with counts and the behaviour they likely mean."""
    return estimates.invalid_behavior_values(read_log(spark, data_dir))


def approx_daily_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per day (HyperLogLog++)."""
    return estimates.approx_daily_users(core.valid_events(spark, data_dir))


def approx_distinct_items_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewed items per category (HyperLogLog++)."""
    return estimates.approx_distinct_items_per_category(core.valid_events(spark, data_dir))


def approx_session_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of session duration (quantile sketch)."""
    summary = sessions.session_summary(core.deduplicated(spark, data_dir), sessions.USER_SCOPE,
                                       DEFAULT.gap_seconds)
    return estimates.approx_duration_quantiles(summary)


def approx_top_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most viewed items with their view counts."""
    return estimates.top_viewed_items(core.valid_events(spark, data_dir))


def sampled_funnel_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel stage users estimated from a 10% user sample."""
    return estimates.sampled_funnel_estimate(core.valid_events(spark, data_dir), 0.1)


APPROX_DAILY_USERS_EXACT_SQL = "WITH " + core.VALID_EVENTS_CTE + """
SELECT """ + DAY_SQL + """ AS day, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_users FROM valid GROUP BY 1"""


# -- blocklist ----------------------------------------------------------------

BLOCKLIST_CURRENT_SQL = """
WITH r AS (SELECT DISTINCT * FROM blocked_users WHERE user_id IS NOT NULL),
p AS (SELECT user_id, min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at,
        count(*) AS listings FROM r GROUP BY user_id),
l AS (SELECT r.user_id, min(lower(regexp_replace(reason, '^\\s+|\\s+$', '', 'g'))) AS last_reason
      FROM r JOIN p ON r.user_id = p.user_id AND r.listed_at = p.last_listed_at GROUP BY r.user_id)
SELECT p.user_id, p.first_listed_at, p.last_listed_at, p.listings, l.last_reason
FROM p JOIN l USING (user_id)"""

BLOCKLIST_MERGE_DETECTED_SQL = "WITH " + core.BEHAVIOR_SESSIONS_CTE + """,
listed AS (SELECT DISTINCT user_id FROM blocked_users WHERE user_id IS NOT NULL),
found AS (SELECT DISTINCT user_id FROM abnormal)
SELECT coalesce(l.user_id, f.user_id) AS user_id, l.user_id IS NOT NULL AS listed,
  f.user_id IS NOT NULL AS detected
FROM listed l FULL OUTER JOIN found f ON l.user_id = f.user_id"""


def blocklist_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed user with first/latest listing and latest reason."""
    return blocklist.blocklist_current(read_table(spark, data_dir, "blocked_users"))


def blocklist_merge_detected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge detected abnormal users into the blocklist table (twice, idempotently).

    The table belongs to ``data_dir`` and lasts: a later process finds it and extends it.
    """
    root = stored_path(spark, data_dir, "blocklist_merge_detected")
    listings = read_table(spark, data_dir, "blocked_users")
    dedup_df = core.deduplicated(spark, data_dir)
    detected = anomaly.abnormal_users(anomaly.abnormal_sessions(anomaly.scoped_sessions(dedup_df)))
    detected_path = fresh_path(spark, "blocklist_merge_detected")
    detected.write.mode("overwrite").parquet(detected_path)
    for _ in range(2):
        current = versioned.read_current(spark, root)
        listed = blocklist.initial_blocklist(listings)
        current = listed if current is None else blocklist.add_listed(current, listed)
        merged = blocklist.merge_detected(current, spark.read.parquet(detected_path))
        versioned.write_next(merged, root)
    return versioned.read_current(spark, root)
