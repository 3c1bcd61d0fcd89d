"""Questions about what leads to a purchase and when shoppers are there, each of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.config import DEFAULT
from clickweave.operators import attribution, load, patterns, sessions
from clickweave.plans import core
from clickweave.plans.analytics import DAY_SQL
from clickweave.sources.tables import fresh_path

PURCHASE_ATTRIBUTION_SQL = "WITH " + core.DEDUP_EVENTS_CTE + """,
v AS (SELECT user_id, category_id, "timestamp", min(item_id) AS item_id FROM dedup
  WHERE behavior_type = 'pv' AND category_id IS NOT NULL GROUP BY user_id, category_id, "timestamp")
SELECT b.user_id, b.item_id, b.category_id, b."timestamp", v.item_id AS view_item_id, v."timestamp" AS view_timestamp,
  b."timestamp" - v."timestamp" AS seconds_since_view
FROM (SELECT * FROM dedup WHERE behavior_type = 'buy') b ASOF LEFT JOIN v
  ON b.user_id = v.user_id AND b.category_id = v.category_id AND b."timestamp" > v."timestamp\""""

PEAK_CONCURRENT_SESSIONS_SQL = "WITH " + core.USER_SESSIONS_CTE + """,
d AS (SELECT s.*, unnest(range((session_start + 28800) // 86400, (session_end + 28800) // 86400 + 1)) AS day
  FROM user_sessions s),
p AS (SELECT day, greatest(session_start, day * 86400 - 28800) AS a, least(session_end, day * 86400 + 57599) AS b
  FROM d),
o AS (SELECT q.day, q.a, (SELECT count(*) FROM p WHERE p.day = q.day AND q.a BETWEEN p.a AND p.b) AS n
  FROM (SELECT DISTINCT day, a FROM p) q)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, max(n) AS peak_sessions,
  (SELECT min(r.a) FROM o r WHERE r.day = o.day AND r.n = max(o.n)) AS peak_ts FROM o GROUP BY day"""

SESSION_PATTERNS_SQL = "WITH " + core.USER_SESSIONS_CTE + """,
e AS (SELECT user_id, session_seq, behavior_type AS b, "timestamp" AS t, row_number() OVER (
        PARTITION BY user_id, session_seq ORDER BY "timestamp", behavior_type, item_id NULLS FIRST) AS n FROM numbered),
f AS (SELECT user_id, session_seq, min(t) AS session_start, min(n) FILTER (WHERE b = 'pv') AS pv,
        min(n) FILTER (WHERE b = 'cart') AS cart, max(n) FILTER (WHERE b = 'buy') AS buy FROM e GROUP BY ALL),
g AS (SELECT f.*, (SELECT min(n) FROM e WHERE e.user_id = f.user_id AND e.session_seq = f.session_seq
        AND b = 'pv' AND n > f.cart) AS turn FROM f),
m AS (SELECT user_id, session_start, t, unnest([
        CASE WHEN b = 'cart' AND n > pv AND n > coalesce(buy, 0) THEN 'left_cart' END,
        CASE WHEN b = 'buy' AND n > turn THEN 'late_buy' END,
        CASE WHEN b = 'buy' AND (pv IS NULL OR n < pv) THEN 'unseen_buy' END]) AS pattern
      FROM e JOIN g USING (user_id, session_seq))
SELECT user_id, session_start, pattern, count(*) AS matches, min(t) AS first_match
FROM m WHERE pattern IS NOT NULL GROUP BY ALL"""

# The exact numbers that the estimates come close to.
USERS_IN_ANY_RANGE_EXACT_SQL = "WITH " + core.VALID_EVENTS_CTE + """,
u AS (SELECT DISTINCT user_id, """ + DAY_SQL + """ AS day FROM valid),
r AS (SELECT a.day AS from_day, b.day AS to_day FROM (SELECT DISTINCT day FROM u) a JOIN (SELECT DISTINCT day FROM u) b
  ON a.day <= b.day)
SELECT from_day, to_day, count(DISTINCT user_id) AS users FROM r JOIN u ON day BETWEEN from_day AND to_day GROUP BY ALL"""


def purchase_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the buyer's latest earlier view in the same category."""
    return attribution.purchase_attribution(core.deduplicated(spark, data_dir))


def peak_concurrent_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the largest number of sessions open in the same second."""
    return load.peak_concurrent_sessions(sessions.session_summary(
        core.deduplicated(spark, data_dir), sessions.USER_SCOPE, DEFAULT.gap_seconds))


def session_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a cart left behind, a purchase after a second look, or one without a view."""
    return patterns.session_patterns(core.deduplicated(spark, data_dir))


def users_in_any_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users of every range of days, from stored daily summaries."""
    stored = fresh_path(spark, "users_in_any_range")
    load.daily_user_summaries(core.valid_events(spark, data_dir)).write.parquet(stored)
    return load.users_in_any_range(spark.read.parquet(stored))
