"""Analytical report jobs over the behaviour log, each of (spark, data_dir).

Next to each job is DuckDB SQL stating the same result, used by the tests.
Days are calendar dates in UTC+8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import DEFAULT
from clickweave.operators import anomaly, paths, reports, sessions
from clickweave.plans import core
from clickweave.sources.tables import read_log

DAY_SQL = "(DATE '1970-01-01' + CAST(floor((\"timestamp\" + 28800) / 86400) AS INTEGER))"


def _user_sessions(spark, data_dir, counts=None):
    return sessions.session_summary(core.deduplicated(spark, data_dir), sessions.USER_SCOPE,
                                    DEFAULT.gap_seconds, counts)


# -- data quality -------------------------------------------------------------

DATA_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE user_id IS NULL) AS null_user,
    count(*) FILTER (WHERE user_id <= 0) AS bad_user,
    count(*) FILTER (WHERE behavior_type IS NULL) AS null_behavior,
    count(*) FILTER (WHERE behavior_type IS NOT NULL AND behavior_type NOT IN ('pv', 'fav', 'cart', 'buy'))
      AS bad_behavior,
    count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
    count(*) FILTER (WHERE "timestamp" IS NOT NULL AND "timestamp" NOT BETWEEN 1483200000 AND 1514764799)
      AS out_of_range,
    count(*) FILTER (WHERE item_id IS NULL) AS null_item,
    count(*) FILTER (WHERE category_id IS NULL) AS null_category,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM behavior_log)) AS exact_repeat
  FROM behavior_log
)
UNPIVOT c ON null_user, bad_user, null_behavior, bad_behavior, null_timestamp, out_of_range,
  null_item, null_category, exact_repeat INTO NAME "check" VALUE rows"""


def data_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows failing each cleaning rule and other defects, per check."""
    return reports.data_quality_report(read_log(spark, data_dir))


DUPLICATE_RATE_DAILY_SQL = "WITH " + core.VALID_EVENTS_CTE + """,
k AS (SELECT user_id, item_id, behavior_type, "timestamp", """ + DAY_SQL + """ AS day, count(*) AS n
      FROM valid GROUP BY ALL)
SELECT day, CAST(sum(n) AS BIGINT) AS rows_before, count(*) AS rows_after,
  (sum(n) - count(*)) / sum(n) * 100 AS dup_pct
FROM k GROUP BY day"""


def duplicate_rate_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: valid events before and after dedup and the duplicate percentage."""
    return reports.duplicate_rate_daily(core.valid_events(spark, data_dir))


# -- activity -----------------------------------------------------------------

DAILY_BEHAVIOR_COUNTS_SQL = "WITH " + core.DEDUP_EVENTS_CTE + """
SELECT """ + DAY_SQL + """ AS day, behavior_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM dedup GROUP BY ALL"""

HOURLY_ACTIVITY_PROFILE_SQL = "WITH " + core.DEDUP_EVENTS_CTE + """
SELECT CAST(floor((("timestamp" + 28800) % 86400) / 3600) AS INTEGER) AS hour, behavior_type,
  count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT """ + DAY_SQL + """) AS days
FROM dedup GROUP BY ALL"""

DAILY_ACTIVE_USERS_SQL = "WITH " + core.VALID_EVENTS_CTE + """,
ud AS (SELECT DISTINCT user_id, """ + DAY_SQL + """ AS day FROM valid),
f AS (SELECT user_id, min(day) AS first_day FROM ud GROUP BY user_id)
SELECT ud.day, count(*) AS active_users, count(*) FILTER (WHERE f.first_day = ud.day) AS new_users
FROM ud JOIN f USING (user_id) GROUP BY ud.day"""


def daily_behavior_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and distinct users per behaviour."""
    return reports.daily_behavior_counts(core.deduplicated(spark, data_dir))


def hourly_activity_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity by hour of day per behaviour."""
    return reports.hourly_activity_profile(core.deduplicated(spark, data_dir))


def daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per day and how many were new that day."""
    return reports.daily_active_users(core.valid_events(spark, data_dir))


# -- funnels ------------------------------------------------------------------

DAILY_FUNNEL_SQL = "WITH " + core.VALID_EVENTS_CTE + """,
d AS (SELECT """ + DAY_SQL + """ AS day,
  count(DISTINCT user_id) FILTER (WHERE behavior_type = 'pv') AS pv_users,
  count(DISTINCT user_id) FILTER (WHERE behavior_type IN ('fav', 'cart')) AS fav_cart_users,
  count(DISTINCT user_id) FILTER (WHERE behavior_type = 'buy') AS buy_users
  FROM valid GROUP BY 1)
SELECT day, pv_users, fav_cart_users, buy_users,
  CASE WHEN pv_users > 0 THEN buy_users / pv_users * 100 ELSE 0.0 END AS pv_to_buy_pct FROM d"""

CATEGORY_FUNNEL_SQL = "WITH " + core.VALID_EVENTS_CTE + """,
d AS (SELECT category_id,
  count(DISTINCT user_id) FILTER (WHERE behavior_type = 'pv') AS pv_users,
  count(DISTINCT user_id) FILTER (WHERE behavior_type IN ('fav', 'cart')) AS fav_cart_users,
  count(DISTINCT user_id) FILTER (WHERE behavior_type = 'buy') AS buy_users
  FROM valid WHERE category_id IS NOT NULL GROUP BY 1)
SELECT category_id, pv_users, fav_cart_users, buy_users,
  CASE WHEN pv_users > 0 THEN buy_users / pv_users * 100 ELSE 0.0 END AS buy_rate_pct FROM d"""

ORDERED_ITEM_FUNNEL_SQL = "WITH " + core.VALID_EVENTS_CTE + """,
e AS (SELECT * FROM valid WHERE item_id IS NOT NULL),
v AS (SELECT user_id, item_id, min("timestamp") AS first_pv FROM e WHERE behavior_type = 'pv' GROUP BY ALL),
c AS (SELECT v.user_id, v.item_id, min(e."timestamp") AS first_c FROM v JOIN e
      ON e.user_id = v.user_id AND e.item_id = v.item_id AND e.behavior_type IN ('fav', 'cart')
      AND e."timestamp" >= v.first_pv GROUP BY ALL),
b AS (SELECT c.user_id, c.item_id FROM c WHERE EXISTS (SELECT 1 FROM e WHERE e.user_id = c.user_id
      AND e.item_id = c.item_id AND e.behavior_type = 'buy' AND e."timestamp" >= c.first_c))
SELECT v.item_id, count(*) AS viewers, count(c.user_id) AS considerers, count(b.user_id) AS buyers
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN b USING (user_id, item_id) GROUP BY v.item_id"""


def daily_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The independent three-stage funnel per day."""
    return reports.daily_funnel(core.valid_events(spark, data_dir))


def category_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The independent three-stage funnel per category."""
    return reports.category_funnel(core.valid_events(spark, data_dir))


def ordered_item_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict per-item funnel: view, then save or cart, then buy."""
    return reports.ordered_item_funnel(core.valid_events(spark, data_dir))


# -- items and categories -----------------------------------------------------

ITEM_CONVERSION_SQL = "WITH " + core.DEDUP_EVENTS_CTE + """
SELECT item_id, count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
  count(*) FILTER (WHERE behavior_type = 'fav') AS fav,
  count(*) FILTER (WHERE behavior_type = 'cart') AS cart,
  count(*) FILTER (WHERE behavior_type = 'buy') AS buy,
  count(DISTINCT user_id) FILTER (WHERE behavior_type = 'buy') AS buyers,
  CASE WHEN count(*) FILTER (WHERE behavior_type = 'pv') > 0 THEN
    count(*) FILTER (WHERE behavior_type = 'buy') / count(*) FILTER (WHERE behavior_type = 'pv') * 100
  END AS conversion_pct
FROM dedup WHERE item_id IS NOT NULL GROUP BY item_id"""

TOP_ITEMS_PER_CATEGORY_SQL = "WITH " + core.DEDUP_EVENTS_CTE + """,
b AS (SELECT category_id, item_id, count(*) AS buys FROM dedup
      WHERE behavior_type = 'buy' AND item_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY buys DESC, item_id) AS INTEGER)
      AS rank FROM b)
SELECT * FROM r WHERE rank <= 10"""

TOP_CATEGORIES_BY_BUYERS_SQL = "WITH " + core.VALID_EVENTS_CTE + """,
b AS (SELECT category_id, count(DISTINCT user_id) AS buyers FROM valid
      WHERE behavior_type = 'buy' AND category_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY buyers DESC, category_id) AS INTEGER) AS rank FROM b)
SELECT * FROM r WHERE rank <= 20"""


def item_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item events of each behaviour, buyers and view-to-buy conversion."""
    return reports.item_conversion(core.deduplicated(spark, data_dir))


def top_items_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most bought items in each category."""
    return reports.top_items_per_category(core.deduplicated(spark, data_dir))


def top_categories_by_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty categories with the most distinct buyers."""
    return reports.top_categories_by_buyers(core.valid_events(spark, data_dir))


# -- users --------------------------------------------------------------------

USER_ACTIVITY_PROFILE_SQL = "WITH " + core.USER_SESSIONS_CTE + """
SELECT user_id, count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
  count(*) FILTER (WHERE behavior_type = 'fav') AS fav,
  count(*) FILTER (WHERE behavior_type = 'cart') AS cart,
  count(*) FILTER (WHERE behavior_type = 'buy') AS buy,
  min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  count(DISTINCT """ + DAY_SQL + """) AS active_days,
  (SELECT count(*) FROM user_sessions s WHERE s.user_id = d.user_id) AS sessions
FROM dedup d GROUP BY user_id"""

REPEAT_BUYERS_SQL = "WITH " + core.VALID_EVENTS_CTE + """,
u AS (SELECT user_id, count(DISTINCT """ + DAY_SQL + """) AS days FROM valid WHERE behavior_type = 'buy'
      GROUP BY 1)
SELECT count(*) AS buyers, count(*) FILTER (WHERE days >= 2) AS repeat_buyers,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE days >= 2) / count(*) * 100 ELSE 0.0 END
    AS repeat_rate_pct
FROM u"""

TIME_TO_FIRST_PURCHASE_SQL = "WITH " + core.VALID_EVENTS_CTE + """,
f AS (SELECT user_id, item_id, min("timestamp") FILTER (WHERE behavior_type = 'pv') AS first_pv_ts,
        min("timestamp") FILTER (WHERE behavior_type = 'buy') AS first_buy_ts
      FROM valid WHERE item_id IS NOT NULL GROUP BY ALL)
SELECT *, first_buy_ts - first_pv_ts AS seconds FROM f
WHERE first_pv_ts IS NOT NULL AND first_buy_ts IS NOT NULL"""

CART_ABANDONMENT_SQL = "WITH " + core.VALID_EVENTS_CTE + """,
p AS (SELECT user_id, item_id, max("timestamp") FILTER (WHERE behavior_type = 'cart') AS last_cart,
        max("timestamp") FILTER (WHERE behavior_type = 'buy') AS last_buy,
        min(category_id) FILTER (WHERE behavior_type = 'cart') AS category_id
      FROM valid WHERE item_id IS NOT NULL GROUP BY user_id, item_id)
SELECT category_id, count(*) AS carted,
  count(*) FILTER (WHERE last_buy IS NULL OR last_buy < last_cart) AS abandoned,
  count(*) FILTER (WHERE last_buy IS NULL OR last_buy < last_cart) / count(*) * 100 AS abandon_pct
FROM p WHERE last_cart IS NOT NULL GROUP BY category_id"""

COHORT_RETENTION_SQL = "WITH " + core.VALID_EVENTS_CTE + """,
ud AS (SELECT DISTINCT user_id, """ + DAY_SQL + """ AS day FROM valid),
u AS (SELECT user_id, min(day) AS cohort_day FROM ud GROUP BY 1),
c AS (SELECT cohort_day, count(*) AS cohort_size FROM u GROUP BY 1),
g AS (SELECT cohort_day, cohort_size, CAST(unnest(range(0, (SELECT max(day) FROM ud) - cohort_day + 1))
      AS INTEGER) AS day_offset FROM c),
a AS (SELECT u.cohort_day, CAST(ud.day - u.cohort_day AS INTEGER) AS day_offset, count(*) AS n
      FROM ud JOIN u USING (user_id) GROUP BY ALL)
SELECT g.cohort_day, g.day_offset, g.cohort_size, coalesce(a.n, 0) AS active_users
FROM g LEFT JOIN a USING (cohort_day, day_offset)"""

USER_TOP_CATEGORY_SQL = "WITH " + core.DEDUP_EVENTS_CTE + """,
c AS (SELECT user_id, category_id, count(*) AS events FROM dedup WHERE category_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY events DESC, category_id) AS rn,
        sum(events) OVER (PARTITION BY user_id) AS total FROM c)
SELECT user_id, category_id AS top_category_id, events, events / total * 100 AS share_pct
FROM r WHERE rn = 1"""

BUYER_RFM_SQL = "WITH " + core.DEDUP_EVENTS_CTE + """,
b AS (SELECT user_id, max(""" + DAY_SQL + """) AS last_day, count(*) AS frequency
      FROM dedup WHERE behavior_type = 'buy' GROUP BY 1),
r AS (SELECT user_id, CAST((SELECT max(last_day) FROM b) - last_day AS INTEGER) AS recency_days, frequency FROM b)
SELECT user_id, recency_days, frequency,
  CAST(1 + 5 * (SELECT count(*) FROM r o WHERE o.recency_days > r.recency_days) // (SELECT count(*) FROM r)
    AS INTEGER) AS recency_score,
  CAST(1 + 5 * (SELECT count(*) FROM r o WHERE o.frequency < r.frequency) // (SELECT count(*) FROM r)
    AS INTEGER) AS frequency_score
FROM r"""


def buyer_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers scored by how recently and how often they bought."""
    return reports.buyer_rfm(core.deduplicated(spark, data_dir))


def user_activity_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user behaviour profile with first/last activity, days and sessions."""
    dedup_df = core.deduplicated(spark, data_dir)
    user_sessions = sessions.session_summary(dedup_df, sessions.USER_SCOPE, DEFAULT.gap_seconds)
    return reports.user_activity_profile(dedup_df, user_sessions)


def repeat_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers who bought on two or more days."""
    return reports.repeat_buyers(core.valid_events(spark, data_dir))


def time_to_first_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from first view to first purchase per user and item."""
    return reports.time_to_first_purchase(core.valid_events(spark, data_dir))


def cart_abandonment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carted items not bought afterwards, per category."""
    return reports.cart_abandonment(core.valid_events(spark, data_dir))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by first active day and how many return N days later."""
    return reports.cohort_retention(core.valid_events(spark, data_dir))


def user_top_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's favourite category by number of events."""
    return reports.user_top_category(core.deduplicated(spark, data_dir))


# -- sessions -----------------------------------------------------------------

_NUMBERED_EVENTS_SQL = "WITH " + core.USER_SESSIONS_CTE + """,
conv AS (SELECT user_id, session_seq, bool_or(behavior_type = 'buy') AS converted, count(*) AS events
         FROM numbered GROUP BY ALL)"""

SESSION_CONVERSION_SQL = _NUMBERED_EVENTS_SQL + """,
b AS (SELECT * FROM (VALUES (true), (false)) t(converted)),
s AS (SELECT converted, count(*) AS sessions, sum(events) AS events FROM conv GROUP BY 1)
SELECT b.converted, coalesce(s.sessions, 0) AS sessions, CAST(coalesce(s.events, 0) AS BIGINT) AS events,
  CASE WHEN s.sessions > 0 THEN s.events / s.sessions END AS avg_events,
  CASE WHEN (SELECT count(*) FROM conv) > 0 THEN coalesce(s.sessions, 0) / (SELECT count(*) FROM conv) * 100
    ELSE 0.0 END AS share_pct
FROM b LEFT JOIN s USING (converted)"""

SESSION_LENGTH_HISTOGRAM_SQL = "WITH " + core.USER_SESSIONS_CTE + """
SELECT CASE WHEN behavior_num >= 10 THEN '10+' ELSE CAST(behavior_num AS VARCHAR) END AS length_band,
  CASE WHEN session_duration = 0 THEN '0s' WHEN session_duration < 60 THEN '<1m'
    WHEN session_duration < 600 THEN '<10m' WHEN session_duration < 3600 THEN '<1h' ELSE '1h+' END
    AS duration_band, count(*) AS sessions
FROM user_sessions GROUP BY ALL"""

BOUNCE_RATE_DAILY_SQL = "WITH " + core.USER_SESSIONS_CTE + """
SELECT (DATE '1970-01-01' + CAST(floor((session_start + 28800) / 86400) AS INTEGER)) AS day,
  count(*) AS sessions, count(*) FILTER (WHERE behavior_num = 1) AS bounces,
  count(*) FILTER (WHERE behavior_num = 1) / count(*) * 100 AS bounce_pct
FROM user_sessions GROUP BY 1"""

GAP_HISTOGRAM_SQL = "WITH " + core.USER_SESSIONS_CTE + """
SELECT CAST(CASE WHEN timediff >= 86400 THEN 86400 WHEN timediff >= 3600 THEN 3600
    WHEN timediff >= 1801 THEN 1801 WHEN timediff >= 1800 THEN 1800 WHEN timediff >= 900 THEN 900
    WHEN timediff >= 300 THEN 300 WHEN timediff >= 60 THEN 60 ELSE 0 END AS BIGINT) AS bucket_start,
  count(*) AS gaps
FROM gaps WHERE timediff IS NOT NULL GROUP BY 1"""


BEHAVIOR_TRANSITIONS_SQL = "WITH " + core.USER_SESSIONS_CTE + """,
p AS (SELECT user_id, behavior_type, lag(behavior_type) OVER w AS before, lead(behavior_type) OVER w AS after
      FROM numbered WINDOW w AS (PARTITION BY user_id, session_seq
        ORDER BY "timestamp", behavior_type, item_id NULLS FIRST)),
s AS (SELECT user_id, coalesce(before, 'start') AS from_behavior, behavior_type AS to_behavior FROM p
      UNION ALL SELECT user_id, behavior_type, 'end' FROM p WHERE after IS NULL),
c AS (SELECT from_behavior, to_behavior, count(*) AS transitions, count(DISTINCT user_id) AS users FROM s GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_behavior) * 100 AS share_pct FROM c"""


def behavior_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each behaviour follows another within sessions."""
    return paths.behavior_transitions(core.deduplicated(spark, data_dir))


def session_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sessions with a purchase and events per converting and other session."""
    summary = _user_sessions(spark, data_dir, {"buys": F.col("behavior_type") == "buy"})
    return reports.session_conversion(summary)


def session_length_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by number of events and duration band."""
    return reports.session_length_histogram(_user_sessions(spark, data_dir))


def bounce_rate_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of one-event sessions."""
    return reports.bounce_rate_daily(_user_sessions(spark, data_dir))


def gap_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of gaps between a user's consecutive events."""
    return reports.gap_histogram(core.deduplicated(spark, data_dir))


# -- bots ---------------------------------------------------------------------

BOT_TRAFFIC_SHARE_DAILY_SQL = "WITH " + core.BEHAVIOR_SESSIONS_CTE + """
SELECT """ + DAY_SQL + """ AS day, count(*) AS events,
  count(*) FILTER (WHERE user_id IN (SELECT user_id FROM abnormal)) AS bot_events,
  count(*) FILTER (WHERE user_id IN (SELECT user_id FROM abnormal)) / count(*) * 100 AS bot_share_pct
FROM dedup GROUP BY 1"""


def bot_traffic_share_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the share of deduplicated events from abnormal users."""
    dedup_df = core.deduplicated(spark, data_dir)
    bots = anomaly.abnormal_users(anomaly.abnormal_sessions(anomaly.scoped_sessions(dedup_df)))
    return reports.bot_traffic_share_daily(dedup_df, bots)
