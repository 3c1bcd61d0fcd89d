"""Bot detection: users with sessions that are both long and busy.

By default sessions are cut within each (user, behaviour type), as the
batch job always has; a user alternating views and carts can then escape
detection that per-user sessions would catch, so the scope is a parameter.
Per-behaviour abnormal users are always a subset of per-user ones, because
adding events can only merge sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.functions.expressions import percent
from clickweave.operators.cleaning import behavior_list
from clickweave.operators.sessions import scope_columns, session_summary


def scoped_sessions(dedup: DataFrame, cfg: JobConfig = DEFAULT, scope: str | None = None) -> DataFrame:
    """Session summaries in the detection scope, with the detection gap."""
    cols = scope_columns(scope or cfg.abnormal_scope)
    return session_summary(dedup, cols, cfg.abnormal_gap_seconds)


def is_abnormal(cfg: JobConfig = DEFAULT, duration=None, min_events=None):
    duration = cfg.abnormal_duration_seconds if duration is None else duration
    min_events = cfg.abnormal_min_events if min_events is None else min_events
    return (F.col("session_duration") > duration) & (F.col("behavior_num") >= min_events)


def abnormal_sessions(sessions: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Sessions that last longer than the duration threshold and are busy enough."""
    return sessions.where(is_abnormal(cfg))


def abnormal_session_counts(abnormal: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Abnormal sessions per behaviour type, all behaviours listed."""
    counts = abnormal.groupBy("behavior_type").agg(F.count(F.lit(1)).alias("abnormal_sessions"))
    return (
        behavior_list(abnormal.sparkSession, cfg)
        .join(counts, "behavior_type", "left")
        .orderBy("_pos")
        .select(
            "behavior_type",
            F.coalesce("abnormal_sessions", F.lit(0)).cast("long").alias("abnormal_sessions"),
        )
    )


def abnormal_users(abnormal: DataFrame) -> DataFrame:
    """Distinct users with at least one abnormal session (a DataFrame, not a list)."""
    return abnormal.select("user_id").distinct()


def abnormal_stats(abnormal_user_df: DataFrame, users: DataFrame) -> DataFrame:
    """Abnormal users, all users and the abnormal percentage, as one row.

    ``users`` has one row per distinct user (for example the stage flags);
    abnormal users are marked on it with a join, then both counts come from
    one aggregate.
    """
    marked = users.select("user_id").join(
        abnormal_user_df.select("user_id", F.lit(True).alias("_abnormal")), "user_id", "left"
    )
    counts = marked.agg(
        F.count_if(F.col("_abnormal").isNotNull()).alias("abnormal_user_count"),
        F.count(F.lit(1)).alias("global_users"),
    )
    return counts.select(
        "abnormal_user_count",
        "global_users",
        percent("abnormal_user_count", "global_users").alias("abnormal_ratio"),
    )


def exclude_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Drop every event of the listed users; an empty list drops nothing.

    A left anti join on ``user_id``; null ids in the list match nothing.
    AQE turns it into a broadcast join when the list is small at run time,
    and keeps a shuffle join when it is not.
    """
    listed = users.select("user_id").where(F.col("user_id").isNotNull())
    return events.join(listed, "user_id", "left_anti").select(*events.columns)
