"""Parameter sweeps for choosing the session gap and the bot thresholds.

Both sweeps share one pass over the data across all parameter values: a
session count for gap ``g`` is the number of users plus the number of
events more than ``g`` seconds after the user's previous event, and a user
is abnormal under (duration, events) when any session meets both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.operators.sessions import (
    BEHAVIOR_SCOPE,
    USER_SCOPE,
    gap_counts,
    session_summary,
)

GAP_CHOICES = (300, 900, 1800, 3600, 7200)
DURATION_CHOICES = (14400, 28800, 57600)
EVENT_CHOICES = (5, 10, 20)


def session_gap_sweep(dedup: DataFrame, gaps=GAP_CHOICES, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Sessions and mean events per session for each candidate gap."""
    g = F.col("gap")

    def events_with(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("events"))), F.lit(0))

    counts = gap_counts(dedup, cfg).agg(
        events_with(F.lit(True)).alias("_events"),
        events_with(g.isNull()).alias("_users"),
        *[events_with(g > gap).alias(f"_over_{gap}") for gap in gaps],
    )
    rows = F.array(*[
        F.struct(
            F.lit(gap).cast("long").alias("gap_seconds"),
            (F.col("_users") + F.col(f"_over_{gap}")).alias("sessions"),
            F.col("_events").alias("_events"),
        )
        for gap in gaps
    ])
    return counts.select(F.inline(rows)).select(
        "gap_seconds",
        "sessions",
        F.when(F.col("sessions") > 0, F.col("_events") / F.col("sessions")).alias("avg_events"),
    )


def abnormal_threshold_sweep(dedup: DataFrame, durations=DURATION_CHOICES, events=EVENT_CHOICES,
                             cfg: JobConfig = DEFAULT) -> DataFrame:
    """Abnormal users for every (scope, min duration, min events) combination."""
    combos = [(d, m) for d in durations for m in events]
    out = None
    for scope_name, scope in (("behavior", BEHAVIOR_SCOPE), ("user", USER_SCOPE)):
        sessions = session_summary(dedup, scope, cfg.abnormal_gap_seconds)
        per_user = sessions.groupBy("user_id").agg(*[
            F.bool_or((F.col("session_duration") > d) & (F.col("behavior_num") >= m))
            .alias(f"_f_{d}_{m}")
            for d, m in combos
        ])
        counts = per_user.agg(*[F.count_if(f"_f_{d}_{m}").alias(f"_n_{d}_{m}") for d, m in combos])
        rows = counts.select(F.inline(F.array(*[
            F.struct(
                F.lit(scope_name).alias("scope"),
                F.lit(d).cast("long").alias("min_duration"),
                F.lit(m).cast("long").alias("min_events"),
                F.col(f"_n_{d}_{m}").alias("abnormal_users"),
            )
            for d, m in combos
        ])))
        out = rows if out is None else out.unionByName(rows)
    return out
