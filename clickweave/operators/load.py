"""How many sessions are open at once, and how many users a range of days has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.functions.expressions import business_day

DAY = 86400
# Registers of a day's summary: 2^14, about 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14


def peak_concurrent_sessions(sessions: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per day (UTC+8), the most sessions open in one second, and the first such second.

    Sessions are cut at midnight, so each day stands for itself. Starts and ends
    are summed per second before they meet, so a day has at most 86,401 rows
    however many sessions it has.
    """
    shift = cfg.day_offset_seconds
    first, last = (F.floor((F.col(c) + shift) / DAY) for c in ("session_start", "session_end"))
    midnight = F.col("day") * DAY - shift
    parts = sessions.select("session_start", "session_end", F.explode(F.sequence(first, last)).alias("day")).select(
        "day", F.greatest("session_start", midnight).alias("start"),
        F.least("session_end", midnight + DAY - 1).alias("end"))
    steps = parts.select("day", F.explode(F.array(
        F.struct(F.col("start").alias("ts"), F.lit(1).alias("step")),
        F.struct((F.col("end") + 1).alias("ts"), F.lit(-1).alias("step")))).alias("s")).groupBy("day", "s.ts").agg(
        F.sum("s.step").alias("step"))
    so_far = Window.partitionBy("day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    peak = steps.withColumn("open", F.sum("step").over(so_far)).groupBy("day").agg(
        F.max(F.struct("open", (-F.col("ts")).alias("earliest"))).alias("peak"))
    return peak.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                       F.col("peak.open").alias("peak_sessions"), (-F.col("peak.earliest")).alias("peak_ts"))


def daily_user_summaries(valid: DataFrame) -> DataFrame:
    """One sketch of the distinct users per day, of bounded size, to be stored."""
    return valid.groupBy(business_day("timestamp").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def users_in_any_range(summaries: DataFrame) -> DataFrame:
    """Estimated distinct users from each day to each later one, from the daily summaries alone.

    For every first day, the summaries of the days after it are merged one by one.
    """
    ranges = summaries.select(F.col("day").alias("from_day")).join(summaries, F.col("from_day") <= F.col("day"))
    so_far = Window.partitionBy("from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select("from_day", F.col("day").alias("to_day"), F.hll_sketch_estimate(
        F.hll_union_agg("users").over(so_far)).cast("double").alias("approx_users"))
