"""Which behaviour follows which within sessions.

Only the behaviours at both ends of a second matter to its neighbours, so
events are first counted per user and second. Seconds are compared within
hour slices, and slices through their first and last second, so no window
holds more than 3,600 rows or a user's hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.functions.expressions import percent, slice_start

START, END = "start", "end"


def _step(before, after, n=1) -> Column:
    return F.struct(before.alias("from_behavior"), after.alias("to_behavior"),
                    F.lit(n).cast("long").alias("n"))


def _between(before: Column, after: Column, gap: int) -> Column:
    """The steps from one event to the next, each a struct of ts and behavior, or null at an end."""
    same = after["ts"] - before["ts"] <= gap
    return (F.when(same, F.array(_step(before["behavior"], after["behavior"])))
            .when(before.isNull(), F.array(_step(F.lit(START), after["behavior"])))
            .when(after.isNull(), F.array(_step(before["behavior"], F.lit(END))))
            .otherwise(F.array(_step(before["behavior"], F.lit(END)), _step(F.lit(START), after["behavior"]))))


def behavior_transitions(dedup: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Transitions, users and share per pair of behaviours next to each other in a session.

    Each session is a path from ``start`` over its events to ``end``; events
    of one second follow in the order of their behaviour's name.
    """
    names = sorted(cfg.behaviors)
    counts = [F.struct(F.lit(b).alias("behavior"), F.count_if(F.col("behavior_type") == b).alias("n"))
              for b in names]
    seconds = (
        dedup.groupBy("user_id", F.col("timestamp").alias("ts"))
        .agg(F.array(*counts).alias("seen"))
        .withColumn("seen", F.filter("seen", lambda x: x["n"] > 0))
        .withColumn("slice", slice_start("ts", cfg.slice_seconds))
        .withColumn("first", F.struct("ts", F.element_at("seen", 1)["behavior"].alias("behavior")))
        .withColumn("last", F.struct("ts", F.element_at("seen", -1)["behavior"].alias("behavior")))
    )
    repeated = F.transform("seen", lambda x: _step(x["behavior"], x["behavior"], x["n"] - 1))
    onward = F.transform(F.slice("seen", F.lit(2), F.size("seen")),
                         lambda x, i: _step(F.get("seen", i)["behavior"], x["behavior"]))
    before = F.lag("last").over(Window.partitionBy("user_id", "slice").orderBy("ts"))
    inside = seconds.withColumn("before", before).select("user_id", F.concat(
        repeated, onward, F.when(F.col("before").isNull(), F.array().cast(_STEPS))
        .otherwise(_between(F.col("before"), F.col("first"), cfg.gap_seconds))).alias("steps"))

    by_slice = Window.partitionBy("user_id").orderBy("slice")
    edges = (
        seconds.groupBy("user_id", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("before", F.lag("last").over(by_slice))
        .withColumn("final", F.lead("slice").over(by_slice).isNull())
    )
    across = edges.select("user_id", F.concat(
        _between(F.col("before"), F.col("first"), cfg.gap_seconds),
        F.when(F.col("final"), F.array(_step(F.col("last.behavior"), F.lit(END))))
        .otherwise(F.array().cast(_STEPS))).alias("steps"))

    per_user = (inside.unionByName(across).select("user_id", F.inline("steps")).where("n > 0")
                .groupBy("user_id", "from_behavior", "to_behavior").agg(F.sum("n").alias("n")))
    pairs = per_user.groupBy("from_behavior", "to_behavior").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users"))
    return pairs.withColumn("share_pct", percent(
        "transitions", F.sum("transitions").over(Window.partitionBy("from_behavior")), digits=None))


_STEPS = "array<struct<from_behavior:string,to_behavior:string,n:bigint>>"
