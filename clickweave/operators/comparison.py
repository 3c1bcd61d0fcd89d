"""Differences between the final event tables of two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.expressions import business_day
from clickweave.schema import KEY_COLUMNS

COMPARED = ("category_id", "timediff", "is_new_session")


def matched_events(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row per event key of either table, with the compared columns of each as a struct or null.

    Session ids are left out, since one joined session shifts all later ones.
    """
    rows = F.struct(*COMPARED)
    both = first.select(*KEY_COLUMNS, rows.alias("first"), F.lit(None).alias("second")).unionByName(
        second.select(*KEY_COLUMNS, F.lit(None).alias("first"), rows.alias("second")))
    return both.groupBy(*KEY_COLUMNS).agg(F.max("first").alias("first"), F.max("second").alias("second"))


def differing_rows(matched: DataFrame) -> DataFrame:
    """The rows that are missing or different in the other table, with their ``run``, 1 or 2."""
    sides = F.array(F.struct(F.lit(1).alias("run"), F.col("first").alias("row")),
                    F.struct(F.lit(2).alias("run"), F.col("second").alias("row")))
    return (matched.where(~F.col("first").eqNullSafe(F.col("second")))
            .select(*KEY_COLUMNS, F.inline(sides)).where("row IS NOT NULL")
            .select("run", *KEY_COLUMNS, "row.*"))


def daily_differences(first: DataFrame, second: DataFrame, differing: DataFrame) -> DataFrame:
    """Per day: rows of each table, rows only in one of them, and rows that changed.

    ``differing`` has the rows of :func:`differing_rows`, so that all the others
    are only counted where they are read and need no second match.
    """
    day = business_day("timestamp").alias("day")
    rows = first.select(day, F.lit(1).alias("run")).unionByName(second.select(day, F.lit(2).alias("run")))
    counts = rows.groupBy("day").agg(
        F.count_if(F.col("run") == 1).alias("first_rows"), F.count_if(F.col("run") == 2).alias("second_rows"))
    runs = differing.groupBy(*KEY_COLUMNS).agg(F.sum("run").alias("runs")).groupBy(day).agg(
        *[F.count_if(F.col("runs") == n).alias(name)
          for n, name in ((1, "only_first"), (2, "only_second"), (3, "changed"))])
    return counts.join(runs, "day", "left").na.fill(0, ["only_first", "only_second", "changed"])
