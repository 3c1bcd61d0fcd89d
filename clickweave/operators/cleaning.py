"""Cleaning: keep valid behaviour events and count what was removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.functions.expressions import is_valid_event, percent
from clickweave.schema import EVENT_COLUMNS


def clean_events(log: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Valid events: one ``where`` over the three tested columns.

    The predicate reaches the Parquet scan as pushed filters; item and
    category ids pass unchecked and repeated rows stay repeated.
    """
    return log.where(is_valid_event(cfg)).select(*EVENT_COLUMNS)


def select_behavior(events: DataFrame, behavior: str) -> DataFrame:
    """One behaviour's events; prunes partitions of a behaviour-split folder."""
    return events.where(F.col("behavior_type") == F.lit(behavior))


def cleaning_stats(log: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """raw, valid and filtered rows plus the filtered percentage, in one pass."""
    counts = log.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_valid_event(cfg)).alias("valid_rows"),
    )
    return counts.select(
        "raw_rows",
        "valid_rows",
        (F.col("raw_rows") - F.col("valid_rows")).alias("filtered_rows"),
        percent(F.col("raw_rows") - F.col("valid_rows"), "raw_rows").alias("filtered_ratio"),
    )


def behavior_list(spark, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The configured behaviours with their position, as a tiny DataFrame."""
    return spark.createDataFrame(
        [(b, i) for i, b in enumerate(cfg.behaviors)], "behavior_type string, _pos int"
    )


def behavior_counts(events: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Rows per behaviour, with every configured behaviour listed (0 when absent).

    The aggregate leaves at most one row per behaviour, so the zero-filling
    join is against a four-row table.
    """
    spark = events.sparkSession
    counts = events.groupBy("behavior_type").agg(F.count(F.lit(1)).alias("rows"))
    return (
        behavior_list(spark, cfg)
        .join(counts, "behavior_type", "left")
        .orderBy("_pos")
        .select("behavior_type", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    )
