"""Duplicate removal on (user, item, behaviour, second)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.functions.expressions import percent
from clickweave.operators.cleaning import behavior_list
from clickweave.schema import EVENT_COLUMNS, KEY_COLUMNS


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per key, keeping the smallest ``category_id``.

    ``groupBy`` treats null keys as equal and ``min`` skips nulls, so the
    category is null only when every copy has it null. ``min`` combines
    map-side, so a key repeated millions of times is reduced before the
    shuffle. A view and a purchase in the same second both survive because
    ``behavior_type`` is part of the key. The result is idempotent.
    """
    return (
        events.groupBy(*KEY_COLUMNS)
        .agg(F.min("category_id").alias("category_id"))
        .select(*EVENT_COLUMNS)
    )


def dedup_stats(valid: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Rows before and after dedup per behaviour and in total (``all``).

    Counts copies per key first, so each behaviour needs one aggregate over
    keys; the totals are summed from the four behaviour rows (at most four),
    which also yields zeros for empty input where ``rollup`` would give none.
    """
    spark = valid.sparkSession
    per_key = valid.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_behavior = per_key.groupBy("behavior_type").agg(
        F.sum("_copies").alias("rows_before"), F.count(F.lit(1)).alias("rows_after")
    )
    listed = (
        behavior_list(spark, cfg)
        .join(per_behavior, "behavior_type", "left")
        .select(
            "behavior_type",
            "_pos",
            F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
            F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
        )
    )
    total = listed.agg(
        F.lit("all").alias("behavior_type"),
        F.lit(len(cfg.behaviors)).alias("_pos"),
        F.sum("rows_before").cast("long").alias("rows_before"),
        F.sum("rows_after").cast("long").alias("rows_after"),
    )
    both = listed.unionByName(total)
    return both.orderBy("_pos").select(
        "behavior_type",
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("dup_count"),
        percent(F.col("rows_before") - F.col("rows_after"), "rows_before").alias("dup_ratio"),
    )
