"""Purchases credited to the views before them: an as-of join that stays parallel for busy users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.functions.expressions import slice_start

VIEW = "struct<timestamp: bigint, item_id: bigint>"


def purchase_attribution(dedup: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each purchase with its user's latest earlier view in the same category, if there is one.

    Views and purchases meet within a user, category and time slice. A purchase
    without an earlier view in its own slice takes the last view of an earlier
    slice; slices are bounded by time, however many events an account has. Of
    views in one second the smallest item wins. Null categories match nothing.
    """
    keys = ["user_id", "category_id"]
    purchases = dedup.where("behavior_type = 'buy'").select(
        *keys, "timestamp", "item_id", F.lit(None).cast(VIEW).alias("view"), F.lit(0).alias("kind"))
    views = (dedup.where("behavior_type = 'pv' AND category_id IS NOT NULL").groupBy(*keys, "timestamp")
             .agg(F.min("item_id").alias("item_id"))
             .withColumn("view", F.struct("timestamp", "item_id").cast(VIEW)).withColumn("kind", F.lit(1)))
    marks = (purchases.where("category_id IS NOT NULL").unionByName(views)
             .withColumn("slice", slice_start("timestamp", cfg.slice_seconds)))

    # In one second purchases come first, so a view only counts for later ones.
    in_slice = Window.partitionBy(*keys, "slice").orderBy("timestamp", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = marks.withColumn("view", F.last("view", ignorenulls=True).over(in_slice)).where("kind = 0")
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (marks.groupBy(*keys, "slice").agg(F.max("view").alias("last"))
               .select(*keys, "slice", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    credited = found.join(carried, [*keys, "slice"]).withColumn("view", F.coalesce("view", "carried"))
    return credited.select(*purchases.columns).unionByName(purchases.where("category_id IS NULL")).select(
        "user_id", "item_id", "category_id", "timestamp", F.col("view.item_id").alias("view_item_id"),
        F.col("view.timestamp").alias("view_timestamp"),
        (F.col("timestamp") - F.col("view.timestamp")).alias("seconds_since_view"))
