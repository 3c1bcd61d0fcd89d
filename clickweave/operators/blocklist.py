"""The user blocklist: its current state and merging detected bots into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_reason(col="reason"):
    """Reason compared after trimming white space and lower-casing."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def blocklist_current(listings: DataFrame) -> DataFrame:
    """One row per listed user: first and latest listing, listings, latest reason.

    Rows without a user are ignored and exact repeats count once. On a tie
    at the latest time the smallest non-null normalized reason wins.
    """
    rows = listings.where(F.col("user_id").isNotNull()).distinct()
    per_user = rows.groupBy("user_id").agg(
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
        F.count(F.lit(1)).alias("listings"),
    )
    latest = (
        rows.join(per_user.select("user_id", F.col("last_listed_at").alias("listed_at")),
                  ["user_id", "listed_at"])
        .groupBy("user_id")
        .agg(F.min(normalized_reason()).alias("last_reason"))
    )
    return per_user.join(latest, "user_id").select(
        "user_id", "first_listed_at", "last_listed_at", "listings", "last_reason"
    )


def merge_detected(current: DataFrame, detected: DataFrame) -> DataFrame:
    """Upsert detected users into a (user_id, listed, detected) blocklist.

    Flags only switch on, so merging the same detection twice changes nothing.
    """
    found = detected.select("user_id").where(F.col("user_id").isNotNull()).distinct() \
        .withColumn("_found", F.lit(True))
    return current.join(found, "user_id", "full").select(
        "user_id",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        (F.coalesce(F.col("detected"), F.lit(False)) | F.coalesce(F.col("_found"), F.lit(False)))
        .alias("detected"),
    )


def initial_blocklist(listings: DataFrame) -> DataFrame:
    """The listed users as a (user_id, listed, detected) table."""
    return listings.where(F.col("user_id").isNotNull()).select("user_id").distinct().select(
        "user_id", F.lit(True).alias("listed"), F.lit(False).alias("detected"))


def add_listed(current: DataFrame, listed: DataFrame) -> DataFrame:
    """``current`` with the users of a newer listing switched to listed."""
    return current.unionByName(listed).groupBy("user_id").agg(
        F.bool_or("listed").alias("listed"), F.bool_or("detected").alias("detected"))
