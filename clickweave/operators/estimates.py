"""Approximate and sampled figures with bounded memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both merge partial
sketches, so no group is ever held in full.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from clickweave.config import BEHAVIORS, DEFAULT, JobConfig
from clickweave.functions.expressions import business_day
from clickweave.operators.funnel import stage_predicates

# Registers of the distinct-count sketch, as a power of two: an error near 0.7%.
SKETCH_REGISTERS = 14
# Rank accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, group_cols, col: str, out: str) -> DataFrame:
    """Distinct ``col`` per group, estimated with one HyperLogLog sketch per group."""
    sketch = F.hll_sketch_agg(col, SKETCH_REGISTERS)
    return df.groupBy(*group_cols).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def approx_daily_users(valid: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Estimated distinct users per day."""
    days = valid.select(business_day("timestamp", cfg).alias("day"), "user_id")
    return approx_distinct(days, ["day"], "user_id", "approx_users")


def approx_distinct_items_per_category(valid: DataFrame) -> DataFrame:
    """Estimated distinct viewed items per category."""
    views = valid.where(
        (F.col("behavior_type") == "pv") & F.col("item_id").isNotNull() & F.col("category_id").isNotNull()
    )
    return approx_distinct(views, ["category_id"], "item_id", "approx_items")


def approx_duration_quantiles(sessions: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Session duration quantiles; each value is a duration some session has."""
    q = F.percentile_approx("session_duration", list(quantiles), QUANTILE_ACCURACY)
    return sessions.agg(q.alias("_v")).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("quantile"),
                              F.col("_v").alias("duration_seconds")))
    ).select(F.col("quantile").cast("double"), F.col("duration_seconds").cast("long"))


def top_viewed_items(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed items with their view counts.

    Counts are exact (a map-side combined aggregate), which is within any
    error allowance; the top-k keeps ``k`` rows per partition before the
    final pick.
    """
    views = valid.where((F.col("behavior_type") == "pv") & F.col("item_id").isNotNull())
    counts = views.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("views_estimate"))
    return counts.orderBy(F.col("views_estimate").desc(), F.col("item_id").asc()).limit(k)


def sample_users(events: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep all rows of an independent ``fraction`` of users (hash-based, repeatable)."""
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.col("user_id"), F.lit(seed)), F.lit(buckets))
    return events.where(h < F.lit(int(round(fraction * buckets))))


def sampled_funnel_estimate(valid: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Funnel stage users estimated from a user sample, scaled up by 1 / fraction."""
    sampled = sample_users(valid, fraction)
    flags = sampled.groupBy("user_id").agg(
        *[F.bool_or(p).alias(f"_s{i}") for i, p in enumerate(stage_predicates())]
    )
    names = ["pv_users", "fav_cart_users", "buy_users"]
    return flags.agg(*[
        (F.count_if(f"_s{i}") / F.lit(fraction)).cast("double").alias(n) for i, n in enumerate(names)
    ])


def _nfkc_hint(values: pd.Series) -> pd.Series:
    def hint(v):
        if v is None:
            return None
        norm = unicodedata.normalize("NFKC", v).strip().lower()
        return norm if norm in BEHAVIORS else None

    return values.map(hint)


normalize_behavior = pandas_udf(_nfkc_hint, T.StringType())


def invalid_behavior_values(log: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Distinct invalid behaviour strings with counts and the intended behaviour.

    Counting is a Spark aggregate; only the distinct values (after the
    aggregate) go through the small Unicode-normalizing Pandas UDF, because
    Spark has no NFKC function.
    """
    b = F.col("behavior_type")
    counts = log.where(b.isNotNull() & ~b.isin(*cfg.behaviors)).groupBy(b.alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("normalized", normalize_behavior("value"))
