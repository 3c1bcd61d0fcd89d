"""Exact exclusive prefix sums over a 64-bit key without a single-task window.

A running total ordered by a key (for example the number of sessions of all
users with a smaller user id) is a global window, which Spark evaluates in
one task. Here the key is read as four 16-bit digits, like a radix tree:
the prefix of a key is the sum, over the four levels, of the totals of its
earlier siblings under the same parent. Every window is partitioned by the
parent digit, so no window partition ever holds more than 65,536 rows, the
result does not depend on sampling or on how the data is split, and the top
level is a table of at most 65,536 rows that may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.sources.tables import checkpoint

_DIGIT_BITS = 16
_SIGN_BIT = -(1 << 63)


def _unsigned_order_key(key: str):
    # Flipping the sign bit makes unsigned order equal signed order, so
    # negative keys sort first as they should.
    return F.col(key).bitwiseXOR(F.lit(_SIGN_BIT))


def exclusive_prefix_sum(df: DataFrame, key: str, weight: str, out: str = "offset") -> DataFrame:
    """Rows of (``key``, ``weight``, ``out``), ``out`` summing ``weight`` over smaller keys.

    ``key`` must be a non-null LONG that is unique in ``df``; ``weight`` a
    non-null integer. The row order and partitioning of ``df`` do not matter.
    """
    u = _unsigned_order_key(key)
    d1 = F.shiftrightunsigned(u, _DIGIT_BITS)
    # Every level reads the keys; checkpoint them once rather than recompute
    # the caller's plan once per level.
    base = checkpoint(df.select(key, F.col(weight).cast("long").alias("_w"), d1.alias("_d1")))

    def excl(w):
        return F.coalesce(F.sum("_w").over(w), F.lit(0)).cast("long")

    # Level 0: keys within their 16-bit parent (keys sharing the top 48 bits
    # have the same sign, so signed order is the key order).
    lvl0 = base.select(
        key, "_w", "_d1", excl(Window.partitionBy("_d1").orderBy(key).rowsBetween(
            Window.unboundedPreceding, -1)).alias("_p0")
    )

    def level(child_col: str, child_weight_df: DataFrame, name: str):
        parent = F.shiftrightunsigned(F.col(child_col), _DIGIT_BITS)
        grouped = child_weight_df.groupBy(child_col).agg(F.sum("_w").alias("_w"))
        grouped = grouped.withColumn(name + "_parent", parent)
        w = Window.partitionBy(name + "_parent").orderBy(child_col).rowsBetween(
            Window.unboundedPreceding, -1)
        return grouped, grouped.select(child_col, excl(w).alias(name))

    # Levels 1 and 2: 16-bit digit groups within their parent digit group.
    g1, p1 = level("_d1", base, "_p1")
    g1 = g1.select(F.col("_d1"), F.col("_w"), F.col("_p1_parent").alias("_d2"))
    g2, p2 = level("_d2", g1, "_p2")
    g2 = g2.select(F.col("_d2"), F.col("_w"), F.col("_p2_parent").alias("_d3"))
    # Level 3: the top digit, at most 65,536 rows in total.
    g3 = g2.groupBy("_d3").agg(F.sum("_w").alias("_w"))
    p3 = g3.select("_d3", excl(Window.orderBy("_d3").rowsBetween(
        Window.unboundedPreceding, -1)).alias("_p3"))

    d2 = F.shiftrightunsigned(F.col("_d1"), _DIGIT_BITS)
    d3 = F.shiftrightunsigned(F.col("_d1"), 2 * _DIGIT_BITS)
    offsets = (
        lvl0.withColumn("_d2", d2)
        .withColumn("_d3", d3)
        .join(p1, "_d1")
        .join(p2, "_d2")
        .join(F.broadcast(p3), "_d3")
        .select(
            key,
            F.col("_w").alias(weight),
            (F.col("_p0") + F.col("_p1") + F.col("_p2") + F.col("_p3")).alias(out),
        )
    )
    return offsets
