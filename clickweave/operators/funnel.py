"""The independent three-stage conversion funnel.

Each stage counts users with any event of the stage's behaviours; there is
no condition on order, so a buyer who never viewed still counts as a buyer
and a rate may exceed 100%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.config import FUNNEL_STAGES
from clickweave.functions.expressions import fixed_decimals_text

FLAG_COLUMNS = ["has_pv", "has_fav_cart", "has_buy"]
COUNT_COLUMNS = ["pv_count", "fav_cart_count", "buy_count"]


def stage_predicates() -> list[Column]:
    return [F.col("behavior_type").isin(*behaviors) for _, _, behaviors in FUNNEL_STAGES]


def user_stage_flags(events: DataFrame, group_cols=("user_id",)) -> DataFrame:
    """One row per user (per extra group): whether it ever reached each stage.

    A single ``groupBy`` computes the three flags; ``bool_or`` combines
    map-side, so a very active user is one row per partition before the
    shuffle.
    """
    return events.groupBy(*group_cols).agg(
        *[F.bool_or(p).alias(name) for p, name in zip(stage_predicates(), FLAG_COLUMNS)]
    )


def funnel_counts(flags: DataFrame, group_cols=()) -> DataFrame:
    """Users per stage from user flags, one row (per group)."""
    aggs = [F.count_if(F.col(f)).alias(c) for f, c in zip(FLAG_COLUMNS, COUNT_COLUMNS)]
    if group_cols:
        return flags.groupBy(*group_cols).agg(*aggs)
    return flags.agg(*aggs)


def _rate_text(num: Column, den: Column) -> Column:
    return F.when(den > 0, fixed_decimals_text(num.cast("double") / den.cast("double") * 100.0)) \
        .otherwise(F.lit("0.0000"))


def funnel_report(counts: DataFrame) -> DataFrame:
    """Three rows: stage, users, step rate and overall rate as 4-decimal text.

    Step rates divide by the previous stage, overall rates by stage 1; stage
    1 is the literal ``100.0000`` even with no viewers.
    """
    u1, u2, u3 = (F.col(c) for c in COUNT_COLUMNS)
    hundred = F.lit("100.0000")

    def row(order, name, users, step, overall):
        return F.struct(
            F.lit(order).alias("stage_order"), F.lit(name).alias("stage"),
            users.cast("long").alias("users"), step.alias("step_rate_pct"),
            overall.alias("overall_rate_pct"),
        )

    rows = F.array(
        row(1, "pv", u1, hundred, hundred),
        row(2, "fav_cart", u2, _rate_text(u2, u1), _rate_text(u2, u1)),
        row(3, "buy", u3, _rate_text(u3, u2), _rate_text(u3, u1)),
    )
    return counts.select(F.inline(rows)).select(
        F.col("stage_order").cast("int"),
        "stage",
        F.col("users").cast("long"),
        "step_rate_pct",
        "overall_rate_pct",
    )
