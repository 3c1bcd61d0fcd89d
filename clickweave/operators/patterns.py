"""Sessions that follow telling paths, found from summaries of their time slices.

A session can hold a large share of the log, so its events never meet in one
task. Within a second the order of events is that of their behaviour names, so
counts per second are enough. A slice of a session is summarised by its first
view, first cart and last purchase; the slices of a session then tell what
holds for all of it, and each slice counts its own events against that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.operators.sessions import USER_SCOPE, slice_sessions
from clickweave.sources.tables import workspace_root

# Places within a second, in the order of the names buy, cart, fav, pv.
PLACE = {"buy": 0, "cart": 1, "pv": 3}


def _at(behavior: str) -> Column:
    """The place of this second's events of a behaviour in the order of the session; null when it has none."""
    return F.when(F.col(behavior) > 0, F.col("timestamp") * 4 + PLACE[behavior])


def _marked(prefix: str, behavior: str, condition: Column) -> list[Column]:
    """How many events of a behaviour meet ``condition``, and when the first does."""
    return [F.sum(F.when(condition, F.col(behavior))).alias(f"{prefix}_n"),
            F.min(F.when(condition & (F.col(behavior) > 0), F.col("timestamp"))).alias(f"{prefix}_first")]


def session_patterns(dedup: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """One row per session and pattern with the events that mark it.

    ``left_cart``: a cart after a view and without a later purchase.
    ``late_buy``: a purchase after a view that itself follows a cart.
    ``unseen_buy``: a purchase without an earlier view.
    """
    workspace_root(dedup.sparkSession)
    sliced = slice_sessions(dedup, USER_SCOPE, cfg.gap_seconds, cfg.slice_seconds, materialize=True,
                            counts={b: F.col("behavior_type") == b for b in PLACE})
    piece = ["user_id", "_slice", "_piece"]
    of_session = Window.partitionBy("user_id", "session_seq")
    whole = (
        sliced.seconds.groupBy(*piece).agg(F.min(_at("pv")).alias("pv_at"), F.min(_at("cart")).alias("cart_at"),
                                           F.max(_at("buy")).alias("buy_at"))
        .join(sliced.pieces.select(*piece, "session_seq", "_p_start"), piece)
        .select(*piece, "session_seq", F.min("_p_start").over(of_session).alias("session_start"),
                F.min("pv_at").over(of_session).alias("first_pv"), F.min("cart_at").over(of_session).alias("first_cart"),
                F.max("buy_at").over(of_session).alias("last_buy")))

    # ``turn``: the first view after the session's first cart. Purchases after it are late.
    events = sliced.seconds.select(*piece, "timestamp", *PLACE).join(whole, piece).withColumn(
        "turn", F.min(F.when(_at("pv") > F.col("first_cart"), _at("pv"))).over(Window.partitionBy(*piece)))
    no_view_before = F.col("first_pv").isNull() | (_at("buy") < F.col("first_pv"))
    no_buy_after = F.col("last_buy").isNull() | (_at("cart") > F.col("last_buy"))
    counted = events.groupBy(*piece, "session_seq", "session_start", "turn").agg(
        *_marked("left_cart", "cart", (_at("cart") > F.col("first_pv")) & no_buy_after),
        *_marked("unseen_buy", "buy", no_view_before), *_marked("own", "buy", _at("buy") > F.col("turn")),
        *_marked("any", "buy", F.lit(True)))

    def late(column: str) -> Column:
        """What follows the turn in its own slice, and everything in later slices."""
        return F.when(F.col("turn") == F.col("first_turn"), F.col(f"own_{column}")).when(
            F.col("any_first") * 4 > F.col("first_turn"), F.col(f"any_{column}"))

    totals = counted.withColumn("first_turn", F.min("turn").over(of_session)).groupBy("user_id", "session_seq", "session_start").agg(
        *[f(c).alias(c) for p in ("left_cart", "unseen_buy") for f, c in ((F.sum, f"{p}_n"), (F.min, f"{p}_first"))],
        F.sum(late("n")).alias("late_buy_n"), F.min(late("first")).alias("late_buy_first"))
    found = F.explode(F.array(*[
        F.struct(F.lit(p).alias("pattern"), F.col(f"{p}_n").cast("bigint").alias("matches"),
                 F.col(f"{p}_first").alias("first_match")) for p in ("left_cart", "late_buy", "unseen_buy")]))
    return totals.select("user_id", "session_start", found.alias("p")).select(
        "user_id", "session_start", "p.*").where("matches > 0")
