"""Analytical reports over cleaned and deduplicated behaviour events.

Every report is grouping and joining with built-in expressions. Per-user and
per-item figures are aggregated first (combining map-side), so a very active
user or a very popular item is one row per partition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.functions.expressions import business_day, business_hour, percent_or_null
from clickweave.operators.funnel import FLAG_COLUMNS, stage_predicates


def _pct(num, den):
    """``num / den * 100`` as a double, 0 when ``den`` is 0."""
    return F.coalesce(percent_or_null(num, den), F.lit(0.0))


def with_day(events: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    return events.withColumn("day", business_day("timestamp", cfg))


def daily_behavior_counts(dedup: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Events and distinct users per (day, behaviour)."""
    return with_day(dedup, cfg).groupBy("day", "behavior_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def hourly_activity_profile(dedup: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Events, distinct users and distinct days per (hour of day, behaviour)."""
    return (
        with_day(dedup, cfg)
        .withColumn("hour", business_hour("timestamp", cfg))
        .groupBy("hour", "behavior_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("day").alias("days"),
        )
    )


def user_days(valid: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Distinct (user, day) pairs of activity."""
    return with_day(valid, cfg).select("user_id", "day").distinct()


def daily_active_users(valid: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Active users per day and how many of them were first seen that day."""
    days = user_days(valid, cfg)
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    active = days.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))
    new = first.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))
    return active.join(new, "day", "left").select(
        "day", "active_users", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users")
    )


def _stage_flags(events: DataFrame, group_cols) -> DataFrame:
    return events.groupBy(*group_cols).agg(
        *[F.bool_or(p).alias(n) for p, n in zip(stage_predicates(), FLAG_COLUMNS)]
    )


def _stage_counts(flags: DataFrame, group_cols) -> DataFrame:
    return flags.groupBy(*group_cols).agg(
        F.count_if("has_pv").alias("pv_users"),
        F.count_if("has_fav_cart").alias("fav_cart_users"),
        F.count_if("has_buy").alias("buy_users"),
    )


def daily_funnel(valid: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The independent funnel per day, with buyers per viewer as a percentage."""
    counts = _stage_counts(_stage_flags(with_day(valid, cfg), ["day", "user_id"]), ["day"])
    return counts.withColumn("pv_to_buy_pct", _pct("buy_users", "pv_users"))


def category_funnel(valid: DataFrame) -> DataFrame:
    """The independent funnel per category (events without a category left out)."""
    known = valid.where(F.col("category_id").isNotNull())
    counts = _stage_counts(_stage_flags(known, ["category_id", "user_id"]), ["category_id"])
    return counts.withColumn("buy_rate_pct", _pct("buy_users", "pv_users"))


def item_conversion(dedup: DataFrame) -> DataFrame:
    """Per item: events of each behaviour, distinct buyers and buy/view percentage."""
    b = F.col("behavior_type")
    per_user = (
        dedup.where(F.col("item_id").isNotNull())
        .groupBy("item_id", "user_id")
        .agg(*[F.count_if(b == x).alias(x) for x in ("pv", "fav", "cart", "buy")])
    )
    return per_user.groupBy("item_id").agg(
        *[F.sum(x).cast("long").alias(x) for x in ("pv", "fav", "cart", "buy")],
        F.count_if(F.col("buy") > 0).alias("buyers"),
    ).withColumn("conversion_pct", percent_or_null("buy", "pv"))


def top_items_per_category(dedup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most bought items of each category (ties by smaller item id).

    The window runs over per-(category, item) buy counts, one row per item.
    """
    buys = (
        dedup.where(
            (F.col("behavior_type") == "buy")
            & F.col("item_id").isNotNull()
            & F.col("category_id").isNotNull()
        )
        .groupBy("category_id", "item_id")
        .agg(F.count(F.lit(1)).alias("buys"))
    )
    return top_k_per_group(buys, ["category_id"], [F.col("buys").desc(), F.col("item_id").asc()],
                           k, salt_col="item_id")


def top_k_per_group(df: DataFrame, group_cols, order, k: int, salt_col: str,
                    salt_buckets: int = 64) -> DataFrame:
    """Rows ranked 1..``k`` within each group, with their ``rank``.

    A group with very many rows is first cut into ``salt_buckets`` hash
    buckets of ``salt_col``; each bucket keeps its own best ``k``, so the
    final ranking of a group sees at most ``salt_buckets * k`` rows.
    """
    salt = F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    local = (
        df.withColumn("_salt", salt)
        .withColumn("_local", F.row_number().over(first))
        .where(F.col("_local") <= k)
        .drop("_salt", "_local")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return local.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def top_categories_by_buyers(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` categories with the most distinct buyers (ties by smaller id).

    A top-k: each partition keeps its own best ``k`` before the final pick,
    so the global step sees at most ``k`` rows per partition.
    """
    buyers = (
        valid.where((F.col("behavior_type") == "buy") & F.col("category_id").isNotNull())
        .select("category_id", "user_id")
        .distinct()
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    top = buyers.orderBy(F.col("buyers").desc(), F.col("category_id").asc()).limit(k)
    w = Window.orderBy(F.col("buyers").desc(), F.col("category_id").asc())
    return top.withColumn("rank", F.row_number().over(w))


def user_activity_profile(dedup: DataFrame, user_sessions: DataFrame,
                          cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per user: events per behaviour, first and last time, active days, sessions."""
    b = F.col("behavior_type")
    per_user = with_day(dedup, cfg).groupBy("user_id").agg(
        *[F.count_if(b == x).alias(x) for x in ("pv", "fav", "cart", "buy")],
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("day").alias("active_days"),
    )
    sessions = user_sessions.groupBy("user_id").agg(F.max("session_seq").alias("sessions"))
    return per_user.join(sessions, "user_id").select(
        "user_id", "pv", "fav", "cart", "buy", "first_ts", "last_ts", "active_days",
        F.col("sessions").cast("long").alias("sessions"),
    )


def repeat_buyers(valid: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Buyers, buyers on two or more days, and the repeat percentage."""
    buy_days = with_day(valid.where(F.col("behavior_type") == "buy"), cfg) \
        .groupBy("user_id").agg(F.count_distinct("day").alias("days"))
    return buy_days.agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("days") >= 2).alias("repeat_buyers")
    ).withColumn("repeat_rate_pct", _pct("repeat_buyers", "buyers"))


def time_to_first_purchase(valid: DataFrame) -> DataFrame:
    """Per (user, item) with a view and a buy: first of each and the seconds between."""
    b, ts = F.col("behavior_type"), F.col("timestamp")
    firsts = (
        valid.where(F.col("item_id").isNotNull() & b.isin("pv", "buy"))
        .groupBy("user_id", "item_id")
        .agg(
            F.min(F.when(b == "pv", ts)).alias("first_pv_ts"),
            F.min(F.when(b == "buy", ts)).alias("first_buy_ts"),
        )
    )
    return firsts.where(F.col("first_pv_ts").isNotNull() & F.col("first_buy_ts").isNotNull()) \
        .withColumn("seconds", F.col("first_buy_ts") - F.col("first_pv_ts"))


def cart_abandonment(valid: DataFrame) -> DataFrame:
    """Per category: carted (user, item) pairs and those with no buy at or after the last cart."""
    b, ts = F.col("behavior_type"), F.col("timestamp")
    pairs = (
        valid.where(F.col("item_id").isNotNull() & b.isin("cart", "buy"))
        .groupBy("user_id", "item_id")
        .agg(
            F.max(F.when(b == "cart", ts)).alias("last_cart"),
            F.max(F.when(b == "buy", ts)).alias("last_buy"),
            F.min(F.when(b == "cart", F.col("category_id"))).alias("category_id"),
        )
        .where(F.col("last_cart").isNotNull())
    )
    abandoned = F.col("last_buy").isNull() | (F.col("last_buy") < F.col("last_cart"))
    return pairs.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("carted"), F.count_if(abandoned).alias("abandoned")
    ).withColumn("abandon_pct", _pct("abandoned", "carted"))


def ordered_item_funnel(valid: DataFrame) -> DataFrame:
    """Per item: viewers, users who then saved or carted it, and who then bought it.

    Ordered per (user, item): a save or cart counts at or after the first
    view, and a buy at or after the earliest such save or cart. Each step
    is an aggregate joined on (user, item); the joins are one row per key
    on the small side, so AQE can split a hot key on the large side.
    """
    b, ts = F.col("behavior_type"), F.col("timestamp")
    events = valid.where(F.col("item_id").isNotNull())
    keys = ["user_id", "item_id"]
    viewed = events.where(b == "pv").groupBy(*keys).agg(F.min("timestamp").alias("first_pv"))
    considered = (
        events.where(b.isin("fav", "cart"))
        .select(*keys, "timestamp").distinct()
        .join(viewed, keys)
        .where(ts >= F.col("first_pv"))
        .groupBy(*keys)
        .agg(F.min("timestamp").alias("first_consider"))
    )
    bought = events.where(b == "buy").groupBy(*keys).agg(F.max("timestamp").alias("last_buy"))
    states = viewed.join(considered, keys, "left").join(bought, keys, "left")
    return states.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(F.col("first_consider").isNotNull()).alias("considerers"),
        F.count_if(F.col("last_buy") >= F.col("first_consider")).alias("buyers"),
    )


def cohort_retention(valid: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Users by first active day, and how many are active ``day_offset`` days later.

    Every offset from 0 to the last day of the data is listed, zeros too; the
    grid has one row per (cohort day, offset), bounded by the calendar span.
    """
    days = user_days(valid, cfg)
    users = days.groupBy("user_id").agg(
        F.min("day").alias("cohort_day"), F.max("day").alias("_last_day")
    )
    cohorts = users.groupBy("cohort_day").agg(
        F.count(F.lit(1)).alias("cohort_size"), F.max("_last_day").alias("_last_day")
    )
    # One row per calendar day at most, so this unpartitioned window is small.
    last_day = F.max("_last_day").over(Window.partitionBy(F.lit(0)))
    grid = cohorts.withColumn("_end", last_day).select(
        "cohort_day", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff("_end", "cohort_day"))).alias("day_offset"),
    )
    active = (
        days.join(users.select("user_id", "cohort_day"), "user_id")
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return grid.join(active, ["cohort_day", "day_offset"], "left").select(
        "cohort_day",
        F.col("day_offset").cast("int"),
        F.col("cohort_size").cast("long"),
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
    )


def session_conversion(sessions: DataFrame) -> DataFrame:
    """Converting (holding a buy) and other sessions: counts, events, shares.

    ``sessions`` is a session summary carrying a ``buys`` count.
    """
    spark = sessions.sparkSession
    per = sessions.groupBy((F.col("buys") > 0).alias("converted")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("behavior_num").alias("events")
    )
    both = spark.createDataFrame([(True,), (False,)], "converted boolean")
    filled = both.join(per, "converted", "left").select(
        "converted",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
    )
    total = F.sum("sessions").over(Window.partitionBy(F.lit(0)))
    return filled.select(
        "converted", "sessions", "events",
        F.when(F.col("sessions") > 0, F.col("events") / F.col("sessions")).alias("avg_events"),
        _pct(F.col("sessions"), total).alias("share_pct"),
    )


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions by event-count band (1..9, 10+) and duration band."""
    n, d = F.col("behavior_num"), F.col("session_duration")
    length_band = F.when(n >= 10, F.lit("10+")).otherwise(n.cast("string"))
    duration_band = (
        F.when(d == 0, "0s").when(d < 60, "<1m").when(d < 600, "<10m")
        .when(d < 3600, "<1h").otherwise("1h+")
    )
    return sessions.groupBy(length_band.alias("length_band"), duration_band.alias("duration_band")) \
        .agg(F.count(F.lit(1)).alias("sessions"))


def bounce_rate_daily(sessions: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per day of a session's first event: sessions, one-event sessions, bounce %."""
    return (
        sessions.withColumn("day", business_day("session_start", cfg))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("sessions"),
             F.count_if(F.col("behavior_num") == 1).alias("bounces"))
        .withColumn("bounce_pct", _pct("bounces", "sessions"))
    )


# Lower edges of the gap histogram buckets, in seconds.
GAP_BUCKETS = (0, 60, 300, 900, 1800, 1801, 3600, 86400)


def gap_histogram(dedup: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Gaps between a user's consecutive events, counted per bucket."""
    from clickweave.operators.sessions import gap_counts

    bucket = F.lit(0)
    for edge in GAP_BUCKETS[1:]:
        bucket = F.when(F.col("gap") >= edge, F.lit(edge)).otherwise(bucket)
    return gap_counts(dedup, cfg).where(F.col("gap").isNotNull()).groupBy(
        bucket.cast("long").alias("bucket_start")).agg(F.sum("events").alias("gaps"))


def user_top_category(dedup: DataFrame) -> DataFrame:
    """Each user's category with the most events (ties to the smaller id) and its share.

    Counts per user and category are aggregated once more: the smallest pair
    of negated count and category is the favourite.
    """
    per = (
        dedup.where(F.col("category_id").isNotNull())
        .groupBy("user_id", "category_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    top = per.groupBy("user_id").agg(
        F.min(F.struct((-F.col("events")).alias("less"), "category_id")).alias("top"),
        F.sum("events").alias("total"))
    return top.select(
        "user_id", F.col("top.category_id").alias("top_category_id"), (-F.col("top.less")).alias("events"),
        _pct(-F.col("top.less"), F.col("total")).alias("share_pct"),
    )


def data_quality_report(log: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Log rows failing each cleaning rule, plus other defects, one row per check."""
    u, b, ts = F.col("user_id"), F.col("behavior_type"), F.col("timestamp")
    checks = [
        ("null_user", u.isNull()),
        ("bad_user", u <= 0),
        ("null_behavior", b.isNull()),
        ("bad_behavior", b.isNotNull() & ~b.isin(*cfg.behaviors)),
        ("null_timestamp", ts.isNull()),
        ("out_of_range", ts.isNotNull() & ~ts.between(cfg.min_ts, cfg.max_ts)),
        ("null_item", F.col("item_id").isNull()),
        ("null_category", F.col("category_id").isNull()),
    ]
    counts = log.agg(*[F.count_if(pred).alias(name) for name, pred in checks])
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("rows"))
        for name, _ in checks
    ])))
    repeats = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.lit("exact_repeat").alias("check"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("rows"),
    )
    return rows.unionByName(repeats)


def duplicate_rate_daily(valid: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per day: valid events, deduplicated events and the duplicate percentage."""
    from clickweave.schema import KEY_COLUMNS

    copies = with_day(valid, cfg).groupBy(*KEY_COLUMNS, "day").agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("day").agg(
        F.sum("_n").cast("long").alias("rows_before"), F.count(F.lit(1)).alias("rows_after")
    ).withColumn("dup_pct", _pct(F.col("rows_before") - F.col("rows_after"), F.col("rows_before")))


def bot_traffic_share_daily(dedup: DataFrame, bots: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per day: deduplicated events, those of abnormal users, and their share."""
    marked = with_day(dedup, cfg).join(
        bots.select("user_id", F.lit(True).alias("_bot")), "user_id", "left")
    return marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("_bot").isNotNull()).alias("bot_events")
    ).withColumn("bot_share_pct", _pct("bot_events", "events"))


def _fifths(per_user: DataFrame, value: str, score: str) -> DataFrame:
    """Score 1 to 5 per distinct ``value``: 1 plus the fifths of users with a lower one.

    The window runs over distinct values, not users. Days are bounded by the
    calendar, and distinct counts by the square root of twice the events.
    """
    lower = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    sizes = per_user.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = sizes.select(value, F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_lower"),
                          F.sum("_n").over(Window.partitionBy()).alias("_all"))
    return ranked.select(value, (F.floor(F.lit(5) * F.col("_lower") / F.col("_all")) + 1).cast("int").alias(score))


def buyer_rfm(dedup: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each buyer's days since the last purchase and number of purchases, both scored 1 to 5.

    Days count back from the latest purchase day of all users. Buyers with
    equal values have equal scores.
    """
    buyers = dedup.where("behavior_type = 'buy'").groupBy("user_id").agg(
        F.max(business_day("timestamp", cfg)).alias("last_day"), F.count(F.lit(1)).alias("frequency"))
    days = _fifths(buyers, "last_day", "recency_score").withColumn(
        "recency_days", F.datediff(F.max("last_day").over(Window.partitionBy()), "last_day"))
    return (buyers.join(days, "last_day").join(_fifths(buyers, "frequency", "frequency_score"), "frequency")
            .select("user_id", "recency_days", "frequency", "recency_score", "frequency_score"))
