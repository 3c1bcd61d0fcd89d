"""Models over behaviour features with Spark ML: segments, buy propensity,
bot scores and item recommendations.

Features are built with DataFrame aggregates and windows whose partitions
are one user's days (bounded by the calendar), and the estimators are
Spark ML's distributed ones. Ids are mapped to dense integers with an exact
distributed prefix sum rather than a driver-side dictionary.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.functions.expressions import business_day, business_hour
from clickweave.operators.prefix import exclusive_prefix_sum
from clickweave.sources.tables import checkpoint, output_path

BEHAVIOR_COUNTS = ("pv", "fav", "cart", "buy")


def fit_saved(pipeline: Pipeline, df: DataFrame, name: str) -> PipelineModel:
    """Fit ``pipeline``, save the model to the shared workspace and load it back.

    The loaded model is what scores: it can be reused by later runs, and it
    carries no training summary (a summary keeps a reference to the session
    that would otherwise travel with the model into every scoring task).
    """
    path = output_path(df.sparkSession, "models", f"{name}-{uuid.uuid4().hex}")
    pipeline.fit(df).write().overwrite().save(path)
    return PipelineModel.load(path)


def _behavior_counts(col="behavior_type"):
    return [F.count_if(F.col(col) == b).alias(b) for b in BEHAVIOR_COUNTS]


def user_features(dedup: DataFrame, user_sessions: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per-user behaviour features: counts, sessions, activity spread, timing."""
    per_user = dedup.groupBy("user_id").agg(
        *_behavior_counts(),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(business_day("timestamp", cfg)).alias("active_days"),
        F.count_distinct("item_id").alias("items"),
        F.count_if(business_hour("timestamp", cfg) < 6).alias("night_events"),
    )
    per_session = user_sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max("behavior_num").alias("max_session_events"),
        F.max("session_duration").alias("max_session_seconds"),
    )
    return per_user.join(per_session, "user_id").select(
        "user_id", *BEHAVIOR_COUNTS, "events", "active_days", "items", "night_events",
        "sessions", "max_session_events", "max_session_seconds",
        (F.col("events") / F.col("sessions")).alias("events_per_session"),
        (F.col("events") / F.col("active_days")).alias("events_per_day"),
        (F.col("items") / F.col("events")).alias("item_spread"),
        (F.col("night_events") / F.col("events")).alias("night_share"),
    )


def _log_features(df: DataFrame, cols) -> DataFrame:
    return df.select("*", *[F.log1p(F.col(c).cast("double")).alias("_f_" + c) for c in cols])


SEGMENT_FEATURES = ("pv", "fav", "cart", "buy", "sessions", "events_per_session", "active_days")


def user_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments over log-scaled, standardized behaviour features."""
    logged = _log_features(features, SEGMENT_FEATURES)
    model = fit_saved(Pipeline(stages=[
        VectorAssembler(inputCols=["_f_" + c for c in SEGMENT_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed, maxIter=40),
    ]), logged, "user_segments")
    return model.transform(logged).select(
        "user_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


BOT_FEATURES = ("events", "events_per_day", "events_per_session", "max_session_events",
                "max_session_seconds", "item_spread", "night_share", "active_days")


def bot_scores(features: DataFrame, listed: DataFrame) -> DataFrame:
    """Logistic-regression bot score per user, trained on blocklisted users as positives.

    Positives are rare, so each class is weighted by the other's share.
    """
    labelled = features.join(
        listed.where(F.col("user_id").isNotNull()).select("user_id").distinct()
        .withColumn("_listed", F.lit(1.0)), "user_id", "left"
    ).withColumn("label", F.coalesce("_listed", F.lit(0.0)))
    share = labelled.agg(F.avg("label")).first()[0] or 0.0
    weighted = labelled.withColumn(
        "_w", F.when(F.col("label") > 0, F.lit(1.0 - share)).otherwise(F.lit(max(share, 1e-6))))
    logged = _log_features(weighted, BOT_FEATURES)
    model = fit_saved(Pipeline(stages=[
        VectorAssembler(inputCols=["_f_" + c for c in BOT_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", weightCol="_w", regParam=0.01,
                           maxIter=100),
    ]), logged, "bot_classifier")
    scored = model.transform(logged)
    return scored.select(
        "user_id",
        vector_to_array("probability")[1].alias("bot_score"),
        (F.col("label") > 0).alias("listed"),
    )


DAILY_FEATURES = ("pv_7d", "fav_7d", "cart_7d", "buy_7d", "active_7d", "pv_1d", "cart_1d",
                  "buy_before", "days_since_active")


def daily_user_rows(valid: DataFrame, window_days: int = 7, cfg: JobConfig = DEFAULT) -> DataFrame:
    """(user, day) rows for every user seen before the day, with trailing-window features.

    A user is a candidate on all days after the first active one on which the
    log has activity, however long the pause. Features sum the counts of the
    previous ``window_days`` days with a range window over the user's days (one
    row per active or candidate day, so a window partition never exceeds the
    calendar), and tell the days since the last activity. ``label`` is a buy on
    that day.
    """
    day_num = F.datediff(business_day("timestamp", cfg), F.lit("1970-01-01"))
    daily = valid.groupBy("user_id", day_num.alias("d")).agg(*_behavior_counts()).withColumn("_seen", F.col("d"))
    # Only days on which the log has activity have a known outcome; there is
    # one row per calendar day at most, so this side is small by construction.
    logged_days = F.broadcast(daily.select("d").distinct())
    candidates = daily.groupBy("user_id").agg(F.min("d").alias("_first")).join(
        logged_days, F.col("d") > F.col("_first")).select("user_id", "d", F.lit(True).alias("_candidate"))
    timeline = daily.join(candidates, ["user_id", "d"], "full").select(
        "user_id", "d", *[F.coalesce(b, F.lit(0)).alias(b) for b in BEHAVIOR_COUNTS],
        "_seen", F.coalesce("_candidate", F.lit(False)).alias("_candidate"),
    )
    by_day = Window.partitionBy("user_id").orderBy("d")
    last7 = by_day.rangeBetween(-window_days, -1)
    last1 = by_day.rangeBetween(-1, -1)
    before = by_day.rangeBetween(Window.unboundedPreceding, -1)
    active = (F.col("pv") + F.col("fav") + F.col("cart") + F.col("buy") > 0).cast("int")
    rows = timeline.select(
        "user_id", "d", "_candidate",
        *[F.coalesce(F.sum(b).over(last7), F.lit(0)).alias(f"{b}_7d") for b in BEHAVIOR_COUNTS],
        F.coalesce(F.sum(active).over(last7), F.lit(0)).alias("active_7d"),
        F.coalesce(F.sum("pv").over(last1), F.lit(0)).alias("pv_1d"),
        F.coalesce(F.sum("cart").over(last1), F.lit(0)).alias("cart_1d"),
        F.coalesce(F.sum("buy").over(before), F.lit(0)).alias("buy_before"),
        (F.col("d") - F.max("_seen").over(before)).alias("days_since_active"),
        (F.col("buy") > 0).cast("double").alias("label"),
    )
    return rows.where("_candidate").select(
        "user_id", F.date_add(F.lit("1970-01-01"), F.col("d").cast("int")).alias("day"),
        *DAILY_FEATURES, "label")


def buy_propensity(rows: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Train on earlier days, score the latest days (about ``test_share`` of rows).

    The split is by time, so the model never sees the days it is scored on.
    Returns ``user_id, day, label, probability, prediction`` for the held-out days.
    """
    day_num = F.datediff("day", F.lit("1970-01-01"))
    cutoff = rows.agg(F.percentile_approx(day_num, 1.0 - test_share, 10000)).first()[0]
    logged = _log_features(rows, DAILY_FEATURES).withColumn("_d", day_num)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_f_" + c for c in DAILY_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = fit_saved(pipeline, logged.where(F.col("_d") < F.lit(cutoff)), "buy_propensity")
    scored = model.transform(logged.where(F.col("_d") >= F.lit(cutoff)))
    return scored.select(
        "user_id", "day", "label",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


# Implicit-feedback weight of each behaviour for recommendations.
FEEDBACK_WEIGHTS = {"pv": 1.0, "fav": 2.0, "cart": 3.0, "buy": 4.0}


def dense_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """Map distinct values of ``col`` to 0..n-1 in value order (exact, distributed)."""
    keys = df.select(col).distinct().withColumn("_one", F.lit(1))
    return exclusive_prefix_sum(keys, col, "_one", out).select(col, F.col(out).cast("int"))


# So many of the items with the longest factors are scored for every user.
FIRST_SCORED = 20_000


def best_items(model: ALSModel, k: int, first: int = FIRST_SCORED) -> DataFrame:
    """The ``k`` best items of every user, as ``recommendForAllUsers`` gives them.

    No score exceeds the product of the two factors' lengths. So when a user's
    ``k`` best among the ``first`` longest items reach that bound for the next
    one, no other item can do better. Only for the other users all are scored.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    longest = model.itemFactors.select("id", "features", length.alias("length")).orderBy(
        F.desc("length"), "id").limit(first + 1).collect()
    if len(longest) <= max(first, k):
        return model.recommendForAllUsers(k)
    bound = longest.pop()["length"]
    ids, factors = [r["id"] for r in longest], [r["features"] for r in longest]
    shared = model.itemFactors.sparkSession.sparkContext.broadcast((ids, factors))

    def score(frames):
        import numpy as np
        import pandas as pd

        item, items = np.array(shared.value[0]), np.array(shared.value[1], "float32").T
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at:at + 256]
                users = np.array(part["features"].tolist(), "float32")
                scores = users @ items
                best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                rating = np.take_along_axis(scores, best, 1)
                order = np.argsort(-rating, axis=1, kind="stable")
                rating = np.take_along_axis(rating, order, 1)
                yield pd.DataFrame({
                    "u": part["id"].to_numpy(), "i": list(item[np.take_along_axis(best, order, 1)]),
                    "rating": list(rating), "sure": rating[:, -1] >= np.linalg.norm(users, axis=1) * bound})

    scored = checkpoint(model.userFactors.mapInPandas(score, "u int, i array<int>, rating array<float>, sure boolean"))
    return scored.where("sure").select("u", F.arrays_zip("i", "rating").alias("recommendations")).unionByName(
        model.recommendForUserSubset(scored.where("NOT sure").select("u"), k))


def recommend_items(valid: DataFrame, k: int = 10, rank: int = 16, seed: int = 11) -> DataFrame:
    """Top ``k`` items per user from implicit-feedback ALS.

    Feedback per (user, item) is the weighted count of its events, log-scaled.
    """
    weight = F.coalesce(*[F.when(F.col("behavior_type") == b, F.lit(w))
                          for b, w in FEEDBACK_WEIGHTS.items()], F.lit(0.0))
    feedback = valid.where(F.col("item_id").isNotNull()).groupBy("user_id", "item_id").agg(
        F.log1p(F.sum(weight)).alias("strength"))
    users = dense_ids(feedback, "user_id", "u")
    items = dense_ids(feedback, "item_id", "i")
    ratings = feedback.join(users, "user_id").join(items, "item_id")
    als = ALS(userCol="u", itemCol="i", ratingCol="strength", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop",
              nonnegative=True)
    model = als.fit(ratings)
    recs = best_items(model, k).select("u", F.posexplode("recommendations").alias("pos", "r"))
    return (
        recs.join(users, "u").join(items, F.col("r.i") == items["i"])
        .select("user_id", "item_id", (F.col("pos") + 1).cast("int").alias("rank"),
                F.col("r.rating").cast("double").alias("score"))
    )
