"""Model jobs over the behaviour log, each of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.config import DEFAULT
from clickweave.operators import learning, sessions
from clickweave.plans import core
from clickweave.sources.tables import checkpoint, fresh_path, read_table


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user, stored, since fitting and scoring read it several times."""
    dedup_df = core.deduplicated(spark, data_dir)
    user_sessions = sessions.session_summary(dedup_df, sessions.USER_SCOPE, DEFAULT.gap_seconds)
    features = learning.user_features(dedup_df, user_sessions)
    path = fresh_path(spark, "user_features")
    features.write.parquet(path)
    return spark.read.schema(features.schema).parquet(path)


def user_segments_kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users clustered into five behaviour segments (k-means on scaled features)."""
    return learning.user_segments(_features(spark, data_dir))


def bot_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot score per user from behaviour features, learned from blocklisted users."""
    return learning.bot_scores(_features(spark, data_dir), read_table(spark, data_dir, "blocked_users"))


def buy_propensity_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day buy probability per user seen before, scored on held-out later days."""
    rows = checkpoint(learning.daily_user_rows(core.deduplicated(spark, data_dir)))
    return learning.buy_propensity(rows)


def item_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended items per user from implicit feedback (ALS)."""
    return learning.recommend_items(core.valid_events(spark, data_dir))
