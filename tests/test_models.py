"""Model jobs: recovered structure on made-up data and held-out quality on the log."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from clickweave.operators import learning
from clickweave.plans import models
from clickweave.schema import EVENT_SCHEMA


def test_recommendations_stay_in_community(spark):
    # Made-up feedback: users 1-20 use items 100-109, users 21-40 items 200-209.
    rows = []
    for u in range(1, 41):
        base = 100 if u <= 20 else 200
        for i in range(10):
            if (u + i) % 3:
                rows.append((u, base + i, 1, "pv", 1511539200 + i))
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    recs = learning.recommend_items(df, k=5, rank=4).collect()
    assert recs
    per_user = {}
    for r in recs:
        per_user.setdefault(r.user_id, []).append(r)
    for user, items in per_user.items():
        assert len(items) <= 5
        top = min(items, key=lambda r: r.rank)
        assert (top.item_id < 200) == (user <= 20)


def test_best_items_equal_scoring_all(spark):
    rnd = random.Random(5)
    rows = [(u, min(int(rnd.paretovariate(0.7)), 400), rnd.random()) for u in range(60) for _ in range(20)]
    ratings = spark.createDataFrame(rows, "u int, i int, strength double").groupBy("u", "i").agg(
        F.sum("strength").alias("strength"))
    model = ALS(userCol="u", itemCol="i", ratingCol="strength", implicitPrefs=True, rank=4, seed=1,
                nonnegative=True).fit(ratings)

    def scores(recs):
        return {r["u"]: [x["rating"] for x in r["recommendations"]] for r in recs.collect()}

    expected = scores(model.recommendForAllUsers(5))
    for first in (8, 40):
        got = scores(learning.best_items(model, 5, first))
        assert got.keys() == expected.keys()
        assert all(got[u] == pytest.approx(expected[u], abs=1e-5) for u in got)


def test_features_are_stored_before_models_read_them(spark, sf0001):
    assert not any("behavior_log" in f for f in models._features(spark, sf0001).inputFiles())


def test_dense_ids_are_exact(spark):
    df = spark.createDataFrame([(5,), (2**40,), (-3,), (5,)], "k bigint")
    got = {r.k: r.i for r in learning.dense_ids(df, "k", "i").collect()}
    assert got == {-3: 0, 5: 1, 2**40: 2}


def test_segments_cover_every_user(spark, sf001):
    seg = models.user_segments_kmeans_job(spark, sf001)
    stats = seg.agg(F.count(F.lit(1)), F.count_distinct("user_id"),
                    F.min("segment"), F.max("segment")).first()
    assert stats[0] == stats[1] and stats[2] >= 0 and stats[3] <= 4


def test_bot_scores_rank_listed_users_higher(spark, sf001):
    scores = models.bot_classifier_job(spark, sf001)
    means = {r.listed: r.m for r in scores.groupBy("listed").agg(F.avg("bot_score").alias("m")).collect()}
    assert means[True] > means[False]


def test_buy_propensity_beats_chance_on_held_out_days(spark, sf001):
    scored = models.buy_propensity_model_job(spark, sf001)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    assert auc > 0.65


def test_users_stay_candidates_after_a_long_pause(spark):
    # Made-up log: user 1 buys again after 20 days; user 2 is there on days 0, 10 and 20.
    noon, day = 1511539200, 86400
    events = [(1, 5, 1, "pv", noon), (1, 5, 1, "buy", noon + 20 * day),
              *[(2, 6, 1, "pv", noon + d * day) for d in (0, 10, 20)]]
    rows = learning.daily_user_rows(spark.createDataFrame(events, EVENT_SCHEMA)).orderBy("user_id", "day").collect()
    assert [(r.user_id, r.days_since_active, r.pv_7d, r.label) for r in rows] == [
        (1, 10, 0, 0.0), (1, 20, 0, 1.0), (2, 10, 0, 0.0), (2, 10, 0, 0.0)]
