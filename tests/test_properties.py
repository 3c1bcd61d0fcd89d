"""Properties that must hold whatever the data and its partitioning."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickweave.config import DEFAULT
from clickweave.operators import anomaly, cleaning, dedup, sessions
from clickweave.operators.prefix import exclusive_prefix_sum
from clickweave.schema import EVENT_SCHEMA
from clickweave.sources.tables import read_log


def _rows(df, cols=None):
    rows = (tuple(r) for r in (df.select(*cols) if cols else df).collect())
    return sorted(rows, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def random_log(seed: int, n: int = 400):
    """Small random logs with crowded seconds, null items and a few heavy users."""
    rnd = random.Random(seed)
    t0 = 1511539200
    rows = []
    for _ in range(n):
        user = rnd.choice([1, 1, 1, 2, 3, 7, 2**40, 5])
        item = rnd.choice([None, 1, 2, 3, 4])
        ts = t0 + rnd.choice([0, 1, 1800, 1801, 3599, 3600, 7200]) * rnd.randint(0, 6)
        rows.append((user, item, rnd.randint(1, 3), rnd.choice(["pv", "fav", "cart", "buy"]), ts))
    return rows


def test_dedup_is_idempotent(spark, sf001):
    once = dedup.dedup_events(cleaning.clean_events(read_log(spark, sf001)))
    twice = dedup.dedup_events(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_sessionize_ignores_partitioning(spark):
    rows = random_log(1)
    base = dedup.dedup_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    expected = _rows(sessions.sessionize(base))
    for parts in (1, 7, 3):
        assert _rows(sessions.sessionize(base.repartition(parts))) == expected


def test_session_ids_are_dense(spark, sf001):
    d = dedup.dedup_events(cleaning.clean_events(read_log(spark, sf001)))
    ids = sessions.sessionize(d).select(F.col("session_id").cast("long").alias("i")).distinct()
    stats = ids.agg(F.min("i"), F.max("i"), F.count(F.lit(1))).first()
    assert stats[0] == 1 and stats[1] == stats[2]


def test_behavior_scope_bots_are_subset_of_user_scope(spark, sf001):
    d = dedup.dedup_events(cleaning.clean_events(read_log(spark, sf001)))
    cfg_user = DEFAULT.with_(abnormal_scope="user")
    per_b = anomaly.abnormal_users(anomaly.abnormal_sessions(anomaly.scoped_sessions(d)))
    per_u = anomaly.abnormal_users(anomaly.abnormal_sessions(anomaly.scoped_sessions(d, cfg_user),
                                                             cfg_user))
    assert per_b.subtract(per_u).count() == 0


def test_session_summary_matches_brute_force(spark):
    rows = random_log(2)
    d = dedup.dedup_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    got = _rows(sessions.session_summary(d, sessions.BEHAVIOR_SCOPE, 1800))
    # Brute force in plain Python over the same deduplicated rows.
    events = sorted({(r.user_id, r.behavior_type, r.timestamp, r.item_id) for r in d.collect()},
                    key=lambda e: (e[0], e[1], e[2], e[3] is not None, e[3] or 0))
    expected, current = [], None
    for u, b, t, _ in events:
        if current and current[0] == (u, b) and t - current[2] <= 1800:
            current[2] = t
            current[3] += 1
        else:
            if current:
                expected.append(current)
            seq = current[4] + 1 if current and current[0] == (u, b) else 1
            current = [(u, b), t, t, 1, seq]
    if current:
        expected.append(current)
    want = sorted((k[0], k[1], seq, s, e, n, e - s) for k, s, e, n, seq in expected)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-2**63, 2**63 - 1), st.integers(0, 5)), max_size=40,
                unique_by=lambda x: x[0]))
def test_prefix_sum_matches_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "k bigint, w bigint")
    got = dict((r.k, r.offset) for r in exclusive_prefix_sum(df, "k", "w").collect())
    running, want = 0, {}
    for k, w in sorted(pairs):
        want[k] = running
        running += w
    assert got == want


def test_raw_rows_reconcile(spark, sf001):
    log = read_log(spark, sf001)
    valid = cleaning.clean_events(log)
    d = dedup.dedup_events(valid)
    bots = anomaly.abnormal_users(anomaly.abnormal_sessions(anomaly.scoped_sessions(d)))
    final = anomaly.exclude_users(d, bots)
    raw, n_valid, n_dedup = log.count(), valid.count(), d.count()
    bot_rows = d.join(bots, "user_id", "left_semi").count()
    assert raw == (raw - n_valid) + (n_valid - n_dedup) + bot_rows + final.count()


def test_session_counts_match_the_numbered_table(spark, sf001):
    d = dedup.dedup_events(cleaning.clean_events(read_log(spark, sf001)))
    direct = tuple(sessions.session_counts(d).first())
    numbered = tuple(sessions.session_stats(sessions.sessionize(d)).first())
    assert direct == numbered
