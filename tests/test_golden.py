"""Hand-made behaviour logs with known answers at the default parameters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickweave.config import DEFAULT
from clickweave.operators import anomaly, cleaning, dedup, funnel, sessions
from clickweave.schema import EVENT_SCHEMA

# Edge cases: duplicates, two behaviours in one second, gaps of exactly 1800
# and 1801 seconds, both time bounds, invalid users and behaviours, nulls.
EDGE_ROWS = [
    (1, 10, 100, "pv", 1511539200),
    (1, 10, 100, "pv", 1511539200),
    (1, 10, 101, "pv", 1511539200),
    (1, 10, 100, "buy", 1511539200),
    (1, 11, 100, "cart", 1511541000),
    (1, 12, 100, "pv", 1511542801),
    (2, 20, 200, "pv", 1483200000),
    (2, 20, 200, "pv", 1483199999),
    (2, 21, 200, "fav", 1514764799),
    (2, 21, 200, "fav", 1514764800),
    (3, 30, 300, "buy", 1511539200),
    (4, None, 400, "pv", 1511539200),
    (4, None, 400, "pv", 1511539200),
    (6, 60, 600, "buy", 1511539200),
    (0, 10, 100, "pv", 1511539200),
    (-1, 10, 100, "pv", 1511539200),
    (None, 10, 100, "pv", 1511539200),
    (5, 50, 500, "PV", 1511539200),
    (5, 50, 500, "click", 1511539200),
    (5, 50, 500, None, 1511539200),
    (5, 50, 500, "pv", None),
]

EDGE_FINAL = [
    (1, 10, 100, "buy", 1511539200, None, True, "1"),
    (1, 10, 100, "pv", 1511539200, 0, False, "1"),
    (1, 11, 100, "cart", 1511541000, 1800, False, "1"),
    (1, 12, 100, "pv", 1511542801, 1801, True, "2"),
    (2, 20, 200, "pv", 1483200000, None, True, "3"),
    (2, 21, 200, "fav", 1514764799, 31564799, True, "4"),
    (3, 30, 300, "buy", 1511539200, None, True, "5"),
    (4, None, 400, "pv", 1511539200, None, True, "6"),
    (6, 60, 600, "buy", 1511539200, None, True, "7"),
]


def bot_rows():
    """User 101: 18 views 1800 s apart plus a later buy; 102: 17 views (exactly
    28800 s); 103: 18 events alternating view and cart."""
    t0 = 1511539200
    rows = [(101, i, 1, "pv", t0 + 1800 * i) for i in range(18)]
    rows.append((101, 99, 1, "buy", 1512144000))
    rows += [(102, i, 1, "pv", t0 + 1800 * i) for i in range(17)]
    rows += [(103, i, 1, "pv" if i % 2 == 0 else "cart", t0 + 1800 * i) for i in range(18)]
    return rows


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EVENT_SCHEMA)


@pytest.fixture(scope="module")
def bots(spark):
    return spark.createDataFrame(bot_rows(), EVENT_SCHEMA)


def test_edge_counts(edge):
    valid = cleaning.clean_events(edge)
    stats = cleaning.cleaning_stats(edge).first()
    assert (stats.raw_rows, stats.valid_rows, stats.filtered_rows) == (21, 12, 9)
    assert stats.filtered_ratio == round(9 / 21 * 100, 4)
    assert dedup.dedup_events(valid).count() == 9


def test_edge_dedup_keeps_smallest_category_and_null_items(edge):
    d = dedup.dedup_events(cleaning.clean_events(edge))
    rows = {tuple(r) for r in d.collect()}
    assert (1, 10, 100, "pv", 1511539200) in rows
    assert (4, None, 400, "pv", 1511539200) in rows
    assert (1, 10, 100, "buy", 1511539200) in rows


def test_edge_sessionized_table(edge):
    d = dedup.dedup_events(cleaning.clean_events(edge))
    got = sorted(tuple(r) for r in sessions.sessionize(d).collect())
    assert got == sorted(EDGE_FINAL)


def test_edge_funnel_report(edge):
    flags = funnel.user_stage_flags(dedup.dedup_events(cleaning.clean_events(edge)))
    report = [tuple(r) for r in funnel.funnel_report(funnel.funnel_counts(flags)).collect()]
    assert report == [
        (1, "pv", 3, "100.0000", "100.0000"),
        (2, "fav_cart", 2, "66.6667", "66.6667"),
        (3, "buy", 3, "150.0000", "100.0000"),
    ]


def test_edge_has_no_bots(edge):
    d = dedup.dedup_events(cleaning.clean_events(edge))
    assert anomaly.abnormal_sessions(anomaly.scoped_sessions(d)).count() == 0


def test_bots_per_behaviour_and_per_user(bots):
    d = dedup.dedup_events(cleaning.clean_events(bots))
    per_behavior = anomaly.abnormal_users(anomaly.abnormal_sessions(anomaly.scoped_sessions(d)))
    per_user_cfg = DEFAULT.with_(abnormal_scope="user")
    per_user = anomaly.abnormal_users(
        anomaly.abnormal_sessions(anomaly.scoped_sessions(d, per_user_cfg), per_user_cfg))
    assert sorted(r.user_id for r in per_behavior.collect()) == [101]
    assert sorted(r.user_id for r in per_user.collect()) == [101, 103]


def test_bots_final_table_and_funnel(bots):
    d = dedup.dedup_events(cleaning.clean_events(bots))
    s = sessions.sessionize(d)
    assert s.where(F.col("is_new_session")).count() == 4
    flagged = anomaly.abnormal_users(anomaly.abnormal_sessions(anomaly.scoped_sessions(d)))
    final = anomaly.exclude_users(s, flagged)
    assert final.count() == 35
    assert sorted({r.session_id for r in final.collect()}) == ["3", "4"]
    counts = funnel.funnel_counts(funnel.user_stage_flags(d)).first()
    assert tuple(counts) == (3, 1, 1)


@pytest.mark.parametrize("min_events, expected", [(18, [101]), (19, [])])
def test_bots_event_threshold(bots, min_events, expected):
    cfg = DEFAULT.with_(abnormal_min_events=min_events)
    d = dedup.dedup_events(cleaning.clean_events(bots))
    found = anomaly.abnormal_users(anomaly.abnormal_sessions(anomaly.scoped_sessions(d, cfg), cfg))
    assert sorted(r.user_id for r in found.collect()) == expected


def test_rate_rounds_like_printf(spark):
    # 128 viewers, one of whom also carts: 1/128 as a percentage is 0.78125.
    rows = [(u, 1, 1, "pv", 1511539200) for u in range(1, 129)] + [(1, 1, 1, "cart", 1511539300)]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    report = funnel.funnel_report(funnel.funnel_counts(funnel.user_stage_flags(df))).collect()
    assert report[1].step_rate_pct == "0.7812"


def test_no_valid_rows(spark):
    df = spark.createDataFrame([(0, 1, 1, "pv", 1)], EVENT_SCHEMA)
    stats = cleaning.cleaning_stats(df).first()
    assert (stats.valid_rows, stats.filtered_ratio) == (0, 100.0)
    valid = cleaning.clean_events(df)
    report = funnel.funnel_report(funnel.funnel_counts(funnel.user_stage_flags(valid))).collect()
    assert [(r.users, r.step_rate_pct, r.overall_rate_pct) for r in report] == [
        (0, "100.0000", "100.0000"), (0, "0.0000", "0.0000"), (0, "0.0000", "0.0000")]
    counts = [tuple(r) for r in cleaning.behavior_counts(valid).collect()]
    assert counts == [("pv", 0), ("fav", 0), ("cart", 0), ("buy", 0)]
    ds = [tuple(r) for r in dedup.dedup_stats(valid).collect()]
    assert ds[-1] == ("all", 0, 0, 0, 0.0)


def test_only_views_lists_all_behaviours(spark):
    df = spark.createDataFrame([(1, 1, 1, "pv", 1511539200)], EVENT_SCHEMA)
    counts = dict(tuple(r) for r in cleaning.behavior_counts(df).collect())
    assert counts == {"pv": 1, "fav": 0, "cart": 0, "buy": 0}
