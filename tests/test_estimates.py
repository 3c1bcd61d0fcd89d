"""Jobs without an exact statement: estimates within their error bounds,
normalization hints against plain Python, and written-table figures."""

from __future__ import annotations

import math
import unicodedata

from clickweave.operators import estimates
from clickweave.plans import core, monitoring
from clickweave.schema import EVENT_SCHEMA
from helpers import duckdb_frame


def _exact(data_dir, sql):
    return duckdb_frame(data_dir, "WITH " + core.VALID_EVENTS_CTE + " " + sql)


def test_approx_daily_users_within_five_percent(spark, sf001):
    got = {r.day: r.approx_users for r in monitoring.approx_daily_users_job(spark, sf001).collect()}
    exact = duckdb_frame(sf001, monitoring.APPROX_DAILY_USERS_EXACT_SQL)
    want = {d.date() if hasattr(d, "date") else d: n for d, n in zip(exact.day, exact.approx_users)}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_items_per_category_within_five_percent(spark, sf001):
    got = {r.category_id: r.approx_items
           for r in monitoring.approx_distinct_items_per_category_job(spark, sf001).collect()}
    exact = _exact(sf001, "SELECT category_id, count(DISTINCT item_id) AS n FROM valid "
                          "WHERE behavior_type = 'pv' AND item_id IS NOT NULL "
                          "AND category_id IS NOT NULL GROUP BY 1")
    want = dict(zip(exact.category_id, exact.n))
    assert set(got) == set(want)
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in want.items())


def test_approx_distinct_of_large_and_small_groups(spark):
    rows = [(1, i) for i in range(20000)] + [(2, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g bigint, v bigint")
    got = {r.g: r.n for r in estimates.approx_distinct(df, ["g"], "v", "n").collect()}
    assert got[2] == 3.0
    assert abs(got[1] - 20000) <= 0.05 * 20000


def test_duration_quantiles_meet_rank_bound(spark, sf001):
    got = {r.quantile: r.duration_seconds
           for r in monitoring.approx_session_duration_quantiles_job(spark, sf001).collect()}
    durations = duckdb_frame(sf001, "WITH " + core.USER_SESSIONS_CTE +
                             " SELECT session_duration FROM user_sessions").session_duration
    values = set(durations)
    for q, v in got.items():
        assert v in values
        assert abs((durations <= v).mean() - q) <= 0.01


def test_top_items_meet_count_bound(spark, sf001):
    got = monitoring.approx_top_items_job(spark, sf001).collect()
    exact = _exact(sf001, "SELECT item_id, count(*) AS n FROM valid WHERE behavior_type = 'pv' "
                          "AND item_id IS NOT NULL GROUP BY 1 ORDER BY n DESC")
    counts = dict(zip(exact.item_id, exact.n))
    total = exact.n.sum()
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    assert len(got) == min(20, len(counts))
    for r in got:
        assert abs(r.views_estimate - counts[r.item_id]) <= 0.001 * total
        assert counts[r.item_id] >= twentieth - 0.001 * total


def test_sampled_funnel_within_bound(spark, sf001):
    got = monitoring.sampled_funnel_estimate_job(spark, sf001).first()
    exact = duckdb_frame(sf001, core.FUNNEL_COUNTS_SQL).iloc[0]
    for est, n in zip(got, (exact.pv_count, exact.fav_cart_count, exact.buy_count)):
        assert abs(est - n) <= 3 * math.sqrt(9 * n) + 10


def test_sampling_keeps_whole_users(spark, sf001):
    valid = core.valid_events(spark, sf001)
    kept = estimates.sample_users(valid, 0.1)
    users = kept.select("user_id").distinct()
    assert valid.join(users, "user_id", "left_semi").count() == kept.count()


def test_invalid_behavior_hints(spark):
    # Made-up behaviour strings: case, spaces, full-width letters, unknown words.
    values = ["PV", " pv", "ｃａｒｔ", "Buy\t", "click", "pv", "", "FAV FAV"]
    rows = [(1, 1, 1, v, 1511539200) for v in values] + [(1, 1, 1, "PV", 1511539201)]
    got = {r.value: (r.rows, r.normalized)
           for r in estimates.invalid_behavior_values(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}

    def hint(v):
        n = unicodedata.normalize("NFKC", v).strip().lower()
        return n if n in ("pv", "fav", "cart", "buy") else None

    want = {}
    for v in values + ["PV"]:
        if v in ("pv", "fav", "cart", "buy"):
            continue
        want[v] = (want.get(v, (0, None))[0] + 1, hint(v))
    assert got == want
