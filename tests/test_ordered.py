"""Session passes against plain Python, with accounts cut across tasks and Arrow batches."""

from __future__ import annotations

import random

import pytest

from clickweave.operators.ordered import activity_pieces, join_pieces, number_sessions
from clickweave.schema import EVENT_SCHEMA

GAP = 1800


@pytest.fixture
def small_pieces(spark):
    """Batches of three rows and tasks that are never merged, so that cuts fall everywhere."""
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _log(seed: int, users: list[int]) -> list[tuple]:
    rnd = random.Random(seed)
    rows = {(rnd.choice(users), rnd.choice([None, 1, 2, 3]), rnd.choice(["pv", "fav", "cart", "buy"]),
             1511000000 + rnd.choice([0, 1, 900, 1800, 1801, 5000]) * rnd.randint(0, 5)) for _ in range(150)}
    return [(u, i, 7, b, t) for u, i, b, t in rows]


def _numbered(rows: list[tuple]) -> list[tuple]:
    out, number, nth, last = [], 0, 0, None
    for u, i, c, b, t in sorted(rows, key=lambda r: (r[0], r[4], r[3], r[1] is not None, r[1] or 0)):
        since = t - last[1] if last and last[0] == u else None
        opens = since is None or since > GAP
        nth = (0 if since is None else nth) + opens
        number += opens
        out.append((u, i, c, b, t, since, opens, nth, number))
        last = u, t
    return out


@pytest.mark.parametrize("users", [[5], [1, 2], [-3, 0, 4, 2**40], list(range(60))])
def test_numbers_equal_a_plain_pass_and_come_in_order(spark, small_pieces, users):
    rows = _log(len(users), users)
    got = number_sessions(spark.createDataFrame(rows, EVENT_SCHEMA), GAP)
    assert [tuple(r) for r in got.collect()] == _numbered(rows)


def test_numbering_stores_events_once(spark, monkeypatch):
    events = spark.createDataFrame(_log(3, [1, 2]), EVENT_SCHEMA)
    cached = []
    monkeypatch.setattr(type(events), "persist", lambda df, *_: cached.append(df) or df)
    assert number_sessions(events, GAP).count() == events.count()
    assert not cached


def test_no_events_give_no_sessions(spark):
    none = spark.createDataFrame([], EVENT_SCHEMA)
    assert number_sessions(none, GAP).collect() == []
    assert join_pieces(activity_pieces(none, ("user_id",), GAP), ("user_id",), GAP).collect() == []


@pytest.mark.parametrize("ordered", [True, False])
def test_summaries_equal_a_plain_pass_in_any_order_of_events(spark, small_pieces, ordered):
    rows = _log(9, [1, 2, 3])
    events = spark.createDataFrame(rows, EVENT_SCHEMA).repartition(5)
    events = events.orderBy("user_id", "timestamp") if ordered else events
    buys = {"buys": events.behavior_type == "buy"}
    got = join_pieces(activity_pieces(events, ("user_id",), GAP, buys), ("user_id",), GAP, buys).collect()
    want = {}
    for u, _, _, b, t, _, _, nth, _ in _numbered(rows):
        start, _, n, bought = want.get((u, nth), (t, t, 0, 0))
        want[u, nth] = start, t, n + 1, bought + (b == "buy")
    assert {(r.user_id, r.session_seq): (r.session_start, r.session_end, r.behavior_num, r.buys) for r in got} == want
