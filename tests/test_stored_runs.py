"""Runs that build on what earlier ones stored: nightly runs, landing loads, daily summaries."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from clickweave.plans import behavior, nightly
from clickweave.plans.incremental import stream_events
from clickweave.sources import published
from clickweave.sources.tables import read_log, read_table
from helpers import duckdb_frame, rows_of

SECOND_NIGHT = """
import sys
from pyspark.sql import SparkSession
from clickweave.plans import nightly
from clickweave.plans.incremental import stream_events
from clickweave.sources.tables import read_log, read_table
data, root = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
         .config("spark.ui.enabled", "false").config("spark.checkpoint.dir", root + "-work").getOrCreate())
log = read_log(spark, data).unionByName(stream_events(spark, data))
nightly.run_night(spark, log, root, read_table(spark, data, "blocked_users").limit(0))
"""


def test_second_night_in_a_new_process(spark, sf0001):
    root = os.path.join(tempfile.mkdtemp(prefix="clickweave-nights-"), "nights")
    log, listings = read_log(spark, sf0001), read_table(spark, sf0001, "blocked_users")
    first = nightly.run_night(spark, log, root, listings)
    kept = nightly.read_final(spark, first)
    rows = kept.count()
    assert nightly.run_night(spark, log, root, listings) == first
    repository = os.path.dirname(os.path.dirname(os.path.abspath(nightly.__file__)))
    subprocess.run([sys.executable, "-c", SECOND_NIGHT, sf0001, root], check=True, capture_output=True,
                   env=os.environ | {"PYTHONPATH": os.path.dirname(repository)})
    number, state = published.current(spark, root)
    assert number == 2 and kept.count() == rows
    assert rows_of(nightly.read_final(spark, state).toPandas()) == rows_of(
        duckdb_frame(sf0001, nightly.NIGHTLY_RUN_SQL))
    listed = {r["user_id"] for r in listings.collect()}
    assert {r["user_id"] for r in nightly.read_blocklist(spark, state).where("listed").collect()} == listed
    both = log.unionByName(stream_events(spark, sf0001))
    assert nightly.run_night(spark, both, root, listings) == state


def test_only_one_of_two_runs_gets_a_number(spark):
    root = tempfile.mkdtemp(prefix="clickweave-states-")
    assert published.current(spark, root) == (0, {})
    assert published.publish(spark, root, 0, {"by": "one"})
    assert not published.publish(spark, root, 0, {"by": "other"})
    assert published.current(spark, root) == (1, {"by": "one"})


def test_users_of_any_range_are_close_to_the_exact_number(spark, sf001):
    exact = duckdb_frame(sf001, behavior.USERS_IN_ANY_RANGE_EXACT_SQL)
    exact = {(a.date(), b.date()): n for a, b, n in exact.itertuples(index=False)}
    got = {(r[0], r[1]): r[2] for r in behavior.users_in_any_range_job(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_differing_rows_are_enough_for_the_days(spark):
    """Made-up events: one only in each table, one changed, one equal with a null item, and a day without differences."""
    from clickweave.operators.comparison import daily_differences, differing_rows, matched_events

    columns = "user_id bigint, item_id bigint, category_id bigint, behavior_type string, timestamp bigint, " \
              "timediff bigint, is_new_session boolean"
    day = 1511020800
    same = [(1, None, 5, "pv", day, None, True), (1, 2, 5, "pv", day + 86400, 86400, True)]
    first = spark.createDataFrame([*same, (2, 1, 5, "pv", day, None, True), (3, 1, 5, "pv", day, 7, True)], columns)
    second = spark.createDataFrame([*same, (2, 1, 5, "pv", day, None, False), (4, 1, 5, "pv", day, 7, True)], columns)
    differing = differing_rows(matched_events(first, second))
    got = daily_differences(first, second, differing).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(3, 3, 1, 1, 1), (1, 1, 0, 0, 0)]
