"""Physical plan checks: pushed filters, pruned columns, no Python in hot paths,
and no window that puts all events in one task."""

from __future__ import annotations

import re

from clickweave.operators import cleaning, dedup, sessions
from clickweave.operators.ordered import activity_pieces
from clickweave.plans import core
from clickweave.sources.tables import read_log


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_filter_reaches_the_scan(spark, sf001):
    plan = _plan(cleaning.clean_events(read_log(spark, sf001)))
    pushed = re.search(r"PushedFilters: (.*)", plan).group(1)
    for part in ("user_id", "behavior_type", "timestamp"):
        assert part in pushed


def test_projection_prunes_columns(spark, sf001):
    df = cleaning.clean_events(read_log(spark, sf001)).select("user_id", "behavior_type")
    schema = re.search(r"ReadSchema: (.*)", _plan(df)).group(1)
    assert "item_id" not in schema and "category_id" not in schema


def test_session_passes_shuffle_events_once_and_use_no_window_over_them(spark, sf001):
    d = read_log(spark, sf001)
    pieces = activity_pieces(d.orderBy("user_id", "timestamp"), sessions.USER_SCOPE, 1800)
    plan = _plan(pieces)
    assert "windowspecdefinition" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    numbered = _plan(sessions.sessionize(dedup.dedup_events(cleaning.clean_events(d))))
    # Events come stored in order; only the small table of task edges moves.
    assert "windowspecdefinition" not in numbered and "BroadcastHashJoin" in numbered
    assert not re.findall(r"^\(\d+\) (Exchange|Sort)\b", numbered, re.M)


def test_funnel_report_plan_is_jvm_only(spark, sf001):
    plan = _plan(core.funnel_report_job(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_busiest_account_is_spread_over_tasks(spark, sf001):
    from pyspark.sql import functions as F

    d = dedup.dedup_events(cleaning.clean_events(read_log(spark, sf001)))
    busiest = d.groupBy("user_id").count().orderBy(F.col("count").desc()).first().user_id
    # At test size AQE would merge every shuffle partition into one; keep them apart.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sliced = sessions.slice_sessions(d, sessions.USER_SCOPE, 1800, 3600)
        tasks = sliced.seconds.where(F.col("user_id") == busiest).select(
            F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 1
