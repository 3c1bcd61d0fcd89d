"""Stream restarts: arrivals split into files that land in turn give the same
final tables as one uninterrupted run, with redeliveries dropped."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_frame

from clickweave.streaming import arrivals as A
from clickweave.streaming import final_events, session_updates
from clickweave.streaming.jobs import (
    MESSAGE_SCHEMA,
    alerted_sessions,
    ingest,
    run_bot_alerts,
    stream_ingest_dedup_job,
)


def _split_stream(src: str, parts: int) -> list:
    table = pq.read_table(os.path.join(src, "behavior_stream.parquet")).sort_by("arrival_ts")
    n = table.num_rows
    step = -(-n // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def test_files_landing_in_any_order_match_one_run(spark, sf001):
    """The middle third lands last, hours after its time."""
    first, middle, last = _split_stream(sf001, 3)
    landing = tempfile.mkdtemp(prefix="clickweave-arrivals-")
    root = tempfile.mkdtemp(prefix="clickweave-stream-")
    for i, piece in enumerate([first, last, middle, middle.slice(0, 50)]):
        pq.write_table(piece, os.path.join(landing, f"part-{i:03d}.parquet"))
        ingest(spark, landing, root, pattern="part-*.parquet")
        got = ingest(spark, landing, root, pattern="part-*.parquet")  # a restart finds nothing new
    expected = spark.read.parquet(os.path.join(sf001, "behavior_stream.parquet")).distinct()
    assert got.count() == expected.count() and got.exceptAll(expected.select(*got.columns)).count() == 0


def test_folder_table_gives_the_same_messages(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="clickweave-folder-")
    os.mkdir(os.path.join(folder, "behavior_stream.parquet"))
    for i, piece in enumerate(_split_stream(sf0001, 3)):
        pq.write_table(piece, os.path.join(folder, "behavior_stream.parquet", f"part-{i}.parquet"))
    got = stream_ingest_dedup_job(spark, folder)
    expected = stream_ingest_dedup_job(spark, sf0001)
    assert got.count() == expected.count() > 0 and got.exceptAll(expected).count() == 0


def test_files_that_landed_together_make_one_batch(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="clickweave-arrivals-")
    root = tempfile.mkdtemp(prefix="clickweave-stream-")
    for i, piece in enumerate(_split_stream(sf0001, 3)):
        pq.write_table(piece, os.path.join(landing, f"part-{i}.parquet"))
    ingest(spark, landing, root, pattern="part-*.parquet")
    assert [f for f in os.listdir(os.path.join(root, "messages")) if f.startswith("batch_id")] == ["batch_id=0"]
    for day in glob.glob(os.path.join(root, "messages", "batch_id=0", "day=*")):
        assert len(glob.glob(os.path.join(day, "*.parquet"))) == 1


def test_session_that_grows_backwards_keeps_its_one_alert(spark):
    """Made-up messages: a long session, then an event just before its start."""
    landing = tempfile.mkdtemp(prefix="clickweave-arrivals-")
    root = tempfile.mkdtemp(prefix="clickweave-alerts-")
    start = 1511000000
    files = [[start + 1700 * i for i in range(20)], [start - 900], [start + 1700 * 19 + 60]]
    for n, times in enumerate(files):
        rows = [(100 * n + i, datetime.datetime(2017, 11, 20, n), "c", 7, i, 1, "pv", t) for i, t in enumerate(times)]
        table = spark.createDataFrame(rows, MESSAGE_SCHEMA).toPandas()
        table.to_parquet(os.path.join(landing, f"part-{n}.parquet"), index=False, coerce_timestamps="us")
        run_bot_alerts(spark, landing, root, pattern="part-*.parquet")
    assert A.read_parts(spark, os.path.join(root, "alerts"), "user_id bigint").count() == 1
    assert [tuple(r) for r in alerted_sessions(spark, root).collect()] == [
        (7, "pv", start - 900, start + 1700 * 19 + 60, 22)]


def test_replayed_batch_replaces_its_output(spark):
    root = tempfile.mkdtemp(prefix="clickweave-replay-")
    table = os.path.join(root, "t")
    df = spark.range(5).withColumn("x", F.lit(1))
    A.write_batch(df, table, 0)
    A.write_batch(df, table, 0)  # the same batch written again after a failure
    assert A.read_parts(spark, table, "id bigint, x int").count() == 5


def test_running_funnel_across_landing_files(spark, sf001):
    from clickweave.streaming.jobs import latest_funnel_snapshot, run_running_funnel

    landing = tempfile.mkdtemp(prefix="clickweave-arrivals-")
    root = tempfile.mkdtemp(prefix="clickweave-funnel-")
    counts = []
    for i, piece in enumerate(_split_stream(sf001, 3)):
        pq.write_table(piece, os.path.join(landing, f"part-{i:03d}.parquet"))
        run_running_funnel(spark, landing, root, pattern="part-*.parquet")
        counts.append(tuple(latest_funnel_snapshot(spark, root).first()))
    stream = spark.read.parquet(os.path.join(sf001, "behavior_stream.parquet"))
    valid = stream.where((F.col("user_id") > 0) & F.col("behavior_type").isin("pv", "fav", "cart", "buy")
                         & F.col("timestamp").between(1483200000, 1514764799))
    b = F.col("behavior_type")
    exact = valid.agg(
        F.count_distinct(F.when(b == "pv", F.col("user_id"))),
        F.count_distinct(F.when(b.isin("fav", "cart"), F.col("user_id"))),
        F.count_distinct(F.when(b == "buy", F.col("user_id"))),
    ).first()
    assert counts[-1] == tuple(exact)
    # Counts only grow as the stream advances.
    assert all(a <= b for earlier, later in zip(counts, counts[1:]) for a, b in zip(earlier, later))


def test_stream_sessions_across_landing_files(spark, sf001):
    from clickweave.streaming.jobs import (
        STREAM_SESSION_WINDOWS_SQL,
        current_stream_sessions,
        run_stream_sessions,
    )
    from helpers import assert_same_rows, duckdb_frame

    landing = tempfile.mkdtemp(prefix="clickweave-arrivals-")
    root = tempfile.mkdtemp(prefix="clickweave-sessions-")
    for i, piece in enumerate(_split_stream(sf001, 3)):
        pq.write_table(piece, os.path.join(landing, f"part-{i:03d}.parquet"))
        run_stream_sessions(spark, landing, root, pattern="part-*.parquet")
    assert_same_rows(current_stream_sessions(spark, root), duckdb_frame(sf001, STREAM_SESSION_WINDOWS_SQL))


@pytest.mark.parametrize("run,read,sql", [
    (final_events.run_final_events, final_events.read_final_events, final_events.STREAM_FINAL_EVENTS_SQL),
    (session_updates.run_session_updates, session_updates.read_updates, session_updates.STREAM_SESSION_UPDATES_SQL),
], ids=["final events", "session updates"])
def test_stopping_at_any_message_changes_nothing(spark, sf0001, run, read, sql):
    """The first third lands after the second."""
    landing = tempfile.mkdtemp(prefix="clickweave-arrivals-")
    root = tempfile.mkdtemp(prefix="clickweave-stream-")
    pieces = _split_stream(sf0001, 3)
    for i in (1, 0, 2):
        pq.write_table(pieces[i], os.path.join(landing, f"part-{i}.parquet"))
        run(spark, landing, root, pattern="part-*.parquet")
    assert_same_rows(read(spark, root), duckdb_frame(sf0001, sql))


def test_events_of_a_user_who_turns_abnormal_are_withdrawn(spark):
    """Made-up messages: user 7 views every half hour for nine hours, with one gap that a late message closes."""
    landing = tempfile.mkdtemp(prefix="clickweave-arrivals-")
    root = tempfile.mkdtemp(prefix="clickweave-final-")
    start = 1511000000
    times = [start + 1800 * i for i in range(19)]
    for n, (user, own) in enumerate([(7, times[:9] + times[10:]), (8, times[:2]), (7, times[9:10])]):
        rows = [(100 * n + i, datetime.datetime(2017, 11, 20, n), "c", user, i, 1, "pv", t) for i, t in enumerate(own)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part-{n}.parquet"))
        final_events.run_final_events(spark, landing, root, pattern="part-*.parquet/*.parquet")
        users = {r["user_id"] for r in final_events.read_final_events(spark, root).collect()}
        assert users == [{7}, {7, 8}, {8}][n]


def test_sessions_of_earlier_dates_are_not_written_again(spark):
    """Made-up messages: a user a day, and on the last day one that extends the first user's session."""
    landing = tempfile.mkdtemp(prefix="clickweave-arrivals-")
    root = tempfile.mkdtemp(prefix="clickweave-updates-")
    start = 1511000000
    rows = [(n, datetime.datetime(2017, 11, 20 + n, 12), "c", user, 1, 1, "pv", start + n)
            for n, user in enumerate([1, 2, 3, 4, 1])]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "part-0.parquet"))
    session_updates.run_session_updates(spark, landing, root, pattern="part-*.parquet/*.parquet")
    stored = [f for f in glob.glob(os.path.join(root, "**", "*.parquet"), recursive=True)
              if os.path.isfile(f) and "/messages/" not in f]
    assert sum(pq.ParquetFile(f).metadata.num_rows for f in stored) == 5
    assert sorted((r["batch_date"].day, r["user_id"], r["events"], r["change"])
                  for r in session_updates.read_updates(spark, root).collect()) == [
        (20, 1, 1, "new"), (21, 2, 1, "new"), (22, 3, 1, "new"), (23, 4, 1, "new"), (24, 1, 2, "changed")]


def test_earlier_messages_are_not_broadcast(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="clickweave-earlier-"), "t")
    spark.range(100).selectExpr("id AS _seq_no").write.parquet(folder)
    new = A.without_earlier(spark.range(90, 110).toDF("seq_no"), spark.read.parquet(folder), ["seq_no"])
    assert sorted(r["seq_no"] for r in new.collect()) == list(range(100, 110))
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
