"""Round trips of sources and sinks, landing-line validation and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickweave.config import DEFAULT
from clickweave.plans import etl
from clickweave.schema import EVENT_SCHEMA, SESSIONIZED_COLUMNS
from clickweave.sources import files, sinks
from clickweave.sources.tables import read_log


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="clickweave-io-")


def test_partitioned_sink_creates_every_part(spark):
    folder = os.path.join(fresh_dir(), "staged")
    df = spark.createDataFrame([(1, 1, 1, "pv", 1511539200), (2, None, None, "pv", 1511539201)],
                               EVENT_SCHEMA)
    counts = sinks.write_partitioned_events(df, folder)
    assert counts == {"pv": 2, "fav": 0, "cart": 0, "buy": 0}
    for b in DEFAULT.behaviors:
        assert files.exists(spark, f"{folder}/behavior_type={b}")
    back = sinks.read_partitioned_events(spark, folder)
    assert back.columns == ["user_id", "item_id", "category_id", "behavior_type", "timestamp"]
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted(
        [(1, 1, 1, "pv", 1511539200), (2, None, None, "pv", 1511539201)], key=str)
    # A rerun replaces the folder instead of adding to it.
    sinks.write_partitioned_events(df.limit(1), folder)
    assert sinks.read_partitioned_events(spark, folder).count() == 1


def test_staged_read_fails_without_parts(spark):
    with pytest.raises(FileNotFoundError):
        sinks.read_partitioned_events(spark, os.path.join(fresh_dir(), "missing"))


def test_restart_replaces_a_partial_final_table(spark, sf0001):
    root = os.path.join(fresh_dir(), "run")
    log = read_log(spark, sf0001)
    clean = etl.run_etl(spark, log, os.path.join(fresh_dir(), "clean"), DEFAULT)
    etl.run_etl(spark, log, root, DEFAULT, stop_after="detect")
    # A stop during the final write: some rows written, no completion marker.
    layout = etl.EtlLayout(root)
    spark.read.parquet(layout.sessions).limit(5).write.mode("overwrite").parquet(layout.final)
    assert not files.is_complete(spark, layout.final)
    figures = etl.run_etl(spark, log, root, DEFAULT)
    assert figures["final_rows"] == clean["final_rows"]
    final = etl.read_final(spark, root)
    assert final.columns == SESSIONIZED_COLUMNS
    assert final.count() == clean["final_rows"]
    assert final.groupBy("user_id", "item_id", "behavior_type", "timestamp").count() \
        .where(F.col("count") > 1).count() == 0


def test_sink_stats_counts_data_bytes(spark):
    folder = os.path.join(fresh_dir(), "t")
    spark.range(100).write.parquet(folder)
    row = sinks.sink_stats(spark, folder, 100).first()
    assert row.row_count == 100 and row.file_size_bytes > 0
    assert row.file_size_mb == round(row.file_size_bytes / 1048576, 2)


def test_whole_run_on_an_empty_log(spark):
    root = os.path.join(fresh_dir(), "run")
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    figures = etl.run_etl(spark, empty, root, DEFAULT)
    assert figures["raw_rows"] == 0 and figures["final_rows"] == 0
    assert figures["session_count"] == 0 and figures["avg_events_per_session"] == 0.0
    for b in DEFAULT.behaviors:
        assert files.exists(spark, f"{etl.EtlLayout(root).staged}/behavior_type={b}")
    assert etl.read_final(spark, root).count() == 0
    funnel_rows = sinks.read_csv_as_text(spark, etl.EtlLayout(root).funnel_csv, etl.FUNNEL_COLUMNS)
    assert [tuple(r)[2:] for r in funnel_rows.orderBy("stage_order").collect()] == [
        ("0", "100.0000", "100.0000"), ("0", "0.0000", "0.0000"), ("0", "0.0000", "0.0000")]
    # A second run on the same folder finds every stage complete and changes nothing.
    assert etl.run_etl(spark, empty, root, DEFAULT) == figures
