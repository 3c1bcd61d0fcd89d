"""Running a job again after its input changed gives what a first run would."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from clickweave.plans import etl
from clickweave.plans.incremental import incremental_sessionize_job
from clickweave.plans.monitoring import blocklist_merge_detected_job
from clickweave.sources.tables import read_log


def _grow(folder: str, table: pa.Table, name: str = "behavior_log") -> None:
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_whole_run_on_a_grown_log(spark, sf0001):
    log = pq.read_table(os.path.join(sf0001, "behavior_log.parquet"))
    folder = tempfile.mkdtemp(prefix="clickweave-rerun-")
    again = os.path.join(folder, "again")
    _grow(folder, log.slice(0, 2000))
    assert etl.run_etl(spark, read_log(spark, folder), again)["raw_rows"] == 2000
    _grow(folder, log)
    second = etl.run_etl(spark, read_log(spark, folder), again)
    assert second == etl.run_etl(spark, read_log(spark, folder), os.path.join(folder, "first"))
    assert etl.read_final(spark, again).count() == second["final_rows"]


def test_stored_tables_follow_their_input(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="clickweave-rerun-")
    tables = {name: pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
              for name in ("behavior_log", "behavior_stream", "blocked_users")}
    for name, table in tables.items():
        _grow(folder, table.slice(0, 3), name)
    blocklist_merge_detected_job(spark, folder)
    incremental_sessionize_job(spark, folder)
    for name, table in tables.items():
        _grow(folder, table, name)
    listed = {u for u in tables["blocked_users"]["user_id"].to_pylist() if u is not None}
    assert {r["user_id"] for r in blocklist_merge_detected_job(spark, folder).where("listed").collect()} == listed
    again, first = incremental_sessionize_job(spark, folder), incremental_sessionize_job(spark, sf0001)
    assert again.count() == first.count() > 1000
