"""The whole batch job night after night, each time as a new process on a longer log.

Everything that a later night needs lies under one folder. Each input has a
run folder, in which an interrupted run goes on where it stopped. The state of
a finished night names its final events, reports and blocklist, and replaces
that of the night before in one step (:mod:`clickweave.sources.published`).

A night leaves out the users that the stored blocklist held before it and the
abnormal users that it finds, and adds the latter to the blocklist.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.operators import anomaly, blocklist
from clickweave.plans import core, etl, incremental
from clickweave.schema import SESSIONIZED_COLUMNS, SESSIONIZED_SCHEMA
from clickweave.sources import files, published, sinks
from clickweave.sources.tables import fresh_path, read_log, read_table

BLOCKLIST = "user_id bigint, listed boolean, detected boolean"

NIGHTLY_RUN_SQL = (
    "WITH sessionized AS (" + incremental.INCREMENTAL_SESSIONIZE_SQL + "), "
    + core.BEHAVIOR_SESSIONS_CTE.replace("FROM behavior_log", "FROM " + incremental.LOG_AND_STREAM_SQL)
    + " SELECT * FROM sessionized WHERE user_id NOT IN (SELECT user_id FROM abnormal)"
    " AND user_id NOT IN (SELECT user_id FROM blocked_users)"
)


def run_night(spark: SparkSession, log: DataFrame, root: str, listings: DataFrame, cfg: JobConfig = DEFAULT) -> dict:
    """One night's run over ``log``; returns the state it leaves under ``root``.

    ``listings`` starts the blocklist on the first night; later nights use the
    stored one. A further run on the same input and parameters changes nothing.
    """
    source = hashlib.sha256(f"{files.input_identity(log)} {cfg}".encode()).hexdigest()
    run = os.path.join(root, "runs", source[:16])
    while True:
        number, before = published.current(spark, root)
        if before.get("source") == source:
            return before
        figures = etl.run_etl(spark, log, run, cfg, stop_after="detect")
        layout = etl.EtlLayout(run)
        found = spark.read.schema("user_id bigint").parquet(layout.abnormal_users)
        stored = read_blocklist(spark, before) if before else None
        out = os.path.join(run, uuid.uuid4().hex)
        state = {"source": source, "funnel": layout.funnel_csv,
                 **{name: os.path.join(out, name) for name in ("final", "metrics", "blocklist")}}

        blocked = found if stored is None else found.union(stored.select("user_id")).distinct()
        sessionized = spark.read.schema(SESSIONIZED_SCHEMA).parquet(layout.sessions)
        seen = sinks.write_table(anomaly.exclude_users(sessionized, blocked).select(*SESSIONIZED_COLUMNS),
                                 state["final"], observe={"final_rows": F.count(F.lit(1))})
        sinks.write_json(etl.metrics_frame(spark, figures | {"final_rows": int(seen["final_rows"])}), state["metrics"])
        known = blocklist.initial_blocklist(listings) if stored is None else stored
        sinks.write_table(blocklist.merge_detected(known, found), state["blocklist"])
        if published.publish(spark, root, number, state):
            return state


def read_blocklist(spark: SparkSession, state: dict) -> DataFrame:
    return spark.read.schema(BLOCKLIST).parquet(state["blocklist"])


def read_final(spark: SparkSession, state: dict) -> DataFrame:
    return spark.read.schema(SESSIONIZED_SCHEMA).parquet(state["final"]).select(*SESSIONIZED_COLUMNS)


def nightly_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final events after a night on the log and a second one on log plus stream.

    The second run knows only the folder of the first, as a new process would.
    """
    root = fresh_path(spark, "nightly_run")
    log, listings = read_log(spark, data_dir), read_table(spark, data_dir, "blocked_users")
    run_night(spark, log, root, listings)
    return read_final(spark, run_night(
        spark, log.unionByName(incremental.stream_events(spark, data_dir)), root, listings))
