"""The whole batch job in three restartable stages: extract, transform, load.

extract   read the log with its fixed schema, clean it, stage valid events
          split by behaviour type (every behaviour gets a part)
transform deduplicate the staged events, sessionize them (written ordered by
          user and time), compute the funnel (written as CSV), find abnormal
          users and persist them as a table
load      remove every event of the persisted abnormal users from the
          sessionized events and write the final table

Every stage writes its outputs with ``overwrite`` and only then a
``_COMPLETE`` marker plus its figures, which also name the input. A restarted
run skips a stage that completed for the same input (as long as no earlier
stage was redone) and replaces anything else, so a partial output is never read as
complete. Each stage reads its inputs back from storage, which also cuts
the lineage between stages.
"""

from __future__ import annotations

import json
import os
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.config import DEFAULT, JobConfig
from clickweave.operators import anomaly, cleaning, dedup, funnel, sessions
from clickweave.operators.ordered import activity_pieces, join_pieces
from clickweave.schema import EVENT_SCHEMA, SESSIONIZED_COLUMNS, SESSIONIZED_SCHEMA
from clickweave.sources import files, sinks

STAGES = ("extract", "dedup", "sessions", "detect", "load")
# Each stage's Spark jobs carry a job group, so that event logs tell stages apart.
JOB_GROUPS = {"extract": "extract", "dedup": "dedup", "sessions": "session", "detect": "funnel", "load": "load"}

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("raw_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
        T.StructField("dedup_rows", T.LongType()),
        T.StructField("session_count", T.LongType()),
        T.StructField("avg_events_per_session", T.DoubleType()),
        T.StructField("pv_users", T.LongType()),
        T.StructField("fav_cart_users", T.LongType()),
        T.StructField("buy_users", T.LongType()),
        T.StructField("abnormal_users", T.LongType()),
        T.StructField("global_users", T.LongType()),
        T.StructField("final_rows", T.LongType()),
    ]
)
FUNNEL_COLUMNS = ["stage_order", "stage", "users", "step_rate_pct", "overall_rate_pct"]


@dataclass(frozen=True)
class EtlLayout:
    """Where one run keeps its outputs, all under ``root``, and what it makes them from."""

    root: str
    source: str = ""  # names the input and the parameters

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def staged(self) -> str:
        return self.path("staged")

    @property
    def dedup(self) -> str:
        return self.path("dedup")

    @property
    def sessions(self) -> str:
        return self.path("sessions")

    @property
    def activity(self) -> str:
        return self.path("activity")

    @property
    def abnormal_users(self) -> str:
        return self.path("abnormal_users")

    @property
    def funnel_csv(self) -> str:
        return self.path("reports", "funnel")

    @property
    def metrics_json(self) -> str:
        return self.path("reports", "metrics")

    @property
    def final(self) -> str:
        return self.path("final")

    def figures(self, stage: str) -> str:
        return self.path("figures", stage)


@contextmanager
def _job_group(spark: SparkSession, name: str):
    """Spark jobs started inside belong to the group ``name``."""
    context, key = spark.sparkContext, "spark.jobGroup.id"
    before = context.getLocalProperty(key)
    context.setLocalProperty(key, name)
    try:
        yield
    finally:
        context.setLocalProperty(key, before)


def _ratio(num: int, den: int, digits: int = 4) -> float:
    return round(num / den * 100, digits) if den > 0 else 0.0


def _save_figures(spark: SparkSession, layout: EtlLayout, stage: str, figures: dict) -> None:
    """Record a stage's figures as one small JSON file, then mark the stage folder complete."""
    folder = layout.figures(stage)
    files.write_text(spark, folder.rstrip("/") + "/figures.json", json.dumps(figures | {"source": layout.source}))
    files.mark_complete(spark, folder)


def _load_figures(spark: SparkSession, layout: EtlLayout, stage: str) -> dict | None:
    folder = layout.figures(stage)
    if not files.is_complete(spark, folder):
        return None
    text = files.read_text(spark, folder.rstrip("/") + "/figures.json")
    figures = json.loads(text) if text else {}
    return figures if figures.pop("source", None) == layout.source else None


def _stage_done(spark: SparkSession, layout: EtlLayout, stage: str, outputs: list[str]):
    if all(files.is_complete(spark, p) for p in outputs):
        return _load_figures(spark, layout, stage)
    return None


def extract(spark: SparkSession, log: DataFrame, layout: EtlLayout, cfg: JobConfig = DEFAULT) -> dict:
    """Clean the log and stage valid events by behaviour; returns cleaning figures."""
    from pyspark.sql import Observation
    import uuid

    raw_obs = Observation("raw_rows_" + uuid.uuid4().hex)
    observed = log.observe(raw_obs, F.count(F.lit(1)).alias("raw_rows"))
    counts = sinks.write_partitioned_events(cleaning.clean_events(observed, cfg), layout.staged, cfg)
    files.mark_complete(spark, layout.staged)
    raw = int(raw_obs.get["raw_rows"])
    valid = sum(counts.values())
    figures = {
        "raw_rows": raw,
        "valid_rows": valid,
        "filtered_rows": raw - valid,
        "filtered_ratio": _ratio(raw - valid, raw),
    }
    figures.update({f"rows_{b}": counts[b] for b in cfg.behaviors})
    _save_figures(spark, layout, "extract", figures)
    return figures


def dedup_stage(spark: SparkSession, layout: EtlLayout, cfg: JobConfig = DEFAULT) -> dict:
    """Deduplicate the staged events into the dedup table."""
    staged = sinks.read_partitioned_events(spark, layout.staged, cfg)
    seen = sinks.write_table(
        dedup.dedup_events(staged), layout.dedup,
        observe={"dedup_rows": F.count(F.lit(1))},
    )
    files.mark_complete(spark, layout.dedup)
    figures = {"dedup_rows": int(seen["dedup_rows"])}
    _save_figures(spark, layout, "dedup", figures)
    return figures


def _read_events(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(folder)


def sessions_stage(spark: SparkSession, layout: EtlLayout, cfg: JobConfig = DEFAULT) -> dict:
    """Sessionize the dedup table; written ordered by user and time."""
    dedup_df = _read_events(spark, layout.dedup)
    ordered = sessions.sessionize(dedup_df, cfg)
    seen = sinks.write_table(
        ordered, layout.sessions,
        observe={
            "session_rows": F.count(F.lit(1)),
            "session_count": F.count_if(F.col("is_new_session")),
        },
    )
    files.mark_complete(spark, layout.sessions)
    rows, count = int(seen["session_rows"]), int(seen["session_count"])
    figures = {
        "session_rows": rows,
        "session_count": count,
        "avg_events_per_session": round(rows / count, 2) if count else 0.0,
    }
    _save_figures(spark, layout, "sessions", figures)
    return figures


def detect_stage(spark: SparkSession, layout: EtlLayout, cfg: JobConfig = DEFAULT) -> dict:
    """Funnel (CSV report) and abnormal users (table) from one pass over the session table.

    That table is in order of user and time, so each task merges its events
    into stretches of activity and no event is shuffled. The stretches
    (stored) also carry how many events reach each funnel stage.
    """
    events = _read_events(spark, layout.sessions)
    stage_counts = {f"_stage{i}": p for i, p in enumerate(funnel.stage_predicates())}
    scope = sessions.scope_columns(cfg.abnormal_scope)
    gap = cfg.abnormal_gap_seconds
    sinks.write_table(activity_pieces(events, scope, gap, stage_counts), layout.activity)
    pieces = spark.read.parquet(layout.activity)

    flags = pieces.groupBy("user_id").agg(
        *[(F.sum(name) > 0).alias(flag) for name, flag in zip(stage_counts, funnel.FLAG_COLUMNS)])
    counts = flags.agg(
        *[F.count_if(F.col(f)).alias(c) for f, c in zip(funnel.FLAG_COLUMNS, funnel.COUNT_COLUMNS)],
        F.count(F.lit(1)).alias("global_users"),
    )
    row = counts.first()
    report = funnel.funnel_report(
        spark.createDataFrame([(row["pv_count"], row["fav_cart_count"], row["buy_count"])],
                              funnel.COUNT_COLUMNS)
    )
    sinks.write_single_csv(report, layout.funnel_csv)
    files.mark_complete(spark, layout.funnel_csv)

    summary = join_pieces(pieces, scope, gap)
    found = anomaly.abnormal_users(anomaly.abnormal_sessions(summary, cfg))
    with _job_group(spark, "abnormal"):
        seen = sinks.write_table(found, layout.abnormal_users, observe={"abnormal_users": F.count(F.lit(1))})
    files.mark_complete(spark, layout.abnormal_users)
    figures = {
        "pv_users": int(row["pv_count"]),
        "fav_cart_users": int(row["fav_cart_count"]),
        "buy_users": int(row["buy_count"]),
        "global_users": int(row["global_users"]),
        "abnormal_users": int(seen["abnormal_users"]),
    }
    _save_figures(spark, layout, "detect", figures)
    return figures


def load_stage(spark: SparkSession, layout: EtlLayout) -> dict:
    """Final events: sessionized events minus every event of a persisted abnormal user."""
    sessionized = spark.read.schema(SESSIONIZED_SCHEMA).parquet(layout.sessions)
    bots = spark.read.schema("user_id bigint").parquet(layout.abnormal_users)
    final = anomaly.exclude_users(sessionized, bots).select(*SESSIONIZED_COLUMNS)
    seen = sinks.write_table(final, layout.final, observe={"final_rows": F.count(F.lit(1))})
    files.mark_complete(spark, layout.final)
    figures = {"final_rows": int(seen["final_rows"])}
    _save_figures(spark, layout, "load", figures)
    return figures


def run_etl(spark: SparkSession, log: DataFrame, root: str, cfg: JobConfig = DEFAULT,
            stop_after: str | None = None) -> dict:
    """Run (or resume) the whole job under ``root``; returns every stage's figures.

    A stage is skipped only when it completed for this same input and these
    parameters, so a run on a grown log replaces the earlier output.
    ``stop_after`` ends the run after the named stage, as a stopped run would.
    """
    layout = EtlLayout(root, f"{files.input_identity(log)} {cfg}")
    plan = [
        ("extract", [layout.staged], lambda: extract(spark, log, layout, cfg)),
        ("dedup", [layout.dedup], lambda: dedup_stage(spark, layout, cfg)),
        ("sessions", [layout.sessions], lambda: sessions_stage(spark, layout, cfg)),
        ("detect", [layout.funnel_csv, layout.abnormal_users], lambda: detect_stage(spark, layout, cfg)),
        ("load", [layout.final], lambda: load_stage(spark, layout)),
    ]
    figures: dict = {}
    redo = False
    for stage, outputs, run in plan:
        done = None if redo else _stage_done(spark, layout, stage, outputs)
        if done is None:
            with _job_group(spark, JOB_GROUPS[stage]):
                done = run()
            redo = True
        figures.update(done)
        if stage == stop_after:
            return figures
    write_metrics(spark, layout, figures)
    return figures


def metrics_frame(spark: SparkSession, figures: dict) -> DataFrame:
    """The one-row data-quality summary of a run."""
    row = (
        figures["raw_rows"], figures["valid_rows"], figures["dedup_rows"],
        figures["session_count"], float(figures["avg_events_per_session"]),
        figures["pv_users"], figures["fav_cart_users"], figures["buy_users"],
        figures["abnormal_users"], figures["global_users"], figures["final_rows"],
    )
    return spark.createDataFrame([row], METRICS_SCHEMA)


def write_metrics(spark: SparkSession, layout: EtlLayout, figures: dict) -> None:
    sinks.write_json(metrics_frame(spark, figures), layout.metrics_json)
    files.mark_complete(spark, layout.metrics_json)


def read_final(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SESSIONIZED_SCHEMA).parquet(EtlLayout(root).final).select(
        *SESSIONIZED_COLUMNS)


def extract_report(figures: dict, spark: SparkSession, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per-behaviour clean rows next to the log-wide cleaning figures."""
    rows = [
        (b, figures[f"rows_{b}"], figures["raw_rows"], figures["valid_rows"],
         figures["filtered_rows"], float(figures["filtered_ratio"]))
        for b in cfg.behaviors
    ]
    return spark.createDataFrame(
        rows,
        "behavior_type string, clean_rows bigint, raw_rows bigint, valid_rows bigint, "
        "filtered_rows bigint, filtered_ratio double",
    )


def transform_report(figures: dict, spark: SparkSession) -> DataFrame:
    row = (
        figures["dedup_rows"], figures["valid_rows"] - figures["dedup_rows"],
        figures["session_count"], figures["pv_users"], figures["fav_cart_users"],
        figures["buy_users"], figures["abnormal_users"], figures["global_users"],
    )
    return spark.createDataFrame(
        [row],
        "dedup_rows bigint, dup_count bigint, session_count bigint, pv_users bigint, "
        "fav_cart_users bigint, buy_users bigint, abnormal_users bigint, global_users bigint",
    )
