"""Writers for staged and final event tables and the small reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.config import DEFAULT, JobConfig
from clickweave.schema import EVENT_COLUMNS, EVENT_SCHEMA
from clickweave.sources import files


def write_partitioned_events(events: DataFrame, folder: str, cfg: JobConfig = DEFAULT) -> dict:
    """Write events split by ``behavior_type``, one part per behaviour even when empty.

    One write with ``partitionBy`` replaces the folder; behaviours without
    rows then get an empty Parquet part so every behaviour is present. Row
    counts per behaviour are observed during the write, without a rescan.
    Returns ``{behaviour: rows}``.
    """
    spark = events.sparkSession
    obs = Observation("partitioned_rows_" + uuid.uuid4().hex)
    observed = events.observe(
        obs,
        *[F.count_if(F.col("behavior_type") == b).alias(b) for b in cfg.behaviors],
    )
    observed.write.mode("overwrite").partitionBy("behavior_type").parquet(folder)
    counts = {b: int(obs.get.get(b) or 0) for b in cfg.behaviors}
    empty_schema = T.StructType([f for f in EVENT_SCHEMA.fields if f.name != "behavior_type"])
    for behavior, rows in counts.items():
        if rows == 0:
            part = f"{folder.rstrip('/')}/behavior_type={behavior}"
            spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(part)
    return counts


def read_partitioned_events(spark: SparkSession, folder: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Read a behaviour-split folder with the fixed schema and column order.

    Missing behaviour parts are skipped; a folder with no part at all is an
    error. Reading the folder as a whole (rather than part by part) lets a
    filter on ``behavior_type`` prune parts.
    """
    present = [
        b for b in cfg.behaviors
        if files.exists(spark, f"{folder.rstrip('/')}/behavior_type={b}")
    ]
    if not present:
        raise FileNotFoundError(f"no behaviour part under {folder}")
    df = (
        spark.read.schema(EVENT_SCHEMA)
        .option("basePath", folder)
        .parquet(*[f"{folder.rstrip('/')}/behavior_type={b}" for b in present])
    )
    return df.select(*EVENT_COLUMNS)


def write_table(df: DataFrame, folder: str, observe: dict | None = None) -> dict:
    """Replace ``folder`` with ``df`` as Parquet; optionally observe aggregates."""
    if observe:
        obs = Observation("write_" + uuid.uuid4().hex)
        df = df.observe(obs, *[expr.alias(name) for name, expr in observe.items()])
        df.write.mode("overwrite").parquet(folder)
        return dict(obs.get)
    df.write.mode("overwrite").parquet(folder)
    return {}


def sink_stats(spark: SparkSession, folder: str, rows: int) -> DataFrame:
    """One row describing a written table: path, rows, data bytes and MiB."""
    size = files.data_file_bytes(spark, folder)
    return spark.createDataFrame(
        [(files.qualified(spark, folder), int(rows), int(size))],
        "file_path string, row_count bigint, file_size_bytes bigint",
    ).withColumn(
        "file_size_mb",
        F.call_function("format_number", F.col("file_size_bytes") / F.lit(1048576.0),
                        F.lit("0.00")).cast("double"),
    )


def write_single_csv(df: DataFrame, folder: str) -> None:
    """Write a small report as one headed CSV file, replacing earlier output.

    Only for reports of a few rows (such as the three-row funnel), where
    one output file is the point.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(folder)


def read_csv_as_text(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV report back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).option("header", True).csv(folder)


def write_json(df: DataFrame, folder: str) -> None:
    """Write a small metrics table as UTF-8 JSON lines, replacing earlier output."""
    df.coalesce(1).write.mode("overwrite").option("encoding", "UTF-8").json(folder)


def read_json(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("encoding", "UTF-8").json(folder)
