"""Structured Streaming over the arrival stream of behaviour events.

The stream source reads the arrival table's Parquet files as they land, with
the fixed schema. Redeliveries (identical rows sharing ``seq_no``, hence the
same ``arrival_ts``) are dropped by comparing each micro-batch with the stored
messages of the arrival days it touches. No message is ever too late for that,
in whatever order the files land.

Results leave the stream through ``foreachBatch``: each micro-batch writes
its partial aggregates into a folder named after its batch id, with
``overwrite``. A batch replayed after a failure therefore replaces its own
output instead of adding to it, and the checkpoint makes a restart continue
exactly where the last committed batch ended. Final figures are aggregates
over all partials, so every table only grows by appending batch folders.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig
from clickweave.functions.expressions import is_valid_event
from clickweave.schema import STREAM_SCHEMA

# Messages arriving more than this many seconds after their event are late.
LATE_AFTER_SECONDS = 7200
# A micro-batch takes landed files up to this size together.
BATCH_BYTES = 256 * 1024 * 1024
MESSAGE_SCHEMA = (
    "seq_no bigint, arrival_ts timestamp, collector string, user_id bigint, item_id bigint, "
    "category_id bigint, behavior_type string, timestamp bigint"
)


def read_arrivals(spark: SparkSession, folder: str, table: str = "behavior_stream",
                  batch_bytes: int = BATCH_BYTES, pattern: str | None = None) -> DataFrame:
    """The arrival files under ``folder`` as a stream, with the fixed schema.

    The table is one Parquet file or a folder of them. Files are picked up as
    they land, about ``batch_bytes`` of them per micro-batch: every batch looks
    at what earlier ones stored, so their number must not follow that of the
    files. ``pattern`` names other files under ``folder``.
    """
    return (
        spark.readStream.schema(STREAM_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(os.path.join(folder, pattern or f"{table}.parquet*"))
    )


def store_new(batch: DataFrame, batch_id: int, table: str, keys: list[str], seconds: Column,
              schema: str) -> DataFrame:
    """The batch's rows whose ``keys`` no earlier batch had, one per key.

    They are stored under ``table`` by batch and day, and read back, so a
    handler may use them several times. ``seconds`` is a time that rows with
    equal keys share, so only the days of the batch are compared. A replayed
    batch replaces its own part.
    """
    spark = batch.sparkSession
    copies = batch.dropDuplicates(keys).withColumn("day", F.floor(seconds / 86400).cast("int"))
    # There are at most as many days as the calendar has.
    days = [r["day"] for r in batch.select(F.floor(seconds / 86400).cast("int").alias("day")).distinct().collect()]
    earlier = (read_parts(spark, table, f"{schema}, batch_id bigint, day int", keep_batch_id=True)
               .where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
               .select(*[F.col(k).alias(f"_{k}") for k in keys]))
    part = batch_folder(table, batch_id)
    write_days(without_earlier(copies, earlier, keys), part)
    return spark.read.schema(schema).parquet(part)


def without_earlier(rows: DataFrame, earlier: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` are not in ``earlier``, where they are named with a leading underscore.

    Earlier rows grow with the stream, so both sides are sorted and none is
    collected for a broadcast, however small its files look.
    """
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(earlier.hint("merge"), same, "left_anti")


def write_days(df: DataFrame, folder: str) -> None:
    """Write ``df`` by its ``day``, with few files per day, which later batches have to list."""
    df.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(folder)


def new_messages(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The batch's messages that no earlier batch had, one row per ``seq_no``."""
    return store_new(batch, batch_id, os.path.join(root, "messages"), ["seq_no"], F.unix_seconds("arrival_ts"),
                     MESSAGE_SCHEMA)


def lag_seconds() -> Column:
    """Arrival time minus event time, in seconds (null without a timestamp)."""
    return F.unix_micros(F.col("arrival_ts")) / F.lit(1_000_000.0) - F.col("timestamp").cast("double")


def is_late(limit: int = LATE_AFTER_SECONDS) -> Column:
    return F.coalesce(lag_seconds() > F.lit(float(limit)), F.lit(False))


def valid_message(cfg: JobConfig = DEFAULT) -> Column:
    return F.coalesce(is_valid_event(cfg), F.lit(False))


def event_time() -> Column:
    return F.timestamp_seconds(F.col("timestamp"))


def batch_folder(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch_id={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace this batch's part of ``table`` (idempotent on replay)."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def read_parts(spark: SparkSession, table: str, schema: str, keep_batch_id: bool = False) -> DataFrame:
    """All batch parts of ``table``; an empty table when no batch wrote any.

    With ``keep_batch_id`` the schema must end with ``batch_id bigint``.
    """
    from clickweave.sources import files

    if not files.exists(spark, table):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(table)
    return df if keep_batch_id else df.drop("batch_id")


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler``, then stop.

    The checkpoint records committed batches, so calling this again after a
    stop processes only what arrived since.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
