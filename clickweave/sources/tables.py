"""Reading the input tables and choosing where job outputs go."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickweave.schema import (
    BLOCKLIST_SCHEMA,
    EVENT_SCHEMA,
    RAW_LINE_SCHEMA,
    STREAM_SCHEMA,
)
from clickweave.sources import files

# Fixed schemas of the input tables; reads never infer a schema.
TABLE_SCHEMAS = {
    "behavior_log": EVENT_SCHEMA,
    "behavior_stream": STREAM_SCHEMA,
    "blocked_users": BLOCKLIST_SCHEMA,
    "raw_log_lines": RAW_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its fixed schema when known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw behaviour log, five columns in their fixed order."""
    return read_table(spark, data_dir, "behavior_log")


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the session's ``spark.checkpoint.dir``.

    On a cluster this must be storage that every executor and the driver
    see, so the job refuses to run without it rather than fall back to a
    machine-local folder. Only a local-mode session with no setting gets a
    fresh scratch folder, which is then recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder for job outputs"
            )
        root = os.path.join(tempfile.mkdtemp(prefix="clickweave-"), "work")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


# Every process writes under its own run folder.
RUN_ID = time.strftime("%Y%m%d-%H%M%S") + "-" + uuid.uuid4().hex[:8]


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for one job's written tables, under this run's workspace folder."""
    return os.path.join(workspace_root(spark), "clickweave", RUN_ID, *parts)


def fresh_path(spark: SparkSession, job: str) -> str:
    """A folder of its own for one call of ``job``, so that earlier results stay readable."""
    return output_path(spark, job, uuid.uuid4().hex)


def stored_path(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where ``job`` keeps what later processes need, for the tables in ``data_dir``."""
    folder = hashlib.sha256(files.qualified(spark, data_dir).encode()).hexdigest()[:16]
    return os.path.join(workspace_root(spark), "clickweave", "stored", job, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint under the shared workspace, computed once.

    The rows are kept (memory, else local disk) while the checkpoint job
    copies them to shared storage, so the plan is not evaluated a second
    time; afterwards the lineage is cut, and a lost executor re-reads the
    checkpoint instead of recomputing upstream stages.
    """
    from pyspark import StorageLevel

    workspace_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    done = kept.checkpoint(eager=True)
    kept.unpersist()
    return done
