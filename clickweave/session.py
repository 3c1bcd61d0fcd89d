"""A SparkSession configured for the behaviour-log jobs.

Settings that matter at scale:

* AQE on, with partition coalescing and skew-join splitting, so shuffle
  partition counts adapt to the data actually produced;
* ``spark.sql.shuffle.partitions`` sized from the input (about 128 MiB of
  shuffle per partition) when the caller knows the input size, so sorts and
  window buffers fit in executor memory and spill rarely;
* ``spark.sql.files.maxPartitionBytes`` at 128 MiB for scan splits;
* ``spark.checkpoint.dir`` pointing at shared storage for checkpoints and
  written intermediates;
* the session time zone pinned to UTC (the jobs compute calendar days from
  Unix seconds themselves, so results never depend on it).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_SHUFFLE_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, minimum: int = 8) -> int:
    """Shuffle partitions so each holds about 128 MiB of a shuffle of the input."""
    return max(minimum, -(-input_bytes // TARGET_SHUFFLE_BYTES))


def build_session(app_name: str = "clickweave", checkpoint_dir: str | None = None,
                  master: str | None = None, input_bytes: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(TARGET_SHUFFLE_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Remove checkpoint files once no DataFrame refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if input_bytes is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
