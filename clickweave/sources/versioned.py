"""Tables updated in place as numbered versions of Parquet folders.

Spark cannot overwrite a folder it is reading in the same job, and a
half-written overwrite would lose the table. So an update writes the next
version (``v00001``, ``v00002``, ...) from the current one, marks it
complete, and readers take the highest complete version. A failed update
leaves an unmarked folder that is ignored and replaced on the next try.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickweave.sources import files


def _version_dir(root: str, n: int) -> str:
    return os.path.join(root, f"v{n:05d}")


def current_version(spark: SparkSession, root: str) -> int:
    """Highest complete version number, 0 when the table has none."""
    n = 0
    while files.is_complete(spark, _version_dir(root, n + 1)):
        n += 1
    return n


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    n = current_version(spark, root)
    if n == 0:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(_version_dir(root, n))


def write_next(df: DataFrame, root: str, partition_by=None) -> int:
    """Write ``df`` as the next version and mark it complete; returns its number."""
    spark = df.sparkSession
    n = current_version(spark, root) + 1
    folder = _version_dir(root, n)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    files.mark_complete(spark, folder)
    return n


def current_path(spark: SparkSession, root: str) -> str | None:
    n = current_version(spark, root)
    return _version_dir(root, n) if n else None
