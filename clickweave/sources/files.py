"""File-system helpers through Hadoop's FileSystem API, so any Spark-supported
store (local, HDFS, object stores) works the same way.
"""

from __future__ import annotations

import hashlib

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the empty completion marker into ``folder`` (last step of a stage)."""
    fs, p = _fs_and_path(spark, folder.rstrip("/") + "/" + COMPLETE_MARKER)
    fs.create(p, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when the stage that writes ``folder`` finished and marked it."""
    return exists(spark, folder.rstrip("/") + "/" + COMPLETE_MARKER)


def data_file_bytes(spark: SparkSession, folder: str) -> int:
    """Total bytes of the data files under ``folder`` (recursively).

    Names starting with ``_`` or ``.`` (commit markers, checksums) are not
    data files. Only file metadata is listed; no file is read.
    """
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return 0
    total = 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            total += int(status.getLen())
    return total


def count_files(spark: SparkSession, folder: str) -> int:
    """How many files lie directly in ``folder``; 0 when it doesn't exist."""
    fs, p = _fs_and_path(spark, folder)
    return sum(s.isFile() for s in fs.listStatus(p)) if fs.exists(p) else 0


def input_identity(df) -> str:
    """Names what ``df`` reads now: its files with sizes and times, else its plan.

    A changed, added or removed file gives another name.
    """
    spark = df.sparkSession
    seen = hashlib.sha256()
    paths = sorted(df.inputFiles())
    for path in paths:
        jvm = spark.sparkContext._jvm
        fs, p = _fs_and_path(spark, jvm.java.net.URI(path))
        status = fs.getFileStatus(p)
        seen.update(f"{path} {status.getLen()} {status.getModificationTime()}\n".encode())
    if not paths:
        seen.update(str(df.semanticHash()).encode())
    return seen.hexdigest()


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path``."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (replacing it) from the driver."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small UTF-8 text file unless it exists; tells whether it was written."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        return False
    try:
        out = fs.create(p, False)
    except Py4JJavaError as e:
        if "FileAlreadyExists" in str(e.java_exception):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 text file, or None when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
