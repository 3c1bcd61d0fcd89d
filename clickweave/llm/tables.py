"""Helpers shared by the corpus operators: text columns and written intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.sources.tables import output_path, read_table

# The white space that separates words: space and the five ASCII controls from
# tab to carriage return. Other Unicode spaces belong to words.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared workspace and read back.

    Cuts the lineage: a lost executor re-reads the table instead of repeating
    the work behind it.
    """
    path = output_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
