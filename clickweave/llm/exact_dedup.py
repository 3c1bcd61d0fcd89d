"""Exact deduplication of documents whose texts differ only in white space.

Copies are combined in three steps, and each step compares the full content:
every task combines its own copies, salted groups of a digest are merged, and
the salt winners are combined globally. A text copied into a third of all
rows therefore reaches any task as at most one row per upstream task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.tables import SPACE_RUN, documents, text_or_empty

SALTS = 32

# A row's rank orders by text length first, then by smaller doc_id, in one
# decimal: length * 2^65 - doc_id. A missing doc_id counts as 2^63, above all.
STEP = f"{2**65}BD"
HALF_STEP = f"{2**64}BD"
NO_ID = f"{2**63}BD"


def exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which row of its copies stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text
    without white space). The copy with the longest original text stays, then
    the smallest doc_id. A null text counts as empty; a null doc_id comes
    after every other id; of rows repeating doc_id and text, one is kept.
    An empty table gives an empty result; other columns are ignored.
    """
    content = F.regexp_replace(text_or_empty(), SPACE_RUN, "")
    rows = docs.select(
        "doc_id",
        F.length(text_or_empty()).alias("chars"),
        content.alias("content"),
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))

    winners = (
        rows.withColumn("rank", F.expr(f"chars * {STEP} - coalesce(doc_id, {NO_ID})"))
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "chars"), F.lit(salts)).cast("int"))
        .groupBy("digest", "salt", "content")
        .agg(F.max("rank").alias("rank"), F.count("*").alias("n"))
        .groupBy("digest", "content")
        .agg(F.max("rank").alias("rank"), F.sum("n").alias("group_size"))
        .withColumn("keep_chars", F.expr(f"(rank + {HALF_STEP}) div {STEP}"))
        .withColumn("keep", F.expr(f"keep_chars * {STEP} - rank"))
        .select("digest", "group_size", "keep_chars",
                F.expr(f"if(keep < {NO_ID}, cast(keep as bigint), null)").alias("keep_id"))
    )

    # The content was compared above, so the digest now names its group.
    # Repeated rows travel as one with a count and are listed again at the end.
    members = rows.groupBy("doc_id", "chars", "digest").agg(F.count("*").alias("copies"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    return (
        members.join(winners, "digest")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
        .select(
            "doc_id", "keep_id", "group_size",
            (stays & (F.col("copy") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return exact_copies(documents(spark, data_dir))
