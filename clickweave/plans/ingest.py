"""Jobs over the landing CSV lines: strict scan, quarantine, per-file report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.sources import landing
from clickweave.sources.tables import fresh_path, read_table

# Line validation in SQL: five comma fields, outer quotes dropped, integer
# fields empty or a signed 64-bit decimal.
PARSED_LINES_CTE = """
split_lines AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS parts FROM raw_log_lines
),
fields AS (
  SELECT file_name, line_no, line, len(parts) AS n,
    regexp_replace(parts[1], '^"(.*)"$', '\\1') AS f1, regexp_replace(parts[2], '^"(.*)"$', '\\1') AS f2,
    regexp_replace(parts[3], '^"(.*)"$', '\\1') AS f3, regexp_replace(parts[4], '^"(.*)"$', '\\1') AS f4,
    regexp_replace(parts[5], '^"(.*)"$', '\\1') AS f5
  FROM split_lines
),
checked AS (
  SELECT *, NOT (n = 5
    AND (f1 = '' OR (regexp_full_match(f1, '-?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL))
    AND (f2 = '' OR (regexp_full_match(f2, '-?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL))
    AND (f3 = '' OR (regexp_full_match(f3, '-?[0-9]+') AND TRY_CAST(f3 AS BIGINT) IS NOT NULL))
    AND (f5 = '' OR (regexp_full_match(f5, '-?[0-9]+') AND TRY_CAST(f5 AS BIGINT) IS NOT NULL))
  ) AS is_malformed
  FROM fields
),
parsed AS (
  SELECT file_name, line_no,
    CASE WHEN NOT is_malformed AND f1 <> '' THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
    CASE WHEN NOT is_malformed AND f2 <> '' THEN TRY_CAST(f2 AS BIGINT) END AS item_id,
    CASE WHEN NOT is_malformed AND f3 <> '' THEN TRY_CAST(f3 AS BIGINT) END AS category_id,
    CASE WHEN NOT is_malformed AND f4 <> '' THEN f4 END AS behavior_type,
    CASE WHEN NOT is_malformed AND f5 <> '' THEN TRY_CAST(f5 AS BIGINT) END AS "timestamp",
    is_malformed, CASE WHEN is_malformed THEN line END AS raw_line
  FROM checked
)"""

CSV_QUARANTINE_SQL = "WITH " + PARSED_LINES_CTE + " SELECT * FROM parsed"
CSV_SCAN_STRICT_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, line_no, user_id, item_id, category_id, behavior_type, "timestamp" FROM parsed
WHERE file_name NOT IN (SELECT file_name FROM parsed WHERE is_malformed)"""
LANDING_FILE_REPORT_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE is_malformed) AS malformed_lines,
  count(*) FILTER (WHERE NOT is_malformed) AS parsed_rows,
  count(*) FILTER (WHERE NOT is_malformed AND user_id > 0 AND behavior_type IN ('pv', 'fav', 'cart', 'buy')
    AND "timestamp" BETWEEN 1483200000 AND 1514764799) AS clean_rows
FROM parsed GROUP BY file_name"""


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.parse_lines(read_table(spark, data_dir, "raw_log_lines"))


def csv_scan_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the landing files without a malformed line; refused files are listed by name.

    The refused files, with their malformed-line counts, are written next to
    the result.
    """
    parsed = _parsed(spark, data_dir)
    refused = landing.refused_files(parsed)
    listed = fresh_path(spark, "csv_scan_strict")
    refused.write.parquet(listed)
    return landing.strict_rows(parsed, spark.read.parquet(listed))


def csv_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line validated; well-formed rows and malformed lines written apart."""
    parsed = _parsed(spark, data_dir)
    events, quarantine = fresh_path(spark, "csv_quarantine"), fresh_path(spark, "csv_quarantine")
    landing.write_quarantine(parsed, events, quarantine)
    good = spark.read.parquet(events).select(
        "*", F.lit(False).alias("is_malformed"), F.lit(None).cast("string").alias("raw_line"))
    bad = spark.read.parquet(quarantine)
    bad = bad.select(
        "file_name", "line_no",
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "bigint"),
            ("behavior_type", "string"), ("timestamp", "bigint"))],
        F.lit(True).alias("is_malformed"), "raw_line",
    )
    return good.unionByName(bad)


def landing_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines, malformed lines, parsed rows and clean rows."""
    return landing.file_report(_parsed(spark, data_dir))
