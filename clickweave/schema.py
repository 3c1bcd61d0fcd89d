"""Fixed schemas of the behaviour log and the tables derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior_type", "timestamp"]
KEY_COLUMNS = ["user_id", "item_id", "behavior_type", "timestamp"]
SESSION_EXTRA_COLUMNS = ["timediff", "is_new_session", "session_id"]
SESSIONIZED_COLUMNS = EVENT_COLUMNS + SESSION_EXTRA_COLUMNS

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("item_id", T.LongType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("behavior_type", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
    ]
)

SESSIONIZED_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("timediff", T.LongType(), True),
        T.StructField("is_new_session", T.BooleanType(), True),
        T.StructField("session_id", T.StringType(), True),
    ]
)

STREAM_SCHEMA = T.StructType(
    [
        T.StructField("seq_no", T.LongType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
        T.StructField("collector", T.StringType(), True),
    ]
    + EVENT_SCHEMA.fields
)

BLOCKLIST_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("listed_at", T.TimestampType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("note", T.StringType(), True),
    ]
)

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
