"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Columns of a record as Spark's Kafka source delivers it; archived logs keep them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("timestampType", T.IntegerType(), False),
    ]
)

MESSAGE_ID = ["topic", "partition", "offset"]
PARTITION_ID = ["topic", "partition"]

# One committed offset range per (run, batch, topic, partition); the end is exclusive.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("from_offset", T.LongType(), False),
        T.StructField("until_offset", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)

# The result row of the word-count job.
WORD_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType(), False),
        T.StructField("count", T.IntegerType(), False),
    ]
)

# The legacy append-only result table: same columns, but damaged rows hold null counts.
LEGACY_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType(), True),
        T.StructField("count", T.IntegerType(), True),
    ]
)

KV_SCHEMA = T.StructType(
    [
        T.StructField("entry_key", T.StringType(), False),
        T.StructField("entry_value", T.StringType(), False),
    ]
)

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("setting", T.StringType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)

# The six topics of the message log; the default subscription of the jobs.
LOG_TOPICS = (
    "feed.posts",
    "feed.comments",
    "support.chat",
    "search.queries",
    "search.queries.v2",
    "ops.alerts",
)
