"""Jobs over the message log itself: projections, profiles and record-level audits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import decode_utf8, is_well_formed_utf8
from logtally.functions.windows import minute_start
from logtally.operators.messages import decode, distinct_messages, lines, tokens
from logtally.schema import MESSAGE_ID
from logtally.operators.sequence import previous_in_partition, prior_max_in_partition
from logtally.operators.topk import top_k
from logtally.session import new_work_dir
from logtally.sources.archive import read_messages
from logtally.sources.subscription import select_topics

# A subscription written the way job settings hold it: whitespace of several kinds,
# a repeated name, a name differing only in case, and a name that prefixes another.
EXAMPLE_SUBSCRIPTION = "feed.posts  ops.alerts\tfeed.posts Feed.Posts search.queries"

# Key bytes of the busiest producer, watched by the per-minute traffic monitor.
HOT_KEY = b"tenant-0042:dev-7"

# Records lagging more than this behind their partition's high mark are late.
LATE_AFTER_US = 10 * 60 * 1_000_000


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value of every record decoded to text, with its position."""
    msgs = distinct_messages(read_messages(spark, tables_dir), ["key", "value"])
    return decode(msgs)


def distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with repeated records removed: one row per (topic, partition, offset)."""
    return distinct_messages(read_messages(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: the record's position, ``pos`` and ``word``."""
    msgs = distinct_messages(read_messages(spark, tables_dir), ["value"])
    keep = ["topic", "partition", "offset"]
    return tokens(lines(msgs, keep=keep), keep=keep, with_pos=True).select(*keep, "pos", "word")


def topic_subscribe(spark: SparkSession, tables_dir: str, topics: str | Iterable[str] = EXAMPLE_SUBSCRIPTION) -> DataFrame:
    """Records of a subscription given as a whitespace-separated topic list.

    Names compare exactly and case-sensitively; a blank list raises ``ValueError``.
    The topic filter is pushed into the Parquet scan.
    """
    msgs = select_topics(read_messages(spark, tables_dir).select("topic", "partition", "offset"), topics)
    return msgs.distinct()


def invalid_utf8_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine records whose value is not well-formed UTF-8, with the repaired text.

    The quarantined rows are written to their own Parquet table, which is returned.
    """
    msgs = read_messages(spark, tables_dir).select("topic", "partition", "offset", "value")
    bad = msgs.where(F.col("value").isNotNull() & ~is_well_formed_utf8("value")).distinct()
    quarantine = bad.select(
        "topic",
        "partition",
        "offset",
        F.octet_length("value").cast("int").alias("value_bytes"),
        decode_utf8("value").alias("line"),
    )
    out = out_dir or new_work_dir(spark, "invalid_utf8_messages")
    quarantine.write.parquet(out)
    return spark.read.schema(quarantine.schema).parquet(out)


def producer_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key and value repeat those of the previous record of the partition."""
    msgs = read_messages(spark, tables_dir).select("topic", "partition", "offset", "key", "value")
    prev = previous_in_partition(msgs, ["key", "value"])
    same = F.col("key").eqNullSafe(F.col("prev_key")) & F.col("value").eqNullSafe(F.col("prev_value"))
    return prev.where(F.col("prev_offset").isNotNull() & same).select(
        "topic", "partition", "offset", F.col("prev_offset").alias("previous_offset")
    )


def message_key_counts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest record keys (bytes compared exactly, null keys as one group)."""
    msgs = distinct_messages(read_messages(spark, tables_dir), ["key"])
    per_key = msgs.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    total = per_key.select(F.sum("messages")).scalar()
    ranked = top_k(per_key, [F.desc("messages"), F.asc_nulls_last("key")], k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "key",
        "messages",
        (F.col("messages") / total).cast("double").alias("share"),
    )


def partition_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every topic partition: records, offset and time span, nulls, bytes.

    Value length and nullness are computed before the dedup (copies agree in every
    column), so the dedup shuffle carries a few numbers per record, not the values.
    """
    msgs = read_messages(spark, tables_dir).select(
        *MESSAGE_ID,
        "timestamp",
        F.octet_length("value").alias("_len"),
        F.col("value").isNull().alias("_null"),
    )
    recs = msgs.distinct()
    return recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count_if("_null").alias("null_values"),
        F.coalesce(F.sum("_len"), F.lit(0)).cast("long").alias("value_bytes"),
    )


def minute_message_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic of every 60-second window of record time.

    Every per-record figure is derived before the dedup, which then shuffles only the
    record id and a handful of flags.
    """
    msgs = read_messages(spark, tables_dir).select(
        *MESSAGE_ID,
        minute_start("timestamp").alias("window_start"),
        F.col("value").isNull().alias("_null"),
        (F.octet_length("value") == 0).alias("_empty"),
        (F.col("value").isNotNull() & ~is_well_formed_utf8("value")).alias("_bad"),
        F.octet_length("value").alias("_len"),
        (F.col("key") == F.lit(HOT_KEY)).alias("_hot"),
        F.col("key").isNull().alias("_keyless"),
    )
    recs = msgs.distinct()
    return recs.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("_null").alias("null_values"),
        F.count_if("_empty").alias("empty_values"),
        F.count_if("_bad").alias("invalid_utf8"),
        F.coalesce(F.sum("_len"), F.lit(0)).cast("long").alias("value_bytes"),
        F.count_if("_hot").alias("hot_key_messages"),
        F.count_if("_keyless").alias("keyless"),
    )


def late_messages(spark: SparkSession, tables_dir: str, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    """Records more than ``late_after_us`` behind the latest time already appended to their
    partition (records without time are ignored)."""
    msgs = (
        read_messages(spark, tables_dir)
        .where(F.col("timestampType") != -1)
        .select("topic", "partition", "offset", "timestamp")
    )
    marked = prior_max_in_partition(msgs, "timestamp", "high_mark")
    lateness = F.unix_micros("high_mark") - F.unix_micros("timestamp")
    return marked.where(lateness > late_after_us).select(
        "topic", "partition", "offset", "timestamp", lateness.alias("lateness_us")
    )


def offsets_for_time(spark: SparkSession, tables_dir: str, at: str = "2026-03-02T12:00:00Z") -> DataFrame:
    """Per partition, the first offset whose record time is at or after ``at``.

    Higher offsets with earlier times do not matter: the smallest qualifying offset is
    taken. Without one, the log end (largest offset + 1) is returned and ``found`` is
    false. Records without time never qualify.
    """
    t = F.to_timestamp(F.lit(at))
    msgs = read_messages(spark, tables_dir).select("topic", "partition", "offset", "timestamp", "timestampType")
    hit = (F.col("timestampType") != -1) & (F.col("timestamp") >= t)
    per = msgs.groupBy("topic", "partition").agg(
        F.min(F.when(hit, F.col("offset"))).alias("_first"),
        F.max("offset").alias("_last"),
    )
    return per.select(
        "topic",
        "partition",
        F.coalesce(F.col("_first"), F.col("_last") + 1).alias("start_offset"),
        F.col("_first").isNotNull().alias("found"),
    )


def latest_record_per_key(spark: SparkSession, tables_dir: str, topics: str | Iterable[str] | None = None) -> DataFrame:
    """The current state of keyed topics: each key's record with the highest offset in
    its partition, unless that record's null value deleted the key.

    One aggregate with a partial before the shuffle, so a hot key sends one record per
    task. Repeated rows change nothing.
    """
    msgs = read_messages(spark, tables_dir).where(F.col("key").isNotNull())
    if topics is not None:
        msgs = select_topics(msgs, topics)
    latest = msgs.groupBy("topic", "partition", "key").agg(
        F.max("offset").alias("offset"), F.max_by(F.struct("timestamp", "value"), "offset").alias("_record")
    )
    return latest.select("topic", "partition", "key", "offset", "_record.*").where(F.col("value").isNotNull())


# Reference SQL (DuckDB, over the tables as views of the same names) stating what the
# jobs above return; the test suite compares each job with its statement.

DISTINCT_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM messages
"""

TOPIC_SUBSCRIBE_SQL = """
SELECT DISTINCT topic, "partition", "offset" FROM messages
WHERE topic IN ('feed.posts', 'ops.alerts', 'search.queries')
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM messages),
p AS (
  SELECT *, lag("offset") OVER w AS po, lag(key) OVER w AS pk, lag(value) OVER w AS pv
  FROM m WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", "offset", po AS previous_offset FROM p
WHERE po IS NOT NULL AND key IS NOT DISTINCT FROM pk AND value IS NOT DISTINCT FROM pv
"""

MESSAGE_KEY_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key FROM messages),
g AS (SELECT key, count(*) AS messages FROM m GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key ASC NULLS LAST) AS INTEGER) AS rank, key, messages,
       messages / (SELECT count(*) FROM m) AS share
FROM g QUALIFY rank <= 20
"""

PARTITION_MESSAGE_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM messages)
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM m GROUP BY topic, "partition"
"""

MINUTE_MESSAGE_STATS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM messages)
SELECT to_timestamp(floor(epoch_us("timestamp") / 60000000.0) * 60) AS window_start,
       count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_utf8,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE key = 'tenant-0042:dev-7'::BLOB) AS hot_key_messages,
       count(*) FILTER (WHERE key IS NULL) AS keyless
FROM m GROUP BY 1
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages WHERE "timestampType" <> -1),
h AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hm
  FROM m)
SELECT topic, "partition", "offset", "timestamp", epoch_us(hm) - epoch_us("timestamp") AS lateness_us
FROM h WHERE epoch_us(hm) - epoch_us("timestamp") > 600000000
"""

OFFSETS_FOR_TIME_SQL = """
SELECT topic, "partition",
       coalesce(min("offset") FILTER (WHERE "timestampType" <> -1
                AND "timestamp" >= TIMESTAMPTZ '2026-03-02 12:00:00+00'), max("offset") + 1) AS start_offset,
       (min("offset") FILTER (WHERE "timestampType" <> -1
                AND "timestamp" >= TIMESTAMPTZ '2026-03-02 12:00:00+00')) IS NOT NULL AS found
FROM messages GROUP BY topic, "partition"
"""

LATEST_RECORD_PER_KEY_SQL = """
WITH latest AS (
  SELECT DISTINCT topic, "partition", key, "offset", "timestamp", value FROM messages WHERE key IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1)
SELECT * FROM latest WHERE value IS NOT NULL
"""
