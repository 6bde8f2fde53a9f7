"""Migration from the legacy job: its key/value position store and its result table.

The old job kept one pair of keys per topic in a key/value store, ``<topic>.partition``
and ``<topic>.offset``, with JSON-string values, and appended ``(word, count)`` rows
per batch to a table with no batch column.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.counts import count_words
from logtally.operators.messages import distinct_messages, message_words
from logtally.plans.ledger import unread_after
from logtally.schema import LOG_TOPICS
from logtally.sinks.tables import append_by_position, session_setting
from logtally.sources.archive import read_kv_positions, read_legacy_counts, read_messages
from logtally.sources.subscription import parse_topics

log = logging.getLogger(__name__)

# A readable stored number: a JSON string holding an optional sign and ASCII digits.
_JSON_INTEGER = r'^"([+-]?[0-9]+)"$'


def _stored_int(value: Column, type_name: str) -> Column:
    """The integer inside a JSON-string value, or null when unreadable or out of range."""
    digits = F.regexp_extract(value, _JSON_INTEGER, 1)
    return F.when(value.rlike(_JSON_INTEGER), digits.try_cast(type_name))


def _topics_frame(spark: SparkSession, topics: str | Iterable[str]) -> DataFrame:
    names = parse_topics(topics)
    return spark.createDataFrame([(t,) for t in names], "topic string")


def legacy_store_audit(spark: SparkSession, tables_dir: str, topics: str | Iterable[str] = LOG_TOPICS) -> DataFrame:
    """Per subscribed topic: the raw stored partition and offset, and a status.

    ``ok`` when both keys exist and hold readable numbers, ``missing`` when either key is
    absent, ``malformed`` otherwise. Keys match exactly: ``T.partition`` and ``T.offset``.
    """
    kv = read_kv_positions(spark, tables_dir)
    t = _topics_frame(spark, topics)
    part = kv.select(F.col("entry_key").alias("_pk"), F.col("entry_value").alias("partition_value"))
    off = kv.select(F.col("entry_key").alias("_ok"), F.col("entry_value").alias("offset_value"))
    joined = t.join(part, F.concat(t.topic, F.lit(".partition")) == F.col("_pk"), "left").join(
        off, F.concat(t.topic, F.lit(".offset")) == F.col("_ok"), "left"
    )
    p = _stored_int(F.col("partition_value"), "int")
    o = _stored_int(F.col("offset_value"), "bigint")
    status = (
        F.when(F.col("partition_value").isNull() | F.col("offset_value").isNull(), "missing")
        .when(p.isNull() | o.isNull(), "malformed")
        .otherwise("ok")
    )
    return joined.select("topic", "partition_value", "offset_value", status.alias("status"))


def import_positions(
    spark: SparkSession, tables_dir: str, topics: str | Iterable[str] = LOG_TOPICS
) -> tuple[DataFrame, DataFrame]:
    """Start positions from the legacy store, and the topics skipped with the reason.

    The stored offset is where the old job's last range began; reading resumes there,
    inclusively, as the old job did. Returns ``(positions, skipped)``.
    """
    audit = legacy_store_audit(spark, tables_dir, topics)
    ok = audit.where(F.col("status") == "ok").select(
        "topic",
        _stored_int(F.col("partition_value"), "int").alias("partition"),
        _stored_int(F.col("offset_value"), "bigint").alias("next_offset"),
    )
    skipped = audit.where(F.col("status") != "ok").select("topic", F.col("status").alias("reason"))
    return ok, skipped


def legacy_position_import(spark: SparkSession, tables_dir: str, topics: str | Iterable[str] = LOG_TOPICS) -> DataFrame:
    """Start positions for the subscribed topics whose legacy entries are readable.

    Skipped topics and their reasons are logged; ``import_positions`` returns them.
    """
    ok, skipped = import_positions(spark, tables_dir, topics)
    for row in skipped.collect():
        log.warning("legacy position import: skipped topic %s: %s", row.topic, row.reason)
    return ok


def legacy_resume_word_count(spark: SparkSession, tables_dir: str, topics: str | Iterable[str] = LOG_TOPICS) -> DataFrame:
    """Word counts of a start from legacy positions: known partitions from their stored
    offset, every other partition of every topic from its first record."""
    pos, _ = import_positions(spark, tables_dir, topics)
    msgs = distinct_messages(read_messages(spark, tables_dir), ["value"])
    return count_words(message_words(unread_after(msgs, pos)))


def legacy_totals(legacy: DataFrame) -> DataFrame:
    """Per word: the sum of its non-null per-batch counts and how many such rows it has.

    Rows with a null count are damaged (a word split at a newline) and are ignored.
    """
    valid = legacy.where(F.col("count").isNotNull())
    return valid.groupBy("word").agg(
        F.sum("count").cast("long").alias("total"), F.count(F.lit(1)).alias("batches")
    )


def legacy_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per word over the legacy append-only result table."""
    return legacy_totals(read_legacy_counts(spark, tables_dir))


def all_time_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy totals plus fresh counts of the retained log, per word.

    Both sides are reduced to ``(word, legacy, recent)`` rows and unioned, so one
    aggregate by word combines them: no join, and partial aggregation before the shuffle.
    """
    legacy = read_legacy_counts(spark, tables_dir).where(F.col("count").isNotNull())
    old = legacy.select("word", F.col("count").cast("long").alias("legacy"), F.lit(0).cast("long").alias("recent"))
    fresh = message_words(read_messages(spark, tables_dir)).select(
        "word", F.lit(0).cast("long").alias("legacy"), F.lit(1).cast("long").alias("recent")
    )
    both = old.unionByName(fresh).groupBy("word").agg(F.sum("legacy").alias("legacy"), F.sum("recent").alias("recent"))
    return both.select("word", "legacy", "recent", (F.col("legacy") + F.col("recent")).alias("total"))


def append_word_counts(counts: DataFrame, table: str, staging_dir: str | None = None) -> None:
    """Append a batch's ``(word, count)`` rows to the legacy result table ``database.table``.

    Columns are matched by position and old rows are never rewritten. When the table is
    a Hive-format table, ``staging_dir`` keeps Hive's staging files out of the table
    folder, as the legacy job did.
    """
    with session_setting(counts.sparkSession, "hive.exec.stagingdir", staging_dir):
        append_by_position(counts.select("word", "count"), table)


# Reference SQL (DuckDB, over the tables as views of the same names) stating what the
# jobs above return; the test suite compares each job with its statement.

LEGACY_WORD_TOTALS_SQL = """
SELECT word, CAST(sum("count") AS BIGINT) AS total, count(*) AS batches
FROM word_counts WHERE "count" IS NOT NULL GROUP BY word
"""

_LEGACY_AUDIT = """audit AS (
  SELECT t.topic, p.entry_value AS partition_value, o.entry_value AS offset_value,
         CASE WHEN p.entry_value IS NULL OR o.entry_value IS NULL THEN 'missing'
              WHEN regexp_full_match(p.entry_value, '"[+-]?[0-9]+"')
                   AND regexp_full_match(o.entry_value, '"[+-]?[0-9]+"')
                   AND try_cast(trim(p.entry_value, '"') AS INTEGER) IS NOT NULL
                   AND try_cast(trim(o.entry_value, '"') AS BIGINT) IS NOT NULL THEN 'ok'
              ELSE 'malformed' END AS status
  FROM (VALUES ('feed.posts'), ('feed.comments'), ('support.chat'), ('search.queries'),
               ('search.queries.v2'), ('ops.alerts')) AS t(topic)
  LEFT JOIN kv_positions p ON p.entry_key = t.topic || '.partition'
  LEFT JOIN kv_positions o ON o.entry_key = t.topic || '.offset')"""

LEGACY_STORE_AUDIT_SQL = f"""
WITH {_LEGACY_AUDIT}
SELECT * FROM audit
"""

LEGACY_POSITION_IMPORT_SQL = f"""
WITH {_LEGACY_AUDIT}
SELECT topic, CAST(trim(partition_value, '"') AS INTEGER) AS "partition",
       CAST(trim(offset_value, '"') AS BIGINT) AS next_offset
FROM audit WHERE status = 'ok'
"""
