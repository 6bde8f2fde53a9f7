"""Jobs over the offset ledger: restart positions, audits and per-batch recounts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.counts import count_words
from logtally.operators.ledger import BATCH_ID, batch_ranges, compact, positions
from logtally.operators.messages import distinct_messages, lines, tokens
from logtally.operators.ranges import coverage_segments, gaps, range_join
from logtally.operators.sizing import fits_broadcast
from logtally.operators.topk import by_count, top_k_per_group
from logtally.schema import LOG_TOPICS, MESSAGE_ID, PARTITION_ID
from logtally.sources.archive import read_ledger, read_messages, table_path
from logtally.sources.subscription import parse_topics


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger(spark, table_path(tables_dir, "offset_ledger"))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a per-partition table when its size is proven small."""
    return F.broadcast(df) if fits_broadcast(df) else df


def with_positions(messages: DataFrame, pos: DataFrame) -> DataFrame:
    """Attach ``next_offset`` (null for partitions without a position) to each record.

    The positions table has one row per partition; it is broadcast after a size check,
    so the record side is never shuffled by (topic, partition), a key that can hold a
    third of the log.
    """
    return messages.join(_small(pos.select(*PARTITION_ID, "next_offset")), PARTITION_ID, "left")


def unread_bounds(pos: DataFrame) -> Column:
    """A filter that all records at or after their partition's position pass, for any number of partitions.

    It has one lower bound for each topic, so the Parquet scan can skip old row groups. A
    topic's partitions are numbered from 0; one without a position, among or after the
    others, is read from its start. One row per topic reaches the driver.
    """
    topics = pos.groupBy("topic").agg(F.min("next_offset").alias("low"), F.max("partition").alias("last"), F.count_distinct("partition").alias("n"))
    passed = F.lit(True)
    for t in topics.collect():
        late = (F.col("offset") >= t.low) | (F.col("partition") > t.last) if t.n > t.last else F.lit(True)
        passed = passed & ((F.col("topic") != t.topic) | late)
    return passed


def unread_after(messages: DataFrame, pos: DataFrame) -> DataFrame:
    """Records at or after their partition's position; all records of partitions
    without one.

    Bounds for whole topics reach the scan; the join with the positions is exact.
    """
    joined = with_positions(messages.where(unread_bounds(pos)), pos)
    keep = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    return joined.where(keep).select(*messages.columns)


def restore_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset to read per partition, from the ledger alone (no checkpoint)."""
    return positions(_ledger(spark, tables_dir))


def kafka_starting_offsets(spark: SparkSession, tables_dir: str, topics: str | Iterable[str] = LOG_TOPICS) -> DataFrame:
    """Start offset of every partition of the subscribed topics that has records:
    the restored position, or -2 (earliest) when the ledger lacks the partition."""
    names = parse_topics(topics)
    parts = read_messages(spark, tables_dir).where(F.col("topic").isin(names)).select(*PARTITION_ID).distinct()
    pos = positions(_ledger(spark, tables_dir))
    return parts.join(_small(pos), PARTITION_ID, "left").select(
        *PARTITION_ID, F.coalesce(F.col("next_offset"), F.lit(-2).cast("long")).alias("start_offset")
    )


def ledger_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with one row per run, batch and partition (see ``operators.ledger.compact``)."""
    return compact(_ledger(spark, tables_dir))


def ledger_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: batches, first and last batch and commit, partitions, and batches that
    hold two rows for one partition (a batch committed twice)."""
    led = _ledger(spark, tables_dir)
    per = led.groupBy(*BATCH_ID, *PARTITION_ID).agg(
        F.count(F.lit(1)).alias("_n"), F.min("committed_at").alias("_c0"), F.max("committed_at").alias("_c1")
    )
    return per.groupBy("run_id").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min("_c0").alias("first_commit"),
        F.max("_c1").alias("last_commit"),
        F.count_distinct("topic", "partition").alias("partitions"),
        F.count_distinct(F.when(F.col("_n") > 1, F.col("batch_id"))).alias("repeated_batches"),
    )


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: log end, committed position, and how far the position trails."""
    msgs = with_positions(read_messages(spark, tables_dir).select(*MESSAGE_ID), positions(_ledger(spark, tables_dir)))
    # Repeated rows don't move the ends of the log, so only unread records are shuffled one by one.
    ends = msgs.groupBy(*PARTITION_ID).agg(
        (F.max("offset") + 1).alias("log_end_offset"),
        F.min("offset").alias("_first"),
        F.max("next_offset").alias("committed_offset"),
    )
    unread = msgs.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).select(*MESSAGE_ID).distinct()
    per = ends.join(unread.groupBy(*PARTITION_ID).agg(F.count("*").alias("_unread")), PARTITION_ID, "left")
    lag = F.col("log_end_offset") - F.coalesce(F.col("committed_offset"), F.col("_first"))
    return per.select(
        *PARTITION_ID,
        "log_end_offset",
        "committed_offset",
        F.greatest(lag, F.lit(0)).cast("long").alias("lag_offsets"),
        F.coalesce("_unread", F.lit(0).cast("long")).alias("lag_messages"),
    )


def lag_history(
    spark: SparkSession, tables_dir: str, first: str = "2026-03-02T00:00:00Z", last: str = "2026-03-03T00:00:00Z"
) -> DataFrame:
    """Per partition and hour from ``first`` to ``last``: the log end and the committed
    position at that time, and how far the position trailed.

    The log end at an hour is the first offset whose record time is at or after it, or
    the end of the whole log. Both tables are read once and reduced to one row per
    partition, which holds a figure for each hour, before they are joined. Minimum and
    maximum need no dedup.
    """
    start, end = (int(datetime.fromisoformat(t).timestamp()) for t in (first, last))
    hours = [F.timestamp_seconds(F.lit(s)) for s in range(start, end + 1, 3600)]
    timed = F.col("timestampType") != -1
    ends = read_messages(spark, tables_dir).groupBy(*PARTITION_ID).agg(
        F.min("offset").alias("_first"),
        (F.max("offset") + 1).alias("_end"),
        F.array(*[F.min(F.when(timed & (F.col("timestamp") >= h), F.col("offset"))) for h in hours]).alias("_at"),
    )
    committed = _ledger(spark, tables_dir).groupBy(*PARTITION_ID).agg(
        F.array(*[F.max(F.when(F.col("committed_at") <= h, F.col("until_offset"))) for h in hours]).alias("_done")
    )
    hourly = ends.join(committed, PARTITION_ID, "left").select("*", F.posexplode("_at").alias("_hour", "_next")).select(
        F.timestamp_seconds(F.lit(start) + F.col("_hour") * 3600).alias("hour"),
        *PARTITION_ID,
        F.coalesce("_next", "_end").alias("log_end_offset"),
        F.col("_done")[F.col("_hour")].alias("committed_offset"),
        "_first",
    )
    lag = F.col("log_end_offset") - F.coalesce("committed_offset", "_first")
    return hourly.withColumn("lag_offsets", F.greatest(lag, F.lit(0).cast("long"))).drop("_first")


def offset_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records inside each distinct committed range: one row per range and record."""
    ranges = _ledger(spark, tables_dir).select(*BATCH_ID, *PARTITION_ID, "from_offset", "until_offset").distinct()
    raw = read_messages(spark, tables_dir)
    msgs = raw.select(*PARTITION_ID, "offset")
    return range_join(msgs, ranges, bounds=raw, dedup=True).select(*BATCH_ID, *PARTITION_ID, "offset")


def unread_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that no committed range of any run covers."""
    ranges = _ledger(spark, tables_dir).select(*PARTITION_ID, "from_offset", "until_offset").distinct()
    raw = read_messages(spark, tables_dir)
    msgs = raw.select(*PARTITION_ID, "offset", "timestamp")
    return range_join(msgs, ranges, how="left_anti", bounds=raw, dedup=True).select(*PARTITION_ID, "offset", "timestamp")


def resume_from_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a job resumed from the ledger reads: at or after each partition's
    position, and every record of partitions without one."""
    msgs = distinct_messages(read_messages(spark, tables_dir), [])
    return unread_after(msgs, positions(_ledger(spark, tables_dir))).select(*PARTITION_ID, "offset")


def _messages_in(spark: SparkSession, tables_dir: str, intervals: DataFrame, lo: str, hi: str, key: str) -> DataFrame:
    """Count the distinct records inside each of a set of disjoint intervals."""
    raw = read_messages(spark, tables_dir)
    msgs = raw.select(*PARTITION_ID, "offset")
    hits = range_join(msgs, intervals.select(*PARTITION_ID, lo, hi), lo=lo, hi=hi, bounds=raw, dedup=True)
    counted = hits.groupBy(*PARTITION_ID, lo).agg(F.count(F.lit(1)).alias("_n"))
    joined = intervals.join(counted, [*PARTITION_ID, lo], "left")
    return joined.withColumn(key, F.coalesce("_n", F.lit(0)).cast("long")).drop("_n")


def ledger_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset intervals between committed ranges that no run read, with the records lost."""
    holes = gaps(_ledger(spark, tables_dir).select(*PARTITION_ID, "from_offset", "until_offset").distinct())
    return _messages_in(spark, tables_dir, holes, "gap_from", "gap_until", "lost_messages").select(
        *PARTITION_ID, "gap_from", "gap_until", "lost_messages"
    )


def ledger_overlap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset intervals read by two or more batches, with how often and the records there."""
    ranges = _ledger(spark, tables_dir).select(*BATCH_ID, *PARTITION_ID, "from_offset", "until_offset").distinct()
    segs = coverage_segments(ranges, owner=BATCH_ID).where(F.col("coverage") >= 2)
    segs = segs.select(
        *PARTITION_ID,
        F.col("seg_from").alias("overlap_from"),
        F.col("seg_until").alias("overlap_until"),
        F.col("coverage").cast("int").alias("times_read"),
    )
    return _messages_in(spark, tables_dir, segs, "overlap_from", "overlap_until", "messages").select(
        *PARTITION_ID, "overlap_from", "overlap_until", "times_read", "messages"
    )


def batch_records(spark: SparkSession, tables_dir: str, columns: Iterable[str] = ("value",)) -> DataFrame:
    """The distinct records of every committed batch, tagged with ``run_id, batch_id``.

    Each batch's ranges are merged first, so a record joins a batch at most once; a
    record read by two batches appears under both.
    """
    raw = read_messages(spark, tables_dir)
    msgs = raw.select(*PARTITION_ID, "offset", *columns)
    return range_join(msgs, batch_ranges(_ledger(spark, tables_dir)), bounds=raw, dedup=True)


def ledger_batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every committed batch, recounted from the ledger's ranges."""
    recs = batch_records(spark, tables_dir)
    return count_words(tokens(lines(recs, keep=BATCH_ID), keep=BATCH_ID), by=BATCH_ID)


def correct_committed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, what the committed batches wrote, what they should have written, and the
    correction that the result table needs.

    The offsets below each partition's position are cut into segments that equally many
    batches have read, none included. A record then joins exactly one segment, and its
    tokens count once as expected and once per batch as written.
    """
    led = _ledger(spark, tables_dir).select(*BATCH_ID, *PARTITION_ID, "from_offset", "until_offset").distinct()
    # One more reader of everything below the position, so that unread offsets have a segment too.
    below = led.groupBy(*PARTITION_ID).agg(F.lit(0).cast("long").alias("from_offset"), F.max("until_offset").alias("until_offset"))
    segs = coverage_segments(led.unionByName(below, allowMissingColumns=True), owner=BATCH_ID)
    segs = segs.withColumn("times_read", F.col("coverage") - 1).drop("coverage")
    raw = read_messages(spark, tables_dir)
    recs = range_join(raw.select(*PARTITION_ID, "offset", "value"), segs, lo="seg_from", hi="seg_until", bounds=raw, dedup=True)
    words = tokens(lines(recs, keep=["times_read"]), keep=["times_read"])
    per = words.groupBy("word").agg(F.sum("times_read").cast("long").alias("written"), F.count(F.lit(1)).alias("expected"))
    return per.withColumn("correction", F.col("expected") - F.col("written")).where(F.col("correction") != 0)


def committed_batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed batch: records, tokens, distinct words and value bytes.

    One pass over the batches' records: tokens are exploded with an outer position, so
    each record contributes exactly one row with position 0 or null that carries its
    record and byte counts; a (batch, word) aggregate then a per-batch aggregate give
    every figure. Batches whose ranges match no retained record are reported with zeros.
    """
    recs = batch_records(spark, tables_dir)
    lined = lines(recs, keep=[*BATCH_ID, F.octet_length("value").alias("_len")])
    toks = tokens(lined, keep=[*BATCH_ID, "_len"], with_pos=True, outer=True)
    head = F.col("pos").isNull() | (F.col("pos") == 0)
    per_word = toks.groupBy(*BATCH_ID, "word").agg(
        F.count("word").alias("_n"),
        F.count_if(head).alias("_m"),
        F.sum(F.when(head, F.coalesce("_len", F.lit(0)))).alias("_b"),
    )
    sizes = per_word.groupBy(*BATCH_ID).agg(
        F.sum("_m").alias("messages"),
        F.sum("_n").alias("tokens"),
        F.count("word").alias("distinct_words"),
        F.sum("_b").alias("value_bytes"),
    )
    batches = _ledger(spark, tables_dir).select(*BATCH_ID).distinct()
    out = batches.join(sizes, BATCH_ID, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        *BATCH_ID,
        F.coalesce(F.col("messages").cast("long"), zero).alias("messages"),
        F.coalesce(F.col("tokens").cast("long"), zero).alias("tokens"),
        F.coalesce(F.col("distinct_words").cast("long"), zero).alias("distinct_words"),
        F.coalesce(F.col("value_bytes").cast("long"), zero).alias("value_bytes"),
        (F.coalesce("tokens", zero) == 0).alias("empty"),
    )


def ledger_commit_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed batch: the latest record time among its retained records, its last
    commit time, and the delay between them in microseconds.

    Records without time are left out; batches with no timed record have no row. The
    delay shows how far a live run trailed the log when it committed.
    """
    recs = batch_records(spark, tables_dir, columns=["timestamp", "timestampType"]).where(F.col("timestampType") != -1)
    last = recs.groupBy(*BATCH_ID).agg(F.max("timestamp").alias("last_record_time"))
    commits = _ledger(spark, tables_dir).groupBy(*BATCH_ID).agg(F.max("committed_at").alias("committed_at"))
    joined = last.join(commits, BATCH_ID, "inner")
    delay = F.unix_micros("committed_at") - F.unix_micros("last_record_time")
    return joined.select(*BATCH_ID, "last_record_time", "committed_at", delay.alias("latency_us"))


def batch_preview(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every committed batch, in a repeatable order."""
    ranked = top_k_per_group(ledger_batch_word_count(spark, tables_dir), BATCH_ID, by_count(), k)
    return ranked.select(*BATCH_ID, F.col("rank").cast("int").alias("rank"), "word", "count")


# Reference SQL (DuckDB, over the tables as views of the same names) stating what the
# jobs above return; the test suite compares each job with its statement.

_POSITIONS = """pos AS (
  SELECT topic, "partition", until_offset AS next_offset, run_id AS last_run_id, batch_id AS last_batch_id
  FROM offset_ledger
  QUALIFY row_number() OVER (PARTITION BY topic, "partition"
                             ORDER BY until_offset DESC, committed_at DESC, batch_id DESC, run_id DESC) = 1)"""

RESTORE_POSITIONS_SQL = f"""
WITH {_POSITIONS}
SELECT * FROM pos
"""

KAFKA_STARTING_OFFSETS_SQL = f"""
WITH {_POSITIONS},
parts AS (SELECT DISTINCT topic, "partition" FROM messages
          WHERE topic IN ('feed.posts', 'feed.comments', 'support.chat', 'search.queries',
                          'search.queries.v2', 'ops.alerts'))
SELECT parts.topic, parts."partition", coalesce(pos.next_offset, -2) AS start_offset
FROM parts LEFT JOIN pos ON pos.topic = parts.topic AND pos."partition" = parts."partition"
"""

LEDGER_COMPACT_SQL = """
SELECT run_id, batch_id, topic, "partition", from_offset, until_offset, committed_at FROM offset_ledger
QUALIFY row_number() OVER (PARTITION BY run_id, batch_id, topic, "partition"
                           ORDER BY committed_at DESC, until_offset DESC, from_offset ASC) = 1
"""

LEDGER_RUN_SUMMARY_SQL = """
WITH per AS (SELECT run_id, batch_id, topic, "partition", count(*) AS n FROM offset_ledger GROUP BY ALL),
rep AS (SELECT run_id, count(DISTINCT batch_id) AS repeated_batches FROM per WHERE n > 1 GROUP BY run_id)
SELECT l.run_id, count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       min(committed_at) AS first_commit, max(committed_at) AS last_commit,
       count(DISTINCT (topic, "partition")) AS partitions,
       coalesce(any_value(rep.repeated_batches), 0) AS repeated_batches
FROM offset_ledger l LEFT JOIN rep ON rep.run_id = l.run_id GROUP BY l.run_id
"""

CONSUMER_LAG_SQL = f"""
WITH {_POSITIONS},
m AS (SELECT DISTINCT topic, "partition", "offset" FROM messages)
SELECT m.topic, m."partition", max(m."offset") + 1 AS log_end_offset, any_value(pos.next_offset) AS committed_offset,
       greatest(max(m."offset") + 1 - coalesce(any_value(pos.next_offset), min(m."offset")), 0) AS lag_offsets,
       count(*) FILTER (WHERE pos.next_offset IS NULL OR m."offset" >= pos.next_offset) AS lag_messages
FROM m LEFT JOIN pos ON pos.topic = m.topic AND pos."partition" = m."partition"
GROUP BY m.topic, m."partition"
"""

LAG_HISTORY_SQL = """
WITH h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-03 00:00:00+00',
                                         INTERVAL 1 HOUR)) AS hour),
ends AS (
  SELECT hour, topic, "partition", min("offset") AS first_offset,
         coalesce(min("offset") FILTER (WHERE "timestampType" <> -1 AND "timestamp" >= hour), max("offset") + 1) AS log_end_offset
  FROM h CROSS JOIN messages GROUP BY ALL),
done AS (SELECT hour, topic, "partition", max(until_offset) AS committed_offset
         FROM h JOIN offset_ledger ON committed_at <= hour GROUP BY ALL)
SELECT ends.hour, ends.topic, ends."partition", log_end_offset, committed_offset,
       greatest(log_end_offset - coalesce(committed_offset, first_offset), 0) AS lag_offsets
FROM ends LEFT JOIN done ON done.hour = ends.hour AND done.topic = ends.topic AND done."partition" = ends."partition"
"""

OFFSET_RANGE_SCAN_SQL = """
WITH r AS (SELECT DISTINCT run_id, batch_id, topic, "partition", from_offset, until_offset FROM offset_ledger),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM messages)
SELECT r.run_id, r.batch_id, m.topic, m."partition", m."offset"
FROM r JOIN m ON m.topic = r.topic AND m."partition" = r."partition"
              AND m."offset" >= r.from_offset AND m."offset" < r.until_offset
"""

UNREAD_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages)
SELECT * FROM m WHERE NOT EXISTS (
  SELECT 1 FROM offset_ledger l
  WHERE l.topic = m.topic AND l."partition" = m."partition"
    AND m."offset" >= l.from_offset AND m."offset" < l.until_offset)
"""

RESUME_FROM_POSITIONS_SQL = f"""
WITH {_POSITIONS},
m AS (SELECT DISTINCT topic, "partition", "offset" FROM messages)
SELECT m.topic, m."partition", m."offset"
FROM m LEFT JOIN pos ON pos.topic = m.topic AND pos."partition" = m."partition"
WHERE pos.next_offset IS NULL OR m."offset" >= pos.next_offset
"""

LEDGER_GAP_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", from_offset, until_offset FROM offset_ledger),
o AS (
  SELECT *, max(until_offset) OVER (PARTITION BY topic, "partition" ORDER BY from_offset, until_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM r),
g AS (SELECT topic, "partition", reach AS gap_from, from_offset AS gap_until FROM o
      WHERE reach IS NOT NULL AND from_offset > reach),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM messages)
SELECT g.topic, g."partition", g.gap_from, g.gap_until, count(m."offset") AS lost_messages
FROM g LEFT JOIN m ON m.topic = g.topic AND m."partition" = g."partition"
                   AND m."offset" >= g.gap_from AND m."offset" < g.gap_until
GROUP BY g.topic, g."partition", g.gap_from, g.gap_until
"""

LEDGER_OVERLAP_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT run_id, batch_id, topic, "partition", from_offset, until_offset FROM offset_ledger),
o AS (
  SELECT *, max(until_offset) OVER (PARTITION BY run_id, batch_id, topic, "partition"
                                    ORDER BY from_offset, until_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM r),
i AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR from_offset > reach THEN 1 ELSE 0 END)
            OVER (PARTITION BY run_id, batch_id, topic, "partition" ORDER BY from_offset, until_offset
                  ROWS UNBOUNDED PRECEDING) AS isl
  FROM o),
merged AS (SELECT run_id, batch_id, topic, "partition", min(from_offset) AS lo, max(until_offset) AS hi
           FROM i GROUP BY run_id, batch_id, topic, "partition", isl),
ev AS (SELECT topic, "partition", lo AS pt, 1 AS d FROM merged
       UNION ALL SELECT topic, "partition", hi AS pt, -1 AS d FROM merged),
pts AS (SELECT topic, "partition", pt, sum(d) AS d FROM ev GROUP BY ALL),
cov AS (
  SELECT topic, "partition", pt AS s,
         lead(pt) OVER (PARTITION BY topic, "partition" ORDER BY pt) AS e,
         sum(d) OVER (PARTITION BY topic, "partition" ORDER BY pt ROWS UNBOUNDED PRECEDING) AS c
  FROM pts),
seg AS (SELECT * FROM cov WHERE e IS NOT NULL AND c >= 2),
flag AS (
  SELECT *, CASE WHEN lag(e) OVER w = s AND lag(c) OVER w = c THEN 0 ELSE 1 END AS new_run
  FROM seg WINDOW w AS (PARTITION BY topic, "partition" ORDER BY s)),
runs AS (SELECT *, sum(new_run) OVER (PARTITION BY topic, "partition" ORDER BY s ROWS UNBOUNDED PRECEDING) AS run
         FROM flag),
ov AS (SELECT topic, "partition", min(s) AS overlap_from, max(e) AS overlap_until, CAST(any_value(c) AS INTEGER) AS times_read
       FROM runs GROUP BY topic, "partition", run),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM messages)
SELECT ov.topic, ov."partition", overlap_from, overlap_until, times_read, count(m."offset") AS messages
FROM ov LEFT JOIN m ON m.topic = ov.topic AND m."partition" = ov."partition"
                    AND m."offset" >= overlap_from AND m."offset" < overlap_until
GROUP BY ov.topic, ov."partition", overlap_from, overlap_until, times_read
"""
