"""Replays of the job's 60-second micro-batches over stored history, by record time.

A live run cuts batches by arrival; over an archive the same cut is a tumbling window
of record time, aligned to the epoch. Records without time (timestamp -1 ms) fall in
the window starting 1969-12-31T23:59:00Z.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.text import decode_utf8, split_words
from logtally.functions.windows import MINUTE_US, minute_start, window_start
from logtally.operators.counts import count_words
from logtally.operators.messages import distinct_messages, lines, tokens
from logtally.operators.topk import by_count, top_k_per_group
from logtally.session import new_work_dir
from logtally.sinks.merge import append_windows, hour_stats, merge_windows
from logtally.sinks.tables import partition_file_stats, read_written, write_capped
from logtally.schema import MESSAGE_ID
from logtally.sources.archive import read_messages


def _timed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = distinct_messages(read_messages(spark, tables_dir), ["timestamp", "value"])
    return lines(msgs, keep=["topic", "partition", "offset", "timestamp"])


def minute_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 60-second window of record time."""
    words = tokens(_timed_lines(spark, tables_dir).withColumn("window_start", minute_start("timestamp")), keep=["window_start"])
    return count_words(words, by=["window_start"])


def sliding_window_word_count(spark: SparkSession, tables_dir: str, size_minutes: int = 5, slide_minutes: int = 1) -> DataFrame:
    """Word counts over windows of ``size_minutes`` that start every ``slide_minutes``.

    A roll-up: counts per 60-second window are computed first, then each (minute, word)
    count is added to every sliding window holding that minute. The expansion runs on
    aggregated rows, not on tokens, and the second aggregate shuffles only those.
    """
    if size_minutes % slide_minutes:
        raise ValueError("window size must be a multiple of the slide")
    size_us, slide_us = size_minutes * MINUTE_US, slide_minutes * MINUTE_US
    per_slide = tokens(
        _timed_lines(spark, tables_dir).withColumn("slide_start", window_start("timestamp", slide_us)), keep=["slide_start"]
    )
    base = per_slide.groupBy("slide_start", "word").agg(F.count(F.lit(1)).alias("_n"))
    starts = F.array(
        *[F.timestamp_micros(F.unix_micros("slide_start") - F.lit(k * slide_us)) for k in range(size_minutes // slide_minutes)]
    )
    rolled = base.select(F.explode(starts).alias("window_start"), "word", "_n").groupBy("window_start", "word").agg(
        F.sum("_n").cast("int").alias("count")
    )
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_us))
    return rolled.select("window_start", end.alias("window_end"), "word", "count")


def windowed_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every 60-second window."""
    ranked = top_k_per_group(minute_word_count(spark, tables_dir), ["window_start"], by_count(), k)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "word", "count")


def trending_words(spark: SparkSession, tables_dir: str, least: int = 10, factor: int = 2) -> DataFrame:
    """Words with at least ``least`` tokens in an hour whose share of the hour's tokens is
    at least ``factor`` times their share of the hour before.

    Hours after one without tokens have no rows. Shares are compared by their products,
    without rounding. A word's hours meet in one window: one row per hour, however often
    the word is used.
    """
    hour_us = 60 * MINUTE_US
    msgs = distinct_messages(read_messages(spark, tables_dir), ["timestamp", "timestampType", "value"])
    timed = lines(msgs.where(F.col("timestampType").isin(0, 1)), keep=[window_start("timestamp", hour_us).alias("hour_start")])
    counts = count_words(tokens(timed, keep=["hour_start"]), by=["hour_start"], wide=True)
    totals = counts.groupBy("hour_start").agg(F.sum("count").alias("_all"))
    before = totals.select(
        F.timestamp_micros(F.unix_micros("hour_start") + hour_us).alias("hour_start"), F.col("_all").alias("_all_before")
    )
    hours = Window.partitionBy("word").orderBy("hour_start")
    follows = F.unix_micros("hour_start") - F.unix_micros(F.lag("hour_start").over(hours)) == hour_us
    previous = F.coalesce(F.when(follows, F.lag("count").over(hours)), F.lit(0).cast("long"))
    used = counts.withColumn("previous_count", previous).where(F.col("count") >= least)

    def exact(c: str) -> Column:
        return F.col(c).cast("decimal(19,0)")

    jumped = exact("count") * exact("_all_before") >= exact("previous_count") * exact("_all") * factor
    return used.join(totals.join(before, "hour_start"), "hour_start").where(jumped).select(
        "hour_start", "word", "count", "previous_count"
    )


def _window_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with their window and token count, derived before the dedup so
    that the dedup shuffle carries no values."""
    n = F.greatest(F.coalesce(F.size(split_words(decode_utf8("value"))), F.lit(0)), F.lit(0))
    msgs = read_messages(spark, tables_dir).select(*MESSAGE_ID, minute_start("timestamp").alias("window_start"), n.alias("_n"))
    return msgs.distinct()


def _window_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(window, word) of every token of every stored row, copies included: copies share
    time and value, so they add no new (window, word) pair."""
    msgs = read_messages(spark, tables_dir).select(minute_start("timestamp").alias("window_start"), "value")
    return tokens(lines(msgs, keep=["window_start"]), keep=["window_start"])


def distinct_words_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct words, tokens and records of every 60-second window.

    Records and tokens come from distinct records (ids and counts only); distinct words
    come from a (window, word) distinct over all rows, which needs no record dedup.
    Both sides are aggregated by window and joined on it.
    """
    per_window = _window_records(spark, tables_dir).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_n").cast("long").alias("tokens")
    )
    words = _window_words(spark, tables_dir).distinct()
    distinct = words.groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_words"))
    return per_window.join(distinct, "window_start", "left").select(
        "window_start", "messages", "tokens", F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words")
    )


def approx_distinct_words_per_minute(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per 60-second window (HyperLogLog++ with relative
    standard error ``rsd``) and exact record counts.

    The sketch is insensitive to repeated rows, so it runs over all stored rows with a
    map-side partial; only the record count needs the (value-free) dedup. A window
    whose records hold no words estimates 0.
    """
    per_window = _window_records(spark, tables_dir).groupBy("window_start").agg(F.count(F.lit(1)).alias("messages"))
    sketch = _window_words(spark, tables_dir).groupBy("window_start").agg(
        F.approx_count_distinct("word", rsd).alias("_est")
    )
    return per_window.join(sketch, "window_start", "left").select(
        "window_start", "messages", F.coalesce("_est", F.lit(0)).cast("long").alias("approx_distinct_words")
    )


def batch_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of a replay in 60-second batches: per window and partition, the first
    offset, the offset after the last, and the record count."""
    msgs = distinct_messages(read_messages(spark, tables_dir), ["timestamp"])
    return (
        msgs.withColumn("window_start", minute_start("timestamp"))
        .groupBy("window_start", "topic", "partition")
        .agg(
            F.min("offset").alias("from_offset"),
            (F.max("offset") + 1).alias("until_offset"),
            F.count(F.lit(1)).alias("messages"),
        )
    )


def capped_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int = 10) -> DataFrame:
    """Write per-window word counts partitioned by window, at most ``max_files`` files per
    window, and report the rows and data files of every written window."""
    out = out_dir or new_work_dir(spark, "capped_write")
    write_windows(minute_word_count(spark, tables_dir), out, max_files)
    stats = partition_file_stats(spark, out, WINDOW_TABLE, ["window_second"])
    return stats.select(F.timestamp_seconds("window_second").alias("window_start"), "rows", "files")


# Windows are stored under their UTC second: a folder named by local time would mix two
# windows when clocks are set back, and mean another time to a reader in another zone.
WINDOW_TABLE = "word string, count int, window_second bigint"


def write_windows(counts: DataFrame, path: str, max_files: int = 10) -> None:
    """Write ``window_start, word, count`` with one table partition per window."""
    stored = counts.select("word", "count", F.unix_seconds("window_start").alias("window_second"))
    write_capped(stored, path, max_files=max_files, hash_cols=["word"], partition_by=["window_second"])


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_windows`` wrote, in any session time zone."""
    back = read_written(spark, path, WINDOW_TABLE)
    return back.select(F.timestamp_seconds("window_second").alias("window_start"), "word", "count")


def merge_result_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int = 10) -> DataFrame:
    """Write the per-window word counts as minute batches leave them, merge them into at
    most ``max_files`` files an hour, and report every merged hour."""
    table = f"{out_dir or new_work_dir(spark, 'merge_result_files')}/word_counts"
    append_windows(minute_word_count(spark, tables_dir), table, "archive", max_files)
    merge_windows(spark, table, max_files)
    return hour_stats(spark, table)


def skip_empty_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int = 10) -> DataFrame:
    """Replay the log in 60-second batches: write counts only for batches with tokens,
    and ledger rows for every batch that read records.

    All batches are written in one job each for data and ledger: data partitioned by
    window (a window without tokens produces no rows, hence no partition and no file),
    then the ledger rows of every window with records, after the data, as one small
    table keyed by ``window_start``. The report comes from what was written.
    """
    out = out_dir or new_work_dir(spark, "skip_empty_batches")
    write_windows(minute_word_count(spark, tables_dir), f"{out}/counts", max_files)
    ranges = batch_offset_ranges(spark, tables_dir)
    write_capped(ranges, f"{out}/ledger", max_files=max_files, hash_cols=["window_start", "topic", "partition"])

    ledger = read_written(spark, f"{out}/ledger", ranges.schema)
    batches = ledger.groupBy("window_start").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("partitions_recorded")
    )
    written = read_windows(spark, f"{out}/counts").groupBy("window_start").agg(
        F.sum("count").cast("long").alias("tokens"), F.count(F.lit(1)).alias("rows_written")
    )
    report = batches.join(written, "window_start", "left")
    return report.select(
        "window_start",
        "messages",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
        (F.coalesce("tokens", F.lit(0)) > 0).alias("wrote_files"),
        "partitions_recorded",
    )


# Reference SQL (DuckDB) stating what ``batch_offset_ranges`` returns.
BATCH_OFFSET_RANGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages)
SELECT to_timestamp(floor(epoch_us("timestamp") / 60000000.0) * 60) AS window_start, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS messages
FROM m GROUP BY 1, 2, 3
"""
