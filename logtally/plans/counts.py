"""Word counts over the whole retained log and rankings built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import decode_utf8, split_words
from logtally.operators.counts import count_words
from logtally.operators.messages import distinct_messages, lines, message_words, tokens
from logtally.operators.sequence import previous_in_partition
from logtally.operators.sizing import shuffle_partitions
from logtally.operators.topk import by_count, top_k, top_k_per_group
from logtally.schema import MESSAGE_ID, WORD_COUNT_SCHEMA
from logtally.session import new_work_dir
from logtally.sinks.tables import read_written, write_capped
from logtally.sources.archive import read_messages


def word_counts(messages: DataFrame) -> DataFrame:
    """``word, count`` over the distinct records of ``messages`` as one batch."""
    return count_words(message_words(messages))


def archive_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int = 10) -> DataFrame:
    """Count the words of the whole archive as one batch and write the result table.

    The result is written as Parquet in at most ``max_files`` files; an empty result
    writes no file. The written table is returned.
    """
    counts = word_counts(read_messages(spark, tables_dir))
    out = out_dir or new_work_dir(spark, "archive_word_count")
    write_capped(counts, out, max_files=max_files, hash_cols=["word"])
    return read_written(spark, out, WORD_COUNT_SCHEMA)


def word_count_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per topic (64-bit)."""
    words = message_words(read_messages(spark, tables_dir), keep=["topic"])
    return count_words(words, by=["topic"], wide=True)


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of the log, with their share of all tokens."""
    counts = count_words(message_words(read_messages(spark, tables_dir)), wide=True)
    total = counts.select(F.sum("count")).scalar()
    ranked = top_k(counts, by_count(), k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "word", "count", (F.col("count") / total).cast("double").alias("share")
    )


def top_words_per_topic(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each topic."""
    counts = word_count_by_topic(spark, tables_dir)
    ranked = top_k_per_group(counts, ["topic"], by_count(), k)
    return ranked.select("topic", F.col("rank").cast("int").alias("rank"), "word", "count")


def heavy_hitter_words(spark: SparkSession, tables_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Words making up at least ``phi`` of all tokens.

    Counts come from the exact distributed aggregate, so ``est_count`` is the true count:
    every word at or above ``phi * N`` is listed and none below it, inside any error
    bound ``eps``. The aggregate costs one shuffle of partial counts, like the job's
    own word count.
    """
    if not 0 <= eps < phi:
        raise ValueError("need 0 <= eps < phi")
    counts = count_words(message_words(read_messages(spark, tables_dir)), wide=True)
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(phi) * total).select("word", F.col("count").alias("est_count"))


def retry_free_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts where a record repeating the key and value of the previous record of
    its partition (a producer retry) is left out; the first of a chain stays."""
    msgs = read_messages(spark, tables_dir).select("topic", "partition", "offset", "key", "value")
    prev = previous_in_partition(msgs, ["key", "value"])
    retry = (
        F.col("prev_offset").isNotNull()
        & F.col("key").eqNullSafe(F.col("prev_key"))
        & F.col("value").eqNullSafe(F.col("prev_value"))
    )
    kept = prev.where(~retry)
    return count_words(tokens(lines(kept)))


def first_seen_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each word first appeared, in which topic, and in how many records.

    Each record contributes each of its words once (``array_distinct`` inside the record,
    no shuffle). One aggregate per word and topic takes the earliest time and the number
    of records, so that tokens are never sorted; the earliest topic is then found among
    these few rows. Records without time are left out.
    """
    log = read_messages(spark, tables_dir)
    timed = log.where(F.col("timestampType").isin(0, 1))
    msgs = distinct_messages(timed, ["timestamp", "value"], shuffle_partitions(spark, log.count()))
    per_msg = lines(msgs, keep=["topic", "timestamp"]).select(
        "topic", "timestamp", F.explode(F.array_distinct(split_words("line"))).alias("word")
    )
    per_topic = per_msg.groupBy("word", "topic").agg(F.min("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("messages"))
    first = F.min(F.struct("timestamp", "topic"))
    return per_topic.groupBy("word").agg(first.alias("_first"), F.sum("messages").alias("messages")).select(
        "word",
        F.col("_first.timestamp").alias("first_seen"),
        F.col("_first.topic").alias("first_topic"),
        "messages",
    )


def message_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per topic, the 50th, 90th and 99th percentiles of tokens per record.

    The token count of a record is computed before the dedup, so the dedup shuffles
    record ids and counts, not values. ``percentile_approx`` with accuracy 10,000 keeps
    the rank error within 1/10,000 of the topic's records, well inside a 1% rank
    tolerance; its sketch merges across tasks, so a hot topic needs no single-task sort.
    """
    n = F.greatest(F.coalesce(F.size(split_words(decode_utf8("value"))), F.lit(0)), F.lit(0)).cast("long")
    per_msg = read_messages(spark, tables_dir).select(*MESSAGE_ID, n.alias("n")).distinct()
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_msg.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max("n").alias("max_tokens")
    ).select(
        "topic",
        "messages",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        F.col("max_tokens").cast("long").alias("max_tokens"),
    )


def token_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, how many records have a shape that makes tokens surprising.

    Counts distinct records that are null, empty, only spaces, start with a space
    (a leading empty token), hold two spaces in a row (an inner empty token), end in a
    space (dropped trailing tokens), or hold a tab, line break or no-break space inside
    a token; plus the number of empty tokens. Every figure is derived per record before
    the dedup, so the dedup shuffles no values.
    """
    line = decode_utf8("value")
    toks = split_words(line)
    spaces_only = line.rlike("^ +$")
    flags = read_messages(spark, tables_dir).select(
        *MESSAGE_ID,
        F.col("value").isNull().alias("_null"),
        (line == F.lit("")).alias("_empty"),
        F.coalesce(spaces_only, F.lit(False)).alias("_spaces"),
        F.coalesce(line.startswith(" ") & ~spaces_only, F.lit(False)).alias("_lead"),
        F.coalesce(line.contains("  ") & ~spaces_only, F.lit(False)).alias("_double"),
        F.coalesce(line.endswith(" ") & ~spaces_only, F.lit(False)).alias("_trail"),
        F.coalesce(line.rlike("[^ ][\\t\\n\\r\\u00a0]|[\\t\\n\\r\\u00a0][^ ]"), F.lit(False)).alias("_inner_ws"),
        F.coalesce(F.size(F.filter(toks, lambda w: w == F.lit(""))), F.lit(0)).alias("_empty_tokens"),
    ).distinct()
    return flags.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("_null").alias("null_values"),
        F.count_if("_empty").alias("empty_values"),
        F.count_if("_spaces").alias("only_spaces"),
        F.count_if("_lead").alias("leading_space"),
        F.count_if("_double").alias("repeated_spaces"),
        F.count_if("_trail").alias("trailing_space"),
        F.count_if("_inner_ws").alias("other_whitespace_in_token"),
        F.sum("_empty_tokens").cast("long").alias("empty_tokens"),
    )
