"""Restarts without a checkpoint: resume from the ledger, and rate-limited catch-up.

Both jobs write their counts first and their ledger rows after, so a crash between
the two leaves data that the next run replaces, never a position that skips data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.counts import count_words
from logtally.operators.ledger import positions, ranges_of_batches
from logtally.operators.messages import distinct_messages, lines, tokens
from logtally.operators.sizing import fits_broadcast, shuffle_partitions
from logtally.plans.ledger import unread_after
from logtally.schema import LEDGER_SCHEMA, MESSAGE_ID, PARTITION_ID
from logtally.session import new_work_dir
from logtally.sinks.offsets import commit_ranges, read_ranges
from logtally.sinks.tables import read_written, session_setting, write_batch_partition, write_capped
from logtally.sources.archive import read_messages, table_path


class LedgerUnreadable(RuntimeError):
    """The ledger exists but cannot be read; resuming would risk skipping data."""


def restored_positions(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Positions from the ledger at ``ledger_path``, checked eagerly.

    An absent ledger is a cold start (no positions). A ledger that exists but cannot be
    read raises ``LedgerUnreadable`` instead of silently starting over.
    """
    try:
        pos = positions(read_ranges(spark, ledger_path))
        pos.count()
        return pos
    except Exception as exc:
        raise LedgerUnreadable(str(exc)) from exc


def _ledger_rows(recs: DataFrame, run_id: str) -> DataFrame:
    per = recs.groupBy("batch_id", *PARTITION_ID).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    )
    return per.select(
        F.lit(run_id).alias("run_id"), "batch_id", *PARTITION_ID, "from_offset", "until_offset",
        F.current_timestamp().alias("committed_at"),
    )


def _run_from(pos: DataFrame) -> str:
    """A run id that stays the same until the positions change."""
    mixed = pos.agg(F.bit_xor(F.xxhash64(*PARTITION_ID, "next_offset"))).first()[0] or 0
    return f"resume-{mixed % 2**64:016x}"


def resume_word_count_job(
    spark: SparkSession,
    messages: DataFrame,
    ledger_path: str,
    table_dir: str,
    ledger_out: str | None = None,
    max_files: int = 10,
    run_id: str | None = None,
) -> DataFrame:
    """Count, as one batch, the records after the last committed position of each
    partition, append the counts to ``table_dir``, then the ranges read to the ledger.

    ``ledger_out`` defaults to ``ledger_path`` and is partitioned by run and batch, like
    the ledger of ``WordCountStream``. The run's id follows from the positions it starts
    at: a run repeated after a crash between the two writes replaces its own counts.
    Records below a position are never counted, even when a gap left them unread.
    """
    pos = restored_positions(spark, ledger_path)
    rid = run_id or _run_from(pos)
    # The unread tail is scanned twice rather than cached: once with values for the
    # counts, once with record ids only for the ranges read (minimum and maximum need no
    # dedup).
    recs = unread_after(distinct_messages(messages, ["value"]), pos)
    counts = count_words(tokens(lines(recs))).select(
        "word", "count", F.lit(rid).alias("run_id"), F.lit(0).cast("long").alias("batch_id")
    )
    write_batch_partition(counts, table_dir, ["run_id", "batch_id"], max_files, ["word"])
    read = unread_after(messages.select(*MESSAGE_ID), pos)
    ranges = ranges_of_batches(read).select(
        F.lit(rid).alias("run_id"), F.lit(0).cast("long").alias("batch_id"), *PARTITION_ID,
        "from_offset", "until_offset", F.current_timestamp().alias("committed_at"),
    )
    commit_ranges(ranges, ledger_out or ledger_path)
    back = read_written(spark, table_dir, "word string, count int, run_id string, batch_id bigint")
    return back.where(F.col("run_id") == rid).select("word", "count")


def resume_word_count(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Resume from the deployment's ledger; the counts and new ledger rows go to ``work_dir``."""
    out = work_dir or new_work_dir(spark, "resume_word_count")
    return resume_word_count_job(
        spark,
        read_messages(spark, tables_dir),
        table_path(tables_dir, "offset_ledger"),
        f"{out}/word_counts",
        ledger_out=f"{out}/offset_ledger",
    )


BACKLOG_SCHEMA = "topic string, partition int, start bigint, last bigint"


def backlog(messages: DataFrame, pos: DataFrame) -> DataFrame:
    """What each partition has to catch up: offsets from ``start`` to ``last``.

    A partition starts at its restored position, or at its first record when the ledger
    lacks it. Partitions without unread records have no row.
    """
    span = messages.groupBy(*PARTITION_ID).agg(F.min("offset").alias("_first"), F.max("offset").alias("last"))
    return span.join(pos.select(*PARTITION_ID, "next_offset"), PARTITION_ID, "left").select(
        *PARTITION_ID, F.coalesce("next_offset", "_first").alias("start"), "last"
    ).where("start <= last")


def backfill_job(
    spark: SparkSession,
    messages: DataFrame,
    ledger_path: str,
    work_dir: str,
    max_offsets: int = 1000,
    batches_per_job: int = 256,
    max_files: int = 10,
    run_id: str = "backfill",
    after_data_write: Callable[[int], None] | None = None,
) -> DataFrame:
    """Catch up the backlog after the ledger's positions in rate-limited batches.

    Batch ``k`` holds offsets ``[start + k*max_offsets, start + (k+1)*max_offsets)`` of
    each partition; skipped offsets use up room. The offsets to catch up are saved once
    under ``work_dir``, in one file, which is there as a whole or not at all. Groups of
    ``batches_per_job`` batches are then read from ``messages`` by offset: their counts
    replace partitions ``batch_id`` of the result table, after which their ledger rows
    are appended. A restart with the same ``work_dir`` continues after the last batch
    whose ledger rows were committed. ``after_data_write`` is called with a group's first
    batch between its two writes. Returns ``batch_id, word, count``.
    """
    plan_dir, table_dir, ledger_out = f"{work_dir}/backlog", f"{work_dir}/word_counts", f"{work_dir}/offset_ledger"
    plan = read_written(spark, plan_dir, BACKLOG_SCHEMA)
    if plan.isEmpty():
        write_capped(backlog(messages, restored_positions(spark, ledger_path)).coalesce(1), plan_dir, 1, mode="append")
        plan = read_written(spark, plan_dir, BACKLOG_SCHEMA)
    first, final, batches, size = plan.agg(
        F.min("start"), F.max("start"), F.max(F.expr(f"(last - start) div {int(max_offsets)}")) + 1, F.sum(F.expr("last - start + 1"))
    ).first()
    partitions = str(shuffle_partitions(spark, size or 0))
    committed = read_written(spark, ledger_out, LEDGER_SCHEMA).where(F.col("run_id") == run_id)
    done = committed.select(F.max("batch_id")).first()[0]
    parts = F.broadcast(plan) if fits_broadcast(plan) else plan
    number = F.expr(f"(`offset` - start) div {int(max_offsets)}")

    for lo in range(0 if done is None else done + 1, batches or 0, batches_per_job):
        hi = min(lo + batches_per_job, batches)
        # The bounds over all partitions reach the scan; the join then sets each partition's own.
        near = messages.where((F.col("offset") >= first + lo * max_offsets) & (F.col("offset") < final + hi * max_offsets))
        wave = near.join(parts, PARTITION_ID).where("`offset` BETWEEN start AND last").withColumn("batch_id", number)
        wave = wave.where((F.col("batch_id") >= lo) & (F.col("batch_id") < hi))
        values = distinct_messages(wave, ["batch_id", "value"])
        counts = count_words(tokens(lines(values, keep=["batch_id"]), keep=["batch_id"]), by=["batch_id"])
        # More topic partitions make a group of batches larger, which must not make its tasks larger.
        with session_setting(spark, "spark.sql.shuffle.partitions", partitions):
            write_capped(counts, table_dir, max_files, hash_cols=["word"], partition_by=["batch_id"], mode="overwrite")
        if after_data_write is not None:
            after_data_write(lo)
        write_capped(_ledger_rows(wave, run_id), ledger_out, 1, hash_cols=["topic"], mode="append")
    return read_written(spark, table_dir, "word string, count int, batch_id bigint").select("batch_id", "word", "count")


def rate_limited_backfill(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_offsets: int = 1000
) -> DataFrame:
    """Backfill from the deployment's ledger positions, 1000 offsets per partition per batch."""
    out = work_dir or new_work_dir(spark, "rate_limited_backfill")
    return backfill_job(spark, read_messages(spark, tables_dir), table_path(tables_dir, "offset_ledger"), out, max_offsets)
