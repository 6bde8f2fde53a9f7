"""The streaming word-count job.

Each micro-batch of the message stream is counted on its own, never cumulatively.
Per batch, in this order:

1. the batch's distinct records are tokenized and counted (one Catalyst plan);
2. when the batch has tokens, its counts replace partition ``(run_id, batch_id)`` of the
   result table, in at most ``max_files`` files; a batch without tokens writes no file;
3. the batch's offset ranges, computed from its own records, replace the same partition
   of the ledger table, after the data;
4. a repeatable preview of the batch's most frequent words is printed and logged.

Spark commits the batch to the checkpoint only after the callback returns, so a batch
interrupted anywhere above is run again on restart and replaces its own partitions:
the table ends as an uninterrupted run would leave it. ``run_id`` is fixed per
checkpoint, because batch numbers restart at 0 with a new checkpoint.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtally.operators.counts import count_words
from logtally.operators.ledger import ranges_of_batches
from logtally.operators.messages import lines, tokens
from logtally.schema import MESSAGE_ID
from logtally.sinks.offsets import commit_ranges, last_batches, read_ranges
from logtally.sinks.tables import (
    ensure_partitioned_table,
    file_stats,
    insert_batch_partition,
    read_written,
    write_batch_partition,
)
from logtally.sources.subscription import parse_topics, select_topics
from logtally.streaming.stateful import start_with_state_on_disk

log = logging.getLogger(__name__)

#: Batches whose previews are kept for callers. All are shown.
KEPT_PREVIEWS = 100

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType(), True),
        T.StructField("count", T.IntegerType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)


REPORT_SCHEMA = (
    "messages bigint, tokens bigint, rows_written bigint, "
    "ranges array<struct<topic:string,partition:int,from_offset:bigint,until_offset:bigint>>, run_id string, batch_id bigint"
)


def _read_run_id(spark: SparkSession, checkpoint_dir: str) -> str | None:
    marker = f"{checkpoint_dir.rstrip('/')}/_run_id"
    try:
        row = spark.read.text(marker).first()
    except Exception as exc:  # the marker does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return None
    return row.value.strip() if row is not None and row.value.strip() else None


def has_run(spark: SparkSession, checkpoint_dir: str) -> bool:
    """True when a run of the job already started on ``checkpoint_dir``."""
    return _read_run_id(spark, checkpoint_dir) is not None


def run_id_for(spark: SparkSession, checkpoint_dir: str, start: DataFrame | None = None) -> str:
    """The run identifier kept beside the checkpoint; created with a new checkpoint.

    A new run first saves the positions ``start``, so that every later start of the
    checkpoint skips the same records.
    """
    existing = _read_run_id(spark, checkpoint_dir)
    if existing:
        return existing
    marker = f"{checkpoint_dir.rstrip('/')}/_run_id"
    rid = f"run-{uuid.uuid4().hex[:8]}"
    if start is not None:
        start.write.parquet(_start_dir(checkpoint_dir, rid))
    spark.createDataFrame([(rid,)], "value string").coalesce(1).write.mode("append").text(marker)  # a stopped write may have left the folder
    return rid


def _start_dir(checkpoint_dir: str, run_id: str) -> str:
    return f"{checkpoint_dir.rstrip('/')}/_start-{run_id}"


@dataclass
class WordCountStream:
    """Configuration and batch logic of the streaming word count.

    ``table_dir`` and ``ledger_dir`` are Parquet tables partitioned by
    ``(run_id, batch_id)``. With ``table_name`` (``database.table``) the counts go into
    that catalog table, created over ``table_dir`` if absent, by SQL over the batch's
    temporary view; with ``staging_dir`` their files are written there, never in the
    table's folder, and jobs can share the table.
    With ``resume_from_ledger``, a fresh checkpoint reads only records at or after each
    partition's committed position in the ledger, so a run that lost its checkpoint
    does not count what earlier runs committed.
    With ``report_dir`` every batch leaves a row there about what it read and wrote.
    ``after_data_write`` is called with the batch id between the data
    write and the ledger write (for metrics, or to test recovery).
    """

    table_dir: str | None
    ledger_dir: str
    checkpoint_dir: str
    max_files: int = 10
    interval: str = "60 seconds"
    preview_rows: int = 10
    dedup: bool = True
    after_data_write: Callable[[int], None] | None = None
    show_preview: bool = True
    table_name: str | None = None
    staging_dir: str | None = None
    resume_from_ledger: bool = False
    report_dir: str | None = None
    previews: dict = field(default_factory=dict)

    def prepare(self, stream: DataFrame, topics: str | Iterable[str] | None = None) -> DataFrame:
        """Subscribe and, for sources that may deliver a record twice (replayed archive
        files), drop repeats with the record id kept in the checkpoint's state store."""
        if topics is not None:
            stream = select_topics(stream, topics)
        stream = stream.select("topic", "partition", "offset", "value")
        return stream.dropDuplicates(MESSAGE_ID) if self.dedup else stream

    def process_batch(self, batch: DataFrame, batch_id: int, run_id: str) -> None:
        batch = batch.persist()
        try:
            counts = count_words(tokens(lines(batch))).select(
                "word", "count", F.lit(run_id).alias("run_id"), F.lit(batch_id).cast("long").alias("batch_id")
            ).persist()
            try:
                if self.table_name:
                    insert_batch_partition(
                        counts, self.table_name, run_id, batch_id, self.max_files, staging_dir=self.staging_dir
                    )
                else:
                    write_batch_partition(counts, self.table_dir, ["run_id", "batch_id"], self.max_files, ["word"])
                if self.after_data_write is not None:
                    self.after_data_write(batch_id)
                read = ranges_of_batches(batch).persist()
                ranges = read.select(
                    F.lit(run_id).alias("run_id"),
                    F.lit(batch_id).cast("long").alias("batch_id"),
                    "topic",
                    "partition",
                    "from_offset",
                    "until_offset",
                    F.current_timestamp().alias("committed_at"),
                )
                commit_ranges(ranges, self.ledger_dir)
                if self.report_dir:
                    self._report(read, counts, batch_id, run_id)
                read.unpersist()
                if self.preview_rows:
                    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(self.preview_rows).collect()
                    self.previews[batch_id] = [(r.word, r["count"]) for r in top]
                    self.previews.pop(batch_id - KEPT_PREVIEWS, None)
                    log.info("batch %s preview: %s", batch_id, self.previews[batch_id])
                    if self.show_preview:
                        print(format_preview(batch_id, self.previews[batch_id]))
            finally:
                counts.unpersist()
        finally:
            batch.unpersist()

    def _report(self, read: DataFrame, counts: DataFrame, batch_id: int, run_id: str) -> None:
        """Write a batch's row of the report from what the batch holds in memory anyway."""
        tokens_read, rows = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
        report = read.agg(
            F.sum("messages").alias("messages"),
            F.lit(tokens_read).cast("long").alias("tokens"),
            F.lit(rows).cast("long").alias("rows_written"),
            F.sort_array(F.collect_list(F.struct("topic", "partition", "from_offset", "until_offset"))).alias("ranges"),
        ).where("messages > 0")
        report = report.withColumn("run_id", F.lit(run_id)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_batch_partition(report, self.report_dir, ["run_id", "batch_id"], 1)

    def start(
        self,
        stream: DataFrame,
        topics: str | Iterable[str] | None = None,
        available_now: bool = False,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start the query; it resumes from ``checkpoint_dir`` when one exists."""
        spark = stream.sparkSession
        if topics is not None:
            topics = parse_topics(topics)  # a blank subscription stops here, before any write
        start = None
        if self.resume_from_ledger and not has_run(spark, self.checkpoint_dir):
            from logtally.plans.recovery import restored_positions

            start = restored_positions(spark, self.ledger_dir)
        run_id = run_id_for(spark, self.checkpoint_dir, start)
        if self.resume_from_ledger:
            stream = self._after_committed(spark, stream, run_id)
        if self.table_name:
            ensure_partitioned_table(spark, self.table_name, self.table_dir)

        def each(batch: DataFrame, batch_id: int) -> None:
            self.process_batch(batch, batch_id, run_id)

        writer = self.prepare(stream, topics).writeStream.foreachBatch(each).option("checkpointLocation", self.checkpoint_dir)
        if query_name:
            writer = writer.queryName(query_name)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=self.interval)
        return start_with_state_on_disk(writer, spark)

    def _after_committed(self, spark: SparkSession, stream: DataFrame, run_id: str) -> DataFrame:
        """The records that no earlier run had committed when this run first started."""
        from logtally.plans.ledger import unread_after

        try:
            pos = spark.read.parquet(_start_dir(self.checkpoint_dir, run_id))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return stream  # the run began without positions
        return unread_after(stream, pos)

    def read_table(self, spark: SparkSession) -> DataFrame:
        if self.table_name:
            return spark.table(self.table_name).select(*RESULT_SCHEMA.fieldNames())
        return read_written(spark, self.table_dir, RESULT_SCHEMA)

    def read_committed(self, spark: SparkSession) -> DataFrame:
        """The result rows of this job's committed batches.

        A batch without ledger rows is left out: its run stopped between the two writes,
        and another run counts its messages again. So are other jobs' rows in a shared table.
        """
        last = last_batches(self.read_ledger(spark))
        return self.read_table(spark).join(last, "run_id").where("batch_id <= last_batch").drop("last_batch")

    def read_ledger(self, spark: SparkSession) -> DataFrame:
        return read_ranges(spark, self.ledger_dir)

    def read_report(self, spark: SparkSession) -> DataFrame:
        """What each batch read and wrote, as soon as it has ended: messages, their tokens, result rows and offset ranges."""
        return read_written(spark, self.report_dir, REPORT_SCHEMA)

    def output_stats(self, spark: SparkSession) -> DataFrame:
        """Rows and data files of every batch in the result table (the small-file cap)."""
        written = spark.table(self.table_name) if self.table_name else read_written(spark, self.table_dir, RESULT_SCHEMA)
        return file_stats(written, ["run_id", "batch_id"])


def format_preview(batch_id: int, rows: list[tuple[str, int]]) -> str:
    """The batch preview as a small text table: batch header, then word and count."""
    lines_out = [f"batch {batch_id}"]
    lines_out += [f"  {word!r:<40} {count:>10}" for word, count in rows]
    return "\n".join(lines_out)


def replay_archive(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    topics: str | Iterable[str] | None = None,
    files_per_batch: int = 1,
    max_files: int = 10,
    after_data_write: Callable[[int], None] | None = None,
    report: bool = False,
) -> WordCountStream:
    """Run the job over the Parquet files in ``landing_dir`` until all are consumed.

    Each batch takes ``files_per_batch`` new files. The result table, the ledger and the
    checkpoint live under ``work_dir``; calling this again with the same ``work_dir``
    resumes from the checkpoint and reads only files not yet committed.
    """
    from logtally.sources.archive import stream_messages

    job = WordCountStream(
        table_dir=f"{work_dir}/word_counts",
        ledger_dir=f"{work_dir}/offset_ledger",
        checkpoint_dir=f"{work_dir}/checkpoint",
        max_files=max_files,
        after_data_write=after_data_write,
        report_dir=f"{work_dir}/report" if report else None,
    )
    query = job.start(stream_messages(spark, landing_dir, files_per_batch), topics, available_now=True)
    query.awaitTermination()
    return job
