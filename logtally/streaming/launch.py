"""Start configured word-count jobs as long-running streams.

This is a job's whole start-up: settings in, a running query out. On a fresh checkpoint
the source starts at the positions restored from the offset ledger (unknown partitions at
the earliest offset); once a checkpoint exists it alone decides where reading resumes.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.config import JobSettings, load_job_settings
from logtally.plans.recovery import restored_positions
from logtally.plans.settings import validate_settings
from logtally.schema import PARTITION_ID
from logtally.session import new_work_dir
from logtally.sources.archive import read_job_settings, stream_archive_table
from logtally.sources.kafka import EARLIEST, source_options, starting_offsets_for, topic_partitions
from logtally.streaming.wordcount import WordCountStream

log = logging.getLogger(__name__)

#: The table that a job appends to in its database.
RESULT_TABLE = "test_wc"
#: Opens the stream of a job's topics, given the session, its settings and its ledger's folder.
OpenStream = Callable[[SparkSession, JobSettings, str], DataFrame]


def launch_options(
    spark: SparkSession,
    settings: JobSettings,
    ledger_dir: str,
    partitions: DataFrame | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Kafka source options for starting ``settings``' job.

    With a ledger, ``startingOffsets`` names every partition of
    ``partitions`` (``topic, partition``; default: the partitions the ledger knows) of
    the subscribed topics, at its restored position or at the earliest offset. It is
    given on every start: the source ignores it once its checkpoint has offsets, and a
    first start that failed is repeated from the same place.
    """
    starting = None
    pos = restored_positions(spark, ledger_dir)
    known = pos.select(*PARTITION_ID) if partitions is None else partitions.select(*PARTITION_ID).distinct()
    known = known.where(F.col("topic").isin(list(settings.topics)))
    starts = known.join(pos.select(*PARTITION_ID, "next_offset"), PARTITION_ID, "left").select(
        *PARTITION_ID, F.coalesce("next_offset", F.lit(EARLIEST).cast("long")).alias("start_offset")
    )
    if not starts.isEmpty():
        starting = starting_offsets_for(starts)
    return source_options(settings.brokers, settings.topics, starting=starting, max_offsets_per_trigger=max_offsets_per_trigger)


def open_kafka(spark: SparkSession, settings: JobSettings, ledger_dir: str) -> DataFrame:
    """A job's topics in Kafka, all partitions named that the brokers have now.

    Kafka refuses a start that leaves out a partition, such as one added since the last
    commit. Topics are given as a pattern, so one that the brokers lack adds nothing until
    it is created; by name it would stop the job.
    """
    options = launch_options(spark, settings, ledger_dir, topic_partitions(spark, settings.brokers, settings.topics))
    options["subscribePattern"] = "|".join(map(re.escape, options.pop("subscribe").split(",")))
    return spark.readStream.format("kafka").options(**options).load()


def launch(
    spark: SparkSession, settings: JobSettings, root: str, open_stream: OpenStream = open_kafka, available_now: bool = False, dedup: bool = False
) -> tuple[WordCountStream, StreamingQuery]:
    """Start a job. Its counts go to ``test_wc`` in its database; data files, ledger and checkpoint live under ``root``.

    Kafka delivers each offset of a partition once per run, so no record dedup state is
    kept unless ``dedup`` asks for it. The query runs until stopped or failed, with
    ``available_now`` until it has read what is there; starting it again on the same
    ``root`` resumes after the last committed batch.
    """
    job = WordCountStream(
        table_dir=None,
        table_name=f"`{settings.database}`.`{RESULT_TABLE}`",
        staging_dir=f"{root}/word_counts",
        ledger_dir=f"{root}/offset_ledger",
        checkpoint_dir=f"{root}/checkpoint",
        max_files=settings.max_files,
        interval=settings.interval,
        dedup=dedup,
    )
    return job, job.start(open_stream(spark, settings, job.ledger_dir), settings.topics, available_now, query_name=settings.job_name)


@dataclass
class Jobs:
    """The jobs of a settings table: those that were started, and why others don't run."""

    started: dict[str, tuple[JobSettings, WordCountStream, StreamingQuery]] = field(default_factory=dict)
    refused: dict[str, str] = field(default_factory=dict)

    def wait(self) -> None:
        """Wait until every job has ended. What failed is in ``refused`` then; it stops no other job."""
        for name, (_, _, query) in self.started.items():
            try:
                query.awaitTermination()
            except Exception as exc:
                self._refuse(name, exc)

    def _refuse(self, name: str, reason: object) -> None:
        self.refused[name] = str(reason)
        log.error("job %s does not run: %s", name, reason)

    def word_totals(self, spark: SparkSession) -> DataFrame | None:
        """What each job has written, read back from its database; None if no job was started."""
        totals = [
            job.read_committed(spark).groupBy("word").agg(F.sum("count").alias("count"))
            .select(F.lit(name).alias("job_name"), F.lit(settings.database).alias("database"), "word", "count")
            for name, (settings, job, _) in self.started.items()
        ]
        return reduce(DataFrame.unionByName, totals) if totals else None


def launch_all(
    spark: SparkSession, settings: DataFrame, root: str, open_stream: OpenStream = open_kafka, available_now: bool = False, dedup: bool = False
) -> Jobs:
    """Start every valid job of a raw settings table, each on its own folder under ``root``.

    A job that is not valid or can't start is reported with its reason and stops no other.
    """
    jobs = Jobs()
    for row in validate_settings(settings).orderBy("job_name").collect():
        if not row.valid:
            jobs._refuse(row.job_name, row.reason)
            continue
        try:
            job = load_job_settings(settings, row.job_name)
            jobs.started[row.job_name] = (job, *launch(spark, job, f"{root}/job-{quote(row.job_name, safe='')}", open_stream, available_now, dedup))
        except Exception as exc:
            jobs._refuse(row.job_name, exc)
    return jobs


def run_configured_jobs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run every valid job of the settings table over the archived log, and read back what each wrote to its database."""

    def archive(spark: SparkSession, settings: JobSettings, ledger_dir: str) -> DataFrame:
        return stream_archive_table(spark, tables_dir)

    jobs = launch_all(spark, read_job_settings(spark, tables_dir), root or new_work_dir(spark, "jobs"), archive, available_now=True, dedup=True)
    jobs.wait()
    failed = jobs.refused.keys() & jobs.started.keys()
    if failed:
        raise RuntimeError(f"jobs failed: { {name: jobs.refused[name] for name in failed} }")
    totals = jobs.word_totals(spark)
    return spark.createDataFrame([], "job_name string, database string, word string, count bigint") if totals is None else totals
