"""Stateful streaming variants: running totals and record de-duplication.

Both keep their state in the query's checkpoint (Spark's state store), so a restart
continues where the last committed batch left off. The ids of all records seen would
outgrow the memory of the executors, so the state store is RocksDB, which works on disk.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logtally.operators.messages import lines, tokens
from logtally.schema import MESSAGE_ID, MESSAGE_SCHEMA
from logtally.sinks.tables import read_written, session_setting, write_batch_partition
from logtally.sources.subscription import select_topics

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType(), True),
        T.StructField("total", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_state_on_disk(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a stream whose state is kept by RocksDB, unless the session names a state store.

    A checkpoint that began with another state store goes on with that one.
    """
    with session_setting(spark, STATE_STORE, spark.conf.get(STATE_STORE, None) or ROCKSDB):
        return writer.start()


def dedup_stream(stream: DataFrame) -> DataFrame:
    """Drop re-delivered copies of a record, however far apart they arrive.

    The ids of records seen are state in the checkpoint; producer retries sit at other
    offsets and are kept.
    """
    return stream.dropDuplicates(MESSAGE_ID)


def start_dedup(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, interval: str = "60 seconds"
) -> StreamingQuery:
    """Write the de-duplicated stream to a Parquet sink (exactly once with the checkpoint)."""
    w = dedup_stream(stream).writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return start_with_state_on_disk(w, stream.sparkSession)


def running_totals(stream: DataFrame, topics: str | Iterable[str] | None = None) -> DataFrame:
    """Word totals over everything the stream has delivered, each record counted once."""
    if topics is not None:
        stream = select_topics(stream, topics)
    recs = dedup_stream(stream.select(*MESSAGE_ID, "value"))
    return tokens(lines(recs)).groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def start_running_totals(
    stream: DataFrame,
    changes_dir: str,
    checkpoint_dir: str,
    topics: str | Iterable[str] | None = None,
    available_now: bool = False,
    interval: str = "60 seconds",
    max_files: int = 10,
) -> StreamingQuery:
    """Emit the totals of the words each batch changed, as rows of a change table
    partitioned by ``batch_id``. A rerun batch replaces its own partition."""

    def each(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("word", "total", F.lit(batch_id).cast("long").alias("batch_id"))
        write_batch_partition(changed, changes_dir, ["batch_id"], max_files, ["word"])

    w = (
        running_totals(stream, topics)
        .writeStream.outputMode("update")
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint_dir)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return start_with_state_on_disk(w, stream.sparkSession)


def latest_totals(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Current total per word: its row from the latest batch that changed it."""
    changes = read_written(spark, changes_dir, TOTALS_SCHEMA)
    return changes.groupBy("word").agg(F.max_by("total", "batch_id").alias("total"))


def stream_archive(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", str(files_per_batch)).parquet(landing_dir)
