"""Offset-ledger operators: positions, compaction and batch ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.ranges import union_islands
from logtally.schema import PARTITION_ID

BATCH_ID = ["run_id", "batch_id"]


def positions(ledger: DataFrame) -> DataFrame:
    """Next offset to read per (topic, partition): the largest committed end.

    The run and batch that committed it come from the same row; among rows holding the
    maximum, the latest ``committed_at`` wins, then the greatest ``batch_id``. One
    aggregate of a struct picks the row, so repeated rows change nothing.
    """
    best = F.max(F.struct("until_offset", "committed_at", "batch_id", "run_id"))
    return ledger.groupBy(*PARTITION_ID).agg(best.alias("_b")).select(
        *PARTITION_ID,
        F.col("_b.until_offset").alias("next_offset"),
        F.col("_b.run_id").alias("last_run_id"),
        F.col("_b.batch_id").alias("last_batch_id"),
    )


def covered_span(ledger: DataFrame) -> DataFrame:
    """The first offset that the ledger covers of each partition, and the next one to read."""
    return ledger.groupBy(*PARTITION_ID).agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("next_offset"))


def compact(ledger: DataFrame) -> DataFrame:
    """One row per (run_id, batch_id, topic, partition): the latest commit, then the
    largest ``until_offset``, then the smallest ``from_offset``."""
    keys = [*BATCH_ID, *PARTITION_ID]
    pick = F.max(F.struct("committed_at", "until_offset", (-F.col("from_offset")).alias("_neg_from"), "from_offset"))
    return ledger.groupBy(*keys).agg(pick.alias("_b")).select(
        *keys,
        F.col("_b.from_offset").alias("from_offset"),
        F.col("_b.until_offset").alias("until_offset"),
        F.col("_b.committed_at").alias("committed_at"),
    )


def batch_ranges(ledger: DataFrame) -> DataFrame:
    """The ranges of each batch merged per partition, so that a batch holds every offset
    at most once even when its rows repeat or overlap."""
    ranges = ledger.select(*BATCH_ID, *PARTITION_ID, "from_offset", "until_offset").distinct()
    return union_islands(ranges, keys=[*BATCH_ID, *PARTITION_ID])


def ranges_of_batches(messages: DataFrame) -> DataFrame:
    """Ledger rows of a batch: per partition, the first offset read and the offset after
    the last, and how many records were read. Computed from the batch's own records, never from shared state."""
    return messages.groupBy(*PARTITION_ID).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"), F.count(F.lit(1)).alias("messages")
    )
