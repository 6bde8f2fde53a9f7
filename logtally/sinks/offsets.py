"""The offset ledger of a running job, and its upkeep.

A job adds one small folder per batch, so after a year a restart would list half a
million of them. ``compact_ledger`` merges the ranges of all batches into a few rows for
each run and partition, while the job goes on committing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.ledger import compact
from logtally.operators.ranges import union_islands
from logtally.schema import LEDGER_SCHEMA, PARTITION_ID
from logtally.sinks.tables import read_written, write_batch_partition
from logtally.sinks.versions import Version, added_dir, current_version, switch_version


def commit_ranges(ranges: DataFrame, ledger_dir: str) -> None:
    """Add one batch's ranges to the ledger, in place of what an earlier try left.

    If a compaction ends meanwhile, they are added to the new version as well; readers
    take a batch once.
    """
    spark, added = ranges.sparkSession, None
    while (now := current_version(spark, ledger_dir).number) != added:
        write_batch_partition(ranges, added_dir(ledger_dir, now), ["run_id", "batch_id"], 1, ["topic"])
        added = now


def read_ranges(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """All committed ranges. Those of compacted batches are merged; each names its run's last batch in it.

    An absent ledger has none.
    """
    version = current_version(spark, ledger_dir)
    added = read_written(spark, added_dir(ledger_dir, version.number), LEDGER_SCHEMA)
    if not version.base:
        return added
    base = read_written(spark, version.base, LEDGER_SCHEMA)
    added = compact(added.unionByName(read_written(spark, added_dir(ledger_dir, version.number - 1), LEDGER_SCHEMA)))
    # A run commits its batches in order, so those up to its last compacted one are in the base.
    done = last_batches(base).withColumnRenamed("last_batch", "done")
    new = added.join(done, "run_id", "left").where(F.col("done").isNull() | (F.col("batch_id") > F.col("done")))
    return base.unionByName(new.select(*base.columns))


def last_batches(ledger: DataFrame) -> DataFrame:
    """The last committed batch of each run."""
    return ledger.groupBy("run_id").agg(F.max("batch_id").alias("last_batch"))


def merged_ranges(ledger: DataFrame) -> DataFrame:
    """The ranges of each run and partition without the borders between batches.

    Gaps stay, and so do ranges that two runs read. Every row names the partition's last
    batch and commit.
    """
    keys = ["run_id", *PARTITION_ID]
    latest = ledger.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"), F.max("committed_at").alias("committed_at"))
    return union_islands(ledger, keys=keys).join(latest, keys).select(*LEDGER_SCHEMA.fieldNames())


def compact_ledger(spark: SparkSession, ledger_dir: str, before_switch: Callable[[], None] | None = None) -> bool:
    """Merge the ledger's ranges while jobs go on committing. Run one compaction at a time.

    Restarts read the old ledger until the new one is complete. Files of old versions
    stay for readers that still use them; later versions never list them.
    ``before_switch`` is called when everything but the switch is done. Returns False if
    there was nothing to compact.
    """
    version, ledger = current_version(spark, ledger_dir), read_ranges(spark, ledger_dir)
    if ledger.isEmpty():
        return False
    base = f"{ledger_dir}.base-{uuid.uuid4().hex[:12]}"
    merged_ranges(ledger).coalesce(1).write.parquet(base)
    if before_switch is not None:
        before_switch()
    switch_version(spark, ledger_dir, Version(version.number + 1, base))
    return True
