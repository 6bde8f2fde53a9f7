"""Per-partition sequence logic without gathering a partition into one task.

Questions such as "the previous record of this partition" or "the latest time seen
before this record" are naturally a window over (topic, partition) ordered by
offset. One partition can hold a third of the log, so such a window would sort it in a
single task. Here the offsets are cut into chunks of ``CHUNK`` consecutive offsets: a
chunk holds at most ``CHUNK`` records because offsets are unique, the window runs per
(topic, partition, chunk), and a small per-chunk summary carries the state across
chunk borders. Exact copies of a record (same topic, partition and offset) are
tolerated and dropped inside the same pass, so callers need no separate dedup shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 4096


def _chunked(df: DataFrame, chunk: int) -> DataFrame:
    # Record ids are never null. Stating it up front keeps every branch built from this
    # frame identical below its shuffle, so Spark reuses one exchange for all of them
    # instead of moving the records once per branch.
    ids = F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    chunked = df.where(ids).withColumn("_chunk", F.expr(f"`offset` div {int(chunk)}"))
    return chunked.where(F.col("_chunk").isNotNull())


def previous_in_partition(
    records: DataFrame, carry: Sequence[str], chunk: int = CHUNK, prefix: str = "prev_"
) -> DataFrame:
    """Each distinct record with ``prefix + c`` for ``offset`` and every column in ``carry``,
    taken from the record with the next lower offset present in its partition.

    The first record of a partition gets nulls. Copies of a record appear once.
    """
    carry = list(carry)
    data = _chunked(records, chunk)
    w = Window.partitionBy("topic", "partition", "_chunk").orderBy("offset")
    base = data.select(
        *data.columns,
        F.lag("offset").over(w).alias("_lag_offset"),
        F.lead("offset").over(w).alias("_lead_offset"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
    )
    kept = base.where(F.col("_lag_offset").isNull() | (F.col("_lag_offset") != F.col("offset")))

    # Last record of each chunk. The previous non-empty chunk of every chunk is found by
    # a window over chunk numbers only (a few bytes per chunk, even for a partition of
    # billions of records); its last record is then fetched by an equi-join keyed by
    # chunk, which spreads evenly, so no large value passes through a per-partition task.
    last = base.where(F.col("_lead_offset").isNull()).select(
        "topic", "partition", "_chunk", F.col("offset").alias("_c_offset"), *[F.col(c).alias(f"_c_{c}") for c in carry]
    )
    wc = Window.partitionBy("topic", "partition").orderBy("_chunk")
    prev_chunk = last.select("topic", "partition", "_chunk", F.lag("_chunk").over(wc).alias("_prev_chunk"))
    carried = prev_chunk.join(
        last.withColumnRenamed("_chunk", "_prev_chunk"), ["topic", "partition", "_prev_chunk"], "left"
    ).select(
        "topic",
        "partition",
        "_chunk",
        F.col("_c_offset").alias("_lag_offset"),
        *[F.col(f"_c_{c}").alias(f"_lag_{c}") for c in carry],
    )

    # Every kept record takes one left join against the per-chunk carry table (one row
    # per chunk): records keep the partitioning of the window, and no second branch of
    # the large data is needed. Only a chunk's first record uses the carried values.
    carried = carried.select(
        "topic", "partition", "_chunk", *[F.col(c).alias(f"_carry{c}") for c in ["_lag_offset", *[f"_lag_{x}" for x in carry]]]
    )
    joined = kept.join(carried, ["topic", "partition", "_chunk"], "left")
    head = F.col("_lag_offset").isNull()
    fixed = joined.select(
        *[c for c in data.columns if c != "_chunk"],
        F.when(head, F.col("_carry_lag_offset")).otherwise(F.col("_lag_offset")).alias(f"{prefix}offset"),
        *[F.when(head, F.col(f"_carry_lag_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}") for c in carry],
    )
    return fixed


def prior_max_in_partition(records: DataFrame, value: str, out: str, chunk: int = CHUNK) -> DataFrame:
    """Each distinct record with ``out``: the largest ``value`` among records of lower
    offset in its partition (null for the first record). Copies of a record appear once.
    """
    data = _chunked(records, chunk)
    w = Window.partitionBy("topic", "partition", "_chunk").orderBy("offset")
    base = data.select(
        *data.columns,
        F.lag("offset").over(w).alias("_lag_offset"),
        F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_in_chunk"),
    )
    kept = base.where(F.col("_lag_offset").isNull() | (F.col("_lag_offset") != F.col("offset")))

    per_chunk = records.transform(lambda d: _chunked(d, chunk)).groupBy("topic", "partition", "_chunk").agg(
        F.max(value).alias("_chunk_max")
    )
    wc = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select("topic", "partition", "_chunk", F.max("_chunk_max").over(wc).alias("_carry"))
    joined = kept.join(carried, ["topic", "partition", "_chunk"], "left")
    return joined.withColumn(out, F.greatest(F.col("_in_chunk"), F.col("_carry"))).drop(
        "_chunk", "_lag_offset", "_in_chunk", "_carry"
    )
