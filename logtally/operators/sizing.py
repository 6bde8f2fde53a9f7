"""Size checks before broadcasts and shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows a per-partition table may hold and still be broadcast: one row per topic
# partition of a subscription stays far below this.
BROADCAST_MAX_ROWS = 200_000

# Records whose values one task holds while it drops copies.
RECORDS_PER_TASK = 250_000


def shuffle_partitions(spark: SparkSession, records: int) -> int:
    """Partitions for a shuffle of so many records: the session's number, or more if tasks would grow too large."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-records // RECORDS_PER_TASK))


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` proves to hold at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap whatever the size.
    Callers cache small inputs first so that the join reuses the counted rows, and take
    a join without broadcast beyond the bound.
    """
    return df.limit(max_rows + 1).count() <= max_rows
