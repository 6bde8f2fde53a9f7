"""Top-k rankings with repeatable tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= k`` over a window lets Spark insert a group limit on the map side
    of the shuffle, so each task ships at most ``k`` rows per group and a hot group is
    never gathered whole into one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered from 1 (a distributed take-ordered)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def by_count() -> list[Column]:
    """Count descending, then word ascending in code-point order (UTF-8 byte order)."""
    return [F.desc("count"), F.asc("word")]
