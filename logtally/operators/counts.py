"""Word counts in the job's result schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_words(words: DataFrame, by: Sequence[str] = (), wide: bool = False) -> DataFrame:
    """Occurrences of each word, per group of ``by``.

    The count is taken in 64 bits. By default it is cast to the job's 32-bit ``count``
    column; with ANSI mode on, a count past 2^31 - 1 raises instead of wrapping. With
    ``wide`` it stays 64-bit. Partial aggregation before the shuffle absorbs hot words.
    """
    n = F.count(F.lit(1))
    return words.groupBy(*by, "word").agg((n if wide else n.cast("int")).alias("count"))
