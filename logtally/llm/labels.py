"""Samples of labelled texts that models are trained on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, dict[int, int]]:
    """Texts labelled 0 or 1 as ``(label, text)``, and how many labels there are of each.

    At most ``limit`` ids of each label are taken, by a hash of the id, so the sample and
    what is broadcast to find its texts have a fixed bound. Null ids, labels and texts
    are ignored; of several labels of one id the higher counts.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("label"))
    total = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("_id"), "_id").limit(limit) for k in (0, 1)]
    ids = F.broadcast(reduce(DataFrame.unionByName, chosen))
    texts = docs.join(ids, F.col(id_col) == F.col("_id")).where(F.col(text_col).isNotNull())
    return texts.select("label", F.col(text_col).alias("text")), total
