"""Offset-range operators: which records lie in which committed ranges.

A range join of records (points) against ledger ranges cannot use an equi-join on
(topic, partition) alone: one partition may hold a third of the log, and every pair of
its records and ranges would be compared in one task. Instead the offsets of each
partition are cut into buckets whose width is the median length of that partition's
ranges. A range is expanded into the buckets it touches, a record falls in exactly
one bucket, and the equi-join runs on (topic, partition, bucket) with the range test as
a residual condition. A bucket holds at most ``width`` records (offsets are unique) and
typically two or three ranges, so work stays linear and evenly spread.

Ranges are first clipped to the offsets the log actually holds, so ranges far below the
retained log, or one huge backlog range, do not expand into empty buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.sizing import fits_broadcast
from logtally.schema import PARTITION_ID

MAX_BUCKET_WIDTH = 1 << 20
DEFAULT_BUCKET_WIDTH = 1 << 12


def _div(a: str, b: str):
    """Integral division of non-negative offsets (``div`` keeps 64-bit precision)."""

    def quote(x: str) -> str:
        return x if (x.startswith("(") or x.isdigit()) else f"`{x}`"

    return F.expr(f"{quote(a)} div {quote(b)}")


def _clipped_ranges(points: DataFrame, ranges: DataFrame, point: str, lo: str, hi: str, keys: Sequence[str]) -> DataFrame:
    extents = points.select(*keys, point).groupBy(*keys).agg(F.min(point).alias("_pmin"), F.max(point).alias("_pmax"))
    clipped = (
        ranges.join(extents, list(keys), "inner")
        .withColumn("_lo", F.greatest(F.col(lo), F.col("_pmin")))
        .withColumn("_hi", F.least(F.col(hi), F.col("_pmax") + 1))
        .where(F.col("_lo") < F.col("_hi"))
        .drop("_pmin", "_pmax")
    )
    width = F.least(
        F.greatest(F.percentile_approx(F.col("_hi") - F.col("_lo"), 0.5, 1000), F.lit(1)),
        F.lit(MAX_BUCKET_WIDTH),
    ).cast("long")
    widths = clipped.groupBy(*keys).agg(width.alias("_w"))
    return clipped.join(widths, list(keys), "inner")


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    how: str = "inner",
    point: str = "offset",
    lo: str = "from_offset",
    hi: str = "until_offset",
    keys: Sequence[str] = PARTITION_ID,
    bounds: DataFrame | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Join each point to every range of the same ``keys`` with ``lo <= point < hi``.

    ``how`` is ``inner`` (one row per point and matching range, with the columns of
    both), ``left_semi`` (points inside some range) or ``left_anti`` (points inside no
    range, including every point of a partition without ranges).

    ``bounds`` (``keys`` and ``point`` columns) is where the offset extents of each
    partition are taken from, by default ``points``. Extents do not change with
    repeated rows, so callers whose points come out of a dedup pass the raw scan: the
    size check then never runs the dedup shuffle a second time.

    With ``dedup`` the points are de-duplicated here, after each gets its bucket: the
    shuffle by (keys, bucket) then serves both the dedup and, when the ranges are too
    many to broadcast, the join, so the points move once.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported range join: {how}")
    keys = list(keys)
    ranged = _clipped_ranges(points if bounds is None else bounds, ranges, point, lo, hi, keys).persist()
    widths = ranged.select(*keys, "_w").distinct()
    # Partitions without ranges get a default bucket; it matches nothing, and it keeps
    # their points from piling into one null group when they are shuffled by bucket.
    located = points.join(F.broadcast(widths) if fits_broadcast(widths) else widths, keys, "left").withColumn(
        "_b", F.coalesce(_div(point, "_w"), _div(point, str(DEFAULT_BUCKET_WIDTH)))
    ).drop("_w")

    if dedup:
        located = located.repartition(*keys, "_b").distinct()

    expanded = ranged.withColumn(
        "_b", F.explode(F.sequence(_div("_lo", "_w"), _div("(`_hi` - 1)", "_w")))
    ).drop("_lo", "_hi", "_w")

    p = located.alias("_p")
    r = expanded.alias("_r")
    cond = [F.col(f"_p.{k}") == F.col(f"_r.{k}") for k in keys]
    cond += [
        F.col("_p._b") == F.col("_r._b"),
        F.col(f"_p.{point}") >= F.col(f"_r.{lo}"),
        F.col(f"_p.{point}") < F.col(f"_r.{hi}"),
    ]
    joined = p.join(r, cond, how)
    point_cols = [F.col(f"_p.{c}") for c in points.columns]
    if how != "inner":
        return joined.select(*point_cols)
    range_cols = [F.col(f"_r.{c}") for c in ranges.columns if c not in keys and c not in points.columns]
    return joined.select(*point_cols, *range_cols)


def union_islands(
    ranges: DataFrame, lo: str = "from_offset", hi: str = "until_offset", keys: Sequence[str] = PARTITION_ID
) -> DataFrame:
    """Merge ranges into maximal disjoint islands per ``keys`` (touching ranges merge).

    Classic gaps-and-islands: a range starts a new island when its start lies beyond
    the largest end seen so far. The window runs per partition over ledger rows, whose
    number grows with batches, not with the size of the log.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(F.col(lo), F.col(hi))
    seen = order.rowsBetween(Window.unboundedPreceding, -1)
    marked = ranges.select(*keys, lo, hi).withColumn("_reach", F.max(hi).over(seen)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col(lo) > F.col("_reach")), 1).otherwise(0)
    )
    numbered = marked.withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_island").agg(F.min(lo).alias(lo), F.max(hi).alias(hi)).drop("_island")


def gaps(ranges: DataFrame, lo: str = "from_offset", hi: str = "until_offset", keys: Sequence[str] = PARTITION_ID) -> DataFrame:
    """Maximal intervals ``[gap_from, gap_until)`` between the islands of the ranges."""
    keys = list(keys)
    islands = union_islands(ranges, lo, hi, keys)
    w = Window.partitionBy(*keys).orderBy(lo)
    return (
        islands.withColumn("gap_until", F.lead(lo).over(w))
        .where(F.col("gap_until").isNotNull())
        .select(*keys, F.col(hi).alias("gap_from"), "gap_until")
    )


def coverage_segments(
    ranges: DataFrame,
    owner: Sequence[str],
    lo: str = "from_offset",
    hi: str = "until_offset",
    keys: Sequence[str] = PARTITION_ID,
) -> DataFrame:
    """Maximal intervals of constant coverage, where coverage counts distinct owners.

    Ranges of one owner (for instance one batch) are merged first, so an owner covers
    an offset at most once. Each merged range adds +1 at its start and -1 at its end; a
    running sum over the sorted boundaries gives the coverage of every elementary
    interval, and neighbouring intervals of equal coverage are merged. Returns
    ``keys, seg_from, seg_until, coverage`` for coverage >= 1.
    """
    keys = list(keys)
    owner = list(owner)
    merged = union_islands(ranges, lo, hi, [*keys, *owner])
    events = merged.select(*keys, F.col(lo).alias("_at"), F.lit(1).alias("_d")).unionByName(
        merged.select(*keys, F.col(hi).alias("_at"), F.lit(-1).alias("_d"))
    )
    points = events.groupBy(*keys, "_at").agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(*keys).orderBy("_at")
    segs = (
        points.withColumn("coverage", F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_next", F.lead("_at").over(w))
        .where(F.col("_next").isNotNull() & (F.col("coverage") > 0))
        .select(*keys, F.col("_at").alias("seg_from"), F.col("_next").alias("seg_until"), "coverage")
    )
    # Merge touching segments of equal coverage into maximal runs.
    w2 = Window.partitionBy(*keys).orderBy("seg_from")
    runs = segs.withColumn(
        "_new",
        F.when(
            (F.lag("seg_until").over(w2) == F.col("seg_from")) & (F.lag("coverage").over(w2) == F.col("coverage")), 0
        ).otherwise(1),
    ).withColumn("_run", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "_run", "coverage").agg(
        F.min("seg_from").alias("seg_from"), F.max("seg_until").alias("seg_until")
    ).drop("_run")
