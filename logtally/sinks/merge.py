"""Few files for old results: appended windows are merged by hour while jobs append more.

The merged table is a list of hours with the folder that holds each hour's files. A merge
rewrites only hours that got new rows, then makes a new list current in a single step.
What was appended since the last merge lies beside it, one folder per append. A reader
takes each append from one place: the merged hours, or else where it was first written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.sinks.tables import read_written, write_capped
from logtally.sinks.versions import Version, added_dir, current_version, switch_version

#: Windows are stored under their UTC second.
STORED = "word string, count int, window_second bigint"


def _hour() -> Column:
    return (F.floor(F.col("window_second") / 3600) * 3600).alias("hour_second")


class _Live(NamedTuple):
    """What a reader sees: the folder of each merged hour, and the rows appended since."""

    version: Version
    hours: dict[int, str]
    appended: DataFrame
    #: All appends that are in the merged hours or in ``appended``.
    appends: set[str]


def _live(spark: SparkSession, table_dir: str) -> _Live:
    version = current_version(spark, table_dir)
    hours, appends = {}, set()
    if version.base:
        hours = {r.hour_second: r.folder for r in spark.read.parquet(f"{version.base}/hours").collect()}
        appends = {r.append_id for r in spark.read.parquet(f"{version.base}/appends").collect()}
    rows = spark.createDataFrame([], STORED)
    listed = set()
    for number in range(max(0, version.number - 1), version.number + 1):
        added = read_written(spark, added_dir(table_dir, number), f"{STORED}, append_id string")
        found = {r.append_id for r in added.select("append_id").distinct().collect()}
        rows = rows.unionByName(added.where(F.col("append_id").isin(sorted(found - appends))).drop("append_id"))
        appends |= found
        listed |= found
    return _Live(version, hours, rows, listed)


def _read_hours(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    folders = sorted(folders)
    return spark.read.schema(STORED).parquet(*folders) if folders else spark.createDataFrame([], STORED)


def append_windows(counts: DataFrame, table_dir: str, append_id: str, max_files: int = 10) -> None:
    """Append ``window_start, word, count``, with at most ``max_files`` files a window.

    Appending under the same id again takes the place of the first try. If a merge ends
    meanwhile, the rows are written beside the new version too; readers take them once.
    """
    spark, added = counts.sparkSession, None
    stored = counts.select("word", "count", F.unix_seconds("window_start").alias("window_second")).persist()
    try:
        while (now := current_version(spark, table_dir).number) != added:
            folder = f"{added_dir(table_dir, now)}/append_id={append_id}"
            write_capped(stored, folder, max_files, ["word"], ["window_second"], mode="overwrite")
            added = now
    finally:
        stored.unpersist()


def read_merged(spark: SparkSession, table_dir: str) -> DataFrame:
    """All appended rows, each once: ``window_start, word, count``."""
    live = _live(spark, table_dir)
    rows = _read_hours(spark, live.hours.values()).unionByName(live.appended)
    return rows.select(F.timestamp_seconds("window_second").alias("window_start"), "word", "count")


def merge_windows(spark: SparkSession, table_dir: str, max_files: int = 10, before_switch: Callable[[], None] | None = None) -> bool:
    """Merge what was appended into at most ``max_files`` files for each UTC hour. Run one merge at a time.

    No row changes. Old files stay for readers that still use them. ``before_switch`` is
    called when everything but the switch is done. Returns False if nothing was appended.
    """
    live = _live(spark, table_dir)
    new = [r.hour_second for r in live.appended.select(_hour()).distinct().collect()]
    if not new:
        return False
    rows = live.appended.unionByName(_read_hours(spark, (live.hours[h] for h in new if h in live.hours)))
    merged = f"{table_dir}.merged-{uuid.uuid4().hex[:12]}"
    write_capped(rows.select("*", _hour()), merged, max_files, ["word"], ["hour_second"])
    hours = live.hours | {h: f"{merged}/hour_second={h}" for h in new}
    base = f"{merged}.list"
    spark.createDataFrame(sorted(hours.items()), "hour_second bigint, folder string").coalesce(1).write.parquet(f"{base}/hours")
    spark.createDataFrame([(a,) for a in sorted(live.appends)], "append_id string").coalesce(1).write.parquet(f"{base}/appends")
    if before_switch is not None:
        before_switch()
    switch_version(spark, table_dir, Version(live.version.number + 1, base))
    return True


def hour_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Windows, rows, tokens and data files of each merged hour."""
    return _read_hours(spark, _live(spark, table_dir).hours.values()).groupBy(F.timestamp_seconds(_hour()).alias("hour_start")).agg(
        F.count_distinct("window_second").alias("windows"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("count").alias("tokens"),
        F.count_distinct(F.col("_metadata.file_path")).cast("int").alias("files"),
    )
