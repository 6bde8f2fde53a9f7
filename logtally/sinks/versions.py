"""Numbered versions of a table that is rewritten while others read it and add to it.

A version is one row in a small table beside the data. A rewrite first stores all its
files, then adds that row, and Spark commits a single row's file in one step. So readers
see the old table or the new one, and a rewrite that stops early changes nothing.

Writers add to the version they found. One that began before a switch may end after it,
so readers of a version also look at what was added to the one before. A writer that
finds another version at its end adds its rows there again or leaves them to that look.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logtally.sinks.tables import read_written


class Version(NamedTuple):
    """A version's number, and the folder that holds what earlier ones were rewritten to."""

    number: int = 0
    base: str | None = None


def current_version(spark: SparkSession, table_dir: str) -> Version:
    """The table's latest version; 0 if it was never rewritten."""
    rows = read_written(spark, f"{table_dir}.versions", "number bigint, base string")
    latest = rows.agg(F.max(F.struct("number", "base"))).first()[0]
    return Version(latest.number, latest.base) if latest else Version()


def added_dir(table_dir: str, number: int) -> str:
    """Where writers add rows to a version. That of version 0 is the table's own folder."""
    return f"{table_dir}.added-{number}" if number else table_dir


def switch_version(spark: SparkSession, table_dir: str, version: Version) -> None:
    """Make ``version`` the current one, in a single step."""
    row = spark.createDataFrame([tuple(version)], "number bigint, base string")
    row.coalesce(1).write.mode("append").parquet(f"{table_dir}.versions")
