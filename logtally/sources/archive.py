"""Readers for the Parquet tables of a deployment folder.

Every reader declares its schema instead of inferring it, so a type drift in the
files fails loudly rather than reaching the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.schema import (
    KV_SCHEMA,
    LEDGER_SCHEMA,
    LEGACY_COUNT_SCHEMA,
    MESSAGE_SCHEMA,
    SETTINGS_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived message log in the Kafka source's columns."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, "messages"))


def stream_messages(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The archived log as a stream: each new Parquet file in ``landing_dir`` is new input."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def stream_archive_table(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The archived log of a deployment folder as a stream, whether it is one file or a folder of them."""
    # A stream takes folders and patterns but no single file, so the name is given as a pattern.
    return stream_messages(spark, table_path(tables_dir, "messages")[:-1] + "[t]", max_files_per_trigger)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """An offset ledger table at ``path``."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def read_legacy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LEGACY_COUNT_SCHEMA).parquet(table_path(tables_dir, "word_counts"))


def read_kv_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(KV_SCHEMA).parquet(table_path(tables_dir, "kv_positions"))


def read_job_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(SETTINGS_SCHEMA).parquet(table_path(tables_dir, "job_settings"))
