"""Writers for the job's result and ledger tables.

* No empty files: a write whose input has no rows writes nothing at all.
* Few files: output is hash-partitioned into at most ``max_files`` groups per table
  partition before writing, so each partition value receives at most that many files.
  Hash partitioning is deterministic, so a retried task rewrites the same rows.
* Replay safety: a rerun batch replaces only its own table partition
  (dynamic partition overwrite) instead of appending its rows a second time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.sizing import fits_broadcast


# Target rows per written file when a partition value's rows are spread over files.
ROWS_PER_FILE = 1_000_000


def _spread(
    df: DataFrame, max_files: int, hash_cols: Sequence[str], partition_by: Sequence[str]
) -> tuple[DataFrame | None, list[DataFrame]]:
    """Hash-partition ``df`` so that each partition value lands in at most ``max_files``
    tasks, and in only as many as its row count needs (one per ``ROWS_PER_FILE``).

    Only values that need more than one file are listed, at most one per
    ``ROWS_PER_FILE`` rows of input; every other value gets one file. The list is
    broadcast after a size check and joined without a broadcast beyond it.
    Returns ``None`` for an input without rows.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    parts = list(partition_by)
    sizes = df.groupBy(*parts).agg(
        F.least(F.lit(max_files), F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE))).cast("int").alias("_k")
    ).persist()
    if sizes.limit(1).count() == 0:
        return None, [sizes]
    big = sizes.where(F.col("_k") > 1)
    big = F.broadcast(big) if fits_broadcast(big) else big
    df = df.join(big, parts, "left").withColumn("_k", F.coalesce(F.col("_k"), F.lit(1)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in hash_cols]), F.col("_k"))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, max_files), *parts, salt).drop("_k"), [sizes]


def write_capped(
    df: DataFrame,
    path: str,
    max_files: int = 10,
    hash_cols: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> bool:
    """Write ``df`` as Parquet with at most ``max_files`` files per partition value.

    An input without rows writes nothing, not even an empty file. Returns whether
    anything was written. ``mode='overwrite'`` replaces only the partitions present in
    ``df`` (dynamic partition overwrite).
    """
    owned = not df.is_cached  # release only a cache made here, never the caller's
    df = df.persist() if owned else df
    cached = [df] if owned else []
    try:
        cols = list(hash_cols) or [c for c in df.columns if c not in partition_by]
        if partition_by:
            spread, helpers = _spread(df, max_files, cols, list(partition_by))
            cached += helpers
            if spread is None:
                return False
        else:
            # One count of the cached input is both the empty guard and the file count.
            n = df.count()
            if n == 0:
                return False
            spread = df.repartition(max(1, min(max_files, -(-n // ROWS_PER_FILE))), *cols)
        _write(spread, path, partition_by, mode)
        return True
    finally:
        for c in cached:
            c.unpersist()


def write_batch_partition(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    max_files: int = 10,
    hash_cols: Sequence[str] = (),
) -> int:
    """Replace one partition of a table with ``df``, whose ``partition_by`` columns hold
    a single value (one micro-batch), in at most ``max_files`` files.

    One count of the (cached) input decides both whether anything is written (an empty
    batch writes no file at all) and how many files its rows need. Other partitions of
    the table are left untouched. Returns the number of rows written.
    """
    owned = not df.is_cached  # release only a cache made here, never the caller's
    df = df.persist() if owned else df
    try:
        n = df.count()
        if n == 0:
            return 0
        k = max(1, min(max_files, -(-n // ROWS_PER_FILE)))
        cols = list(hash_cols) or [c for c in df.columns if c not in partition_by]
        _write(df.repartition(k, *cols), path, partition_by, "overwrite")
        return n
    finally:
        if owned:
            df.unpersist()


def ensure_partitioned_table(spark, table: str, location: str | None = None) -> None:
    """Create catalog table ``table`` (``database.table``) for per-batch word counts if it
    does not exist: Parquet files under ``location`` (default: in the database's folder),
    partitioned by run and batch."""
    db = table.rsplit(".", 1)[0] if "." in table else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (word STRING, `count` INT, run_id STRING, batch_id BIGINT) "
        f"USING parquet PARTITIONED BY (run_id, batch_id)" + (f" LOCATION '{location}'" if location else "")
    )


def insert_batch_partition(
    df: DataFrame,
    table: str,
    run_id: str,
    batch_id: int,
    max_files: int = 10,
    view: str = "wc",
    staging_dir: str | None = None,
) -> int:
    """Replace partition ``(run_id, batch_id)`` of catalog table ``table`` with the
    ``word, count`` rows of ``df``, by SQL over the batch's own temporary view.

    ``INSERT OVERWRITE ... PARTITION`` with static values touches only that partition,
    so a rerun batch replaces its own rows and earlier batches stay. An empty batch runs
    no insert and writes no file; otherwise at most ``max_files`` files are written.

    With ``staging_dir`` the files go there, into a fresh folder, and a change of metadata
    then makes it the partition's. So nothing is ever staged in the table's folder, readers
    see the batch as a whole or not at all, and several jobs can write to one table at once.
    """
    spark = df.sparkSession
    df = df.select("word", "count").persist()
    try:
        n = df.count()
        if n == 0:
            return 0
        k = max(1, min(max_files, -(-n // ROWS_PER_FILE)))
        df.repartition(k, "word").createOrReplaceTempView(view)
        rid = run_id.replace("'", "")
        partition = f"PARTITION (run_id = '{rid}', batch_id = {int(batch_id)})"
        select = f"SELECT word, `count` FROM `{view}`"
        if staging_dir is None:
            spark.sql(f"INSERT OVERWRITE TABLE {table} {partition} {select}")
        else:
            folder = f"{staging_dir.rstrip('/')}/{uuid.uuid4().hex}"
            spark.sql(select).write.parquet(folder)
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
            spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{folder}'")  # a rerun batch has the partition already
        return n
    finally:
        df.unpersist()


def _write(df: DataFrame, path: str, partition_by: Sequence[str], mode: str) -> None:
    out = df.write.mode(mode)
    if partition_by:
        out = out.partitionBy(*partition_by)
        if mode == "overwrite":
            out = out.option("partitionOverwriteMode", "dynamic")
    out.parquet(path)


@contextmanager
def session_setting(spark, key: str, value: str | None) -> Iterator[None]:
    """Set a session setting for the duration of a block, then restore what was there.

    The session belongs to the caller; writers that need a setting (such as Hive's
    staging folder) must not leave it changed. ``None`` leaves the setting alone.
    """
    if value is None:
        yield
        return
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def append_by_position(df: DataFrame, table: str, view: str = "wc", columns: Sequence[str] = ("word", "count")) -> None:
    """Append ``df`` to the catalog table ``table`` (``database.table``) by column position.

    The batch is named as a temporary view of its own session and inserted with SQL,
    so the table's existing rows are never read, merged or rewritten.
    """
    spark = df.sparkSession
    df.createOrReplaceTempView(view)
    select = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"INSERT INTO {table} SELECT {select} FROM `{view}`")


def replace_table_atomically(df: DataFrame, table: str, root: str) -> str:
    """Replace the rows of catalog table ``table`` with ``df`` in one metadata switch.

    The new rows are written completely to a fresh folder under ``root`` first; only
    then is the table pointed at it with ``ALTER TABLE ... SET LOCATION``. Readers see
    either the old or the new table, never a partial one. The old files are left in
    place for readers still scanning them. Returns the new location.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return location


def read_written(spark, path: str, schema) -> DataFrame:
    """A table this package wrote, read with its declared schema.

    Writers skip empty results entirely, so a table may not exist yet: it then reads
    as an empty DataFrame of the same schema.
    """
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def partition_file_stats(spark, path: str, schema, keys: Sequence[str]) -> DataFrame:
    """Rows and data files per partition value ``keys`` of a written Parquet table."""
    return file_stats(read_written(spark, path, schema), keys)


def file_stats(written: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows and data files per value of ``keys`` in a table read from its files.

    Files are counted from each row's ``_metadata.file_path``, so the figures describe
    what is on storage, not what a plan intended to write.
    """
    return written.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).cast("int").alias("files"),
    )
