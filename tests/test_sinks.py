"""Writers: file caps per partition value, the empty guard, partition replace, SQL append."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

import logtally.sinks.tables as tables
from logtally.session import shared_root


def _files(path):
    return [p for p in path.rglob("*.parquet")]


def test_capped_partitioned_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 7)
    # Made-up rows: one partition value needs several files, the other one.
    rows = [("hot", f"w{i}") for i in range(200)] + [("cold", "x"), ("cold", "y")]
    df = spark.createDataFrame(rows, "part string, word string")
    out = tmp_path / "t"
    assert tables.write_capped(df, str(out), max_files=4, hash_cols=["word"], partition_by=["part"])
    hot, cold = _files(out / "part=hot"), _files(out / "part=cold")
    assert 2 <= len(hot) <= 4 and len(cold) == 1
    stats = {r.part: (r.rows, r.files) for r in tables.partition_file_stats(spark, str(out), df.schema, ["part"]).collect()}
    assert stats == {"hot": (200, len(hot)), "cold": (2, 1)}


def test_empty_input_writes_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], "word string, count int")
    assert not tables.write_capped(empty, str(tmp_path / "a"))
    assert tables.write_batch_partition(empty.selectExpr("*", "1 AS b"), str(tmp_path / "b"), ["b"]) == 0
    assert not (tmp_path / "a").exists() and not (tmp_path / "b").exists()
    assert tables.read_written(spark, str(tmp_path / "a"), "word string, count int").count() == 0


def test_batch_partition_replace_keeps_others(spark, tmp_path):
    out = str(tmp_path / "t")
    first = spark.createDataFrame([("a", 1, 0), ("b", 2, 1)], "word string, count int, batch_id long")
    for b in (0, 1):
        tables.write_batch_partition(first.where(f"batch_id = {b}"), out, ["batch_id"])
    again = spark.createDataFrame([("c", 5, 1)], "word string, count int, batch_id long")
    tables.write_batch_partition(again, out, ["batch_id"])
    rows = sorted(tuple(r) for r in spark.read.parquet(out).select("word", "count", "batch_id").collect())
    assert rows == [("a", 1, 0), ("c", 5, 1)]


def test_append_by_position_and_atomic_replace(spark, tmp_path):
    loc = str(tmp_path / "legacy")
    spark.sql("CREATE DATABASE IF NOT EXISTS sink_test")
    spark.sql(f"CREATE TABLE sink_test.wc (word string, `count` int) USING parquet LOCATION '{loc}'")
    spark.sql("INSERT INTO sink_test.wc VALUES ('old', NULL), ('old', NULL)")
    # Columns arrive in another order and with other names; the insert is by position.
    batch = spark.createDataFrame([("new", 3)], "w string, n int").withColumnRenamed("w", "word").withColumnRenamed("n", "count")
    tables.append_by_position(batch, "sink_test.wc")
    assert sorted(tuple(r) for r in spark.table("sink_test.wc").collect()) == [("new", 3), ("old", None), ("old", None)]
    kept = spark.table("sink_test.wc").where("word = 'new'")
    new_loc = tables.replace_table_atomically(kept, "sink_test.wc", str(tmp_path / "v"))
    assert new_loc.startswith(str(tmp_path / "v"))
    assert [tuple(r) for r in spark.table("sink_test.wc").collect()] == [("new", 3)]
    spark.sql("DROP TABLE sink_test.wc")


def test_session_setting_is_restored(spark):
    key = "hive.exec.stagingdir"
    before = spark.conf.get(key, None)
    with tables.session_setting(spark, key, "/elsewhere/.staging"):
        assert spark.conf.get(key) == "/elsewhere/.staging"
    assert spark.conf.get(key, None) == before


def test_a_cluster_needs_a_shared_folder():
    def session(master, folder=None):
        context = SimpleNamespace(master=master, getConf=dict, getCheckpointDir=lambda: folder)
        return SimpleNamespace(sparkContext=context)

    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_root(session(master))
        assert shared_root(session(master, "s3://bucket/work/")) == "s3://bucket/work"
