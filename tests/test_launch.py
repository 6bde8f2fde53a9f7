"""Configured jobs, their shared result table, lost checkpoints and ledger upkeep, on made-up messages."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtally.schema import MESSAGE_SCHEMA, SETTINGS_SCHEMA
from logtally.sinks import offsets
from logtally.sources.archive import stream_messages
from logtally.streaming.launch import launch_all
from logtally.streaming.wordcount import WordCountStream
from tests.test_stream import T0


def land(spark, folder, *messages):
    """One file of made-up messages: (topic, partition, offset, text)."""
    rows = [(None, text.encode(), topic, partition, offset, T0, 0) for topic, partition, offset, text in messages]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def setting_lines(job, **settings):
    names = {"broker": "kafka.broker", "topics": "kafka.topic", "database": "hive.db.name", "files": "max.files"}
    return [(job, i, names[k], v) for i, (k, v) in enumerate(settings.items())]


def totals(df):
    return {(r.job_name, r.word): r["count"] for r in df.collect()}


def test_jobs_share_a_database_and_fail_alone(spark, tmp_path):
    landing, database = str(tmp_path / "landing"), f"jobs_{uuid.uuid4().hex[:8]}"
    land(spark, landing, ("a", 0, 0, "x y"), ("b", 0, 0, "x"), ("a", 1, 7, "   "))
    land(spark, landing, ("a", 0, 1, "x"), ("a", 0, 1, "x"), ("B", 0, 0, "other topic"))
    lines = [
        *setting_lines("one", broker="h:1", topics=" a\tmissing", database=f" {database} "),
        *setting_lines("two", broker="h:1", topics="a b", database=database),
        *setting_lines("blank", broker=" ", topics="a", database=database),
        *setting_lines("odd", broker="h:1", topics="a", database=database, files="many"),
        *setting_lines("stops", broker="h:1", topics="b", database=database),
    ]

    def open_stream(spark, settings, ledger_dir):
        stream = stream_messages(spark, landing, 1)
        if settings.job_name == "stops":
            stream = stream.withColumn("value", F.raise_error(F.lit("a made-up failure")).cast("binary"))
        return stream

    settings = spark.createDataFrame(lines, SETTINGS_SCHEMA)
    jobs = launch_all(spark, settings, str(tmp_path / "root"), open_stream, available_now=True, dedup=True)
    jobs.wait()
    assert jobs.started.keys() == {"one", "two", "stops"} and jobs.refused.keys() == {"blank", "odd", "stops"}
    assert jobs.refused["blank"] == "no_broker" and "made-up failure" in jobs.refused["stops"]
    want = {("one", "x"): 2, ("one", "y"): 1, ("two", "x"): 3, ("two", "y"): 1}
    assert totals(jobs.word_totals(spark)) == want
    assert {r.database for r in jobs.word_totals(spark).collect()} == {database}

    # A restart reads only what is new.
    land(spark, landing, ("a", 0, 2, "x"))
    jobs = launch_all(spark, settings, str(tmp_path / "root"), open_stream, available_now=True, dedup=True)
    jobs.wait()
    assert totals(jobs.word_totals(spark)) == want | {("one", "x"): 3, ("two", "x"): 4}


def test_nothing_is_staged_in_the_table_folder(spark, tmp_path, monkeypatch):
    landing, name = str(tmp_path / "landing"), f"staged_{uuid.uuid4().hex[:8]}.test_wc"
    land(spark, landing, ("a", 0, 0, "x x y"))
    job = WordCountStream(str(tmp_path / "table"), str(tmp_path / "ledger"), str(tmp_path / "check"), table_name=name, staging_dir=str(tmp_path / "files"))
    seen = []
    sql = type(spark).sql

    def watched(session, text, *args, **kwargs):
        found = sql(session, text, *args, **kwargs)
        seen.append((text.split()[0], sum(len(files) for _, _, files in os.walk(tmp_path / "table"))))
        return found

    monkeypatch.setattr(type(spark), "sql", watched)
    job.start(stream_messages(spark, landing), available_now=True).awaitTermination()
    monkeypatch.undo()
    assert {n for _, n in seen} == {0} and "ALTER" in {word for word, _ in seen}
    assert {(r.word, r["count"]) for r in job.read_table(spark).collect()} == {("x", 2), ("y", 1)}
    # The same batch again takes the place of the first.
    run = job.read_table(spark).first().run_id
    job.process_batch(spark.createDataFrame([(None, b"z", "a", 0, 0, T0, 0)], MESSAGE_SCHEMA), 0, run)
    assert [(r.word, r["count"]) for r in job.read_table(spark).collect()] == [("z", 1)]
    assert [r.files for r in job.output_stats(spark).collect()] == [1]


def test_uncommitted_batches_of_a_lost_run_stay_out(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for n in range(3):
        land(spark, landing, ("a", 0, n, f"w{n} x"), ("b", n, 5, "x"))

    def job(checkpoint, stop_at=None):
        def stop(batch_id):
            if batch_id == stop_at:
                raise RuntimeError("a made-up stop")

        made = WordCountStream(str(tmp_path / "t"), str(tmp_path / "l"), str(tmp_path / checkpoint), after_data_write=stop, resume_from_ledger=True)
        made.start(stream_messages(spark, landing, 1), available_now=True).awaitTermination()
        return made

    for checkpoint, stop_at in (("lost", 1), ("new", 0)):
        with pytest.raises(Exception, match="made-up stop"):
            job(checkpoint, stop_at)
    done = job("new")
    got = Counter()
    for r in done.read_committed(spark).collect():
        got[r.word] += r["count"]
    assert got == {"x": 6, "w0": 1, "w1": 1, "w2": 1}
    assert done.read_table(spark).agg(F.sum("count")).first()[0] > 9


def ranges(spark, run, batch, *rows):
    made = [(run, batch, topic, p, lo, hi, T0) for topic, p, lo, hi in rows]
    return spark.createDataFrame(made, "run_id string, batch_id long, topic string, partition int, from_offset long, until_offset long, committed_at timestamp")


def covered(spark, ledger):
    return sorted((r.run_id, r.topic, r.partition, r.from_offset, r.until_offset) for r in offsets.read_ranges(spark, ledger).collect())


def test_commits_survive_a_compaction(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    assert not offsets.compact_ledger(spark, ledger) and covered(spark, ledger) == []
    offsets.commit_ranges(ranges(spark, "r1", 0, ("a", 0, 0, 5), ("b", 0, 2, 3)), ledger)
    offsets.commit_ranges(ranges(spark, "r1", 1, ("a", 0, 5, 9)), ledger)
    before = covered(spark, ledger)

    def stop():
        raise RuntimeError("a made-up stop")

    with pytest.raises(RuntimeError):
        offsets.compact_ledger(spark, ledger, stop)
    assert covered(spark, ledger) == before and len(before) == 3

    assert offsets.compact_ledger(spark, ledger, lambda: offsets.commit_ranges(ranges(spark, "r1", 2, ("a", 0, 12, 14)), ledger))
    merged = [("r1", "a", 0, 0, 9), ("r1", "a", 0, 12, 14), ("r1", "b", 0, 2, 3)]
    assert covered(spark, ledger) == merged
    # A batch that runs again after it was compacted counts once, also two compactions later.
    for _ in range(2):
        assert offsets.compact_ledger(spark, ledger)
        offsets.commit_ranges(ranges(spark, "r1", 2, ("a", 0, 12, 14)), ledger)
        assert covered(spark, ledger) == merged
    offsets.commit_ranges(ranges(spark, "r2", 0, ("a", 0, 14, 15)), ledger)
    assert covered(spark, ledger) == [*merged, ("r2", "a", 0, 14, 15)]
    assert {(r.run_id, r.last_batch) for r in offsets.last_batches(offsets.read_ranges(spark, ledger)).collect()} == {("r1", 2), ("r2", 0)}


def test_a_commit_that_outlasts_a_compaction_is_kept(spark, tmp_path, monkeypatch):
    ledger = str(tmp_path / "ledger")
    offsets.commit_ranges(ranges(spark, "r", 0, ("a", 0, 0, 5)), ledger)
    write = offsets.write_batch_partition

    def slow(*args):
        monkeypatch.setattr(offsets, "write_batch_partition", write)
        for _ in range(2):  # two compactions end before the write does
            assert offsets.compact_ledger(spark, ledger)
        write(*args)

    monkeypatch.setattr(offsets, "write_batch_partition", slow)
    offsets.commit_ranges(ranges(spark, "r", 1, ("a", 0, 5, 6)), ledger)
    assert covered(spark, ledger) == [("r", "a", 0, 0, 5), ("r", "a", 0, 5, 6)]
