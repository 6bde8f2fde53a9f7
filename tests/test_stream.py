"""The streaming job on a small stream worked out by hand, and the plan of a batch."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.operators.counts import count_words
from logtally.operators.messages import lines, message_words, tokens
from logtally.schema import MESSAGE_SCHEMA
from logtally.sinks.tables import session_setting
from logtally.streaming.stateful import ROCKSDB, STATE_STORE, latest_totals, start_dedup, start_running_totals, stream_archive
from logtally.streaming.wordcount import WordCountStream, replay_archive

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)


def _msg(partition, offset, text):
    value = None if text is None else text.encode("utf-8")
    return (None, value, "t", partition, offset, T0 + dt.timedelta(seconds=offset), 0)


# Made-up messages for the test. Intervals of one topic with two partitions. The second delivers only a line of
# spaces and a null value (no tokens); the third repeats a record.
INTERVALS = [
    [_msg(0, 0, "a b a"), _msg(1, 0, "b c")],
    [_msg(0, 1, "   "), _msg(1, 1, None)],
    [_msg(0, 2, "a  c "), _msg(1, 2, ""), _msg(1, 2, "")],
]


def _land(spark, landing):
    for rows in INTERVALS:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_hand_worked_stream(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing)
    job = replay_archive(spark, landing, str(tmp_path / "work"))
    rows = sorted((r.batch_id, r.word, r["count"]) for r in job.read_table(spark).collect())
    assert rows == [(0, "a", 2), (0, "b", 2), (0, "c", 1), (2, "", 2), (2, "a", 1), (2, "c", 1)]
    ledger = sorted((r.batch_id, r.partition, r.from_offset, r.until_offset) for r in job.read_ledger(spark).collect())
    assert ledger == [(0, 0, 0, 1), (0, 1, 0, 1), (1, 0, 1, 2), (1, 1, 1, 2), (2, 0, 2, 3), (2, 1, 2, 3)]
    batch_dirs = [p.name for p in (tmp_path / "work" / "word_counts").glob("run_id=*/batch_id=*")]
    assert sorted(batch_dirs) == ["batch_id=0", "batch_id=2"]
    assert job.previews[0][:2] == [("a", 2), ("b", 2)]
    stats = {r.batch_id: (r.rows, r.files) for r in job.output_stats(spark).collect()}
    assert stats == {0: (3, 1), 2: (3, 1)}

    # A restart without new input changes nothing.
    again = replay_archive(spark, landing, str(tmp_path / "work"))
    assert sorted((r.batch_id, r.word, r["count"]) for r in again.read_table(spark).collect()) == rows


def test_report_has_one_row_for_each_batch(spark, tmp_path):
    import pytest

    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, landing)
    _process, failed = WordCountStream.process_batch, []

    def stop_once(self, batch, batch_id, run_id):
        _process(self, batch, batch_id, run_id)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("a made-up stop after the report")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(WordCountStream, "process_batch", stop_once)
        with pytest.raises(Exception, match="made-up stop"):
            replay_archive(spark, landing, work, report=True)
    job = replay_archive(spark, landing, work, report=True)
    got = sorted((r.batch_id, r.messages, r.tokens, r.rows_written, [tuple(x) for x in r.ranges]) for r in job.read_report(spark).collect())
    assert got == [
        (0, 2, 5, 3, [("t", 0, 0, 1), ("t", 1, 0, 1)]),
        (1, 2, 0, 0, [("t", 0, 1, 2), ("t", 1, 1, 2)]),
        (2, 2, 4, 3, [("t", 0, 2, 3), ("t", 1, 2, 3)]),
    ]


def test_batch_plan_has_one_shuffle_and_no_python(spark, tmp_path):
    df = spark.createDataFrame([r for rows in INTERVALS for r in rows], MESSAGE_SCHEMA)
    plan = count_words(tokens(lines(df)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=3))
def test_whole_count_is_sum_of_batch_counts(spark, boundary):
    rows = [r for rows in INTERVALS for r in rows]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    whole = {r.word: r["count"] for r in count_words(message_words(df)).collect()}
    summed: dict = {}
    for part in (df.where(F.col("offset") < boundary), df.where(F.col("offset") >= boundary)):
        for r in count_words(message_words(part)).collect():
            summed[r.word] = summed.get(r.word, 0) + r["count"]
    assert summed == whole


def test_stream_without_tokens_writes_no_table(spark, tmp_path):
    landing = str(tmp_path / "landing")
    rows = [_msg(0, 0, "   "), _msg(0, 1, None)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(landing)
    job = replay_archive(spark, landing, str(tmp_path / "work"))
    assert job.read_table(spark).count() == 0
    assert not (tmp_path / "work" / "word_counts").exists()
    assert [(r.from_offset, r.until_offset) for r in job.read_ledger(spark).collect()] == [(0, 2)]


def test_stream_into_catalog_table_by_sql(spark, tmp_path):
    from logtally.streaming.wordcount import WordCountStream
    from logtally.sources.archive import stream_messages

    landing = str(tmp_path / "landing")
    _land(spark, landing)
    work = tmp_path / "work"
    job = WordCountStream(
        table_dir=str(work / "word_counts"),
        ledger_dir=str(work / "offset_ledger"),
        checkpoint_dir=str(work / "checkpoint"),
        table_name="stream_sql.test_wc",
    )
    job.start(stream_messages(spark, landing, 1), available_now=True).awaitTermination()
    rows = sorted((r.batch_id, r.word, r["count"]) for r in job.read_table(spark).collect())
    assert rows == [(0, "a", 2), (0, "b", 2), (0, "c", 1), (2, "", 2), (2, "a", 1), (2, "c", 1)]
    # Replacing a batch's partition again leaves the other batches untouched.
    from logtally.sinks.tables import insert_batch_partition

    run_id = job.read_table(spark).first().run_id
    again = spark.createDataFrame([("z", 9)], "word string, count int")
    insert_batch_partition(again, "stream_sql.test_wc", run_id, 2)
    rows = sorted((r.batch_id, r.word, r["count"]) for r in job.read_table(spark).collect())
    assert rows == [(0, "a", 2), (0, "b", 2), (0, "c", 1), (2, "z", 9)]
    spark.sql("DROP TABLE stream_sql.test_wc")


def test_new_checkpoint_resumes_from_ledger(spark, tmp_path):
    import pytest
    from pyspark.errors import StreamingQueryException

    from logtally.sources.archive import stream_messages
    from logtally.streaming.wordcount import WordCountStream

    landing = tmp_path / "landing"
    first, rest = INTERVALS[:2], INTERVALS[2:]
    for rows in first:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
    work = tmp_path / "work"

    def job(checkpoint):
        return WordCountStream(
            table_dir=str(work / "word_counts"),
            ledger_dir=str(work / "offset_ledger"),
            checkpoint_dir=str(work / checkpoint),
            resume_from_ledger=True,
        )

    job("checkpoint-1").start(stream_messages(spark, str(landing), 1), available_now=True).awaitTermination()
    for rows in rest:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
    # The first checkpoint is lost; a new one starts from the ledger's positions.
    second = job("checkpoint-2")

    def stop(batch_id):
        raise RuntimeError("stopped in its first batch")

    second.after_data_write = stop
    with pytest.raises(StreamingQueryException):
        second.start(stream_messages(spark, str(landing), 10), available_now=True).awaitTermination()
    second.after_data_write = None
    second.start(stream_messages(spark, str(landing), 10), available_now=True).awaitTermination()
    totals: dict = {}
    for r in second.read_table(spark).collect():
        totals[r.word] = totals.get(r.word, 0) + r["count"]
    assert totals == {"a": 3, "b": 2, "c": 2, "": 2}
    assert len({r.run_id for r in second.read_ledger(spark).collect()}) == 2


def test_blank_topic_list_fails_at_start(spark, tmp_path):
    import pytest

    landing = str(tmp_path / "landing")
    _land(spark, landing)
    with pytest.raises(ValueError):
        replay_archive(spark, landing, str(tmp_path / "work"), topics=" \t ")
    assert not (tmp_path / "work").exists()


def _state_store(checkpoint):
    last = max((checkpoint / "offsets").glob("[0-9]*"), key=lambda f: int(f.name))
    return json.loads(last.read_text().splitlines()[1])["conf"][STATE_STORE]


def test_state_of_all_streams_is_on_disk(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing)
    replay_archive(spark, landing, str(tmp_path / "count"))
    start_dedup(stream_archive(spark, landing), str(tmp_path / "out"), str(tmp_path / "dedup/checkpoint"), available_now=True).awaitTermination()
    start_running_totals(
        stream_archive(spark, landing), str(tmp_path / "changes"), str(tmp_path / "totals/checkpoint"), available_now=True
    ).awaitTermination()
    for name in ("count", "dedup", "totals"):
        assert _state_store(tmp_path / name / "checkpoint") == ROCKSDB
    assert spark.conf.get(STATE_STORE, None) is None
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
    assert {r.word: r.total for r in latest_totals(spark, str(tmp_path / "changes")).collect()} == {"a": 3, "b": 2, "c": 2, "": 2}


def test_checkpoint_keeps_the_state_store_it_began_with(spark, tmp_path):
    landing, changes, checkpoint = (str(tmp_path / n) for n in ("landing", "changes", "checkpoint"))
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

    def run():
        start_running_totals(stream_archive(spark, landing), changes, checkpoint, available_now=True).awaitTermination()

    _land(spark, landing)
    with session_setting(spark, STATE_STORE, in_memory):
        run()
    _land(spark, landing)  # the same records again
    spark.createDataFrame([_msg(0, 3, "a")], MESSAGE_SCHEMA).write.mode("append").parquet(landing)
    run()
    assert _state_store(tmp_path / "checkpoint") == in_memory
    assert {r.word: r.total for r in latest_totals(spark, changes).collect()} == {"a": 4, "b": 2, "c": 2, "": 2}
