"""Merged result files: readers see every appended row once, whatever happens during a merge."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtally.plans import windows
from logtally.sinks import merge
from tests.compare import spark_rows

START = dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.timezone.utc)


def counts(spark, *rows):
    """Made-up counts: (minute, word, count)."""
    made = [(START + dt.timedelta(minutes=m), word, n) for m, word, n in rows]
    return spark.createDataFrame(made, "window_start timestamp, word string, count int")


def seen(spark, table):
    rows = merge.read_merged(spark, table).select(F.unix_seconds("window_start"), "word", "count").collect()
    return Counter((r[0] // 60 + 60, r.word, r["count"]) for r in rows)


def test_appends_and_merges(spark, tmp_path):
    table = str(tmp_path / "wc")
    assert not merge.merge_windows(spark, table) and not seen(spark, table)
    want = Counter()

    def append(name, *rows, fresh=True):
        merge.append_windows(counts(spark, *rows), table, name)
        if fresh:
            want.update(rows)
        assert seen(spark, table) == want

    append("0", *((m, w, 1) for m in range(0, 130, 10) for w in "ab"))
    append("1", (5, "a", 2), (5, "a", 2))

    def stop():
        raise RuntimeError("a made-up stop")

    with pytest.raises(RuntimeError):
        merge.merge_windows(spark, table, before_switch=stop)
    assert seen(spark, table) == want
    assert merge.merge_windows(spark, table, before_switch=lambda: append("2", (61, "late", 1)))
    assert seen(spark, table) == want
    append("1", (5, "a", 2), (5, "a", 2), fresh=False)  # a batch that runs again
    stats = merge.hour_stats(spark, table).orderBy("hour_start").collect()
    assert [(r.windows, r.rows, r.files) for r in stats] == [(7, 14, 1), (6, 12, 1), (1, 2, 1)]
    assert merge.merge_windows(spark, table) and seen(spark, table) == want
    assert not merge.merge_windows(spark, table) or seen(spark, table) == want
    stats = merge.hour_stats(spark, table).collect()
    assert sum(r.rows for r in stats) == want.total() and {r.files for r in stats} == {1}


def test_an_append_that_outlasts_merges(spark, tmp_path, monkeypatch):
    table, write = str(tmp_path / "wc"), merge.write_capped
    merge.append_windows(counts(spark, (0, "a", 1)), table, "0")

    def slow(*args, **kwargs):
        monkeypatch.setattr(merge, "write_capped", write)
        assert merge.merge_windows(spark, table)
        merge.append_windows(counts(spark, (1, "b", 1)), table, "1")
        assert merge.merge_windows(spark, table)
        write(*args, **kwargs)

    monkeypatch.setattr(merge, "write_capped", slow)
    merge.append_windows(counts(spark, (2, "c", 1)), table, "2")
    want = Counter([(0, "a", 1), (1, "b", 1), (2, "c", 1)])
    assert seen(spark, table) == want
    merge.merge_windows(spark, table)
    assert seen(spark, table) == want


def test_merged_log_is_the_minute_word_count(spark, odd, tmp_path):
    stats = windows.merge_result_files(spark, odd, str(tmp_path)).collect()
    merged = merge.read_merged(spark, f"{tmp_path}/word_counts")
    expected = windows.minute_word_count(spark, odd)
    assert spark_rows(merged) == spark_rows(expected)
    hours = Counter(r.window_start.replace(minute=0) for r in expected.collect())
    assert {r.hour_start: r.rows for r in stats} == hours and all(1 <= r.files <= 10 for r in stats)
