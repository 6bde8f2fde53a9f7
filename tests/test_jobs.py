"""Jobs without a SQL statement, checked against plain-Python versions of their
definitions on whole small tables (sf0.01 and the table copy with odd rows)."""

from __future__ import annotations

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logtally.operators import sizing
from logtally.plans import counts, ledger, legacy, logs, recovery, windows
from logtally.schema import MESSAGE_SCHEMA
from logtally.sources.archive import read_messages
from tests import brute
from tests.compare import diff, norm, spark_rows

TOPICS = ("feed.posts", "feed.comments", "support.chat", "search.queries", "search.queries.v2", "ops.alerts")


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, brute.distinct_messages(tables_dir)


def test_decode_messages(spark, case):
    d, recs = case
    want = Counter(
        (r["topic"], r["partition"], r["offset"], brute.decode(r["key"]), brute.decode(r["value"])) for r in recs
    )
    have = spark_rows(logs.decode_messages(spark, d))
    assert have == want, diff(have, want)


def test_tokenize(spark, case):
    d, recs = case
    want = Counter(
        (r["topic"], r["partition"], r["offset"], i, w)
        for r in recs
        for i, w in enumerate(brute.java_space_split(brute.decode(r["value"])))
    )
    have = spark_rows(logs.tokenize(spark, d))
    assert have == want, diff(have, want)


def test_archive_word_count_writes_capped_table(spark, case, tmp_path):
    d, recs = case
    out = str(tmp_path / "wc")
    have = spark_rows(counts.archive_word_count(spark, d, out_dir=out))
    want = Counter((w, n) for w, n in brute.word_counts(recs).items())
    assert have == want, diff(have, want)
    files = [p for p in (tmp_path / "wc").iterdir() if p.name.endswith(".parquet")]
    assert 1 <= len(files) <= 10


def test_word_count_by_topic_and_rankings(spark, case):
    d, recs = case
    per: dict = {}
    for r in recs:
        per.setdefault(r["topic"], Counter()).update(brute.java_space_split(brute.decode(r["value"])))
    want = Counter((t, w, n) for t, c in per.items() for w, n in c.items())
    have = spark_rows(counts.word_count_by_topic(spark, d))
    assert have == want, diff(have, want)

    def ranked(c: Counter, k: int):
        return sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]

    want_top = Counter((t, i + 1, w, n) for t, c in per.items() for i, (w, n) in enumerate(ranked(c, 20)))
    assert spark_rows(counts.top_words_per_topic(spark, d)) == want_top

    total = brute.word_counts(recs)
    n_all = sum(total.values())
    want_all = Counter((i + 1, w, n, norm(n / n_all)) for i, (w, n) in enumerate(ranked(total, 100)))
    assert spark_rows(counts.top_words(spark, d)) == want_all


def test_heavy_hitters_bounds(spark, case):
    d, recs = case
    total = brute.word_counts(recs)
    n = sum(total.values())
    have = {r.word: r.est_count for r in counts.heavy_hitter_words(spark, d).collect()}
    for w, c in total.items():
        if c >= 0.001 * n:
            assert w in have
        if c < (0.001 - 0.0001) * n:
            assert w not in have
    for w, est in have.items():
        assert total[w] <= est <= total[w] + 0.0001 * n


def test_retry_free_word_count(spark, case):
    d, recs = case
    by_part: dict = {}
    for r in recs:
        by_part.setdefault((r["topic"], r["partition"]), []).append(r)
    kept = []
    for rows in by_part.values():
        rows.sort(key=lambda r: r["offset"])
        for i, r in enumerate(rows):
            if i and rows[i - 1]["key"] == r["key"] and rows[i - 1]["value"] == r["value"]:
                continue
            kept.append(r)
    want = Counter(brute.word_counts(kept).items())
    have = spark_rows(counts.retry_free_word_count(spark, d))
    assert have == want, diff(have, want)


def test_first_seen_words(spark, case):
    d, recs = case
    first: dict = {}
    msgs: Counter = Counter()
    for r in recs:
        if r["timestampType"] not in (0, 1):
            continue
        for w in set(brute.java_space_split(brute.decode(r["value"]))):
            msgs[w] += 1
            cand = (brute.micros(r["timestamp"]), r["topic"])
            first[w] = min(first.get(w, cand), cand)
    want = Counter((w, brute.from_micros(us), t, msgs[w]) for w, (us, t) in first.items())
    have = spark_rows(counts.first_seen_words(spark, d))
    assert have == want, diff(have, want)


def test_message_length_quantiles_within_rank_error(spark, case):
    d, recs = case
    per: dict = {}
    for r in recs:
        per.setdefault(r["topic"], []).append(len(brute.java_space_split(brute.decode(r["value"]))))
    rows = {r.topic: r for r in counts.message_length_quantiles(spark, d).collect()}
    assert set(rows) == set(per)
    for t, ns in per.items():
        ns.sort()
        m = len(ns)
        row = rows[t]
        assert row.messages == m and row.max_tokens == ns[-1]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in ns if x < v)
            hi = sum(1 for x in ns if x <= v)
            assert lo - 0.01 * m <= q * m <= hi + 0.01 * m


def _minute_counts(recs):
    c: Counter = Counter()
    for r in recs:
        m = brute.minute_of(r["timestamp"])
        for w in brute.java_space_split(brute.decode(r["value"])):
            c[(m, w)] += 1
    return c


def test_minute_and_sliding_word_counts(spark, case):
    d, recs = case
    mc = _minute_counts(recs)
    have = spark_rows(windows.minute_word_count(spark, d))
    assert have == Counter((m, w, n) for (m, w), n in mc.items())

    import datetime as dt

    sliding: Counter = Counter()
    for (m, w), n in mc.items():
        for k in range(5):
            s = m - dt.timedelta(minutes=k)
            sliding[(s, s + dt.timedelta(minutes=5), w)] += n
    have = spark_rows(windows.sliding_window_word_count(spark, d))
    assert have == Counter({(s, e, w, n): 1 for (s, e, w), n in sliding.items()})


def test_windowed_top_words(spark, case):
    d, recs = case
    per: dict = {}
    for (m, w), n in _minute_counts(recs).items():
        per.setdefault(m, {})[w] = n
    want = Counter()
    for m, c in per.items():
        for i, (w, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]):
            want[(m, i + 1, w, n)] += 1
    have = spark_rows(windows.windowed_top_words(spark, d))
    assert have == want, diff(have, want)


def test_distinct_words_per_minute_exact_and_approx(spark, case):
    d, recs = case
    stats: dict = {}
    for r in recs:
        m = brute.minute_of(r["timestamp"])
        toks = brute.java_space_split(brute.decode(r["value"]))
        s = stats.setdefault(m, [0, 0, set()])
        s[0] += 1
        s[1] += len(toks)
        s[2].update(toks)
    want = Counter((m, a, b, len(c)) for m, (a, b, c) in stats.items())
    have = spark_rows(windows.distinct_words_per_minute(spark, d))
    assert have == want, diff(have, want)

    approx = {r.window_start: r for r in windows.approx_distinct_words_per_minute(spark, d).collect()}
    assert set(approx) == set(stats)
    far = 0
    for m, (a, _, c) in stats.items():
        assert approx[m].messages == a
        est, true = approx[m].approx_distinct_words, len(c)
        if true == 0:
            assert est == 0
        elif abs(est - true) > 0.05 * true:
            far += 1
    assert far <= 0.01 * len(stats)


def test_capped_write_reads_back_minute_counts(spark, case, tmp_path):
    d, recs = case
    mc = _minute_counts(recs)
    per: Counter = Counter(m for (m, _w) in mc)
    out = str(tmp_path / "capped")
    report = {r.window_start: r for r in windows.capped_write(spark, d, out_dir=out).collect()}
    assert {m: r.rows for m, r in report.items()} == dict(per)
    assert all(1 <= r.files <= 10 for r in report.values())
    assert spark_rows(windows.read_windows(spark, out)) == Counter(
        (m, w, n) for (m, w), n in mc.items()
    )


def test_windows_survive_a_clock_change_and_another_reader_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # 05:30Z and 06:30Z are both 01:30 in New York on this day. The words are made up.
    rows = spark.sql("SELECT timestamp_seconds(s) AS window_start, w AS word, 1 AS count FROM VALUES (1793511000, 'a'), (1793514600, 'b') t(s, w)")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        windows.write_windows(rows, str(tmp_path / "w"))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        back = windows.read_windows(spark, str(tmp_path / "w")).select(F.unix_seconds("window_start"), "word").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, back)) == [(1793511000, "a"), (1793514600, "b")]


def test_skip_empty_batches(spark, case, tmp_path):
    d, recs = case
    stats: dict = {}
    for r in recs:
        m = brute.minute_of(r["timestamp"])
        s = stats.setdefault(m, [0, Counter(), set()])
        s[0] += 1
        s[1].update(brute.java_space_split(brute.decode(r["value"])))
        s[2].add((r["topic"], r["partition"]))
    want = Counter(
        (m, a, sum(c.values()), len(c), sum(c.values()) > 0, len(p)) for m, (a, c, p) in stats.items()
    )
    out = tmp_path / "replay"
    have = spark_rows(windows.skip_empty_batches(spark, d, out_dir=str(out)))
    assert have == want, diff(have, want)
    written = {p.name for p in (out / "counts").iterdir() if p.name.startswith("window_second=")}
    assert len(written) == sum(1 for _, c, _ in stats.values() if sum(c.values()) > 0)


def _batch_counts(d, recs):
    members = brute.batch_members(recs, brute.ledger_rows(d))
    return {b: brute.word_counts(ms) for b, ms in members.items()}, members


def test_ledger_batch_recounts(spark, case):
    d, recs = case
    bc, members = _batch_counts(d, recs)
    want = Counter((r, b, w, n) for (r, b), c in bc.items() for w, n in c.items())
    have = spark_rows(ledger.ledger_batch_word_count(spark, d))
    assert have == want, diff(have, want)

    sizes = Counter()
    for (r, b), ms in members.items():
        c = bc[(r, b)]
        toks = sum(c.values())
        vb = sum(len(m["value"]) for m in ms if m["value"] is not None)
        sizes[(r, b, len(ms), toks, len(c), vb, toks == 0)] += 1
    have = spark_rows(ledger.committed_batch_sizes(spark, d))
    assert have == sizes, diff(have, sizes)

    prev = Counter()
    for (r, b), c in bc.items():
        for i, (w, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]):
            prev[(r, b, i + 1, w, n)] += 1
    have = spark_rows(ledger.batch_preview(spark, d))
    assert have == prev, diff(have, prev)


def test_invalid_utf8_quarantine(spark, case, tmp_path):
    d, recs = case
    want = Counter()
    for r in recs:
        v = r["value"]
        if v is None:
            continue
        try:
            bytes(v).decode("utf-8", "strict")
        except UnicodeDecodeError:
            want[(r["topic"], r["partition"], r["offset"], len(v), brute.decode(v))] += 1
    have = spark_rows(logs.invalid_utf8_messages(spark, d, out_dir=str(tmp_path / "q")))
    assert have == want, diff(have, want)


def test_legacy_resume_and_all_time_totals(spark, case):
    d, recs = case
    pos = brute.legacy_positions(d, TOPICS)
    keep = [
        r for r in recs
        if not (r["topic"] in pos and pos[r["topic"]][0] == r["partition"] and r["offset"] < pos[r["topic"]][1])
    ]
    have = spark_rows(legacy.legacy_resume_word_count(spark, d))
    assert have == Counter(brute.word_counts(keep).items())

    old = Counter()
    for r in pq.read_table(f"{d}/word_counts.parquet").to_pylist():
        if r["count"] is not None:
            old[r["word"]] += r["count"]
    fresh = brute.word_counts(recs)
    want = Counter((w, old.get(w, 0), fresh.get(w, 0), old.get(w, 0) + fresh.get(w, 0)) for w in set(old) | set(fresh))
    have = spark_rows(legacy.all_time_word_totals(spark, d))
    assert have == want, diff(have, want)


def test_resume_word_count_appends_counts_then_ledger(spark, case, tmp_path):
    d, recs = case
    pos = brute.positions(brute.ledger_rows(d))
    keep = [r for r in recs if r["offset"] >= pos.get((r["topic"], r["partition"]), -math.inf)]
    work = str(tmp_path / "resume")
    have = spark_rows(recovery.resume_word_count(spark, d, work_dir=work))
    assert have == Counter(brute.word_counts(keep).items())
    new_rows = spark.read.parquet(f"{work}/offset_ledger").collect()
    parts = {(r["topic"], r["partition"]) for r in keep}
    assert {(r.topic, r.partition) for r in new_rows} == parts


def test_resume_fails_on_unreadable_ledger(spark, tmp_path):
    bad = tmp_path / "ledger"
    bad.mkdir()
    (bad / "part-0.parquet").write_bytes(b"not a parquet file")  # made up: a corrupt ledger file
    with pytest.raises(recovery.LedgerUnreadable):
        recovery.restored_positions(spark, str(bad))
    assert recovery.restored_positions(spark, str(tmp_path / "absent")).count() == 0


def test_rate_limited_backfill_batches_and_restart(spark, case, tmp_path):
    d, recs = case
    pos = brute.positions(brute.ledger_rows(d))
    firsts: dict = {}
    for r in recs:
        k = (r["topic"], r["partition"])
        firsts[k] = min(firsts.get(k, r["offset"]), r["offset"])
    want = Counter()
    for r in recs:
        k = (r["topic"], r["partition"])
        start = pos.get(k, firsts[k])
        if r["offset"] >= start:
            b = (r["offset"] - start) // 1000
            for w in brute.java_space_split(brute.decode(r["value"])):
                want[(b, w)] += 1
    work = str(tmp_path / "backfill")
    have = spark_rows(recovery.rate_limited_backfill(spark, d, work_dir=work))
    assert have == Counter((b, w, n) for (b, w), n in want.items())
    again = spark_rows(recovery.rate_limited_backfill(spark, d, work_dir=work))
    assert again == have


class Stopped(RuntimeError):
    """Stops a job between two writes."""


def _stop(_batch):
    raise Stopped


def test_backfill_stopped_anywhere_ends_with_the_full_result(spark, odd, tmp_path):
    archive, led = read_messages(spark, odd), f"{odd}/offset_ledger.parquet"
    want = spark_rows(recovery.backfill_job(spark, archive, led, str(tmp_path / "whole"), 100, 3))
    assert want
    work = tmp_path / "stopped"
    (work / "backlog").mkdir(parents=True)  # as a job stopped before it saved its plan leaves it
    for stops in range(2):
        with pytest.raises(Stopped):
            recovery.backfill_job(spark, archive, led, str(work), 100, 3, after_data_write=_stop)
    have = spark_rows(recovery.backfill_job(spark, archive, led, str(work), 100, 3))
    assert have == want, diff(have, want)


def test_backfill_deals_a_large_backlog_to_more_tasks(spark, tmp_path, monkeypatch):
    rows = [(b"k", b"a b", "t", p, i) for p in range(20) for i in range(5)]  # made-up messages
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    used, write = [], recovery.write_capped

    def noted(*args, **kwargs):
        used.append(spark.conf.get("spark.sql.shuffle.partitions"))
        return write(*args, **kwargs)

    monkeypatch.setattr(sizing, "RECORDS_PER_TASK", 5)
    monkeypatch.setattr(recovery, "write_capped", noted)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = recovery.backfill_job(spark, msgs, str(tmp_path / "ledger"), str(tmp_path / "work"), 5)
    assert spark_rows(got) == Counter([(0, "a", 100), (0, "b", 100)])
    assert used == [before, "20", before] and spark.conf.get("spark.sql.shuffle.partitions") == before


def test_first_seen_words_sorts_no_tokens_and_deals_a_large_log_to_more_tasks(spark, tmp_path, monkeypatch):
    rows = [(None, b"a a b", t, 0, i, datetime(2024, 1, 1 + i), 0) for t in "yx" for i in range(20)]  # made-up messages
    spark.createDataFrame(rows + rows[:5], MESSAGE_SCHEMA).write.parquet(str(tmp_path / "messages.parquet"))
    monkeypatch.setattr(sizing, "RECORDS_PER_TASK", 3)
    got = counts.first_seen_words(spark, str(tmp_path))
    assert spark_rows(got) == Counter([(w, datetime(2024, 1, 1), "x", 40) for w in "ab"])
    out = io.StringIO()
    with redirect_stdout(out):
        got.explain()
    below = out.getvalue().split("Generate explode")[0]
    assert below.count("SortAggregate") == 2 and "HashAggregate(keys=[word" in below
    assert "15), REPARTITION_BY_NUM" in out.getvalue()


def test_repeated_resume_counts_once_and_moves_the_streams_positions(spark, tmp_path):
    rows = [(b"k", f"w{i} x".encode(), "t", 0, i) for i in range(5)]  # made-up messages
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    led, table = str(tmp_path / "ledger"), str(tmp_path / "counts")
    streamed = spark.sql("SELECT 't' AS topic, 0 AS partition, 0L AS from_offset, 1L AS until_offset, now() AS committed_at, 'r' AS run_id, 0L AS batch_id")
    streamed.write.partitionBy("run_id", "batch_id").parquet(led)
    # The first run's ledger rows go elsewhere, as if it had stopped before it wrote them.
    recovery.resume_word_count_job(spark, msgs, led, table, ledger_out=str(tmp_path / "lost"))
    recovery.resume_word_count_job(spark, msgs, led, table)
    assert spark.read.parquet(table).agg(F.sum("count")).first()[0] == 8
    assert [r.next_offset for r in recovery.restored_positions(spark, led).collect()] == [5]
    recovery.resume_word_count_job(spark, msgs, led, table)
    assert spark.read.parquet(table).agg(F.sum("count")).first()[0] == 8


def test_token_shape_profile(spark, case):
    import re

    d, recs = case
    inner = re.compile("[^ ][\t\n\r\u00a0]|[\t\n\r\u00a0][^ ]")
    per: dict = {}
    for r in recs:
        line = brute.decode(r["value"])
        s = per.setdefault(r["topic"], [0] * 9)
        s[0] += 1
        if line is None:
            s[1] += 1
            continue
        only = bool(line) and set(line) == {" "}
        s[2] += line == ""
        s[3] += only
        s[4] += line.startswith(" ") and not only
        s[5] += "  " in line and not only
        s[6] += line.endswith(" ") and not only
        s[7] += bool(inner.search(line))
        s[8] += sum(1 for w in brute.java_space_split(line) if w == "")
    want = Counter(tuple([t, *v]) for t, v in per.items())
    have = spark_rows(counts.token_shape_profile(spark, d))
    assert have == want, diff(have, want)


def test_legacy_import_reports_skipped_topics(spark, sf001):
    pos, skipped = legacy.import_positions(spark, sf001)
    reasons = {r.topic: r.reason for r in skipped.collect()}
    assert set(reasons) | {r.topic for r in pos.collect()} == set(TOPICS)
    assert reasons and set(reasons.values()) <= {"missing", "malformed"}
    assert {r.topic for r in pos.collect()}.isdisjoint(reasons)


@pytest.mark.parametrize("partitions", [3, 400])
def test_unread_records_of_few_and_many_partitions(spark, tmp_path, partitions):
    """The scan skips old row groups however many partitions there are; the join is exact."""
    made = spark.range(partitions * 50).select(
        F.concat(F.lit("t"), F.col("id") % 2).alias("topic"), F.expr(f"cast((id div 2) % {partitions} as int)").alias("partition"), F.expr(f"id div {2 * partitions}").alias("offset")
    )
    made.coalesce(1).write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    # Topic t0 has positions for all partitions but the last, t1 lacks one in between.
    rows = [(f"t{t}", p, 10 + p % 7) for t in (0, 1) for p in range(partitions) if (t, p) not in ((0, partitions - 1), (1, 1))]
    unread = ledger.unread_after(log, spark.createDataFrame(rows, "topic string, partition int, next_offset long"))
    start = {r[:2]: r[2] for r in rows}
    want = sorted(tuple(r) for r in log.collect() if r.offset >= start.get((r.topic, r.partition), 0))
    assert sorted(tuple(r) for r in unread.collect()) == want and want
    plan = unread._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,10)" in plan and "BroadcastHashJoin" in plan


def test_ledger_commit_latency(spark, case):
    d, recs = case
    led = brute.ledger_rows(d)
    members = brute.batch_members(recs, led)
    commits: dict = {}
    for r in led:
        b = (r["run_id"], r["batch_id"])
        commits[b] = max(commits.get(b, r["committed_at"]), r["committed_at"])
    want = Counter()
    for b, ms in members.items():
        timed = [brute.micros(m["timestamp"]) for m in ms if m["timestampType"] != -1]
        if timed:
            last, done = max(timed), brute.micros(commits[b])
            want[(*b, brute.from_micros(last), brute.from_micros(done), done - last)] += 1
    have = spark_rows(ledger.ledger_commit_latency(spark, d))
    assert have == want, diff(have, want)


def test_correct_committed_counts(spark, case):
    d, recs = case
    led = brute.ledger_rows(d)
    written: Counter = Counter()
    for members in brute.batch_members(recs, led).values():
        written += brute.word_counts(members)
    pos = brute.positions(led)
    expected = brute.word_counts([r for r in recs if r["offset"] < pos.get((r["topic"], r["partition"]), -1)])
    want = Counter(
        (w, written[w], expected[w], expected[w] - written[w]) for w in {*written, *expected} if written[w] != expected[w]
    )
    have = spark_rows(ledger.correct_committed_counts(spark, d))
    assert have == want, diff(have, want)


def test_trending_words(spark, case):
    d, recs = case
    hours: dict = {}
    for r in recs:
        if r["timestampType"] in (0, 1):
            hours.setdefault(brute.micros(r["timestamp"]) // 3_600_000_000, Counter()).update(
                brute.java_space_split(brute.decode(r["value"]))
            )
    want: Counter = Counter()
    for h, now in hours.items():
        before = hours.get(h - 1, Counter())
        for w, n in now.items():
            if n >= 10 and before.total() and n * before.total() >= 2 * before[w] * now.total():
                want[brute.from_micros(h * 3_600_000_000), w, n, before[w]] += 1
    have = spark_rows(windows.trending_words(spark, d))
    assert have == want, diff(have, want)
