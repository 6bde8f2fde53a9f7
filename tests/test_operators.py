"""Operators on small rows built by the tests, against direct statements of their
definitions. Chunk sizes are set tiny so that chunk borders are crossed often."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.operators.ranges import coverage_segments, gaps, range_join, union_islands
from logtally.operators.sequence import previous_in_partition, prior_max_in_partition
from logtally.operators.topk import by_count, top_k_per_group

PARTS = [("a", 0), ("a", 1), ("b", 0)]

points_st = st.lists(
    st.tuples(st.sampled_from(PARTS), st.integers(min_value=0, max_value=60)), min_size=1, max_size=40
)
ranges_st = st.lists(
    st.tuples(
        st.sampled_from(PARTS + [("c", 0)]),
        st.integers(min_value=-20, max_value=70),
        st.integers(min_value=1, max_value=30),
        st.integers(min_value=0, max_value=3),
    ),
    min_size=0,
    max_size=12,
)


def _points_df(spark, pts):
    rows = sorted({(t, p, o) for (t, p), o in pts})
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint"), rows


def _ranges_df(spark, rs):
    rows = [(t, p, lo, lo + n, b) for (t, p), lo, n, b in rs]
    return spark.createDataFrame(rows, "topic string, partition int, from_offset bigint, until_offset bigint, batch_id int"), rows


@settings(max_examples=25, deadline=None)
@given(points_st, ranges_st)
def test_range_join_matches_nested_loop(spark, pts, rs):
    pdf, prow = _points_df(spark, pts)
    rdf, rrow = _ranges_df(spark, rs)
    want = Counter(
        (t, p, o, b, lo, hi) for t, p, o in prow for rt, rp, lo, hi, b in rrow if (rt, rp) == (t, p) and lo <= o < hi
    )
    got = range_join(pdf, rdf).select("topic", "partition", "offset", "batch_id", "from_offset", "until_offset")
    assert Counter(tuple(r) for r in got.collect()) == want
    # Repeated points, de-duplicated inside the join, give the same rows.
    doubled = pdf.unionByName(pdf)
    got = range_join(doubled, rdf, dedup=True).select("topic", "partition", "offset", "batch_id", "from_offset", "until_offset")
    assert Counter(tuple(r) for r in got.collect()) == want
    covered = {(t, p, o) for t, p, o, *_ in want}
    anti = range_join(pdf, rdf, how="left_anti").collect()
    assert {tuple(r) for r in anti} == set(prow) - covered
    semi = range_join(pdf, rdf, how="left_semi").collect()
    assert {tuple(r) for r in semi} == covered


def _covered(rrow, key):
    return sorted({o for t, p, lo, hi, _ in rrow if (t, p) == key for o in range(lo, hi)})


@settings(max_examples=25, deadline=None)
@given(ranges_st)
def test_islands_gaps_and_coverage(spark, rs):
    rdf, rrow = _ranges_df(spark, rs)
    keys = {(t, p) for t, p, *_ in rrow}
    islands = Counter(tuple(r) for r in union_islands(rdf.select("topic", "partition", "from_offset", "until_offset")).collect())
    holes = Counter(tuple(r) for r in gaps(rdf).collect())
    want_islands, want_gaps = Counter(), Counter()
    for key in keys:
        offs = _covered(rrow, key)
        start = prev = offs[0]
        for o in offs[1:] + [None]:
            if o is None or o != prev + 1:
                want_islands[(*key, start, prev + 1)] += 1
                if o is not None:
                    want_gaps[(*key, prev + 1, o)] += 1
                    start = o
            prev = o if o is not None else prev
    assert islands == want_islands
    assert holes == want_gaps

    segs = coverage_segments(rdf, owner=["batch_id"]).collect()
    # Expand segments back to offsets: coverage must equal the number of distinct owners.
    for key in keys:
        per = Counter()
        owners: dict = {}
        for t, p, lo, hi, b in rrow:
            if (t, p) == key:
                for o in range(lo, hi):
                    owners.setdefault(o, set()).add(b)
        for o, bs in owners.items():
            per[o] = len(bs)
        seen = {}
        for r in segs:
            if (r.topic, r.partition) == key:
                for o in range(r.seg_from, r.seg_until):
                    assert o not in seen
                    seen[o] = r.coverage
        assert seen == dict(per)


records_st = st.lists(
    st.tuples(
        st.sampled_from(PARTS),
        st.integers(min_value=0, max_value=40),
        st.sampled_from([b"x", b"y", None]),
        st.integers(min_value=0, max_value=20),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=25, deadline=None)
@given(records_st)
def test_previous_and_prior_max_across_chunks(spark, recs):
    by_id = {}
    for (t, p), o, v, ts in recs:
        by_id.setdefault((t, p, o), (v, ts))
    rows = [(t, p, o, v, ts) for (t, p, o), (v, ts) in by_id.items()]
    # Every record once more, as exact copies.
    df = spark.createDataFrame(rows + rows[: len(rows) // 2], "topic string, partition int, offset bigint, value binary, ts int")
    got = {
        (r.topic, r.partition, r.offset): (r.prev_offset, None if r.prev_value is None else bytes(r.prev_value))
        for r in previous_in_partition(df, ["value"], chunk=4).collect()
    }
    highs = {(r.topic, r.partition, r.offset): r.high for r in prior_max_in_partition(df, "ts", "high", chunk=4).collect()}
    assert len(got) == len(rows) and len(highs) == len(rows)
    for key in {(t, p) for t, p, *_ in rows}:
        seq = sorted((o, v, ts) for t, p, o, v, ts in rows if (t, p) == key)
        best = None
        for i, (o, v, ts) in enumerate(seq):
            prev = (seq[i - 1][0], seq[i - 1][1]) if i else (None, None)
            assert got[(*key, o)] == prev
            assert highs[(*key, o)] == best
            best = ts if best is None else max(best, ts)


def test_top_k_ties_break_by_code_point(spark):
    rows = [("g", "b", 2), ("g", "a", 2), ("g", "é", 2), ("g", "z", 1), ("g", "", 2), ("h", "q", 1)]
    df = spark.createDataFrame(rows, "grp string, word string, count int")
    got = [(r.grp, r["rank"], r.word) for r in top_k_per_group(df, ["grp"], by_count(), 3).orderBy("grp", "rank").collect()]
    assert got == [("g", 1, ""), ("g", 2, "a"), ("g", 3, "b"), ("h", 1, "q")]
