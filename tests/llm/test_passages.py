import random

import numpy as np

from logtally.llm import passages
from logtally.llm.passages import common_run, compact_windows, repeated_passages, shared_segments, shingles


def test_compact_windows_match_their_definition():
    rng = random.Random(1)
    for _ in range(300):
        n, width = rng.randint(0, 25), rng.randint(1, 8)
        hashes = np.array([rng.randrange(30) for _ in range(n)], np.uint64)
        want = set()
        for i in range(n):
            left = right = i
            while left and hashes[left - 1] > hashes[i]:
                left -= 1
            while right < n - 1 and hashes[right + 1] >= hashes[i]:
                right += 1
            if right - left + 1 >= width:
                want.add((left, i, right))
        assert set(compact_windows(hashes, width)) == want


def test_shared_segments_span_small_changes_only():
    a, b = np.arange(100, 400, dtype=np.uint64), np.arange(1000, 1300, dtype=np.uint64)
    b[50:150] = a[20:120]
    b[90:95] = 7
    assert shared_segments(a, b, 46, 0.8) == [(20, 120)]
    b[70:110] = 7
    assert shared_segments(a, b, 46, 0.8) == []
    assert shared_segments(a, a, 46, 0.8) == [(0, 300)]
    assert shared_segments(a[:0], b, 46, 0.8) == []


def test_one_changed_word_hides_no_passage():
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n)]
    for length in (50, 55, 60, 75):
        for place in range(length):
            passage = words(length)
            changed = passage[:place] + words(1) + passage[place + 1 :]
            a, b = (shingles(" ".join(words(20) + p + words(20))) for p in (passage, changed))
            found = shared_segments(a, b, 46, 0.8)
            assert found and all(end - start >= 46 and start < 66 and end > 20 for start, end in found), (length, place)
    short = words(44)
    a, b = (shingles(" ".join(words(20) + short + words(20))) for _ in range(2))
    assert shared_segments(a, b, 46, 0.8) == []


def test_planted_passages_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    line = [word() for _ in range(20)]  # common, but too short
    rows, want = [], {}
    for i in range(0, 120, 3):
        passage = [word() for _ in range(rng.choice([52, 80, 300]))]
        for k in range(3):
            own = list(passage)
            if i % 2 and len(own) >= 300:
                own[rng.randrange(len(own))] = word()
            if i % 4 == 0 and k == 2:
                own = own[:40]
            else:
                want[i + k] = i
            start = rng.randint(0, 100)
            rows.append((i + k, " ".join([word() for _ in range(start)] + own + [word() for _ in range(50)] + line)))
    rows += [(500, rows[0][1]), (501, None), (None, rows[0][1]), (502, ""), (503, "a " * 40)]
    want[500] = 0
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_passages(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == want
    assert all(r.spans is None or all(s.end - s.start >= 50 for s in r.spans) for r in got)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_a_passage_in_many_documents_links_them_across_partitions(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    passage = [word() for _ in range(60)]
    # The first document has only a part of the passage.
    rows = [("a000", " ".join(passage[:30] + [word() for _ in range(60)]))]
    rows += [(f"b{i:03}", " ".join([word() for _ in range(i % 50)] + passage + [word() for _ in range(9)])) for i in range(300)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: "b000" for i, _ in rows[1:]}


def test_a_frequent_phrase_inside_longer_passages_hides_none_of_them(spark):
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n)]
    phrase = words(40)
    texts = [words(10) + phrase + words(10) for _ in range(150)]  # 60 words, each in two documents
    rows = [(i, " ".join(words(30) + texts[i % 150] + words(30))) for i in range(300)]
    rows += [(i, " ".join(words(30) + phrase + words(30))) for i in range(300, 900)]
    rng.shuffle(rows)
    names = {i: k for k, (i, _) in enumerate(rows)}
    docs = spark.createDataFrame([(names[i], text) for i, text in rows], "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert {i: r.class_id for i, r in got.items()} == {names[i]: min(names[i % 150], names[i % 150 + 150]) for i in range(300)}
    assert all([tuple(s) for s in r.spans] == [(30, 90)] for r in got.values())


def test_near_passages_with_a_frequent_phrase_meet_whatever_stands_between_them(spark):
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n)]
    phrase = words(40)
    texts = [words(6) + phrase + words(6) for _ in range(12)]
    changed = [t[:26] + words(1) + t[27:] for t in texts]  # no 50 words in a row are the same
    rows = [(i, " ".join(words(30) + t + words(30))) for i, t in enumerate(texts)]
    rows += [(i, " ".join(words(30) + phrase + words(30))) for i in range(12, 100)]
    rows += [(100 + i, " ".join(words(30) + t + words(30))) for i, t in enumerate(changed)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {k: i for i in range(12) for k in (i, 100 + i)}


def test_similar_passages_have_a_common_run():
    assert common_run(46, 0.8) == 21
    rng, similar = random.Random(7), 0
    for _ in range(2000):
        a = list(range(rng.randint(50, 200)))
        b = list(a)
        for _ in range(rng.randint(1, 5)):
            place = rng.randrange(len(b))
            b[place : place + rng.randint(0, 1)] = [1000 + rng.randrange(1000)] * rng.randint(0, 1)
        one, other = (shingles(" ".join(map(str, words))) for words in (a, b))
        common = np.isin(one, other)
        if min(len(one), len(other)) >= 46 and common.sum() >= 0.8 * len(np.union1d(one, other)):
            similar += 1
            assert max(map(len, "".join("x" if c else " " for c in common).split())) >= 21
    assert similar > 500


def test_only_runs_that_may_be_shared_are_written(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n)]
    phrase = words(20)  # frequent, but too short for a similar passage
    rows = [(i, " ".join(words(100) + phrase + words(100))) for i in range(100)]
    rows += [(100 + i, text) for i, text in rows]
    monkeypatch.setattr(passages, "new_work_dir", lambda spark, name: str(tmp_path / name))
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, [tuple(s) for s in r.spans]) for r in got} == {i: (i % 100, [(0, 220)]) for i in range(200)}
    assert sum(spark.read.parquet(str(f)).count() for f in tmp_path.iterdir()) < 2000
