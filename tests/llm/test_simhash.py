import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import Row

from logtally.llm.components import connected_components
from logtally.llm.simhash import fingerprint_links, fingerprint_of, keep_one_of_each, links_in_bucket, near_duplicates


def plain_fingerprint(text, shingle=4):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, ids, distance=4):
    parent = list(range(len(prints)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                parent[max(find(i), find(j))] = min(find(i), find(j))
    groups = {}
    for i in range(len(prints)):
        groups.setdefault(find(i), []).append(ids[i])
    return [min(x for x in groups[find(i)] if x is not None) for i in range(len(prints))]


TEXTS = [None, "", " \t\n ", "one", "One", "one two three", "É é A\x0bb c d e f", "a b c d " * 50]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_matches_plain_version(text):
    assert fingerprint_of((text or "").encode()) == plain_fingerprint(text)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = list(TEXTS)
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([4, 60, 300]))
        texts.append(" ".join(words))
        for _ in range(4):  # a drifting chain of near copies
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words).upper())
    ids = [i * 7 % 1000 for i in range(len(texts))]
    rows = [Row(doc_id=i, text=t, print="x", root=1) for i, t in zip(ids, texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string, root long").repartition(3)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    want = dict(zip(ids, zip(prints, plain_components(prints, ids))))
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == want


@pytest.mark.parametrize("bucket_prints", [500_000, 2])
def test_links_reach_exactly_the_maximum_distance(spark, bucket_prints):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for base in prints[:40]:
        flipped = base
        for bit in rng.sample(range(64), rng.choice([3, 4, 5, 6])):
            flipped ^= 1 << bit
        prints.append(flipped)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"), bucket_prints=bucket_prints)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    joined = [roots.get(signed[i], signed[i]) == roots.get(signed[i + 40], signed[i + 40]) for i in range(40)]
    assert joined == [(prints[i] ^ prints[i + 40]).bit_count() <= 4 for i in range(40)]


def test_ties_repeated_rows_and_missing_ids(spark):
    rows = [(3, "a b c"), (3, "a b c"), (None, "A b C"), (9, None), (8, "")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id) for r in got.collect()) == [(0, 3), (3, 3), (3, 3), (8, 8), (9, 8)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1200)] + [(5, 5), (None, 4)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: 0 if i <= 300 else 1000 for i in [*range(301), *range(1000, 1200)]}
    assert len(got) == 301 + 200


def test_steps_of_a_bucket_find_the_same_links():
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = np.array(sorted({p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in base * 20}), np.uint64)
    at_once, in_steps = ([links_in_bucket(prints, b, 6, 4, size) for b in range(64)] for size in (10**9, 500))
    assert sum(x.shape[1] for x in at_once) > 0
    assert all((np.sort(x) == np.sort(y)).all() for x, y in zip(at_once, in_steps))


def test_one_document_of_each_group_stays_also_with_text_ids(spark):
    rows = [("b", "x y z"), ("a", "X y z"), (None, "x Y z"), ("c", "other words"), (None, "third text"), (None, "third text")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id or "", r.text) for r in kept) == [("", "third text"), ("a", "X y z"), ("c", "other words")]
