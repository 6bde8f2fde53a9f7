"""Written forms and phrases, checked against plain-Python versions on whole small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from logtally.functions.forms import base_word_of
from logtally.plans import vocabulary
from tests import brute
from tests.compare import diff, spark_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, brute.distinct_messages(tables_dir)


@pytest.mark.parametrize(
    ("token", "base"),
    [("Ba,", "ba"), ("«Don't!» ", "don't"), ("Straße", "strasse"), ("ÉTÉ", "été"), ("...", ""), ("", ""), ("C++", "c++"), ("\x1ca", "\x1ca"), ("(a.b\t", "a.b"), ("🙂!", "🙂")],
)
def test_base_word(token, base):
    assert base_word_of(token) == base


def test_word_forms(spark, case):
    d, recs = case
    forms = defaultdict(Counter)
    for word, n in brute.word_counts(recs).items():
        if base := base_word_of(word):
            forms[base][word] = n
    want = Counter((b, min(f, key=lambda w: (-f[w], w)), len(f), f.total()) for b, f in forms.items())
    have = spark_rows(vocabulary.word_forms(spark, d))
    assert have == want, diff(have, want)


def test_common_phrases(spark, case):
    d, recs = case
    pairs = Counter()
    for r in recs:
        words = [w for w in brute.java_space_split(brute.decode(r["value"])) if w]
        pairs.update(zip(words, words[1:]))
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    total = pairs.total()
    want = Counter((a, b, n, first[a], second[b]) for (a, b), n in pairs.items() if n >= 10 and n * total >= 2 * first[a] * second[b])
    have = spark_rows(vocabulary.common_phrases(spark, d))
    assert have == want, diff(have, want)


def test_pairs_stay_inside_a_message(spark):
    rows = [("t", 0, 0, b"a b  a b"), ("t", 0, 0, b"a b  a b"), ("t", 0, 1, b"b"), ("t", 0, 2, b""), ("t", 0, 3, None), ("t", 0, 4, b"c c")]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    assert spark_rows(vocabulary.word_pairs(messages)) == Counter({("a", "b"): 2, ("b", "a"): 1, ("c", "c"): 1})
