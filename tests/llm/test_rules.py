import random
import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from logtally.llm import rules


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, r in enumerate(zip(words, words[1:], words[2:])) if runs[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(re.findall("[A-Z]", text)), len(lines), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "a b c", "a a a a", "a b c a b c", "a b c b c a", "\x0b é|# \n\n \r\nÉ", "q " * 70_000]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "Dé ", "\t", "# "], k=rng.randint(0, 60))) for _ in range(300)]
    data = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in data.select("text", rules.text_statistics(F.col("text")).alias("s")).collect():
        assert tuple(row.s) == plain_statistics(row.text), row.text


def test_binomial_test_is_exact(spark):
    cases = [(k, n) for n in (1, 50, 300, 1000) for k in range(0, 12)]
    data = spark.createDataFrame(cases, "k long, n long")
    got = data.select("k", "n", rules._surely_below(F.col("k"), F.col("n"), 0.02, F.lit(10), 0.05).alias("sure")).collect()
    for r in got:
        chance = sum(comb(r.n, i) * 0.02**i * 0.98 ** (r.n - i) for i in range(r.k + 1))
        assert r.sure == (r.k < 0.02 * r.n and chance <= 0.005), r


def test_cutoffs_reject_junk_and_keep_good_texts(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    rows = []
    for i in range(3000):
        good = i % 4 > 0
        words = [word() + ("" if good else "###") for _ in range(60)]
        rows.append((i, " ".join(words), "en" if i < 2900 else None, int(good), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int, rule string")
    cutoffs = rules.learn_cutoffs(rules.measure(docs))
    kept = rules.keep_good(docs, cutoffs)
    assert kept.columns == docs.columns
    counts = {tuple(r[:2]): r[2] for r in kept.groupBy(F.col("lang").isNull(), "label").count().collect()}
    assert counts == {(False, 1): 2175, (True, 1): 75, (True, 0): 25}  # too few labels without a language
    assert rules.keep_good(docs.limit(0), cutoffs).count() == 0
    assert rules.learn_cutoffs(rules.measure(docs).limit(0)).count() == 0
