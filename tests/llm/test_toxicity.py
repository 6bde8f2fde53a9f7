import random
import time

import numpy as np
from pyspark.sql import functions as F

from logtally.llm import queries
from logtally.llm.toxicity import fit, passages, score_toxicity, word_scores


def best_first(values, low, high):
    """The best segment between two places, and those found in the same way on either side of it."""
    if not any(x > 0 for x in values[low:high]):
        return []
    spans = [(a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
    a, b = max(spans, key=lambda s: sum(values[s[0] : s[1]]))
    return [*best_first(values, low, a), (a, b), *best_first(values, b, high)]


def test_passages_against_their_definition():
    rng = random.Random(5)
    for _ in range(300):
        # Powers of two make every sum its own, so no two segments tie.
        values = [rng.choice((1, -1)) * 2.0**k for k in rng.sample(range(30), rng.randint(0, 14))]
        got = passages(np.array(values))
        assert [(a, b) for a, b, _ in got] == best_first(values, 0, len(values))
        assert all(score == sum(values[a:b]) for a, b, score in got)


def test_the_scan_takes_linear_time():
    start = time.process_time()
    assert len(passages(np.tile([1.0, -1.0], 200_000))) == 200_000
    assert len(passages(np.tile([1.0, -0.5], 200_000))) == 1
    assert time.process_time() - start < 20


def test_words_of_one_kind_of_text_are_telling(spark):
    rows = [("vile", 40, 0), ("kind", 0, 40), ("both", 40, 40), ("rare", 1, 0)]
    words = spark.createDataFrame([*rows, *((f"w{i}", 10, 10) for i in range(200))], "word string, toxic long, harmless long")
    scores = {r.word: r.score for r in word_scores(words).collect()}
    assert scores["vile"] > 1 and scores["kind"] < -1 and scores.keys() == {"vile", "kind"}


def made_up(spark):
    """Texts made up for this test: 'grumbus' and 'snarfle' stand for insults."""
    rng, rows = random.Random(1), []
    for i in range(400):
        words = rng.choices([f"word{k}" for k in range(60)], k=rng.randint(20, 60))
        if i % 4 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = rng.choices(["grumbus", "snarfle", "word1"], [4, 4, 1], k=5)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_texts_and_odd_rows(spark):
    data = made_up(spark)
    model = fit(data.select("doc_id", "text"), data.select("doc_id", "toxic").where("doc_id % 3 <> 1"))
    held = score_toxicity(data.where("doc_id % 3 = 1"), model).collect()
    assert sum((r.toxicity.score >= 0.7) == bool(r.toxic) for r in held) >= 0.97 * len(held)
    rows = [(None, None, 1), (1, "", 2), (1, "", 2), (2, " \n", 3), (3, "word1 " * 300_000 + "grumbus snarfle grumbus snarfle", 4)]
    odd = {r.n_words: r.toxicity for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, n_words int"), model).collect()}
    assert odd[1].score == odd[2].score == odd[3].score < 0.1 and odd[4].n_words == 300_004
    assert odd[4].starts[int(np.argmax(odd[4].scores))] >= 299_999
    assert score_toxicity(data.limit(0), model).count() == 0
    assert fit(data, data.where("toxic = 1")).scores == {}


def test_query_columns(spark, tmp_path):
    data = made_up(spark).unionByName(spark.createDataFrame([(1000, None, None), (1001, "", 1)], "doc_id long, text string, toxic int"))
    data.select("doc_id", "text", F.lit("en").alias("lang")).write.parquet(f"{tmp_path}/documents.parquet")
    data.select("doc_id", F.lit(None).cast("int").alias("quality"), "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    got = queries.toxicity_scores(spark, str(tmp_path))
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = got.collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
