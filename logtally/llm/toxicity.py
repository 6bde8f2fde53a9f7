"""Toxicity of texts by their highest-scoring passages.

Words are scored by how much likelier they are in toxic than in other training texts: a
log odds ratio with a Dirichlet prior, which pulls rare words to zero. One pass over a
text finds all maximal scoring passages. The best scores of harmless texts follow an
extreme-value distribution that depends on the text's length; it turns a text's
passages into the chance that they are no accident.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.labels import labelled_sample
from logtally.session import shared_root

#: Labelled texts of each kind that the scores are learned from, at most. This bounds the model.
TRAINING_TEXTS = 4_000
#: Pseudo-counts of the prior, shared out by how frequent words are.
PRIOR = 500.0
#: Standard errors that are taken off a word's log odds, and what must be left of them to count.
EVIDENCE = 1.5
LEAST_SCORE = 0.5
#: Score of each word without one. It ends passages and keeps chance words from adding up.
NEUTRAL = -0.05
#: What counts as a letter of a word; all other bytes become spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class ToxicityModel(NamedTuple):
    scores: dict[str, float]
    #: Rate of the passages' scores in harmless texts, and expected passages per word.
    decay: float
    per_word: float
    #: Toxic training texts for each harmless one.
    odds: float


def _words(text: pa.StringScalar) -> list[str]:
    return text.as_buffer().to_pybytes().translate(_LETTERS).decode().split() if text.is_valid else []


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in one pass.

    No segment can be made longer or shorter, or joined with another, and score more.
    """
    # Start, end, sums before and after, and the last earlier segment with a lower sum before it.
    # These links skip what can't be joined, so the work grows with the text alone.
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for i in np.flatnonzero(scores > 0).tolist():
        total += float(scores[at:i].sum())
        start, before, after = i, total, total + float(scores[i])
        total, at = after, i + 1
        k = len(found) - 1
        while k >= 0:
            first, _, left, right, lower = found[k]
            if left < before:
                if right >= after:
                    break
                start, before = first, left
                del found[k:]
            k = lower
        found.append((start, i + 1, before, after, k))
    return [(a, b, right - left) for a, b, left, right, _ in found]


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", limit: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn the words' scores and the calibration from texts that ``labels`` marks 0 or 1.

    At most ``limit`` texts of each label are used, chosen by a hash of their ids. A word
    counts once for each word that it follows, so copies of a text add no evidence.
    Without both labels all texts score the same.
    """
    rows, total = labelled_sample(docs, labels, label_col, limit)
    if not (total.get(0) and total.get(1)):
        return ToxicityModel({}, 1.0, 1.0, 1.0)
    shared_root(docs.sparkSession)
    rows = rows.checkpoint()
    uses = rows.select("label", F.explode(_words_in_context(F.col("text"))).alias("use")).select("label", "use.*").distinct()
    words = uses.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("harmless")).checkpoint()
    scores = {r.word: r.score for r in word_scores(words).collect()}
    harmless = rows.where("label = 0").select(_passage_scores(F.col("text"), scores).alias("found")).select("found.*")
    summed = F.aggregate("scores", F.lit(0.0), lambda a, b: a + b)
    words, n, points = harmless.agg(F.sum("n_words"), F.sum(F.size("scores")), F.sum(summed)).first()
    return ToxicityModel(scores, ((n or 0) + 1) / ((points or 0) + 1), ((n or 0) + 0.5) / ((words or 0) + 1), total[1] / total[0])


def word_scores(words: DataFrame) -> DataFrame:
    """The log odds of words that are surely likelier in one kind of text: ``(word, score)``.

    ``words`` counts the uses of each word in ``toxic`` and ``harmless`` texts. Half a use
    is added to both, so that a word never seen in one of them has a finite error.
    """
    all_toxic, all_harmless = (float(n or 0) for n in words.agg(F.sum("toxic"), F.sum("harmless")).first())
    share = PRIOR * (F.col("toxic") + F.col("harmless")) / (all_toxic + all_harmless or 1.0)
    seen = [(F.col(c) + share + 0.5, total + PRIOR) for c, total in (("toxic", all_toxic), ("harmless", all_harmless))]
    toxic, harmless = (F.ln(n / (total + 0.5 - n)) for n, total in seen)
    odds, error = toxic - harmless, F.sqrt(1 / seen[0][0] + 1 / seen[1][0])
    sure = F.abs(odds) - EVIDENCE * error
    return words.where(sure > LEAST_SCORE).select("word", (F.signum(odds) * sure).alias("score"))


def _words_in_context(text: Column) -> Column:
    """The distinct pairs of a word and a hash of the word before it."""
    kind = pa.list_(pa.struct({"word": pa.string(), "after": pa.int32()}))

    @F.arrow_udf("array<struct<word: string, after: int>>")
    def pairs(texts: pa.Array) -> pa.Array:
        words = [_words(x) for x in texts]
        return pa.array([[{"word": b, "after": crc32(a.encode()) >> 1} for a, b in {*zip(["", *w], w)}] for w in words], kind)

    return pairs(text)


def _passage_scores(text: Column, scores: dict[str, float]) -> Column:
    """Number of words, and the passages of a text as (start, end) and scores."""
    kind = pa.struct({"n_words": pa.int64(), "starts": pa.list_(pa.int32()), "ends": pa.list_(pa.int32()), "scores": pa.list_(pa.float64())})

    @F.arrow_udf("struct<n_words: long, starts: array<int>, ends: array<int>, scores: array<double>>")
    def found(texts: pa.Array) -> pa.Array:
        rows, get = [], scores.get
        for text in texts:
            words = _words(text)
            own = passages(np.fromiter([get(w, NEUTRAL) for w in words], float, len(words)))
            rows.append({"n_words": len(words), "starts": [p[0] for p in own], "ends": [p[1] for p in own], "scores": [p[2] for p in own]})
        return pa.array(rows, kind)

    return found(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents with one more column, ``toxicity``, a struct of

    * ``score``: the chance that the text is toxic, from 0 to 1,
    * ``n_words`` and the ``starts``, ``ends`` (in words) and ``scores`` of its passages.

    The number of passages by chance that reach a score falls exponentially with it and
    grows with the text. Null and empty texts have no passages and get the lowest score.
    """
    found = docs.withColumn("toxicity", _passage_scores(F.col(text_col), model.scores))
    best = F.coalesce(F.array_max("toxicity.scores"), F.lit(0.0))
    # Passages expected by chance with at least the best score, for a text of this length.
    expected = F.greatest("toxicity.n_words", F.lit(1)) * model.per_word * F.exp(-model.decay * best)
    chance = -F.expm1(-expected)
    surprise = F.when(best > 0, model.odds / F.greatest(chance, F.lit(1e-12))).otherwise(F.lit(0.05) * model.odds)
    return found.withColumn("toxicity", F.struct((surprise / (1 + surprise)).alias("score"), "toxicity.*"))
