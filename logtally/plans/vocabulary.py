"""What single word counts hide: written forms of one word, and words that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.forms import base_word
from logtally.functions.text import split_words
from logtally.operators.counts import count_words
from logtally.operators.messages import distinct_messages, lines, message_words
from logtally.schema import MESSAGE_ID
from logtally.sources.archive import read_messages


def word_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each base word with its most frequent written form, the number of forms and their total.

    Case, outer punctuation and Unicode form don't matter. Words are counted first, so
    Python sees each distinct word once.
    """
    counts = count_words(message_words(read_messages(spark, tables_dir)), wide=True)
    based = counts.withColumn("base", base_word(F.col("word"))).where("base <> ''")
    return based.groupBy("base").agg(
        F.min_by("word", F.struct(-F.col("count"), F.col("word"))).alias("main_form"),
        F.count("*").alias("forms"),
        F.sum("count").alias("count"),
    )


def word_pairs(messages: DataFrame) -> DataFrame:
    """``first, second``: every two neighbouring words of each distinct message, without empty tokens."""
    distinct = lines(distinct_messages(messages, [*MESSAGE_ID, "value"]))
    words = distinct.select(F.filter(split_words("line"), lambda w: w != "").alias("words"))
    following = F.slice("words", 2, F.size("words"))
    pairs = F.zip_with("words", following, lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return words.select(F.inline(pairs)).where("second is not null")


def common_phrases(spark: SparkSession, tables_dir: str, least: int = 10, factor: int = 2) -> DataFrame:
    """Pairs of words that follow each other at least ``factor`` times as often as by chance.

    Totals of first and second words are sums over the counted pairs, so the log is read
    and shuffled once; rare pairs are dropped before they are joined with these totals.
    """
    pairs = word_pairs(read_messages(spark, tables_dir)).groupBy("first", "second").agg(F.count("*").alias("count"))
    firsts = pairs.groupBy("first").agg(F.sum("count").alias("first_count"))
    seconds = pairs.groupBy("second").agg(F.sum("count").alias("second_count"))
    total = pairs.select(F.sum("count")).scalar()

    def exact(count):
        return count.cast("decimal(19,0)")  # products of two of them still fit a decimal

    frequent = pairs.where(F.col("count") >= least).join(firsts, "first").join(seconds, "second")
    by_chance = exact(F.col("first_count")) * exact(F.col("second_count"))
    return frequent.where(exact(F.col("count")) * exact(total) >= by_chance * factor).select(
        "first", "second", "count", "first_count", "second_count"
    )
