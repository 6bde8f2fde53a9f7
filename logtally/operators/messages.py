"""Message-level operators: de-duplication, decoding and tokenizing.

A log record is identified by (topic, partition, offset). Archived copies of the log
may hold the same record more than once; copies agree in every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.text import decode_utf8, split_words
from logtally.schema import MESSAGE_ID


def distinct_messages(messages: DataFrame, columns: Sequence[str] | None = None, partitions: int | None = None) -> DataFrame:
    """One row per record, keeping ``columns`` (default: all), identity columns included.

    Because copies agree in every column, a plain ``distinct`` over the projected
    columns is exact. It plans as one hash aggregate with a map-side partial that drops
    copies before the shuffle, and the shuffle key (the whole projected row, offset
    included) spreads evenly however skewed topics, partitions or keys are. Callers
    project only what they need, and derive small per-record figures before calling,
    so that large values enter the shuffle only when the job reads their text.
    ``partitions`` deals the records by identity to that many tasks.
    """
    cols = list(columns) if columns is not None else list(messages.columns)
    for c in reversed(MESSAGE_ID):
        if c not in cols:
            cols.insert(0, c)
    messages = messages.select(*cols)
    return (messages.repartition(partitions, *MESSAGE_ID) if partitions else messages).distinct()


def decode(messages: DataFrame, keep: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Project a record to text: ``msg_key`` and ``line`` are the key and value decoded
    as UTF-8, with each ill-formed sequence replaced by one U+FFFD."""
    return messages.select(
        *keep,
        decode_utf8("key").alias("msg_key"),
        decode_utf8("value").alias("line"),
    )


def lines(messages: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Payload projection: ``line`` is the decoded value; the key and metadata are dropped
    unless listed in ``keep``."""
    return messages.select(*keep, decode_utf8("value").alias("line"))


def tokens(
    df: DataFrame,
    keep: Sequence[str] = (),
    line: str = "line",
    with_pos: bool = False,
    outer: bool = False,
) -> DataFrame:
    """One row per token occurrence of ``line``, split as the job does.

    ``with_pos`` adds ``pos``, the token's index in its message from 0. ``outer`` keeps
    messages without tokens as one row with null ``word`` and ``pos``, so that
    per-message figures can be computed in the same pass.
    """
    arr = split_words(line)
    if with_pos:
        gen = F.posexplode_outer(arr) if outer else F.posexplode(arr)
        return df.select(*keep, gen.alias("pos", "word")).withColumn("pos", F.col("pos").cast("int"))
    gen = F.explode_outer(arr) if outer else F.explode(arr)
    return df.select(*keep, gen.alias("word"))


def message_words(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Tokens of the distinct records of ``messages``: dedup, decode, split.

    Only the value and the identity columns are read from the source, so the scan
    prunes every other column.
    """
    cols = list(dict.fromkeys([*MESSAGE_ID, *keep, "value"]))
    distinct = distinct_messages(messages, cols)
    return tokens(lines(distinct, keep=keep), keep=keep)
