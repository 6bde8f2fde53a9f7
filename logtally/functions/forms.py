"""The base word behind the written forms of a word."""

from __future__ import annotations

from unicodedata import category, normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_outer(letter: str) -> bool:
    """Punctuation or white space. Python also takes U+001C to U+001F as white space, Unicode doesn't."""
    return category(letter)[0] == "P" or letter.isspace() and not "\x1c" <= letter <= "\x1f"


def base_word_of(token: str) -> str:
    """``token`` without outer punctuation and white space, case folded, in Unicode form NFC."""
    start, end = 0, len(token)
    while start < end and _is_outer(token[start]):
        start += 1
    while start < end and _is_outer(token[end - 1]):
        end -= 1
    return normalize("NFC", normalize("NFD", token[start:end]).casefold())


def base_word(token: Column) -> Column:
    """The base word of each token; empty if only punctuation and white space stand in it.

    Spark has no built-in function for Unicode forms, so this runs in Python. Apply it to
    distinct words rather than to every occurrence.
    """

    @F.arrow_udf("string")
    def based(tokens: pa.Array) -> pa.Array:
        return pa.array([None if t is None else base_word_of(t) for t in tokens.to_pylist()], pa.string())

    return based(token)
