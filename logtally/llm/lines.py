"""Removal of repeated lines, judged by overlapping windows of three lines.

Only built-in functions are used. A single line that recurs says little, three in a row
are a copied passage. Windows are compared over the whole table; every occurrence but
the first is removed, and overlapping windows remove a longer passage as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.expressions import with_value

WINDOW = 3
_SPACE = " \t\n\x0b\x0c\r"


def lines_with_words(text: Column) -> Column:
    """The lines that have more than white space, without the spaces around them."""
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)))
    return F.filter(trimmed, lambda line: line != "")


def _windows(lines: Column, window: int) -> Column:
    """A hash of each run of ``window`` lines, in order."""
    starts = F.when(F.size(lines) >= window, F.sequence(F.lit(0), F.size(lines) - window))
    return F.transform(starts, lambda i: F.xxhash64(*(lines[i + k] for k in range(window))))


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """Windows that stood before: ``(id, digest, repeats)``, one row per document with any.

    ``repeats`` has the windows' first lines, counted from 0 over the lines with words.
    Documents are ordered by id, null first, and then by a hash of the text.
    """
    windows = with_value(lines_with_words(F.col(text_col)), lambda lines: _windows(lines, window))
    hashes = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), windows.alias("windows"))
    places = hashes.select("id", "digest", F.posexplode("windows").alias("line", "window"))
    first = places.groupBy("window").agg(F.min(F.struct("id", "digest", "line")).alias("first"), F.count("*").alias("n"))
    later = places.join(first.where("n > 1"), "window").where(~F.struct("id", "digest", "line").eqNullSafe(F.col("first")))
    return later.groupBy("id", "digest").agg(F.array_sort(F.collect_set("line")).alias("repeats"))


def _without(lines: Column, repeats: Column, window: int) -> Column:
    """All lines of a text, as they are, but those from the first to the last of each repeated window.

    The sorted places ``repeats``, where windows begin, count only lines with words.
    """
    numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    with_words = F.filter(numbers, lambda i: F.btrim(lines[i], F.lit(_SPACE)) != "")

    def cut(places: Column) -> Column:
        def after(start: Column, i: Column) -> Column:
            following, begin = F.get(repeats, i + 1), places[start + window - 1] + 1
            end = F.when(following.isNull(), F.size(lines)).when(following > start + window, F.get(places, following)).otherwise(begin)
            return F.slice(lines, begin + 1, end - begin)

        return F.concat(F.slice(lines, F.lit(1), places[repeats[0]]), F.flatten(F.transform(repeats, after)))

    return with_value(with_words, cut)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents with later occurrences of ``window`` equal lines cut from their texts.

    Lines are compared without the spaces around them, and blank ones don't count. What
    isn't cut stays as it was, indentation and blank lines included; blank lines inside a
    cut passage go with it. One more column, ``n_removed_lines``, counts all cut lines. No
    row is dropped, though a text may become empty. Rows with
    equal id and text count as one document and get the same result. Null texts and
    those of fewer than ``window`` lines are never changed.
    """
    found = repeated_windows(docs, id_col, text_col, window).select(
        F.col("id").alias("_id"), F.col("digest").alias("_digest"), F.col("repeats").alias("_repeats")
    )
    joined = docs.join(found, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_digest")), "left")

    def cut(lines: Column) -> Column:
        result = lambda kept: F.struct(F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("n"))
        return with_value(_without(lines, F.col("_repeats"), window), result)

    changed = F.when(F.col("_repeats").isNotNull(), with_value(F.split(text_col, "\n"), cut))
    unchanged = F.struct(F.col(text_col).alias("text"), F.lit(0).alias("n"))
    return (
        joined.withColumn("_cut", F.coalesce(changed, unchanged))
        .withColumns({"n_removed_lines": F.col("_cut.n"), text_col: F.col("_cut.text")})
        .drop("_id", "_digest", "_repeats", "_cut")
    )
