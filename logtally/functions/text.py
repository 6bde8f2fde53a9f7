"""Text expressions: UTF-8 repair and the job's tokenizer, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, one U+FFFD per maximal ill-formed subsequence.

    Null stays null and empty bytes give the empty string. Valid input is returned
    unchanged: no trimming, case folding or normalization.
    """
    return F.make_valid_utf8(_col(raw).cast("string"))


def is_well_formed_utf8(raw: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (no stray, cut, surrogate or overlong
    sequences); null for null input."""
    return F.is_valid_utf8(_col(raw).cast("string"))


def split_words(line: Column | str) -> Column:
    """Split text on the space character U+0020, as ``String.split(" ")`` in Java does.

    Leading and repeated spaces give empty tokens, which count as words. Trailing
    empty tokens are dropped, an empty line gives one empty token, a line of only
    spaces gives none, and null gives null (no tokens). Tabs, newlines and no-break
    spaces stay inside tokens. ``rtrim`` removes only U+0020, so trimming first and
    splitting after reproduces Java's dropping of trailing empty tokens.
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


# Java's Character.isWhitespace, the separator class of whitespace-separated settings.
_WHITESPACE_RUN = r"\p{javaWhitespace}+"


def split_whitespace(text: Column | str) -> Column:
    """Split on runs of white space, ignoring leading and trailing white space.

    Null or blank text gives an empty array.
    """
    parts = F.split(F.coalesce(_col(text), F.lit("")), _WHITESPACE_RUN)
    return F.filter(parts, lambda s: s != F.lit(""))


def is_blank(text: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = _col(text)
    return c.isNull() | c.rlike(r"^\p{javaWhitespace}*$")
