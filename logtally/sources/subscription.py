"""Topic subscriptions: whitespace-separated lists, exact and case-sensitive names."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python's ``str.isspace`` is wider than Java's ``Character.isWhitespace``; this class is
# the Java one (space, tab, newline, vertical tab, form feed, carriage return, the
# information separators U+001C..U+001F, and Unicode space separators other than the
# no-break spaces U+00A0, U+2007 and U+202F), so that driver-side and Spark-side
# splitting of a topic list agree.
_JAVA_WS = (
    "\t\n\u000b\f\r\u001c\u001d\u001e\u001f\u0020\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a"
    "\u2028\u2029\u205f\u3000"
)
_WS_RUN = re.compile("[" + re.escape(_JAVA_WS) + "]+")


def parse_topics(topics: str | Iterable[str]) -> list[str]:
    """Distinct topic names of a subscription, in first-seen order.

    A string is split on runs of white space; an iterable is taken as names. A blank
    subscription raises ``ValueError``, as the job refuses to start without topics.
    """
    if isinstance(topics, str):
        names = [t for t in _WS_RUN.split(topics) if t]
    else:
        names = [t for t in topics if t and not _WS_RUN.fullmatch(t)]
    seen: list[str] = []
    for name in names:
        if name not in seen:
            seen.append(name)
    if not seen:
        raise ValueError("the topic list is blank")
    return seen


def select_topics(messages: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Messages of the subscribed topics; names compare exactly, with no prefix match.

    The filter is an ``IN`` list on a column, which Parquet scans take as a pushed filter.
    """
    return messages.where(F.col("topic").isin(parse_topics(topics)))
