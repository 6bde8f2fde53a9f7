"""Allow and block lists of URL patterns, all matched at once.

The patterns are packed into the bits of a few machine words. A text's state has a bit
for every place in every pattern that it may have reached; one shift and two masks take
it past a character (the Shift-And algorithm). Wildcards keep their bit alive. A batch
of URLs moves through the patterns together, character by character.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hosts and paths that are blocked where no list names the site.
BLOCKED = (
    *(f"*{word}*/**" for word in ("adult", "bets", "casino", "escort", "free-money", "jackpot", "lottery", "payday", "pills", "porn", "spam", "torrent", "viagra", "warez", "xxx")),
    *(f"{start}{part}*/**" for start in ("", "*.") for part in ("ad.", "ads.", "ads-", "adserver", "click.", "track.", "tracker.")),
    *(f"*/**/{part}/**" for part in ("ads", "banners", "doubleclick")),
)


class SiteRule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class GlobAutomaton:
    """Matches whole texts against glob patterns.

    ``*`` stands for any characters but ``/``, ``**`` for any characters at all, ``?``
    for one character but ``/``. Everything else stands for itself.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        here, start, end = 0, 0, []
        moves, stays = [0] * 256, [0] * 256
        for pattern in patterns:
            start |= 1 << here
            rest = pattern.encode()
            while rest:
                if rest[:1] == b"*":
                    deep = rest[:2] == b"**"
                    for c in range(256):
                        if deep or c != ord("/"):
                            stays[c] |= 1 << here
                    rest = rest[1 + deep :]
                    continue
                here += 1
                for c in range(256) if rest[:1] == b"?" else rest[:1]:
                    if c != ord("/") or rest[:1] == b"/":
                        moves[c] |= 1 << here
                rest = rest[1:]
            end.append(here)
            here += 1
        self.words = -(-max(here, 1) // 64)
        self.start = self._packed([start])[0]
        self.moves, self.stays = self._packed(moves), self._packed(stays)
        self.ends = np.array(end, np.int64)

    def _packed(self, masks: list[int]) -> np.ndarray:
        return np.array([[m >> 64 * w & (1 << 64) - 1 for w in range(self.words)] for m in masks], np.uint64)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """For each text and each pattern, whether it matches."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])[order] if len(texts) else sizes
        letters = np.frombuffer(b"".join(texts), np.uint8)
        state = np.repeat(self.start[None], len(texts), 0)
        shorter = np.sort(sizes)
        for i in range(int(sizes.max(initial=0))):
            alive = len(texts) - int(np.searchsorted(shorter, i, "right"))  # longer texts come first
            now, seen = state[:alive], letters[offsets[:alive] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:alive] = moved & self.moves[seen] | now & self.stays[seen]
        found = np.empty((len(texts), len(self.ends)), bool)
        found[order] = state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & np.uint64(1)
        return found


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule], url_col: str = "url", blocked: Sequence[str] = BLOCKED) -> DataFrame:
    """The pages with one more column, ``filter``: ``host``, ``path``, ``rule``, ``verdict``.

    The longest fitting site rule decides. Without one, a URL that matches a pattern of
    ``blocked`` is blocked and any other is allowed. Null URLs and those without ``://``
    have an empty host and path, and are allowed.
    """
    sites = [p for r in rules for p in (f"{r.host}{r.path}**", f"*.{r.host}{r.path}**")]
    longest_first = sorted(range(len(rules)), key=lambda i: -len(rules[i].name))
    kind = pa.struct({"rule": pa.string(), "verdict": pa.string()})

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judge(urls: pa.Array) -> pa.Array:
        found = GlobAutomaton([*sites, *blocked]).match([u.encode() for u in urls.to_pylist()])
        bad = found[:, len(sites) :].any(1)
        rule, verdict = np.full(len(found), None, object), np.where(bad, "block", "allow").astype(object)
        for i in reversed(longest_first):
            fits = found[:, 2 * i] | found[:, 2 * i + 1]
            rule[fits], verdict[fits] = rules[i].name, rules[i].verdict
        return pa.StructArray.from_arrays([pa.array(rule, pa.string()), pa.array(verdict, pa.string())], fields=list(kind))

    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    verdict = judge(F.concat(host, path))
    return pages.withColumn("filter", verdict).withColumn("filter", F.struct(host.alias("host"), path.alias("path"), "filter.rule", "filter.verdict"))
