"""Plain-Python versions of the jobs' definitions, for comparison on small tables.

Everything here runs on one machine over whole small tables, with Python's own
UTF-8 decoder (which replaces each maximal ill-formed subsequence with U+FFFD) and a
direct statement of Java's ``String.split(" ")`` rules.
"""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq


def java_space_split(line: str | None) -> list[str]:
    """Tokens of ``line`` as Java's ``line.split(" ")`` returns them; none for null."""
    if line is None:
        return []
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(raw: bytes | None) -> str | None:
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def distinct_messages(tables_dir: str) -> list[dict]:
    """Records of the archive, one per (topic, partition, offset)."""
    rows = pq.read_table(f"{tables_dir}/messages.parquet").to_pylist()
    seen: dict[tuple, dict] = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def word_counts(records: list[dict]) -> Counter:
    c: Counter = Counter()
    for r in records:
        c.update(java_space_split(decode(r["value"])))
    return c


def micros(ts) -> int:
    """Microseconds since the epoch of a timezone-aware UTC datetime."""
    import datetime as dt

    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (ts - epoch) // dt.timedelta(microseconds=1)


def from_micros(us: int):
    import datetime as dt

    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)


def minute_of(ts):
    us = micros(ts)
    return from_micros(us - us % 60_000_000)


def ledger_rows(tables_dir: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/offset_ledger.parquet").to_pylist()


def positions(ledger: list[dict]) -> dict:
    pos: dict = {}
    for r in ledger:
        k = (r["topic"], r["partition"])
        pos[k] = max(pos.get(k, r["until_offset"]), r["until_offset"])
    return pos


def batch_members(records: list[dict], ledger: list[dict]) -> dict:
    """(run_id, batch_id) -> records inside any of the batch's ranges."""
    by_part: dict = {}
    for r in ledger:
        by_part.setdefault((r["topic"], r["partition"]), []).append(r)
    out: dict = {}
    for m in records:
        hit = set()
        for r in by_part.get((m["topic"], m["partition"]), []):
            if r["from_offset"] <= m["offset"] < r["until_offset"]:
                hit.add((r["run_id"], r["batch_id"]))
        for b in hit:
            out.setdefault(b, []).append(m)
    for r in ledger:
        out.setdefault((r["run_id"], r["batch_id"]), [])
    return out


def legacy_positions(tables_dir: str, topics) -> dict:
    """Readable (partition, offset) pairs of the legacy store, per topic."""
    import re

    kv = {r["entry_key"]: r["entry_value"] for r in pq.read_table(f"{tables_dir}/kv_positions.parquet").to_pylist()}
    pat = re.compile(r'"([+-]?[0-9]+)"')
    out = {}
    for t in topics:
        p, o = kv.get(t + ".partition"), kv.get(t + ".offset")
        if p is None or o is None:
            continue
        mp, mo = pat.fullmatch(p), pat.fullmatch(o)
        if not (mp and mo):
            continue
        pi, oi = int(mp.group(1)), int(mo.group(1))
        if -(2**31) <= pi < 2**31 and -(2**63) <= oi < 2**63:
            out[t] = (pi, oi)
    return out
