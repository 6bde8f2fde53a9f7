"""Readers: the archived message log, the offset ledger, legacy tables and Kafka."""

from logtally.sources.archive import (
    read_job_settings,
    read_kv_positions,
    read_ledger,
    read_legacy_counts,
    read_messages,
    stream_messages,
    table_path,
)
from logtally.sources.subscription import parse_topics, select_topics

__all__ = [
    "read_job_settings",
    "read_kv_positions",
    "read_ledger",
    "read_legacy_counts",
    "read_messages",
    "stream_messages",
    "table_path",
    "parse_topics",
    "select_topics",
]
