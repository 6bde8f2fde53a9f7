"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from logtally.plans import ledger, legacy, logs, settings, windows
from tests.compare import diff, duck, duck_rows, spark_rows

CASES = {
    "distinct_records": (logs.distinct_records, logs.DISTINCT_RECORDS_SQL),
    "topic_subscribe": (logs.topic_subscribe, logs.TOPIC_SUBSCRIBE_SQL),
    "producer_retry_duplicates": (logs.producer_retry_duplicates, logs.PRODUCER_RETRY_DUPLICATES_SQL),
    "message_key_counts": (logs.message_key_counts, logs.MESSAGE_KEY_COUNTS_SQL),
    "partition_message_counts": (logs.partition_message_counts, logs.PARTITION_MESSAGE_COUNTS_SQL),
    "minute_message_stats": (logs.minute_message_stats, logs.MINUTE_MESSAGE_STATS_SQL),
    "late_messages": (logs.late_messages, logs.LATE_MESSAGES_SQL),
    "offsets_for_time": (logs.offsets_for_time, logs.OFFSETS_FOR_TIME_SQL),
    "latest_record_per_key": (logs.latest_record_per_key, logs.LATEST_RECORD_PER_KEY_SQL),
    "batch_offset_ranges": (windows.batch_offset_ranges, windows.BATCH_OFFSET_RANGES_SQL),
    "restore_positions": (ledger.restore_positions, ledger.RESTORE_POSITIONS_SQL),
    "kafka_starting_offsets": (ledger.kafka_starting_offsets, ledger.KAFKA_STARTING_OFFSETS_SQL),
    "ledger_compact": (ledger.ledger_compact, ledger.LEDGER_COMPACT_SQL),
    "ledger_run_summary": (ledger.ledger_run_summary, ledger.LEDGER_RUN_SUMMARY_SQL),
    "consumer_lag": (ledger.consumer_lag, ledger.CONSUMER_LAG_SQL),
    "lag_history": (ledger.lag_history, ledger.LAG_HISTORY_SQL),
    "offset_range_scan": (ledger.offset_range_scan, ledger.OFFSET_RANGE_SCAN_SQL),
    "unread_messages": (ledger.unread_messages, ledger.UNREAD_MESSAGES_SQL),
    "resume_from_positions": (ledger.resume_from_positions, ledger.RESUME_FROM_POSITIONS_SQL),
    "ledger_gap_audit": (ledger.ledger_gap_audit, ledger.LEDGER_GAP_AUDIT_SQL),
    "ledger_overlap_audit": (ledger.ledger_overlap_audit, ledger.LEDGER_OVERLAP_AUDIT_SQL),
    "legacy_word_totals": (legacy.legacy_word_totals, legacy.LEGACY_WORD_TOTALS_SQL),
    "legacy_store_audit": (legacy.legacy_store_audit, legacy.LEGACY_STORE_AUDIT_SQL),
    "legacy_position_import": (legacy.legacy_position_import, legacy.LEGACY_POSITION_IMPORT_SQL),
    "validate_job_settings": (settings.validate_job_settings, settings.VALIDATE_JOB_SETTINGS_SQL),
    "resolve_subscriptions": (settings.resolve_subscriptions, settings.RESOLVE_SUBSCRIPTIONS_SQL),
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = job(spark, tables_dir)
    cols, want = duck_rows(duck(tables_dir), sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in cols]
    have = spark_rows(got)
    assert have == want, diff(have, want)
