"""Subscriptions, Kafka options and settings parsing."""

from __future__ import annotations

import json

import pytest

from logtally.sources.kafka import source_options, starting_offsets_json
from logtally.sources.subscription import parse_topics


def test_parse_topics_whitespace_and_repeats():
    assert parse_topics("feed.posts  ops.alerts\tfeed.posts Feed.Posts search.queries") == [
        "feed.posts",
        "ops.alerts",
        "Feed.Posts",
        "search.queries",
    ]
    assert parse_topics(" a\nb\u001fc ") == ["a", "b", "c"]
    assert parse_topics(["x", "x", "y"]) == ["x", "y"]


@pytest.mark.parametrize("blank", ["", "   ", "\t\n", []])
def test_blank_topic_list_is_an_error(blank):
    with pytest.raises(ValueError):
        parse_topics(blank)


def test_kafka_options_require_brokers_and_topics():
    with pytest.raises(ValueError):
        source_options("  ", "a")
    with pytest.raises(ValueError):
        source_options("host:9092", " ")
    opts = source_options(" h1:9092 , h2:9092 ", "a b a", max_offsets_per_trigger=1000)
    assert opts["kafka.bootstrap.servers"] == "h1:9092,h2:9092"
    assert opts["subscribe"] == "a,b"
    assert opts["startingOffsets"] == "latest"
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_starting_offsets_name_every_partition():
    spec = json.loads(starting_offsets_json([("a", 0, 17), ("a", 1, -2), ("b", 0, 5)]))
    assert spec == {"a": {"0": 17, "1": -2}, "b": {"0": 5}}


def test_load_job_settings(spark, sf001):
    from logtally.config import load_job_settings
    from logtally.sources.archive import read_job_settings

    settings = read_job_settings(spark, sf001)
    job = load_job_settings(settings, "wc-override")
    assert job.topics == ("ops.alerts", "search.queries") and job.database == "wc_ops"
    assert job.interval == "60 seconds" and job.max_files == 10
    for name in ("wc-alerts", "wc-notopic", "wc-nodb", "wc-search"):
        with pytest.raises(ValueError):
            load_job_settings(settings, name)


def test_starting_offsets_from_ledger(spark, sf001):
    from logtally.plans.ledger import kafka_starting_offsets
    from logtally.sources.kafka import starting_offsets_for

    spec = json.loads(starting_offsets_for(kafka_starting_offsets(spark, sf001)))
    assert set(spec) == {"feed.posts", "feed.comments", "support.chat", "search.queries", "search.queries.v2", "ops.alerts"}
    assert all(isinstance(v, int) for parts in spec.values() for v in parts.values())


def test_launch_options_start_from_ledger_on_every_start(spark, sf001, tmp_path):
    from logtally.config import JobSettings
    from logtally.sources.archive import read_messages
    from logtally.streaming.launch import launch_options
    from logtally.streaming.wordcount import run_id_for

    settings = JobSettings("wc", "h:9092", ("feed.posts", "ops.alerts"), "db")
    ledger = f"{sf001}/offset_ledger.parquet"
    parts = read_messages(spark, sf001).select("topic", "partition")
    opts = launch_options(spark, settings, ledger, partitions=parts)
    spec = json.loads(opts["startingOffsets"])
    assert set(spec) == {"feed.posts", "ops.alerts"}
    assert len(spec["feed.posts"]) == 4 and all(v >= 0 for v in spec["feed.posts"].values())
    assert opts["subscribe"] == "feed.posts,ops.alerts"

    fresh = launch_options(spark, settings, str(tmp_path / "no-ledger"))
    assert fresh["startingOffsets"] == "latest"

    run_id_for(spark, str(tmp_path / "ck"))  # all that a failed first start leaves
    assert launch_options(spark, settings, ledger, partitions=parts) == opts
