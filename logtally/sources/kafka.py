"""Kafka source options for the word-count job.

This module builds the options of Spark's Kafka source (``format("kafka")``) from the
job's settings and restored positions. The connector is a separate Spark package; the
options are plain dictionaries so they can be checked without a broker.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from logtally.sources.subscription import parse_topics

EARLIEST = -2
LATEST = -1


def _brokers(brokers: str) -> str:
    named = [b.strip() for b in str(brokers or "").split(",") if b.strip()]
    if not named:
        raise ValueError("the broker list is blank")
    return ",".join(named)


def starting_offsets_json(positions: Iterable[tuple[str, int, int]]) -> str:
    """``startingOffsets`` JSON from ``(topic, partition, offset)`` triples.

    Use -2 for earliest and -1 for latest. Every partition of the subscribed topics
    must be named, or the source refuses to start.
    """
    spec: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        spec.setdefault(topic, {})[str(int(partition))] = int(offset)
    return json.dumps(spec, sort_keys=True)


def source_options(
    brokers: str,
    topics: str | Iterable[str],
    starting: str | Mapping | None = None,
    ending: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` (or ``spark.read`` with ``ending``).

    A blank broker or topic list raises ``ValueError``: the job must not start without
    them. Without ``starting`` a new query starts at the latest offsets, as a consumer
    without a reset policy does; a checkpoint, when present, overrides it.
    """
    opts = {
        "kafka.bootstrap.servers": _brokers(brokers),
        "subscribe": ",".join(parse_topics(topics)),
        "startingOffsets": "latest" if starting is None else (starting if isinstance(starting, str) else json.dumps(starting)),
        "failOnDataLoss": "true",
    }
    if ending is not None:
        opts["endingOffsets"] = ending
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def kafka_stream(spark: SparkSession, brokers: str, topics: str | Iterable[str], **kw) -> DataFrame:
    """A streaming DataFrame over the topics, in the source's columns."""
    return spark.readStream.format("kafka").options(**source_options(brokers, topics, **kw)).load()


def kafka_range(spark: SparkSession, brokers: str, topics: str | Iterable[str], starting: str, ending: str) -> DataFrame:
    """A bounded read of ``[starting, ending)`` per partition, the read behind one batch."""
    return spark.read.format("kafka").options(**source_options(brokers, topics, starting=starting, ending=ending)).load()


def starting_offsets_for(starts: DataFrame) -> str:
    """``startingOffsets`` JSON from a ``topic, partition, start_offset`` table, such as
    ``plans.ledger.kafka_starting_offsets``. One row per partition reaches the driver."""
    rows = starts.select("topic", "partition", "start_offset").collect()
    return starting_offsets_json((r.topic, r.partition, r.start_offset) for r in rows)


def topic_partitions(spark: SparkSession, brokers: str, topics: str | Iterable[str]) -> DataFrame:
    """The partitions (``topic, partition``) that the brokers have of the topics, asked from Kafka's own client.

    The client comes with the Kafka connector. Topics that don't exist have no rows.
    """
    jvm = spark._jvm
    settings = jvm.java.util.Properties()
    settings.put("bootstrap.servers", _brokers(brokers))
    admin = jvm.org.apache.kafka.clients.admin.AdminClient.create(settings)
    try:
        there = set(admin.listTopics().names().get())
        wanted = jvm.java.util.ArrayList()
        for topic in parse_topics(topics):
            if topic in there:
                wanted.add(topic)
        found = admin.describeTopics(wanted).allTopicNames().get()
        rows = [(topic, p.partition()) for topic in found for p in found[topic].partitions()]
    finally:
        admin.close()
    return spark.createDataFrame(rows, "topic string, partition int")
