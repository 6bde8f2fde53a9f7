"""Job settings: from the raw settings table to a validated job configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.sources.subscription import parse_topics


@dataclass(frozen=True)
class JobSettings:
    """The settings a word-count job needs to start."""

    job_name: str
    brokers: str
    topics: tuple[str, ...]
    database: str
    batch_seconds: int = 60
    max_files: int = 10

    @property
    def interval(self) -> str:
        return f"{self.batch_seconds} seconds"


def load_job_settings(settings: DataFrame, job_name: str) -> JobSettings:
    """The effective settings of ``job_name`` (the last line of each setting wins).

    Raises ``ValueError`` when the broker list, the topic list or the target database
    is blank, so that a misconfigured job never starts. Only one job's handful of rows
    reaches the driver.
    """
    from logtally.plans.settings import effective_settings

    rows = effective_settings(settings.where(F.col("job_name") == job_name)).collect()
    eff = {r.setting: r.value for r in rows}

    def need(name: str, reason: str) -> str:
        value = eff.get(name)
        if value is None or not value.strip():
            raise ValueError(f"{job_name}: {reason}")
        return value.strip()

    brokers = need("kafka.broker", "no_broker")
    topics = tuple(parse_topics(need("kafka.topic", "no_topic")))
    database = need("hive.db.name", "no_database")
    seconds = int((eff.get("batch.seconds") or "60").strip())
    max_files = int((eff.get("max.files") or "10").strip())
    return JobSettings(job_name, brokers, topics, database, seconds, max_files)
