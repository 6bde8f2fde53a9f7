"""Checks of the raw job settings, before a job starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import is_blank, split_whitespace
from logtally.sources.archive import read_job_settings


def effective_settings(settings: DataFrame) -> DataFrame:
    """One row per (job, setting): the value on the job's last line for that setting.

    A later line wins even when its value is null. Setting names compare exactly.
    """
    last = F.max(F.struct("line_no", "value"))
    return settings.groupBy("job_name", "setting").agg(last.alias("_l")).select(
        "job_name", "setting", F.col("_l.value").alias("value")
    )


def validate_settings(settings: DataFrame) -> DataFrame:
    """Per job: valid, or the first failing check among ``no_broker``, ``no_topic`` and
    ``no_database`` (a blank value is absent, null or white space only)."""
    eff = effective_settings(settings)
    wanted = {"kafka.broker": "_broker", "kafka.topic": "_topic", "hive.db.name": "_db"}
    jobs = settings.select("job_name").distinct()
    flat = eff.where(F.col("setting").isin(list(wanted))).groupBy("job_name").agg(
        *[F.max(F.when(F.col("setting") == k, F.struct("value"))).alias(v) for k, v in wanted.items()]
    )
    joined = jobs.join(flat, "job_name", "left")
    reason = (
        F.when(is_blank(F.col("_broker.value")), "no_broker")
        .when(is_blank(F.col("_topic.value")), "no_topic")
        .when(is_blank(F.col("_db.value")), "no_database")
    )
    return joined.select("job_name", reason.isNull().alias("valid"), reason.alias("reason"))


def validate_job_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of every job in the settings table."""
    return validate_settings(read_job_settings(spark, tables_dir))


def subscriptions(settings: DataFrame) -> DataFrame:
    """Per job with at least one topic: the sorted distinct topic names of its effective
    ``kafka.topic`` value, split on runs of white space."""
    eff = effective_settings(settings).where(F.col("setting") == "kafka.topic")
    topics = F.array_sort(F.array_distinct(split_whitespace("value")))
    return (
        eff.select("job_name", topics.alias("topics"))
        .where(F.size("topics") > 0)
        .select("job_name", "topics", F.size("topics").cast("int").alias("n_topics"))
    )


def resolve_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribed topics of every job in the settings table."""
    return subscriptions(read_job_settings(spark, tables_dir))


# Reference SQL (DuckDB, over the tables as views of the same names) stating what the
# jobs above return; the test suite compares each job with its statement. The data's
# white space is ASCII, where RE2's ``\s`` and Java's white space agree.

_EFFECTIVE = """eff AS (
  SELECT job_name, setting, value FROM job_settings
  QUALIFY row_number() OVER (PARTITION BY job_name, setting ORDER BY line_no DESC) = 1)"""

VALIDATE_JOB_SETTINGS_SQL = f"""
WITH {_EFFECTIVE},
jobs AS (SELECT DISTINCT job_name FROM job_settings),
f AS (
  SELECT j.job_name, b.value AS broker, t.value AS topic, d.value AS db FROM jobs j
  LEFT JOIN eff b ON b.job_name = j.job_name AND b.setting = 'kafka.broker'
  LEFT JOIN eff t ON t.job_name = j.job_name AND t.setting = 'kafka.topic'
  LEFT JOIN eff d ON d.job_name = j.job_name AND d.setting = 'hive.db.name'),
r AS (
  SELECT job_name,
         CASE WHEN broker IS NULL OR regexp_full_match(broker, '\\s*') THEN 'no_broker'
              WHEN topic IS NULL OR regexp_full_match(topic, '\\s*') THEN 'no_topic'
              WHEN db IS NULL OR regexp_full_match(db, '\\s*') THEN 'no_database' END AS reason
  FROM f)
SELECT job_name, reason IS NULL AS valid, reason FROM r
"""

RESOLVE_SUBSCRIPTIONS_SQL = f"""
WITH {_EFFECTIVE},
s AS (
  SELECT job_name,
         list_sort(list_distinct(list_filter(regexp_split_to_array(coalesce(value, ''), '\\s+'), lambda x: x <> '')))
           AS topics
  FROM eff WHERE setting = 'kafka.topic')
SELECT job_name, topics, CAST(len(topics) AS INTEGER) AS n_topics FROM s WHERE len(topics) > 0
"""
