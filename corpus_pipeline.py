"""From raw documents to training tokens.

The stages run in order, each on all that the one before it kept. Results are written
between stages, so a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import decontaminate, lines, queries, rules, simhash
from logtally.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a cutoff proven on the labelled ones."""
    _, cutoffs = queries.measured_with_labels(docs, queries.read(spark, sf_dir, "labels"))
    return rules.keep_good(docs, cutoffs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of three lines that stood in an earlier document. No document is dropped."""
    cut = lines.remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).drop("n_removed_lines")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    found = decontaminate.find_contamination(docs, queries.read(spark, sf_dir, "benchmark"))
    return found.where(~decontaminate.is_contaminated()).drop("contamination")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with digests of them and of the decoded text."""
    return queries.tokenized(docs).select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of ``sf_dir``; the tokens that come out."""
    docs = queries.read(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
