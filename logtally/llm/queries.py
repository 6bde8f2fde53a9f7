"""The corpus operations applied to the standard tables of a folder.

Each function takes a session and the folder with ``documents``, ``labels``,
``benchmark`` and ``pages``, and works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import align, bpe, bytebpe, decontaminate, lines, merkle, passages, quality, rules, simhash, sitetree, toxicity, urlfilter
from logtally.session import shared_root

#: Thresholds on the scores of quality and toxicity from which a text counts as label 1.
GOOD, TOXIC = 0.3, 0.7
SITE_RULES = (
    urlfilter.SiteRule("block", "net", "/"),
    urlfilter.SiteRule("allow", "example.net", "/en/"),
    urlfilter.SiteRule("block", "example.com", "/de/"),
    urlfilter.SiteRule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _part(parts: int) -> Column:
    """The part of the documents that an id falls in, for held-out tests."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def tokenized(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` of each document."""
    model = bpe.read_model(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), model).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", bpe.decode(F.col("ids"), model).alias("decoded"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    return tokenized(read(spark, sf_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def byte_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes that they decode to."""
    ranks = bytebpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    packed = read(spark, sf_dir, "documents").select("doc_id", bytebpe.encode(F.col("text"), ranks).alias("ids"))
    return packed.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bytebpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers' tokens of each document match, and how usual each match is in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    ranks, pieces = bytebpe.read_ranks(os.path.join(folder, "byte_bpe_50k.json")), align.read_pieces(os.path.join(folder, "piece_bpe_32k.model"))
    aligned = align.align(read(spark, sf_dir, "documents").select("doc_id", "text"), ranks, pieces)
    digest = F.when(F.col("aligned.n_groups") > 0, F.sha2("aligned.groups", 256)).otherwise("").alias("groups_sha256")
    figures = aligned.select("doc_id", "aligned.n_a", "aligned.n_b", "aligned.n_groups", digest, "aligned.links")
    return align.rate_links(figures).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place in a Merkle manifest, and whether a copy without line breaks is found out.

    The copy differs for every second document, by a hash of its id.
    """
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    copied = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = read(spark, sf_dir, "documents").select(
        "doc_id", "source", merkle.row_digest(*map(F.col, columns)).alias("leaf"), merkle.row_digest(*map(F.col, columns[:-1]), copied).alias("copy")
    )
    proven = merkle.prove_rows(docs, F.col("leaf"), "source", "doc_id")
    folded = proven.withColumn("folded_root", merkle.fold(F.col("copy"), F.col("merkle.proof")))
    return folded.select(
        "doc_id", "leaf", "merkle.subroot", "merkle.root", merkle.proof_digest(F.col("merkle.proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("merkle.root")).alias("verified"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents without later occurrences of three equal lines in a row."""
    return lines.remove_repeated_lines(read(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from four fifths of the labels."""
    docs = read(spark, sf_dir, "documents")
    network = quality.fit(docs, read(spark, sf_dir, "labels").where(_part(5) != 0))
    scored = docs.select("doc_id", (_part(5) == 0).alias("held_out"), quality.quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontaminate.find_contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def measured_with_labels(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The statistics of all documents, and the cutoffs proven on the labelled ones."""
    shared_root(docs.sparkSession)
    measured = rules.measure(docs).select("doc_id", "stratum", "statistics").checkpoint()
    known = labels.select("doc_id", F.col("quality").alias("label"))
    return measured, rules.learn_cutoffs(measured.join(known, "doc_id"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's statistics, and whether the quality rules keep it."""
    measured, cutoffs = measured_with_labels(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    s = F.col("statistics")
    return measured.join(cutoffs, "stratum", "left").select(
        "doc_id",
        *(f"statistics.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        rules.fails_base(s).alias("base_failed"),
        rules.verdict(s, F.col("cutoffs")).alias("kept"),
    )


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that share a passage of 50 words or more with another, and their classes."""
    return passages.repeated_passages(read(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from two thirds of the labels."""
    docs = read(spark, sf_dir, "documents")
    model = toxicity.fit(docs, read(spark, sf_dir, "labels").where(_part(3) != 1))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (_part(3) == 1).alias("held_out"), "toxicity.score", (F.col("toxicity.score") >= TOXIC).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the site rule that decides."""
    return urlfilter.judge_urls(read(spark, sf_dir, "pages").select("page_id", "url"), SITE_RULES).select("page_id", "filter.*")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each page."""
    found = sitetree.extract_text(read(spark, sf_dir, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
