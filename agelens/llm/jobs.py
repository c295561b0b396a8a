"""Jobs that run the corpus operators with production settings on the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, sha2, size

from agelens.llm.decontamination import with_contamination
from agelens.llm.documents import text_or_empty
from agelens.llm.fingerprints import fingerprint
from agelens.llm.line_templates import drop_recurring_lines
from agelens.llm.mixing import assign_cyclic_weights, mix_sources
from agelens.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from agelens.llm.repeated_spans import remove_repeated_spans
from agelens.llm.sharding import stored_size, with_shards
from agelens.llm.similarity_join import with_similarity_classes
from agelens.llm.tables import read_table, read_training_labels
from agelens.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from agelens.llm.training import is_held_out
from agelens.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

SHARD_CNT = 8
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def _with_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document with a multiset hash of its paragraphs."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with boosted trees trained without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return _with_predictions(docs, model.score("text"), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a factorization machine trained without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return _with_predictions(docs, model.score("text"), TOXICITY_THRESHOLD)


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of other documents with similarity >= 0.8."""
    return with_similarity_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size, keeping identical texts adjacent.

    Changing the shard count requires a full repack with no stability guarantee, so `grown_shard` is null.
    """
    metadata_cols = {"size": stored_size(), "text_crc32": crc32(text_or_empty())}
    sharded = with_shards(
        read_table(spark, data_dir, "documents").withColumns(metadata_cols), SHARD_CNT
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", *metadata_cols, strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with source weights cycling 3, 1, 2."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the longest matching rule, falling back to its vocabulary."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    flagged = with_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "matched_tokens")


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines whose template occurs in five or more documents."""
    cleaned = drop_recurring_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document counts and a hash of what remains."""
    byte_cnt = octet_length(text_or_empty()).cast("long")
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        byte_cnt.alias("n_bytes"),
        (byte_cnt - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
