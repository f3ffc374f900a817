"""Predefined queries that run each operator with default settings on a data directory's `documents` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, regexp_replace, sha2, trim

from perilune.llm.decontamination import flag_contamination
from perilune.llm.documents import text_or_empty
from perilune.llm.line_dedup import deduplicate_lines
from perilune.llm.mixing import assign_cyclic_weights, compute_mix_quotas
from perilune.llm.near_dedup import find_near_duplicate_groups
from perilune.llm.pii import replace_personal_data
from perilune.llm.quality import score_quality
from perilune.llm.sharding import assign_shards
from perilune.llm.substring_dedup import deduplicate_passages
from perilune.llm.toxicity import score_toxicity, train_grammar

NUM_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
# Spark config key for the secret used to generate surrogates. The fallback is public and only suitable for testing.
SURROGATE_KEY_SETTING = "spark.perilune.surrogate.secret"
_DEMO_SURROGATE_KEY = "not a secret"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting a deterministic 25% of ids as the holdout set for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def passage_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a SHA-256 digest of its remaining words."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    deduplicated = deduplicate_passages(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicates of earlier lines removed."""
    return deduplicate_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain an item from the `benchmark` table and identify the match."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return flag_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text score, site prior, combined quality score and `keep` flag."""
    scored = score_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", "keep", "score", "text_score", "site_prior")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a grammar trained without the labels of the `held_out` documents."""
    docs = read_corpus_table(spark, data_dir)
    grammar = train_grammar(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = score_toxicity(docs, grammar)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "abusive_clauses",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its PII replaced by surrogates."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(
        docs, spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY)
    )


def source_mix_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word quota and its source's target for a data mix the size of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    return compute_mix_quotas(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size in bytes (including a separator) and checksum.

    Shards are balanced by row count. Adding a shard would reassign most rows, so `grown_shard` is null.
    """
    size = octet_length(text_or_empty()).cast("bigint") + 1
    checksum = crc32(text_or_empty())
    docs = read_corpus_table(spark, data_dir)
    entries = docs.select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32"), "source"
    )
    return assign_shards(entries, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "source",
    )
