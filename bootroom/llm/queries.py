"""Queries that run each operator on a full table in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootroom.llm.decontamination import (
    build_contamination_report,
    find_benchmark_matches,
)
from bootroom.llm.importance import resample
from bootroom.llm.jaccard import near_duplicate_groups
from bootroom.llm.license_templates import MENTIONS
from bootroom.llm.licenses import scan_licenses
from bootroom.llm.piece_encoding import encode_pieces
from bootroom.llm.quality_rules import (
    BASE_POLICY,
    learn_abusive_words,
    apply_policy,
    build_ledger,
)
from bootroom.llm.sharding import read_shards, write_shards
from bootroom.llm.tables import read_corpus_table, read_target_labels
from bootroom.llm.token_counts import count_tokens
from bootroom.llm.url_filter import apply_url_rules
from bootroom.sources.scratch import materialize, new_scratch_path

CONTEXT_TOKENS = 4096

URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""

ROUND_TRIP_DIGESTS = (
    "doc_id",
    "bigint(size(ids)) AS n_tokens",
    "sha2(packed_ids, 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, the benchmark items that are at least 75% contained in it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_contamination_report(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, data_dir, "benchmark")),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching rule in ``URL_RULES`` and its allow/block verdict."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions (the base columns) and all license notices it contains.

    ``score`` is the fraction of the document's words that are license text.
    """
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    mentions = F.filter(
        "matches",
        lambda match: match.template.isin([template.name for template in MENTIONS]),
    )
    return scanned.withColumn("base", mentions).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "coverage AS score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality ledger for all documents and evaluate the base and current policies against it."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    ledger = materialize(
        build_ledger(docs, learn_abusive_words(docs, labels)), "ledger"
    )
    verdicts = apply_policy(ledger).withColumn(
        "base_failed", BASE_POLICY.failures() != 0
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts.select(
        *leading_cols, *(name for name in verdicts.columns if name not in leading_cols)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds ``CONTEXT_TOKENS``."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_pre_tokens",
        "n_whole_tokens",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards, then read back each document's shard, shard hash prefix and size in bytes."""
    path = new_scratch_path(spark, "sharded")
    write_shards(read_corpus_table(spark, data_dir, "documents"), path)
    return read_shards(spark, path).selectExpr(
        "row.doc_id",
        "shard",
        "substr(bin(shard), 2) AS prefix",
        "bigint(coalesce(octet_length(row.text), 0)) AS n_bytes",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled, targeting documents labeled good."""
    return resample(
        read_corpus_table(spark, data_dir, "documents"),
        read_target_labels(spark, data_dir),
    ).verdicts()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), with_decoded=True
    )
    return encoded.selectExpr(*ROUND_TRIP_DIGESTS)
