"""Convert raw documents to token IDs: quality filtering, deduplication, benchmark decontamination and encoding.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last only filters rows, leaving
their values and columns unchanged. All stages accept empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from bootroom.llm.decontamination import drop_contaminated
from bootroom.llm.importance import resample
from bootroom.llm.jaccard import drop_near_duplicates
from bootroom.llm.piece_encoding import encode_pieces
from bootroom.llm.quality_rules import learn_abusive_words, filter_by_policy
from bootroom.llm.queries import ROUND_TRIP_DIGESTS
from bootroom.llm.tables import read_corpus_table, read_target_labels
from bootroom.sources.scratch import drop_materialized, materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled good.

    Texts with no words are dropped. Duplicate rows are kept or dropped together.
    """
    return resample(docs, read_target_labels(spark, sf_dir)).select(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose text passes the current quality policy, evaluated per row. Null and empty texts are dropped."""
    return filter_by_policy(
        docs,
        abusive_words=learn_abusive_words(
            docs, read_corpus_table(spark, sf_dir, "labels")
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near duplicates or duplicate IDs. Texts with no words and rows with no ID are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Texts with no words are kept. Rows with the same ID are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, plus digests of the IDs and decoded text. Null text is treated as empty."""
    return encode_pieces(docs, with_decoded=True).selectExpr(*ROUND_TRIP_DIGESTS, "ids")


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
