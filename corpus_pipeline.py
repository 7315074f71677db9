"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from settlebook.llm.mixing import build_mixed_documents
from settlebook.llm.near_duplicates import drop_near_duplicates
from settlebook.llm.pii import redact_personal_data
from settlebook.llm.quality import filter_quality, learn_quality_rules
from settlebook.llm.queries import MIXTURE, pack_documents, read_corpus_table
from settlebook.llm.shingles import SimilarityConfig
from settlebook.workspace import materialize_with_stats


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the base checks or a quality rule learned from ``labels``."""
    return filter_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source has its target share of words."""
    return build_mixed_documents(docs, MIXTURE)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_per_group),
    ("pii", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_stats(stage(spark, docs, sf_dir))
    return docs
