"""Corpus jobs, each applying one operator to a full table with production settings."""

from __future__ import annotations

import json
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from settlebook.llm import (
    extraction,
    language,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    sharding,
    tokens,
)
from settlebook.llm.columns import text_or_empty
from settlebook.llm.html_examples import create_example_pages
from settlebook.llm.near_duplicates import group_near_duplicates
from settlebook.llm.shingles import SimilarityConfig
from settlebook.llm.tool_calls import format_chats
from settlebook.workspace import materialize_with_stats

MIXTURE = mixing.Mixture(mixing.cyclic_weights(3, 1, 2), budget=1.5, max_epochs=2)
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    return _extract_articles(spark, folder).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each page and document with a model trained on the labelled documents.

    Each row has either a ``page_id`` or a ``doc_id``. Documents have no markup or URL, so their
    source is used as the host. A document's own label is not used as a prediction feature.
    """
    documents = read_corpus_table(spark, folder, "documents")
    pages = _extract_articles(spark, folder).select(
        "page_id", "text", "url", language.declared_language("html").alias("declared")
    )
    texts = pages.unionByName(
        documents.select("doc_id", "text", col("source").alias("url")),
        allowMissingColumns=True,
    )
    model = language.train_text_model(documents)
    return language.identify_languages(
        texts, model, keep=["page_id", "doc_id", "declared"]
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return pii.find_personal_data(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard."""
    text_bytes = text_or_empty("text").cast("binary")
    checksums_df = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(
        materialize_with_stats(checksums_df), "doc_id", sharding.equal_weights(shards)
    )
    scaled_out_shard = sharding.rendezvous_shard(
        col("doc_id"), sharding.equal_weights(shards + 1)
    )
    return sharded_df.withColumn("grown_shard", scaled_out_shard)


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each chunk."""
    return pack_documents(read_corpus_table(spark, folder, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build a packing manifest with a checksum of each chunk's token IDs.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder of {TOKENIZER_FILE}"
        )
    vocabulary = tokens.read_vocabulary(f"{folder}/{TOKENIZER_FILE}")
    chunks = tokens.token_pieces(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    with tokens.small_batches(docs.sparkSession):
        return packing.pack_pieces(
            chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
        )


def nearest_neighbours(
    spark: SparkSession, folder: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest other embeddings for each one whose ID is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return neighbours.search_index(neighbours.build_index(vectors), queries, k)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a weighted mix 1.5 times the corpus size."""
    mixed_df = mixing.mix_sources(
        read_corpus_table(spark, folder, "documents"), MIXTURE
    )
    shards = array_join(array_distinct("excerpts.shard").cast("array<string>"), ",")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        shards.alias("shards"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and learned rules."""
    documents = read_corpus_table(spark, folder, "documents")
    rules = quality.learn_quality_rules(
        documents, read_corpus_table(spark, folder, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = quality.evaluate_quality(documents.select("doc_id", "text"), rules)
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rule"
    )


def formatted_chats(
    spark: SparkSession, folder: str, tools_file: str | None = None
) -> DataFrame:
    """Format conversations as canonical JSON. ``tools_file`` is a JSON map of tool names to schemas."""
    tool_schemas = (
        json.loads(Path(tools_file).read_text(encoding="utf-8")) if tools_file else {}
    )
    return format_chats(read_corpus_table(spark, folder, "conversations"), tool_schemas)


def duplicate_groups(spark: SparkSession, folder: str, percent: int = 85) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return group_near_duplicates(
        read_corpus_table(spark, folder, "documents"), SimilarityConfig(percent)
    )


def _extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    tree = extraction.train_block_tree(create_example_pages(spark))
    return extraction.extract_main_text(read_corpus_table(spark, folder, "pages"), tree)
