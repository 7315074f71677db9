"""Tests for the corpus jobs and pipeline, using sample tables and synthetic documents."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from settlebook import cli
from settlebook.llm import queries
from settlebook.llm.__main__ import JOBS
from settlebook.llm.plain_sql import DUPLICATE_GROUPS_SQL
from settlebook.workspace import materialize_with_stats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    split_words,
    table,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import apply_edits, reference_duplicate_groups
from tests.llm.test_packing import count_sequence_tokens
from tests.llm.test_quality import plain_counts

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(small_sample):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_sample}/documents.parquet").to_pylist()
    }


def iter_stage_results(spark, docs_df, input_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_with_stats(stage(spark, docs_df, input_dir))
        yield docs_df


def test_document_shards_report_size_and_checksum_per_document(
    spark, small_sample, texts
):
    rows = queries.document_shards(spark, small_sample).collect()
    assert {row.doc_id: (row["size"], row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


def test_quality_verdict_counts_match_python_reference(spark, small_sample, texts):
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rows = queries.quality_verdicts(spark, small_sample).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: tuple(map(plain_counts(text).get, count_columns))
        for doc_id, text in texts.items()
    }


def test_duplicate_groups_match_brute_force_and_sql_references(
    spark, small_sample, texts
):
    groups = queries.duplicate_groups(spark, small_sample).collect()
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{small_sample}/documents.parquet"))
    sql_groups = connection.sql(DUPLICATE_GROUPS_SQL).fetchall()
    assert (
        sorted(map(tuple, groups))
        == reference_duplicate_groups(texts.items(), 85)
        == sorted(sql_groups)
    )


def test_source_mix_is_within_one_block_of_each_target(spark, small_sample, texts):
    source_totals = (
        queries.source_mix(spark, small_sample)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert all(
        abs(sampled - target) <= queries.MIXTURE.block_tokens
        for _, target, sampled in source_totals
    )
    total_words = sum(len(split_words(text)) for text in texts.values())
    assert sum(row.target for row in source_totals) == pytest.approx(1.5 * total_words)


@pytest.mark.parametrize("query", [queries.document_shards, queries.quality_verdicts])
def test_query_plan_has_no_python_operators(spark, small_sample, query, capsys):
    query(spark, small_sample).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_cli_formats_all_messages(spark, small_sample, store):
    cli.main(["formatted_chats", small_sample, "--save", store], JOBS)
    messages = pq.read_table(f"{small_sample}/conversations.parquet")
    assert sum(pq.read_table(store)["n_messages"].to_pylist()) == len(messages)


def test_each_stage_applies_its_transformation(spark, tmp_path):
    # The email address is synthetic.
    clean_texts = [random_text(seed, 200) for seed in range(6)]
    pii_text = f"{random_text(9, 5000)} ann@example.org"
    input_texts = [
        *clean_texts,
        pii_text,
        apply_edits(clean_texts[0], 1, 0),
        clean_texts[1],
        "spam " * 99,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, ["a", None][doc_id == 6], None)
        for doc_id, text in enumerate(input_texts)
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows + rows[2:3]), "kept", "row", "length", "key"
    )
    table(spark, "doc_id long, quality int", [(0, 1)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    *intermediate_dfs, packed_df = iter_stage_results(spark, docs_df, str(tmp_path))
    filtered, deduplicated, masked, mixed = (
        df.orderBy("doc_id").collect() for df in intermediate_dfs
    )

    assert all(df.columns == docs_df.columns for df in intermediate_dfs)
    assert [row.doc_id for row in filtered] == [0, 1, 2, 2, 3, 4, 5, 6, 7, 8]
    assert [row.text for row in deduplicated] == [*clean_texts, pii_text]
    assert [row.text for row in masked] == [
        *clean_texts,
        f"{random_text(9, 5000)} [EMAIL]",
    ]
    assert all(row.n_chars == len(row.text) for row in masked)
    assert Counter(row.doc_id for row in mixed) == {**dict.fromkeys(range(6), 2), 6: 1}
    assert sorted(row.doc_id for row in packed_df.where("piece = 0").collect()) == [
        row.doc_id for row in mixed
    ]


def test_each_stage_handles_empty_input(spark, small_sample):
    assert all(
        df.isEmpty()
        for df in iter_stage_results(
            spark, table(spark, DOCUMENTS_SCHEMA, []), small_sample
        )
    )


def test_pipeline_achieves_high_packing_efficiency(spark, small_sample):
    token_counts = count_sequence_tokens(
        corpus_pipeline.run(spark, small_sample).collect()
    )
    assert max(token_counts) <= 2048 and sum(token_counts) >= 0.97 * 2048 * len(
        token_counts
    )
