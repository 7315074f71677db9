"""Tests for tokenization against the reference library and for genetic sequence packing."""

import os
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from settlebook.llm import packing, queries, tokens
from settlebook.llm.genetic import Island
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'sé1.<😀語",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenize(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokens.BatchEncoder(tokens.read_vocabulary(tokenizer_file))


def count_sequence_tokens(packed_rows):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    return list(token_counts.values())


def make_triplet_lengths(num_bins, seed=0):
    """Generate lengths that exactly fill ``num_bins`` bins of 1,000, three per bin. Greedy packing is suboptimal here."""
    first, second = (
        np.random.default_rng(seed).integers([380, 251], [450, 290], (num_bins, 2)).T
    )
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_tokenizers_library(encoder, tokenize, texts):
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
    ] == list(map(tokenize, texts))


def test_encodes_long_runs_of_repeated_characters(encoder, tokenize):
    texts = [
        *("\n" * length + "x" for length in range(255, 260)),
        "\n" * 1_100_000,
        "a" * 100_000,
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(tokenize, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_file, tokenize):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        random_text(0, 20_000),
        *(random_text(n, n) for n in range(40)),
    ]
    pieces_df = tokens.token_pieces(
        make_documents(spark, texts),
        tokens.read_vocabulary(tokenizer_file),
        64,
        end_id=0,
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert list(ids_by_doc.values()) == [[*tokenize(text), 0] for text in texts]
    assert max(map(len, sequences.values())) == 64


def test_crossover_is_valid_and_evolution_improves_on_initial_population():
    island = Island(make_triplet_lengths(40), 1000, np.random.default_rng(0))
    initial_population = island.founders(6)
    child = island.crossover(initial_population[0], initial_population[1])
    assert (
        child.min() == 0
        and 0 < island.fills(child).min() <= island.fills(child).max() <= 1000
    )

    best = island.evolve(initial_population, 6, generations=300)[0]
    assert island.cost(best) < min(map(island.cost, initial_population))
    assert best.max() < initial_population[0].max()


def test_multi_pool_packing_beats_best_fit_regardless_of_partitioning(
    spark, like_a_cluster
):
    lengths = make_triplet_lengths(600)
    pieces_df = table(spark, "id long, length long", list(enumerate(lengths.tolist())))
    config = packing.SearchConfig(pool_size=600)
    first, second = (
        sorted(packing.pack_pieces(df, 1000, config).collect())
        for df in (pieces_df, pieces_df.repartition(5))
    )
    token_counts = count_sequence_tokens(first)

    assert first == second and len(first) == len(lengths) and max(token_counts) <= 1000
    assert len(token_counts) < 0.95 * (
        Island(lengths, 1000, None).founders(1)[0].max() + 1
    )


def test_handles_duplicate_rows_full_length_pieces_and_conflicting_columns(spark):
    rows = [(None, 5)] * 1000 + [(1, 10)] * 3
    pieces_df = with_conflicting_columns(
        table(spark, "id long, length int", rows), "rank", "row", "draw", "offset"
    )
    packed_rows = packing.pack_pieces(
        pieces_df, 10, packing.SearchConfig(pool_size=100)
    ).collect()
    assert Counter((row.id, row.length, row["rank"]) for row in packed_rows) == Counter(
        (*row, "mine") for row in rows
    )
    assert count_sequence_tokens(packed_rows) == [10] * 503


def test_empty_input_returns_no_sequences(spark):
    assert packing.pack_pieces(table(spark, "length long", []), 10).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        packing.pack_pieces(table(spark, "length long", [(3,), (length,)]), 10)


def test_peak_encoding_memory_is_below_batch_size(encoder):
    batch = pa.record_batch({"text": ["one two three four " * 200] * 5000})
    tracemalloc.start()
    try:
        encoded_count = sum(
            len(encoder.encode(chunk["text"]))
            for chunk in tokens._slice_batches([batch])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert encoded_count == batch.num_rows and peak_bytes < batch.nbytes


def test_packing_limits_arrow_batch_size(spark, monkeypatch):
    def fake_token_pieces(docs_df, *_):
        def measure_batches(batches):
            for batch in batches:
                yield pa.record_batch(
                    {"length": [1], "ids": [b""], "batch_bytes": [batch.nbytes]}
                )

        return docs_df.mapInArrow(
            measure_batches, "length long, ids binary, batch_bytes long"
        )

    monkeypatch.setattr(tokens, "token_pieces", fake_token_pieces)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    docs_df = spark.range(2000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 1000) AS text"
    )

    assert (
        max(row.batch_bytes for row in queries.pack_documents(docs_df).collect())
        < 2_000_000
    )
    assert spark.conf.get(conf_key) == original_value
