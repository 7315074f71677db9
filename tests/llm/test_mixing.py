"""Tests that source mixing meets its targets using Sainte-Laguë quotas and caps document repetition."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm import mixing
from tests.llm.corpus import random_text, table, with_conflicting_columns

SCHEMA = "doc_id long, source string, text string"
MIXTURE = mixing.Mixture(
    mixing.cyclic_weights(3, 1, 2), budget=1.5, block_tokens=10, shards=4
)


def reference_apportionment(votes, seats, caps):
    allocation = [0] * len(votes)
    for _ in range(seats):
        eligible = [
            party
            for party, vote in enumerate(votes)
            if vote and allocation[party] < caps[party]
        ]
        if eligible:
            allocation[
                max(
                    eligible,
                    key=lambda party: Fraction(votes[party], 2 * allocation[party] + 1),
                )
            ] += 1
    return allocation


@pytest.fixture(scope="module")
def corpus(spark):
    """Build sources of 12,000, 6,000, 1,000 and 1,000 words, from documents of 25 and 75 words."""
    sources = ["big"] * 240 + ["mid"] * 120 + ["é"] * 20 + [None] * 20
    return table(
        spark,
        SCHEMA,
        [
            (n, source, random_text(n, 25 + n % 2 * 50))
            for n, source in enumerate(sources)
        ],
    )


def test_sainte_lague_matches_known_example():
    assert mixing.allocate_sainte_lague([53_000, 24_000, 23_000], 7, [7, 7, 7]) == [
        3,
        2,
        2,
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 40)), max_size=6),
    st.integers(0, 100),
)
def test_sainte_lague_matches_reference_implementation(parties, seats):
    votes = [vote for vote, _ in parties]
    caps = [cap for _, cap in parties]
    assert mixing.allocate_sainte_lague(votes, seats, caps) == reference_apportionment(
        votes, seats, caps
    )


def test_redistributes_excess_until_targets_are_within_caps():
    assert mixing.allocate_capped_targets(120, [1, 1, 1, 0], [10, 50, 500, 99]) == [
        10,
        50,
        60,
        0,
    ]
    assert mixing.allocate_capped_targets(120, [1, 2], [10, 20]) == [10, 20]


def test_sources_meet_targets_in_whole_blocks_per_shard(corpus, like_a_cluster):
    mixed = mixing.mix_sources(corpus, MIXTURE).collect()
    words_per_source = Counter()
    words_per_shard = Counter()
    for row in mixed:
        words_per_source[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row["size"]
        for excerpt in row.excerpts:
            words_per_shard[row.source, excerpt.shard] += excerpt.length
            assert 0 <= excerpt.start <= row["size"] - excerpt.length

    targets = {"big": 19_500, "mid": 6_500, "é": 2_000, None: 2_000}
    assert {row.source: row.target for row in mixed} == words_per_source == targets
    for (source, _), word_count in words_per_shard.items():
        assert word_count % 10 == 0 and abs(word_count - targets[source] / 4) <= 10


def test_sampling_depends_on_seed_not_partitioning(corpus):
    def get_sampled_counts(docs, seed):
        return dict(
            mixing.mix_sources(docs, replace(MIXTURE, seed=seed))
            .select("doc_id", "taken")
            .collect()
        )

    assert (
        get_sampled_counts(corpus, 1)
        == get_sampled_counts(corpus.repartition(5), 1)
        != get_sampled_counts(corpus, 2)
    )


def test_whole_documents_are_repeated_or_dropped(corpus):
    mixture = replace(MIXTURE, weights={"big": 1, "é": 1}, budget=0.25)
    input_df = with_conflicting_columns(corpus, "key", "row", "copies", "size", "draw")
    mixed = mixing.build_mixed_documents(input_df, mixture).collect()
    words_per_source = Counter()
    for row in mixed:
        words_per_source[row.source] += len(row.text.split())
    assert set(mixed) <= set(input_df.collect())
    assert words_per_source == {"é": 2_000, "big": pytest.approx(3_000, abs=38)}
    mix_plan = mixing.mix_sources(corpus, mixture).collect()
    assert Counter(row.doc_id for row in mixed) == Counter(
        {r.doc_id: round(r.taken / r["size"]) for r in mix_plan}
    )


def test_handles_empty_duplicate_and_very_long_documents(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (None, "b", "x y z"),
        (None, "b", "x y z"),
        (4, "c", "w " * 200_000),
    ]
    docs = table(spark, SCHEMA, rows)
    mixed = (
        mixing.mix_sources(docs, MIXTURE)
        .select("doc_id", "size", "target", "taken")
        .collect()
    )
    assert Counter(map(tuple, mixed)) == {
        (1, 0, 0, 0): 1,
        (2, 0, 0, 0): 1,
        (None, 3, 12, 6): 2,
        (4, 200_000, 299_997, 300_000): 1,
    }
    assert Counter(
        row.doc_id for row in mixing.build_mixed_documents(docs, MIXTURE).collect()
    ) == {None: 4, 4: 2}


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.build_mixed_documents(table(spark, SCHEMA, []), MIXTURE).collect() == []
    )


def test_raises_when_max_sources_is_exceeded(corpus):
    with pytest.raises(ValueError, match="sources"):
        mixing.mix_sources(corpus, replace(MIXTURE, max_sources=3))
