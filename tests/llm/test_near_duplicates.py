"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from settlebook.llm import near_duplicates
from settlebook.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    split_words,
    table,
    with_conflicting_columns,
)


def reference_duplicate_groups(docs, percent):
    """Group (id, text) pairs by Jaccard similarity into (id, shingle count, min group id, is representative) rows."""
    shingles = {}
    for doc_id, text in sorted(docs):
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        } - {()}
    groups = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and groups[left_id] != groups[right_id]:
            overlap = len(left & right)
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                low, high = sorted((groups[left_id], groups[right_id]))
                groups = {
                    doc_id: low if group_id == high else group_id
                    for doc_id, group_id in groups.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in groups.items()
    ]


def apply_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    long_text = random_text(1, 30_000)
    chain_words = random_text(2, 1200).split()
    generated_texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Hello World", "hello\tworld\n", "É b", "é b", "ab c", "a bc"],
        *[long_text, apply_edits(long_text, 200, 0), long_text[:100_000]],
        # One pair exactly at the 85% threshold, and one pair a single shingle below it.
        *[
            random_text(3, 104),
            random_text(3, 89),
            random_text(4, 104),
            random_text(4, 88),
        ],
        # A transitive chain of near duplicates whose first and last texts do not overlap.
        *[" ".join(chain_words[start : start + 200]) for start in range(0, 1000, 10)],
        # Variants of a text that is itself absent: few pairs reach the threshold and many fall just below it.
        *[apply_edits(random_text(5, 150), 1 + seed % 4, seed) for seed in range(200)],
        # Pages that share a template, a few of which have a near duplicate.
        *[
            f"{random_text(6, 100)} {random_text(100 + seed % 110, 25)} {seed}"
            for seed in range(120)
        ],
        *[random_text(7, 80)] * 150,
        *[random_text(1000 + seed, 60) for seed in range(30)],
    ]
    random.Random(0).shuffle(generated_texts)
    return generated_texts


@pytest.mark.parametrize(("percent", "block_size"), [(85, 500), (85, 25), (80, 40)])
def test_groups_match_brute_force(spark, texts, percent, block_size):
    groups = near_duplicates.group_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(percent), block_size
    )
    assert sorted(map(tuple, groups.collect())) == reference_duplicate_groups(
        enumerate(texts), percent
    )


def test_keeps_one_row_per_group_with_broadcast_disabled(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", -1)
    text = random_text(0, 300)
    other_text = random_text(1, 50)
    rows = [
        (5, text),
        (2, apply_edits(text, 1, 0)),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, None),
        (None, text),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "kept", "row", "size", "group"
    )
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[:2] for row in deduplicated.orderBy("doc_id").collect()] == [
        rows[6],
        rows[1],
        *rows[3:6],
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        near_duplicates.group_near_duplicates(make_documents(spark, [])).collect() == []
    )


def test_min_collisions_is_derived_from_miss_rate():
    assert SimilarityConfig(percent=100).min_collisions == 64
    assert (
        SimilarityConfig(percent=50, coordinates=10, miss_rate=11 / 1024).min_collisions
        == 2
    )
    with pytest.raises(ValueError, match="coordinates"):
        SimilarityConfig(percent=20, coordinates=8)
