"""Tests that text statistics match a Python reference and learned rules generalize to held-out documents."""

import unicodedata
from collections import Counter

import numpy as np
import pytest

from settlebook.llm import quality
from settlebook.llm.decision_list import Condition, Rule, learn_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    split_words,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
CAPITAL_SHARE_RULE = Rule((Condition("capital_share", True, 0.1),))
SYMBOL_RATIO_RULE = Rule((Condition("symbols_per_word", True, 0.5),))


def plain_counts(text):
    text, words = text or "", split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in text.split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_repeat_words": len(
            {
                i + offset
                for i, gram in enumerate(trigrams)
                if trigram_counts[gram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": sum(
            unicodedata.category(character) == "Lu" for character in text
        ),
        "n_digits": sum(character in "0123456789" for character in text),
        "n_stops": sum(character in ".!?" for character in text),
    }


def test_counts_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "Same. #1\nSame. #1\n \n \nSame. #1\r\n\nsame. #1\n",
        *(
            random_text(seed, 60, vocabulary=4).replace("w3 ", "\n")
            for seed in range(20)
        ),
        random_text(0, 150_000, vocabulary=60),
    ]
    evaluated_df = quality.evaluate_quality(make_documents(spark, texts), []).orderBy(
        "doc_id"
    )
    assert [
        row.asDict() for row in evaluated_df.select(*quality.COUNTS).collect()
    ] == list(map(plain_counts, texts))


def test_applies_base_check_thresholds_and_reports_first_violated_rule(spark):
    repetitive = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    symbol_heavy = random_text(3, 60).replace(" ", "# ")
    texts = [
        random_text(0, 49),
        random_text(0, 50),
        repetitive,
        repetitive.replace(random_text(2, 50), random_text(2, 49)),
        symbol_heavy,
        symbol_heavy.upper(),
    ]
    evaluated_df = quality.evaluate_quality(
        make_documents(spark, texts), [CAPITAL_SHARE_RULE, SYMBOL_RATIO_RULE]
    ).orderBy("doc_id")
    assert [
        (row.base_failed, row.broken_rule, row.kept) for row in evaluated_df.collect()
    ] == [
        (True, None, False),
        (False, None, True),
        (False, None, True),
        (True, None, False),
        (False, "symbols_per_word > 0.5", False),
        (False, "capital_share > 0.1", False),
    ]


def test_learns_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)

    def make_dataset():
        features = {name: rng.random(4000) for name in "abcde"}
        return features, (features["a"] > 0.9) | (features["b"] > 0.6) & (
            features["c"] <= 0.3
        )

    (train_features, train_labels), (test_features, test_labels) = (
        make_dataset(),
        make_dataset(),
    )
    rules = learn_rules(train_features, train_labels ^ (rng.random(4000) < 0.04))
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
    ).mean() > 0.98
    assert len(rules) <= 4


def test_learned_rules_generalize_to_holdout_set(spark, medium_sample):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_sample}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    holdout_df = quality.evaluate_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in holdout_df.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]

    high_quality_rows = (
        holdout_df.filter("quality = 1 AND kept AND lang = 'en'")
        .select("text")
        .distinct()
        .collect()
    )
    long_doc_df = make_documents(
        spark, ["\n".join(row.text for row in high_quality_rows)]
    )
    assert quality.evaluate_quality(long_doc_df, rules).first().kept


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0), (1, 0), (2, 0), (3, 0)], [(0, None), (None, 0), (99, 0), (1, 1)]],
)
def test_empty_or_single_class_labels_produce_no_rules(spark, labels):
    docs_df = make_documents(spark, [random_text(seed, 60 + seed) for seed in range(4)])
    assert (
        quality.learn_quality_rules(docs_df, table(spark, LABELS_SCHEMA, labels)) == []
    )


def test_filter_preserves_duplicate_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [random_text(0, 60), None]), "kept", "row", "n_words"
    )
    filtered_df = quality.filter_quality(docs_df.union(docs_df), [CAPITAL_SHARE_RULE])
    assert filtered_df.collect() == docs_df.filter("doc_id = 0").collect() * 2
    assert filtered_df.columns == docs_df.columns
    assert (
        quality.filter_quality(
            make_documents(spark, []), [CAPITAL_SHARE_RULE]
        ).collect()
        == []
    )
