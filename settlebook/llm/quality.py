"""Quality filtering using text statistics, two fixed checks and a decision list learned from labels.

Statistics and filter decisions are row-level built-in column expressions, so filtering a corpus
takes a single scan with no Python UDFs and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from settlebook.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    unpack_row,
    pack_row,
    words,
)
from settlebook.llm.decision_list import Rule, first_matching_rule, learn_rules

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Enough bits to hold any array index.
_START_BITS = 31

# Regex character class for each count, without the enclosing brackets.
_CHARACTER_COUNTS = {
    "n_symbols": r"#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"0-9",
    "n_stops": r".!?",
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)


def text_counts(text: Column | str) -> Column:
    """Return a struct of the ``COUNTS`` for the full text; all are 0 for null or empty text.

    ``word_chars`` counts the code points in words. Line counts ignore blank lines, and a line is a
    duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered by any word
    trigram that occurs more than once, including its first occurrence.
    """
    text = text_or_empty(text)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counted_chars = regexp_replace(
        text, f"[^{''.join(_CHARACTER_COUNTS.values())}]+", ""
    )

    def build_counts(tokens: Column, lines: Column, chars: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_repeat_words": let(tokens, _count_repeated_words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        }
        for name, char_class in _CHARACTER_COUNTS.items():
            counts[name] = length(regexp_replace(chars, f"[^{char_class}]+", ""))
        return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    parts = struct(
        words(text).alias("tokens"),
        non_blank_lines.alias("lines"),
        counted_chars.alias("rest"),
    )
    return let(
        parts,
        lambda fields: build_counts(fields["tokens"], fields["lines"], fields["rest"]),
    )


def quality_features() -> dict[str, Column]:
    """Return the features available to rules: length-normalized ratios of the count columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> list[Rule]:
    """Learn rules that reject documents labelled 0 in ``labels`` (``doc_id``, ``quality``).

    Samples up to ``max_examples`` labelled documents by seeded hash and collects their features to
    the driver. Documents that fail the base checks need no rule and are ignored, as are null labels
    and labels with no matching document. Conflicting labels resolve to the lowest value.
    Returns no rules unless both classes are present.
    """
    sample_hash = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_poor"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    counts_df = labelled_df.select("doc_id", "is_poor", _count_columns()).filter(
        ~_fails_base_checks()
    )
    features = quality_features()
    example = struct(
        "is_poor", *(feature.alias(name) for name, feature in features.items())
    )
    examples_df = counts_df.groupBy(sample_hash.alias("draw")).agg(
        F.max(example).alias("example")
    )
    rows = [row.example for row in sorted(examples_df.collect())]
    feature_values = {
        name: np.array([row[name] for row in rows], float) for name in features
    }
    return learn_rules(feature_values, np.array([row.is_poor for row in rows], bool))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``COUNTS`` of ``text``, ``base_failed``, ``broken_rule`` (first match) and ``kept``.

    A text fails the base checks if it has under 50 words (including null or empty text) or over
    half its words are in repeated trigrams. A document is kept if it passes them and matches no
    rule. All rows are preserved, including duplicates. Existing columns with these names are replaced.
    """
    evaluated_df = (
        docs.select(pack_row(docs), _count_columns())
        .withColumn("base_failed", _fails_base_checks())
        .withColumn("broken_rule", first_matching_rule(rules, quality_features()))
        .withColumn("kept", ~col("base_failed") & isnull("broken_rule"))
    )
    return unpack_row(evaluated_df, *COUNTS, "base_failed", "broken_rule", "kept")


def filter_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with the input columns unchanged."""
    return (
        evaluate_quality(docs.select("text", pack_row(docs)), rules)
        .filter("kept")
        .select("row.*")
    )


def _fails_base_checks() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def _count_columns() -> Column:
    """Expand the counts into columns. The generator stops filter pushdown from recomputing them."""
    return inline(array(text_counts("text")))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the token positions covered by repeated n-grams, sorting to make duplicates adjacent.

    Integers sort fastest, so each n-gram is first packed into a long: a truncated hash in the high
    bits and its start index in the low bits. Only n-grams with a duplicate hash are compared by text.
    """
    start_mask = 2**_START_BITS - 1

    def get_ngram_tokens(start: Column) -> list[Column]:
        return [
            get(tokens, start + offset if offset else start)
            for offset in range(REPEAT_WINDOW)
        ]

    def pack_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram_tokens(start)), _START_BITS).bitwiseOR(
            start
        )

    def unpack_ngram(ngram: Column) -> Column:
        start = ngram.bitwiseAND(start_mask).cast("int")
        return struct(
            concat_ws(" ", *get_ngram_tokens(start)).alias("words"),
            start.alias("start"),
        )

    ngrams = transform(sequence(lit(0), size(tokens) - REPEAT_WINDOW), pack_ngram)
    candidates = _filter_duplicated(
        ngrams, lambda ngram: shiftright(ngram, _START_BITS)
    )
    starts = _filter_duplicated(
        transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )["start"]
    positions = transform(
        starts,
        lambda start: array(*(start + offset for offset in range(REPEAT_WINDOW))),
    )
    return when(
        size(tokens) > REPEAT_WINDOW, size(array_distinct(flatten(positions)))
    ).otherwise(0)


def _filter_duplicated(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the elements whose ``key`` occurs more than once. ``key`` must be their leading sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), keep_duplicates)
