"""Bayesian language identification that combines a page's text with page- and site-level signals.

The posterior P(language | page) is proportional to:

    P(language | host) * P(text | language) * P(declared | language) * P(suffix | language)

For long texts the text likelihood dominates. Short or empty texts rely on the language declared in
the markup, the country-code TLD (suffix), and the other pages on the same host. The prior is
smoothed hierarchically: a host with few pages backs off to its domain, then its TLD, then the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    create_map,
    exp,
    get,
    greatest,
    lit,
    ln,
    lower,
    nullif,
    pmod,
    regexp_extract,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from settlebook.llm.columns import let, row_hash, text_or_empty, unpack_row
from settlebook.operators.joins import lookup
from settlebook.workspace import materialize_with_stats

UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes 256 KB per language.
MAX_LANGUAGES = 500

# Country-code TLDs that have a single dominant language.
TLDS_BY_LANGUAGE = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_SIZE = 3
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_URL_LEVELS = ("suffix", "domain", "host")

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[/?#:]|$)"
_DOMAIN_PATTERN = r"(?<![^.])[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
_TLD_PATTERN = r"(?<=\.)[^.]+$"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed byte trigrams, with one row of log-probabilities per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray | None:
        """Return one log-likelihood per language, or None if the text has no letters.

        Sums are divided by three because each letter appears in three trigrams.
        """
        trigrams = _hash_trigrams(text)
        if not trigrams.size:
            return None
        return (
            self.log_probabilities.take(trigrams, axis=1).sum(axis=1, dtype=np.float64)
            / _NGRAM_SIZE
        )


def train_text_model(
    docs: DataFrame, examples_per_language: int = 5_000, seed: int = 0
) -> TextModel:
    """Train a trigram model on a seeded sample of about ``examples_per_language`` rows per ``lang``.

    Rows with a null ``lang`` or no letters in ``text`` are ignored. If no rows remain, the model
    contains only the undetermined language, ``und``. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    label = col("lang").cast("string")
    label_counts = (
        docs.filter("lang IS NOT NULL")
        .groupBy(label)
        .count()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    class_size = create_map(*map(lit, chain(*label_counts))).cast("map<string,long>")[
        label
    ]
    sample_df = docs.filter(
        pmod(row_hash(docs, seed), class_size) < examples_per_language
    )
    examples_df = sample_df.select(
        label.alias("lang"), text_or_empty("text").alias("text")
    )
    counts_df = examples_df.mapInArrow(
        _count_trigrams, "lang string, bucket long, n long"
    )
    totals = counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    if not len(totals):
        return TextModel((UNDETERMINED,), np.zeros((1, _NUM_BUCKETS), np.float32))

    languages, language_indices = np.unique(
        totals["lang"].to_pylist(), return_inverse=True
    )
    probs = np.zeros((len(languages), _NUM_BUCKETS))
    probs[language_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    # Use the same probability floor for every language, so that an unseen trigram favours none of them.
    return TextModel(
        tuple(languages.tolist()),
        np.log(0.99 * probs + 0.01 / _NUM_BUCKETS).astype(np.float32),
    )


def declared_language(html: Column | str) -> Column:
    """Extract the language code from ``<html lang>`` or a content-language meta tag, or null if absent."""
    codes = (
        nullif(regexp_extract(text_or_empty(html), pattern, 1), lit(""))
        for pattern in _DECLARED_LANGUAGE_PATTERNS
    )
    return lower(coalesce(*codes))


def identify_languages(
    df: DataFrame,
    model: TextModel,
    keep: Sequence[str],
    smoothing: float = 5.0,
    suffix_odds: float = 8.0,
) -> DataFrame:
    """Predict each row's language from its ``text``, ``url`` and ``declared`` columns.

    Returns the ``keep`` columns plus ``language``, its posterior probability ``confidence``, and
    ``text_language``, the prediction from the text alone. ``smoothing`` is the weight, in pages, of
    the prior each URL level inherits, and ``suffix_odds`` is the odds multiplier a country-code TLD
    gives its language. The reliability of declared languages is estimated from the input itself.
    Each page is excluded from its own host prior (leave-one-out).

    Signals that are null, empty or unknown to the model are ignored, so a row with none gets the
    most common language in the corpus and a null ``text_language``. Ties are broken alphabetically
    by language code. Every input row, including duplicates, produces one output row; ``keep``
    columns that share a name with an output column are overwritten. Texts are scored once, in
    full, and only their scores are materialized and shuffled.
    """
    languages = lit(list(model.languages))
    host = nullif(
        regexp_extract(lower(trim(text_or_empty("url"))), _HOST_PATTERN, 1), lit("")
    )
    scored_df = materialize_with_stats(
        df.select(
            struct(*keep).alias("row"),
            host.alias("host"),
            col("declared").cast("string").alias("declared"),
            _log_likelihoods(df, model).alias("likelihoods"),
        ).withColumn("vote", _softmax(col("likelihoods")))
    )
    corpus_prior, declared_odds = _estimate_corpus_priors(scored_df, model.languages)
    joined_df = lookup(
        scored_df, _aggregate_site_votes(scored_df, len(model.languages)), "host"
    )

    prior = lit(corpus_prior)
    for level in _URL_LEVELS:
        prior = _dirichlet_smooth(
            col(f"{level}_votes"), prior, smoothing, len(model.languages)
        )
    suffix = col("suffix")
    tld_language = coalesce(
        *(
            when(suffix.isin(tlds.split()), code)
            for code, tlds in TLDS_BY_LANGUAGE.items()
        )
    )

    def log_posterior(prior_prob: Column, index: Column) -> Column:
        return (
            ln(prior_prob)
            + coalesce(col("likelihoods")[index], lit(0.0))
            + when(
                col("declared") == languages[index], math.log(declared_odds)
            ).otherwise(0.0)
            + when(tld_language == languages[index], math.log(suffix_odds)).otherwise(
                0.0
            )
        )

    def argmax_language(col_name: str) -> Column:
        return get(
            languages, array_position(col_name, array_max(col_name)).cast("int") - 1
        )

    output_cols = {
        "language": argmax_language("posterior"),
        "confidence": F.round(array_max("posterior"), 6),
        "text_language": argmax_language("vote"),
    }
    posterior_df = joined_df.withColumn(
        "posterior", _softmax(transform(prior, log_posterior))
    )
    return unpack_row(posterior_df.withColumns(output_cols), *output_cols)


def _hash_trigrams(text: str) -> np.ndarray:
    """Hash each byte trigram centred on a letter to a bucket. Digits and punctuation count as spaces."""
    data = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTER_TRANSLATION_TABLE), np.uint8
    ).astype(np.uint32)
    packed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[data[1:-1] != 0x20]
    return packed * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            if language not in counts:
                counts[language] = np.zeros(_NUM_BUCKETS, np.int64)
            np.add.at(counts[language], _hash_trigrams(text.as_py()), 1)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": bucket_counts[buckets],
            }
        )


def _log_likelihoods(df: DataFrame, model: TextModel) -> Column:
    broadcast_log_probs = df.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = model.languages

    def score(texts: pa.Array) -> pa.Array:
        local_model = TextModel(languages, broadcast_log_probs.value)
        return pa.array(
            [local_model.log_likelihoods(text.as_py()) for text in texts],
            pa.list_(pa.float64()),
        )

    return arrow_udf(score, "array<double>")(text_or_empty("text"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize(values: Column) -> Column:
    return let(
        values,
        lambda arr: let(
            _array_sum(arr), lambda total: transform(arr, lambda x: x / total)
        ),
    )


def _softmax(logits: Column) -> Column:
    """Convert unnormalized log-probabilities to probabilities."""

    def shifted_exp(arr: Column) -> Column:
        return let(
            array_max(arr),
            lambda max_logit: transform(arr, lambda x: exp(x - max_logit)),
        )

    return _normalize(let(logits, shifted_exp))


def _sum_elementwise(col_name: str, length: int) -> Column:
    return array(
        *(coalesce(F.sum(col(col_name)[index]), lit(0.0)) for index in range(length))
    )


def _estimate_corpus_priors(
    scored_df: DataFrame, languages: Sequence[str]
) -> tuple[list[float], float]:
    """Estimate each language's prior, and the odds of a correct declaration versus a given incorrect one."""
    declared_position = array_position(lit(list(languages)), col("declared")).cast(
        "int"
    )
    agreement = get("vote", declared_position - 1)
    votes, agreement_sum, num_declared = scored_df.agg(
        _sum_elementwise("vote", len(languages)), F.sum(agreement), F.count(agreement)
    ).first()
    # Smooth the estimate with a prior of 8 correct declarations out of 10.
    accuracy = ((agreement_sum or 0) + 8) / (num_declared + 10)
    odds = accuracy / (1 - accuracy) * max(len(languages) - 1, 1)
    return [(vote + 1) / (sum(votes) + len(votes)) for vote in votes], odds


def _aggregate_site_votes(scored_df: DataFrame, num_languages: int) -> DataFrame:
    """Return one row per host, with page votes summed at the host, domain and suffix levels."""
    hosts_df = materialize_with_stats(
        scored_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(_sum_elementwise("vote", num_languages).alias("host_votes"))
        .withColumn("domain", regexp_extract("host", _DOMAIN_PATTERN, 0))
        .withColumn("suffix", regexp_extract("host", _TLD_PATTERN, 0))
    )
    sites_df = hosts_df
    for level in ("domain", "suffix"):
        votes_df = hosts_df.groupBy(level).agg(
            _sum_elementwise("host_votes", num_languages).alias(f"{level}_votes")
        )
        sites_df = lookup(sites_df, votes_df, level)
    return sites_df


def _dirichlet_smooth(
    votes: Column, parent_prior: Column, smoothing: float, num_languages: int
) -> Column:
    """Return the Dirichlet posterior mean of the leave-one-out votes, with the parent level as the prior."""
    zeros = array_repeat(lit(0.0), num_languages)
    other_votes = zip_with(
        coalesce(votes, zeros),
        coalesce("vote", zeros),
        lambda total, page_vote: greatest(total - page_vote, lit(0.0)),
    )
    return _normalize(
        zip_with(
            other_votes, parent_prior, lambda count, prob: count + smoothing * prob
        )
    )
