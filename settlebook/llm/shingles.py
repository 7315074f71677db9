"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from settlebook.llm.columns import text_or_empty

Counts = TypeVar("Counts", np.ndarray, Column)

# A signature entry stores its coordinate (permutation index) in these low bits and its hash in the rest.
COORDINATE_MASK = 0xFF

_SHINGLE_BATCH_SIZE = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. ``miss_rate`` bounds the false negative probability for a
    pair exactly at the threshold; it is far lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6
    seed: int = 0
    min_collisions: int = field(init=False)

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and 0 < self.coordinates <= COORDINATE_MASK + 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and coordinates from 1 to 256"
            )
        object.__setattr__(self, "min_collisions", self._match_threshold())
        if self.min_collisions < 1:
            raise ValueError(
                "Too few coordinates to keep to the miss rate at this similarity"
            )

    def _match_threshold(self) -> int:
        """Return the binomial ``miss_rate`` quantile of the collision count at the threshold.

        Each coordinate collides with probability equal to the pair's Jaccard similarity.
        """
        probability = self.percent / 100
        trials = self.coordinates
        cdf = accumulate(
            math.comb(trials, hits)
            * probability**hits
            * (1 - probability) ** (trials - hits)
            for hits in range(trials)
        )
        return sum(cumulative_prob <= self.miss_rate for cumulative_prob in cdf)

    def is_reached(
        self, intersection_size: Counts, left_size: Counts, right_size: Counts
    ) -> Counts:
        """Return whether two sets meet the Jaccard threshold, given their sizes and overlap."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes of UTF-8 text, lowercasing ASCII only.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for offset in range(width):
        shingles = (
            shingles ^ word_hashes[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    sorted_shingles = np.sort(shingles.view(np.int64))
    return np.delete(
        sorted_shingles, np.flatnonzero(sorted_shingles[1:] == sorted_shingles[:-1])
    )


def minhash_sketch(text: Column | str, similarity: SimilarityConfig) -> Column:
    """Return a struct of the shingle set's ``size``, 128-bit ``fingerprint`` and signature ``values``.

    Each coordinate ranks the shingles with its own permutation. It stores the hash of the
    minimum-rank shingle rather than the rank, because low ranks collide by chance in a large corpus.
    """
    rng = np.random.default_rng(similarity.seed)
    multipliers, offsets = rng.integers(
        2**32, size=(2, similarity.coordinates, 1), dtype=np.uint32
    )
    multipliers |= 1
    coordinates = np.arange(similarity.coordinates)

    def select_min_shingles(shingles: np.ndarray) -> np.ndarray:
        if len(shingles) > _SHINGLE_BATCH_SIZE:
            batches = np.array_split(shingles, -(-len(shingles) // _SHINGLE_BATCH_SIZE))
            return select_min_shingles(
                np.concatenate([select_min_shingles(batch) for batch in batches])
            )
        ranks = multipliers * shingles.astype(np.uint32)
        ranks += offsets
        return shingles[ranks.argmin(axis=1)]

    def compute_signature(shingles: np.ndarray) -> np.ndarray:
        return (
            select_min_shingles(shingles) & ~COORDINATE_MASK | coordinates
            if shingles.size
            else shingles
        )

    return _shingle_set_struct(text, similarity, compute_signature)


def full_shingle_set(text: Column | str, similarity: SimilarityConfig) -> Column:
    """Return the same struct as ``minhash_sketch``, with the full shingle set as ``values``."""
    return _shingle_set_struct(text, similarity, lambda shingles: shingles)


def _shingle_set_struct(
    text: Column | str,
    similarity: SimilarityConfig,
    values_fn: Callable[[np.ndarray], np.ndarray],
) -> Column:
    def build_structs(texts: pa.Array) -> pa.Array:
        sizes, fingerprints, values = [], [], []
        for doc_text in texts:
            shingles = shingle_set(doc_text.as_py(), similarity.shingle_words)
            sizes.append(len(shingles))
            fingerprints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            values.append(values_fn(shingles))
        fields = map(
            pa.array,
            (sizes, fingerprints, values),
            (pa.int64(), pa.binary(), pa.list_(pa.int64())),
        )
        return pa.StructArray.from_arrays(
            list(fields), ["size", "fingerprint", "values"]
        )

    shingle_udf = arrow_udf(
        build_structs, "size long, fingerprint binary, values array<long>"
    )
    return shingle_udf(text_or_empty(text).cast("binary"))
