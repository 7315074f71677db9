"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

1. Allocate the token budget by weight. Each source is capped at ``max_epochs`` passes, and any
   excess is redistributed among the other sources.
2. Split the budget into equal blocks and assign each to the source with the highest quotient
   ``target / (2 * allocated_blocks + 1)``. Shards are filled in order, so each has an integer quota
   per source, and every prefix of the shards matches the mixture as closely as whole blocks allow.
3. Shuffle each source's documents into a seeded stream, which repeats once per epoch and is split
   into blocks. Each shard reads the next blocks of that stream, up to its quota.

Only one row per source is collected to the driver. Tokens are counted as words.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from settlebook.llm.columns import WORD_PATTERN, text_or_empty, pack_row, words
from settlebook.llm.offsets import with_shuffled_offsets
from settlebook.workspace import materialize_with_stats

Weights = Mapping[str | None, float]

_PLAN_SCHEMA = "source string, source_no int, source_size long, target double, shard_bounds array<long>"


@dataclass(frozen=True)
class Mixture:
    """Configuration for source mixing.

    ``weights`` maps sources to weights; unlisted sources get zero weight. It may also be a callable
    that builds the mapping from the observed sources, sorted by code point with null last.
    ``budget`` is the output size as a multiple of the corpus size. A corpus with more than
    ``max_sources`` sources is rejected, because the per-source quotas are broadcast.
    """

    weights: Weights | Callable[[Sequence[str | None]], Weights]
    budget: float = 1.0
    max_epochs: int = 2
    block_tokens: int = 64
    shards: int = 8
    seed: int = 0
    max_sources: int = 1_000_000


def cyclic_weights(*pattern: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns weights to the sorted sources by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_capped_targets(
    total: float, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess until no target exceeds its cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Source weights must not be negative")
    shares = {index: Fraction(weight) for index, weight in enumerate(weights) if weight}
    targets = [Fraction(0)] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    for index in sorted(shares, key=lambda index: caps[index] / shares[index]):
        targets[index] = min(
            remaining * shares[index] / remaining_weight, Fraction(caps[index])
        )
        remaining -= targets[index]
        remaining_weight -= shares[index]
    return targets


def allocate_sainte_lague(
    votes: Sequence[Fraction | int], seats: int, caps: Sequence[int]
) -> list[int]:
    """Allocate ``seats`` by highest quotient, subject to ``caps``. Ties go to the lower index.

    Quotients above a conservative divisor are allocated in bulk, leaving only about one seat per
    party to assign individually, regardless of the seat count. Increasing ``seats`` never reduces
    a party's allocation.
    """
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    bulk_seats = max(seats - Fraction(len(votes), 2), Fraction(0))
    allocated = [
        min(int(vote * bulk_seats / total + Fraction(1, 2)), cap)
        for vote, cap in zip(votes, caps)
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party], 2 * allocated[party] + 1), party

    heap = [
        make_heap_entry(party)
        for party, vote in enumerate(votes)
        if vote and allocated[party] < caps[party]
    ]
    heapq.heapify(heap)
    remaining = seats - sum(allocated)
    while remaining and heap:
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        remaining -= 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the spans sampled from each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    ``taken`` (words sampled, including repeats), ``draw`` (the document's shuffle key), and
    ``excerpts``: the ``shard``, ``epoch``, ``start`` word and ``length`` of each sampled span.
    A document is split only where a shard's quota ends inside it.

    A null source is treated as a separate source. Null or empty text has size 0 and is never
    sampled. Duplicate rows count as separate documents, other columns are ignored, and empty input
    returns an empty result.
    """
    doc_sizes = materialize_with_stats(
        docs.select(
            *_document_key_columns(mixture),
            F.size(words("text")).cast("long").alias("size"),
        )
    )
    plan = docs.sparkSession.createDataFrame(
        _plan_sources(doc_sizes, mixture), _PLAN_SCHEMA
    )
    with_plan = doc_sizes.join(
        broadcast(plan), doc_sizes["source"].eqNullSafe(plan["source"])
    )
    with_offsets = with_shuffled_offsets(
        with_plan.drop(plan["source"]),
        "source_no",
        "draw",
        col("size"),
        "offset",
        ties=["doc_id"],
    )
    sampled_words = aggregate(
        "excerpts", lit(0).cast("long"), lambda acc, excerpt: acc + excerpt["length"]
    )
    return with_offsets.withColumn("excerpts", _shard_overlaps(mixture)).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "draw",
        "excerpts",
    )


def build_mixed_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return whole rows of ``docs``, each repeated as often as it is sampled, with its original ``doc_id``.

    A source's blocks form a prefix of its stream, so documents up to a cutoff ``draw`` are sampled
    once more than the rest. Broadcasting one cutoff per source selects them without a shuffle.

    The document in which the last block ends is included if at least half of it is sampled. Rows
    with the same id, source and text have the same ``draw`` and therefore the same number of
    copies. All columns are preserved.
    """
    copies = expr("(2 * taken + size) DIV (2 * size)").alias("copies")
    cutoffs = (
        mix_sources(docs, mixture)
        .filter("size > 0")
        .groupBy(col("source").alias("cut_source"))
        .agg(F.max(struct(copies, "draw")).alias("last"), F.min(copies).alias("fewest"))
    )
    rows = docs.filter(text_or_empty("text").rlike(WORD_PATTERN)).select(
        *_document_key_columns(mixture), pack_row(docs)
    )
    with_cutoffs = rows.join(
        broadcast(cutoffs), col("source").eqNullSafe(col("cut_source"))
    )
    num_copies = when(col("draw") <= col("last.draw"), col("last.copies")).otherwise(
        col("fewest")
    )
    return with_cutoffs.select(
        "row", explode(array_repeat(lit(0), num_copies.cast("int")))
    ).select("row.*")


def _document_key_columns(mixture: Mixture) -> list[Column]:
    shuffle_key = xxhash64(lit(mixture.seed), "doc_id", col("text").cast("string"))
    return [
        col("doc_id"),
        col("source").cast("string").alias("source"),
        shuffle_key.alias("draw"),
    ]


def _plan_sources(doc_sizes: DataFrame, mixture: Mixture) -> list[tuple]:
    """Build one ``_PLAN_SCHEMA`` row per source. Shard n reads the stream between bounds n and n + 1."""
    size_by_source = dict(
        doc_sizes.groupBy("source").sum("size").take(mixture.max_sources + 1)
    )
    if len(size_by_source) > mixture.max_sources:
        raise ValueError(
            f"More than {mixture.max_sources} sources; group them or raise max_sources"
        )
    sources = sorted(size_by_source, key=lambda source: (source is None, source or ""))
    sizes = [size_by_source[source] for source in sources]
    weights = mixture.weights(sources) if callable(mixture.weights) else mixture.weights

    token_caps = [mixture.max_epochs * size for size in sizes]
    budget = Fraction(mixture.budget) * sum(sizes)
    targets = allocate_capped_targets(
        budget, [weights.get(source, 0) for source in sources], token_caps
    )

    # A stream's last block may be partial. Count it as a full block so the source can be fully consumed.
    block_tokens = mixture.block_tokens
    block_caps = [-(-token_cap // block_tokens) for token_cap in token_caps]
    adjusted_targets = [
        block_cap * block_tokens if target == token_cap else target
        for target, token_cap, block_cap in zip(targets, token_caps, block_caps)
    ]
    total_blocks = round(Fraction(sum(adjusted_targets), block_tokens))
    cumulative_blocks = [
        allocate_sainte_lague(
            adjusted_targets, total_blocks * shard // mixture.shards, block_caps
        )
        for shard in range(mixture.shards + 1)
    ]
    return [
        (
            source,
            i,
            sizes[i],
            float(targets[i]),
            [blocks[i] * block_tokens for blocks in cumulative_blocks],
        )
        for i, source in enumerate(sources)
    ]


def _shard_overlaps(mixture: Mixture) -> Column:
    """Return the non-empty overlaps between a document's span in each epoch and each shard's range."""
    bounds = col("shard_bounds")

    def compute_overlap(epoch: Column, shard: Column) -> Column:
        doc_start = col("offset") + epoch * col("source_size")
        start = greatest(bounds[shard] - doc_start, lit(0))
        end = least(bounds[shard + 1] - doc_start, col("size"))
        return struct(
            shard.alias("shard"),
            epoch.alias("epoch"),
            start.alias("start"),
            (end - start).alias("length"),
        )

    epochs = lit(list(range(mixture.max_epochs)))
    shards = lit(list(range(mixture.shards)))
    overlaps = transform(
        epochs,
        lambda epoch: transform(shards, lambda shard: compute_overlap(epoch, shard)),
    )
    return F.filter(flatten(overlaps), lambda excerpt: excerpt["length"] > 0)
