"""Bin-pack pieces into fixed-size sequences, minimizing their count with an island-model genetic algorithm.

Pieces are ranked by length and assigned round-robin to fixed-size pools, so every pool has the same
length distribution. Each pool is searched by several islands, each a separate Spark group. After
every epoch, a copy of each island's best packing migrates to the next island through the shuffle.
The search uses only lengths, derived from their histogram; the pieces are joined to their
placements once, at the end. All randomness is seeded, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from settlebook.llm.columns import row_hash, unpack_row, pack_row
from settlebook.llm.genetic import Island
from settlebook.llm.offsets import with_shuffled_offsets
from settlebook.workspace import materialize_with_stats

_INDIVIDUALS_SCHEMA = "pool long, island long, cost double, bins binary"
_PLACEMENTS_SCHEMA = "rank long, sequence_id long, offset long"
_ISLANDS_PER_TASK = 256
_PIECES_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings for each pool of ``pool_size`` pieces. ``generations`` is per epoch."""

    pool_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.pool_size, self.islands, self.epochs) < 1 or self.population < 2:
            raise ValueError(
                "A search needs a pool, an island, an epoch and two individuals"
            )


@dataclass(frozen=True)
class _Pools:
    """Histogram of piece lengths below the capacity, longest first, split round-robin into pools."""

    lengths: np.ndarray
    counts: np.ndarray
    capacity: int
    search: SearchConfig

    def __len__(self) -> int:
        return -(-int(self.counts.sum()) // self.search.pool_size)

    def members(self, pool_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks and lengths of the pieces in a pool."""
        ranks = np.arange(pool_id, self.counts.sum(), len(self))
        return (
            ranks,
            self.lengths[np.searchsorted(self.counts.cumsum(), ranks, "right")],
        )

    def run_epoch(self, epoch: int, individuals: pa.Table) -> pa.Table:
        """Evolve an island for one epoch and return its population, plus a copy of its elite for the next island."""
        config = self.search
        pool_id = individuals["pool"][0].as_py()
        island_id = individuals["island"][0].as_py()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(self.members(pool_id)[1], self.capacity, rng)
        if epoch == 0:
            population = island.founders(config.population)
        else:
            population = [
                np.frombuffer(bins, np.int32)
                for bins in sorted(individuals["bins"].to_pylist())
            ]
        population = island.evolve(population, config.population, config.generations)
        assignments = [(island_id, bins) for bins in population] + [
            ((island_id + 1) % config.islands, population[0])
        ]
        return pa.Table.from_pylist(
            [
                {
                    "pool": pool_id,
                    "island": target_island,
                    "cost": island.cost(bins),
                    "bins": bins.tobytes(),
                }
                for target_island, bins in assignments
            ]
        )

    def places(self, pool_id: int, bins: np.ndarray) -> pa.RecordBatch:
        """Return the placement of each piece in a packed pool. A sequence's id is its first piece's rank."""
        order = np.argsort(bins, kind="stable")
        ranks, lengths = (values[order] for values in self.members(pool_id))
        bin_starts = np.searchsorted(bins[order], bins[order])
        offsets = lengths.cumsum() - lengths
        return pa.record_batch(
            {
                "rank": ranks,
                "sequence_id": ranks[bin_starts],
                "offset": offsets - offsets[bin_starts],
            }
        )


def pack_pieces(
    pieces: DataFrame, capacity: int, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Every row, including duplicates, gets its own placement, and sequences have no gaps. No pool uses
    more sequences than best-fit decreasing would. Ties in length are broken by a row hash, so the
    result does not depend on partitioning. Existing ``sequence_id`` and ``offset`` columns are
    overwritten. Empty input returns an empty result; a null or out-of-range length raises ``ValueError``.
    """
    rows = materialize_with_stats(
        pieces.select(
            pack_row(pieces),
            col("length").cast("long").alias("length"),
            row_hash(pieces, search.seed).alias("draw"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    lengths = np.arange(capacity - 1, 0, -1)
    counts = np.array([histogram.get(length, 0) for length in lengths], np.int64)

    # Full-capacity pieces rank last. They are excluded from the search, and each forms its own sequence.
    longer_counts = (counts.cumsum() - counts)[::-1]
    first_rank = lit(np.append(longer_counts, counts.sum()))[
        (col("length") - 1).cast("int")
    ]
    bucket_bits = max(
        8, (max(histogram.values(), default=0) // _PIECES_PER_BUCKET).bit_length()
    )
    ranked = with_shuffled_offsets(
        rows, "length", "draw", lit(1), "rank", bucket_bits=bucket_bits
    )
    ranked = ranked.withColumn("rank", first_rank + col("rank"))

    placements = _search_placements(
        pieces.sparkSession, _Pools(lengths, counts, capacity, search)
    )
    with_placements = ranked.join(placements, "rank", "left").withColumns(
        {
            "sequence_id": coalesce("sequence_id", "rank"),
            "offset": coalesce("offset", lit(0)),
        }
    )
    return unpack_row(with_placements, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _search_placements(spark: SparkSession, pools: _Pools) -> DataFrame:
    islands_per_pool = pools.search.islands
    num_islands = len(pools) * islands_per_pool
    num_tasks = max(
        min(num_islands, spark.sparkContext.defaultParallelism),
        num_islands // _ISLANDS_PER_TASK,
        1,
    )

    def evolve_islands(individuals: DataFrame, epoch: int) -> DataFrame:
        by_island = individuals.repartition(num_tasks, "pool", "island").groupBy(
            "pool", "island"
        )
        return by_island.applyInArrow(
            lambda population: pools.run_epoch(epoch, population), _INDIVIDUALS_SCHEMA
        )

    def compute_placements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packing in batch.to_pylist():
                yield pools.places(
                    packing["pool"], np.frombuffer(packing["bins"], np.int32)
                )

    individuals = spark.range(num_islands).selectExpr(
        f"id DIV {islands_per_pool} AS pool", f"id % {islands_per_pool} AS island"
    )
    for epoch in range(pools.search.epochs):
        individuals = evolve_islands(individuals, epoch)
    best_packings = individuals.groupBy("pool").agg(
        F.min(struct("cost", "bins"))["bins"].alias("bins")
    )
    # Force a sort-merge join: Spark estimates one placement row per pool and would otherwise broadcast them.
    return best_packings.mapInArrow(compute_placements, _PLACEMENTS_SCHEMA).hint(
        "merge"
    )
