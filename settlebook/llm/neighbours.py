"""Approximate nearest neighbour search by inner product, using random-projection forests.

Vectors are hash-partitioned by id into shards of bounded size, with one forest per shard. The index
is a table with one row per shard, so it can be persisted and reused. Queries are sent to the shards
in blocks. Leaf candidates are scored exactly, and only each shard's top results are shuffled for
the final merge.

Vectors that are null, empty or all zero, contain null or non-finite components, or have a null id
are excluded. Vectors with different dimensions are never compared. Duplicate ids are deduplicated
by keeping the greatest vector. Other columns are ignored, and empty input returns an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from settlebook.llm.forest import Forest, SearchResult, build_forest
from settlebook.operators.joins import lookup
from settlebook.workspace import materialize_with_stats

_INDEX_SCHEMA = "dimensions int, shard long, shards long, forest binary"
_MATCHES_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# The index is replicated for every query block, so blocks are sized to roughly match shards.
_BLOCK_SIZE = 32_768
_MIN_BLOCKS = 3
_MAX_TASKS = 100_000


def build_index(
    vectors: DataFrame,
    trees: int = 32,
    leaf_size: int = 64,
    shard_values: int = 2**21,
    seed: int = 0,
) -> DataFrame:
    """Build a sharded index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    Each shard holds about ``shard_values`` scalar values, regardless of vector dimensions.
    """
    if trees < 1 or leaf_size < 2:
        raise ValueError("A forest needs a tree, and leaves of two vectors or more")

    def index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        rng = np.random.default_rng([seed, shard["shard"][0].as_py()])
        forest = build_forest(
            shard["vec_id"].to_numpy(), _to_matrix(shard), trees, leaf_size, rng
        )
        shard_key = shard.select(["dimensions", "shard", "shards"]).slice(0, 1)
        return shard_key.append_column("forest", pa.array([forest.to_bytes()]))

    num_shards = ceil(count("*") * col("dimensions") / shard_values)
    sharded, total_shards = _partition_vectors(
        _filter_valid_vectors(vectors), "shard", "shards", num_shards
    )
    by_shard = sharded.repartition(
        _num_tasks(total_shards), "dimensions", "shard"
    ).groupBy("dimensions", "shard")
    return materialize_with_stats(by_shard.applyInArrow(index_shard, _INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    skip_own_id: bool = True,
    probes: int = 48,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours for each query (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in
    double precision. Ties go to the smaller id.

    The number of leaves to visit depends on the data, so it is calibrated per query block and
    shard. Up to ``probes`` sample queries are run by brute force, and the search then visits as
    many leaves as those queries needed to reach the target ``recall`` in that shard.
    """

    def search_forest(
        forest: Forest, points: np.ndarray, own_ids: list[int | None]
    ) -> list[SearchResult]:
        step = -(-len(points) // probes)
        leaf_budget = max(
            forest.budget_for(points[::step], own_ids[::step], k, recall),
            len(forest.orders),
        )
        return [
            forest.search(point, own_id, k, leaf_budget)
            for point, own_id in zip(points, own_ids)
        ]

    return _top_k(
        _search_shards(index, queries, search_forest, skip_own_id, block_size), k
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    skip_own_id: bool = True,
) -> float:
    """Return the recall@k of ``results``, measured against an exact brute-force search."""

    def search_exact(
        forest: Forest, points: np.ndarray, own_ids: list[int | None]
    ) -> list[SearchResult]:
        return [forest.scan(point, own_id, k) for point, own_id in zip(points, own_ids)]

    join_keys = ["query_id", "vec_id"]
    ground_truth = _top_k(
        _search_shards(index, queries, search_exact, skip_own_id, _BLOCK_SIZE), k
    )
    hits = ground_truth.join(
        results.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return hits.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    deduplicated = (
        typed.where(is_valid)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    return materialize_with_stats(
        deduplicated.withColumn("dimensions", size("embedding"))
    )


def _partition_vectors(
    vectors: DataFrame, partition_col: str, count_col: str, count_expr: Column
) -> tuple[DataFrame, int]:
    """Hash-partition the vectors of each dimensionality and also return the total partition count.

    ``count_expr`` is an aggregate expression that gives the number of partitions per dimensionality.
    """
    partition_counts = materialize_with_stats(
        vectors.groupBy("dimensions").agg(count_expr.alias(count_col))
    )
    with_counts = lookup(vectors, partition_counts, "dimensions", "inner")
    total = partition_counts.agg(F.sum(count_col)).first()[0] or 0
    return (
        with_counts.withColumn(
            partition_col, pmod(xxhash64("vec_id", lit(partition_col)), col(count_col))
        ),
        total,
    )


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    search_fn: Callable[..., list[SearchResult]],
    skip_own_id: bool,
    block_size: int,
) -> DataFrame:
    """Apply ``search_fn`` to every pair of query block and shard with the same dimensions."""

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(block):
            return _MATCHES_ARROW_SCHEMA.empty_table()
        forest = Forest.from_bytes(shard["forest"][0].as_py())
        block = block.sort_by("vec_id")
        ids = block["vec_id"].to_numpy()
        own_ids = ids.tolist() if skip_own_id else [None] * len(ids)
        positions, scores = zip(*search_fn(forest, _to_matrix(block), own_ids))
        query_ids = np.repeat(ids, [len(neighbours) for neighbours in positions])
        return pa.table(
            [query_ids, forest.ids[np.concatenate(positions)], np.concatenate(scores)],
            schema=_MATCHES_ARROW_SCHEMA,
        )

    num_blocks = greatest(ceil(count("*") / block_size), lit(_MIN_BLOCKS))
    query_blocks, total_blocks = _partition_vectors(
        _filter_valid_vectors(queries), "block", "blocks", num_blocks
    )

    def replicate(
        df: DataFrame, other: DataFrame, partition_col: str, count_col: str
    ) -> DataFrame:
        with_counts = lookup(
            df, other.select("dimensions", count_col).distinct(), "dimensions", "inner"
        )
        return with_counts.withColumn(
            partition_col, explode(sequence(lit(0), col(count_col) - 1))
        )

    keys = ["dimensions", "shard", "block"]
    num_tasks = _num_tasks(total_blocks * index.count())
    shard_replicas = replicate(index, query_blocks, "block", "blocks").repartition(
        num_tasks, *keys
    )
    query_replicas = replicate(query_blocks, index, "shard", "shards").repartition(
        num_tasks, *keys
    )
    cogrouped = (
        _realias_columns(shard_replicas)
        .groupBy(*keys)
        .cogroup(_realias_columns(query_replicas).groupBy(*keys))
    )
    return cogrouped.applyInArrow(
        search_block, from_arrow_schema(_MATCHES_ARROW_SCHEMA)
    )


def _num_tasks(num_groups: int) -> int:
    """Return a task count high enough that the long-running groups rarely share a task."""
    return min(4 * num_groups + 1, _MAX_TASKS)


def _realias_columns(df: DataFrame) -> DataFrame:
    """Give the columns new expression ids, to avoid ambiguity when both sides of a cogroup share lineage."""
    return df.toDF(*df.columns)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
