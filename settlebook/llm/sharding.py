"""Weighted rendezvous hashing for shard assignments that are stable under resharding.

Each (key, shard) pair is scored as ``weight / -ln(u)``, where ``u`` is a uniform hash of the pair,
and the key goes to the highest-scoring shard (Schindelhauer and Schomaker, 2005). Each shard
therefore receives keys in proportion to its weight. Scores are independent of the other shards, so
adding a shard only moves keys into it, and removing a shard only moves the keys it held.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from settlebook.llm.columns import let, row_hash, unpack_row, pack_row
from settlebook.llm.offsets import with_shuffled_offsets

_UNIFORM_BITS = 52


def equal_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(
    key: Column, weights: Mapping[int, float], seed: int = 0
) -> Column:
    """Return the shard ID for ``key``. Keys are hashed as strings, and null is a valid key.

    ``weights`` maps shard IDs to weights. A shard with weight 0 receives no keys.
    """
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive"
        )
    active_weights = {
        shard: float(weight) for shard, weight in weights.items() if weight
    }

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column, weight: Column) -> Column:
            bits = shiftrightunsigned(xxhash64(key_hash, shard), 64 - _UNIFORM_BITS)
            uniform = (bits + 0.5) / float(2**_UNIFORM_BITS)
            return struct((weight / -ln(uniform)).alias("bid"), shard.alias("shard"))

        scores = zip_with(
            lit(list(active_weights)), lit(list(active_weights.values())), score_shard
        )
        return array_max(scores)["shard"]

    return let(xxhash64(lit(seed), key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame, key_col: str, weights: Mapping[int, float], seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in a seeded permutation of its shard.

    Rows with the same key, including null, go to the same shard. Every row gets its own slot, even
    duplicates. Existing ``shard`` and ``slot`` columns are replaced and all others are preserved.
    Empty input gives empty output. ``df`` is scanned twice, and no shard is sorted in a single task.
    """
    hashed_df = df.select(
        pack_row(df),
        rendezvous_shard(col(key_col), weights, seed).alias("shard"),
        row_hash(df, seed).alias("draw"),
    )
    return unpack_row(
        with_shuffled_offsets(hashed_df, "shard", "draw", lit(1), "slot"),
        "shard",
        "slot",
    )


def find_reassigned_rows(
    df: DataFrame,
    key_col: str,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    seed: int = 0,
) -> DataFrame:
    """Return the rows moved by resharding, with ``from_shard`` and ``to_shard``. Needs no shuffle."""
    shard_cols = {
        "from_shard": rendezvous_shard(col(key_col), old_weights, seed),
        "to_shard": rendezvous_shard(col(key_col), new_weights, seed),
    }
    return df.withColumns(shard_cols).filter("from_shard <> to_shard")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_task: int = 100_000
) -> None:
    """Write a new ``shard=N`` partition per shard, split across tasks, with each file sorted by slot."""
    slot_bucket = floor(col("slot") / rows_per_task)
    sorted_df = sharded_df.repartition("shard", slot_bucket).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
