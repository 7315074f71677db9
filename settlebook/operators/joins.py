"""Join helpers for skewed keys and low match rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    expr,
    floor,
    lit,
    pmod,
)

_KEY_HASH = "_key_hash"
# Spark bitmaps hold 32,768 bits each, so the Bloom filter takes at most 8 MB.
_BITMAP_BITS, _BITMAPS = 32_768, 2_048


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on any key (even null), to ``lookup_df`` (few rows per key).

    Adaptive query execution splits a skewed partition across tasks only if both join sides come
    directly from a shuffle and nothing downstream relies on that partitioning. ``lookup_df`` is
    usually aggregated on the same key, so Spark would run the aggregation and join in one stage
    and send the hot key to one task. Adding the key's hash to the join keys forces dedicated
    shuffles without changing the result. Spark still broadcasts ``lookup_df`` if it is small.

    Use a plain join when both sides have one row per key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Equal values are only guaranteed the same hash if they have the same data type.
    dtypes = dict(df.dtypes)
    key_hash = F.hash(*(col(key).try_cast(dtypes[key]) for key in keys))
    return (
        df.withColumn(_KEY_HASH, key_hash)
        .join(lookup_df.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how)
        .drop(_KEY_HASH)
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``keys_df`` and non-matches.

    The keys of ``keys_df`` are hashed into a fixed-size bitmap. There are no false negatives, but
    false positives are possible, so the first DataFrame still needs an exact join.
    """
    bit_index = pmod(
        F.hash(col(on).try_cast(dict(df.dtypes)[on])), lit(_BITMAP_BITS * _BITMAPS)
    )
    bit_cols = {"_bitmap": bit_index % _BITMAPS, "_bit": floor(bit_index / _BITMAPS)}
    bloom_filter = (
        keys_df.withColumns(bit_cols)
        .groupBy("_bitmap")
        .agg(bitmap_construct_agg("_bit").alias("_bits"))
    )
    byte_expr = "int(conv(hex(substring(_bits, int(_bit DIV 8) + 1, 1)), 16, 10))"
    might_match = expr(f"getbit({byte_expr}, int(_bit % 8)) <=> 1")
    probed = df.withColumns(bit_cols).join(broadcast(bloom_filter), "_bitmap", "left")
    return probed.filter(might_match).drop(*bit_cols, "_bits"), probed.filter(
        ~might_match
    ).drop(*bit_cols, "_bits")
