"""Compute running offsets within groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright


def with_shuffled_offsets(
    df: DataFrame,
    group_col: str,
    hash_col: str,
    weight: Column,
    output_col: str,
    ties: Sequence[str] = (),
    bucket_bits: int = 12,
) -> DataFrame:
    """Add ``output_col``, the exclusive running sum of ``weight`` per group, ordered by ``hash_col`` then ``ties``.

    ``hash_col`` must be a 64-bit hash and ``group_col`` must not be null. The leading bits of the
    hash split each group into ``2 ** bucket_bits`` uniform buckets. Each bucket is summed
    independently and offset by the total of the preceding buckets. No sampling is involved, so
    recomputed partitions are deterministic. ``df`` is scanned twice.
    """
    keys = [group_col, "_bucket"]
    bucketed = df.withColumn("_bucket", shiftright(hash_col, 64 - bucket_bits))
    bucket_totals = bucketed.groupBy(*keys).agg(F.sum(weight).alias("_total"))
    bucket_offset = _exclusive_running_sum(
        col("_total"), Window.partitionBy(group_col).orderBy("_bucket")
    )
    bucket_starts = bucket_totals.select(*keys, bucket_offset.alias("_start"))
    offset_in_bucket = _exclusive_running_sum(
        weight, Window.partitionBy(*keys).orderBy(hash_col, *ties)
    )
    with_offsets = bucketed.join(bucket_starts, keys).withColumn(
        output_col, col("_start") + offset_in_bucket
    )
    return with_offsets.drop("_bucket", "_start")


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )
