"""Row numbers, running totals and lag values without sorting a whole group in one task.

A plain window sends each group to one task, or the whole table if it is unpartitioned. These
helpers first range-partition the rows into blocks of similar size. Each block is processed
independently, and the carry-over from earlier blocks comes from a table with one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from settlebook.workspace import materialize

_BLOCK = "_block"
_PLACE = "_place"
_GROUP = "_group"
_MAX_COPIES_PER_TASK = 10_000


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Keep the row with the lowest ``order`` per key, using partial aggregation before the shuffle."""
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(min_by(values, order).alias("kept"))
        .select(*keys, "kept.*")
    )


def repeat_rows(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 1. Large counts are split across tasks."""
    chunk_start = explode(sequence(lit(1), count_col, lit(_MAX_COPIES_PER_TASK)))
    chunk_end = least(col("_first") + _MAX_COPIES_PER_TASK - 1, count_col)
    chunks = df.withColumn("_first", chunk_start).repartition(*df.columns, "_first")
    return chunks.withColumn(output_col, explode(sequence("_first", chunk_end))).drop(
        "_first"
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order``, as ``output_col``."""
    blocks = _range_partition_blocks(df, order)
    if _is_one_block(blocks):
        return blocks.withColumn(output_col, col(_PLACE) + 1).drop(_BLOCK, _PLACE)
    return _number_block_rows(blocks, output_col)


def with_file_row_number(
    df: DataFrame, file_path: Column | str, output_col: str
) -> DataFrame:
    """Add a 1-based row number by path, then position in the file. Requires a scan of unsplit files."""
    path = col(file_path) if isinstance(file_path, str) else file_path
    return _number_block_rows(_materialize_blocks(df, path), output_col)


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running sum per group for each of ``totals``. Values must be non-null."""
    scanned = _prefix_scan(df, group, order, totals, F.sum, Window.currentRow)
    running_totals = {
        name: col(name) + coalesce(_carry_column_name(name), lit(0)) for name in totals
    }
    return scanned.withColumns(running_totals).select(*df.columns, *totals)


def with_previous(
    df: DataFrame, group: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group's previous ``value_col`` in ascending order, or null for its first row."""
    scanned = _prefix_scan(
        df, group, [value_col], {output_col: col(value_col)}, F.max, -1
    )
    return scanned.select(
        *df.columns,
        coalesce(output_col, _carry_column_name(output_col)).alias(output_col),
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _range_partition_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return _materialize_blocks(sorted_df, spark_partition_id())


def _materialize_blocks(df: DataFrame, block_id: Column) -> DataFrame:
    """Materialize each row's block and position, as sampled range bounds can change on recompute."""
    return materialize(
        df.withColumns({_BLOCK: block_id, _PLACE: monotonically_increasing_id()})
    )


def _is_one_block(blocks: DataFrame) -> bool:
    """Return whether the data is in a single partition, in which case no carry-over is needed."""
    return blocks.rdd.getNumPartitions() <= 1


def _number_block_rows(blocks: DataFrame, output_col: str) -> DataFrame:
    block_sizes = blocks.groupBy(_BLOCK).agg(
        count("*").alias("size"), F.max(_PLACE).alias("end")
    )
    last_row_number = F.sum("size").over(Window.orderBy(_BLOCK))
    offsets = block_sizes.select(_BLOCK, (last_row_number - col("end")).alias("_shift"))
    joined = blocks.join(broadcast(offsets), _BLOCK)
    return joined.withColumn(output_col, col(_PLACE) + col("_shift")).drop(
        _BLOCK, _PLACE, "_shift"
    )


def _prefix_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column],
    frame_end: int,
) -> DataFrame:
    """Compute per-group running aggregates within each block, plus carry-over from earlier blocks."""
    group_key = struct(*group) if group else lit(0)
    blocks = _range_partition_blocks(df.withColumn(_GROUP, group_key), [*group, *order])
    block_window = (
        Window.partitionBy(*group, _BLOCK)
        .orderBy(_PLACE)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local_scan = blocks.withColumns(
        {name: agg_func(v).over(block_window) for name, v in values.items()}
    )
    if _is_one_block(blocks):
        return local_scan.withColumns(
            {_carry_column_name(name): lit(None) for name in values}
        )

    # Only a block's last group can continue into the next block, so both broadcast tables have
    # at most one row per block (that is, per shuffle partition).
    last_groups = blocks.groupBy(_BLOCK).agg(F.max(_GROUP).alias(_GROUP))
    last_group_aggs = (
        blocks.join(broadcast(last_groups), [_BLOCK, _GROUP])
        .groupBy(_BLOCK, _GROUP)
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .withColumn("next_block", lead(_BLOCK).over(Window.orderBy(_BLOCK)))
    )
    cumulative_window = Window.partitionBy(_GROUP).orderBy(_BLOCK)
    carry_over = last_group_aggs.select(
        _GROUP,
        col("next_block").alias(_BLOCK),
        *(
            agg_func(name).over(cumulative_window).alias(_carry_column_name(name))
            for name in values
        ),
    )
    return local_scan.join(broadcast(carry_over), [_BLOCK, _GROUP], "left")
