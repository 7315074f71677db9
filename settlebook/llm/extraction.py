"""Block-level main text extraction for web pages (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is split into flat text blocks. A decision tree classifies each block as content or
boilerplate from its word count and link density, those of its neighbors, and its position in the
markup. Only block parsing runs in Python; classification and concatenation are Spark expressions,
and no shuffle is required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    col,
    inline,
    split,
    xxhash64,
)

from settlebook.llm.columns import text_or_empty
from settlebook.llm.decision_tree import Tree, fit_tree, predict_tree
from settlebook.llm.html_blocks import FEATURES, extract_block_features

_BLOCKS_SCHEMA = (
    f"array<struct<text: string, {', '.join(f'{name}: float' for name in FEATURES)}>>"
)
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct({"text": pa.string(), **dict.fromkeys(FEATURES, pa.float32())})
)


def extract_text_blocks(html: Column | str) -> Column:
    """Parse HTML into an ordered array of ``text`` and feature structs, empty for null input."""

    def parse_blocks(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_block_features(page.as_py()) for page in pages), _BLOCKS_ARROW_TYPE
        )

    return arrow_udf(parse_blocks, _BLOCKS_SCHEMA)(text_or_empty(html))


def train_block_tree(
    labeled_df: DataFrame,
    max_blocks: int = 50_000,
    max_depth: int = 10,
    min_leaf: int = 12,
) -> Tree:
    """Train a block classifier on ``html`` labeled with its main ``text``, one block per line.

    At most ``max_blocks`` blocks are sampled by hash and collected to the driver. If the input
    has no blocks, the resulting tree keeps every block.
    """
    lines = split(text_or_empty("text"), "\n")
    blocks_df = labeled_df.select(
        lines.alias("lines"), inline(extract_text_blocks("html"))
    )
    examples_df = blocks_df.select(
        xxhash64("text", *FEATURES).alias("draw"),
        array_contains("lines", col("text")).cast("float").alias("is_main"),
        *FEATURES,
    )
    sample_rows = (
        examples_df.orderBy("draw", "is_main").limit(max_blocks).drop("draw").collect()
    )
    training_data = np.array(sample_rows, float).reshape(-1, 1 + len(FEATURES))
    return fit_tree(
        training_data[:, 1:], training_data[:, 0] > 0, FEATURES, max_depth, min_leaf
    )


def extract_main_text(pages_df: DataFrame, tree: Tree) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html``, one per line in page order.

    Character references are decoded, and whitespace within a block, including ``<br>``, collapses
    to one space. Long pages and malformed markup are parsed in full. Null or empty pages, and pages
    with no main content, yield an empty string. Each input row, including duplicates, produces one
    output row. An existing ``text`` column is overwritten.
    """
    content_blocks = F.filter(
        extract_text_blocks("html"), lambda block: predict_tree(tree, block)
    )
    return pages_df.withColumn("text", array_join(content_blocks["text"], "\n"))
