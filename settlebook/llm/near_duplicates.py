"""Group near-duplicate documents using an inverted-index join on MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Index each document by its signature's coordinate-value pairs (entries). Two documents match if
   they collide in T of the K posting lists, which implies a collision in their prefixes: the
   K - T + 1 shortest lists of each. Only prefix lists are merged; the longest lists are used only
   for lookups (Li, Lu and Lu, 2008).
3. Compare each document with only its hub, the most central document in its prefix lists. This
   resolves a cluster of near duplicates of any size in linear time.
4. Exhaustively merge the posting lists that still span multiple groups, in tiles of bounded size.
5. Verify every match on the full shingle sets and group the links into connected components.

No posting list is truncated or dropped, and no step materializes a row for every pair in a list.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    max_by,
    nullif,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from settlebook.llm.columns import let, pack_row
from settlebook.llm.shingles import SimilarityConfig, full_shingle_set, minhash_sketch
from settlebook.llm.tiles import TILE_KEY, read_tiles
from settlebook.matching.links import connected_components
from settlebook.operators.joins import lookup
from settlebook.workspace import materialize_with_stats

# Broadcast up to this many ids to avoid shuffling the texts. Larger tables use a regular join.
MAX_BROADCAST_IDS = 2_000_000
# For block sizing, a document counts as one unit per this many shingles, rounded up.
_SHINGLES_PER_UNIT = 1000

_MATCHED_TILES_SCHEMA = "entry long, low_block long, high_block long, matched array<struct<doc_id: long, block: long>>"
_TILE_MEMBERS_ARROW_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "block": pa.int64()})
)


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 500,
) -> DataFrame:
    """Return one row per ``doc_id``, with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and only that document is marked
    ``kept``. ``block_size`` limits the number of documents on each side of a tile, with long
    documents counting as several; it does not affect the result.

    Full texts are compared. Texts that are null or have no words never match. Rows with a null id
    are dropped, and rows with the same id are treated as one document with the largest of their
    shingle sets. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    sketches = materialize_with_stats(
        texts.select("doc_id", minhash_sketch("text", similarity).alias("set"))
    )
    candidates = _find_candidates(sketches, similarity)
    candidate_texts = texts.join(
        _broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    full_sets = _keep_largest_set(
        candidate_texts.select(
            "doc_id", full_shingle_set("text", similarity).alias("set")
        )
    )
    shingle_sets = materialize_with_stats(
        full_sets.withColumnRenamed("values", "shingles").join(candidates, "doc_id")
    )

    members = materialize_with_stats(_group_by_hub(shingle_sets, similarity))
    components = connected_components(
        _find_cross_group_links(members, shingle_sets, similarity, block_size)
    )
    members = lookup(members, components.toDF("group", "component"), "group").select(
        "doc_id", "fingerprint", coalesce("component", "group").alias("component")
    )
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("doc_id"))
    linked = lookup(members.drop("doc_id"), min_ids, "component", "inner").drop(
        "component"
    )

    documents = _keep_largest_set(
        sketches.withColumn("set", col("set").dropFields("values"))
    )
    component_by_fingerprint = (
        linked.unionByName(documents.filter("size > 0").drop("size"))
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("component_id"))
    )
    component_id = coalesce("component_id", "doc_id")
    return lookup(documents, component_by_fingerprint, "fingerprint").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate group unchanged.

    Rows with a null id are kept. Among rows with the same id, the one with the greatest text is kept.
    """
    drop_ids = (
        group_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    repeated_ids = (
        docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1")
    )
    drop_ids, repeated_ids = (
        _broadcast_if_small(materialize_with_stats(ids.select("doc_id")))
        for ids in (drop_ids, repeated_ids)
    )

    rows = docs.select("doc_id", pack_row(docs)).join(drop_ids, "doc_id", "left_anti")
    deduplicated = (
        rows.join(repeated_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", struct("row.text")).alias("row"))
    )
    return (
        rows.join(repeated_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized id table if it has at most ``MAX_BROADCAST_IDS`` rows."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _keep_largest_set(df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with the fields of its largest ``set``."""
    return df.groupBy("doc_id").agg(F.max("set").alias("set")).select("doc_id", "set.*")


def _find_candidates(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return documents with enough shared ``entries`` to match, with the entries sorted rarest first.

    Among documents with identical shingle sets, only the one with the smallest id is indexed.
    """
    first_doc = F.min(struct("doc_id", "values")).alias("first")
    distinct_sketches = (
        _keep_largest_set(sketches).groupBy("fingerprint").agg(first_doc)
    )
    postings = distinct_sketches.select(
        "first.doc_id", explode("first.values").alias("entry")
    )
    list_lengths = (
        postings.groupBy("entry").agg(count("*").alias("length")).filter("length > 1")
    )
    return materialize_with_stats(
        lookup(postings, list_lengths, "entry", "inner")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("length", "entry")))["entry"].alias(
                "entries"
            ),
            F.sum("length").alias("centrality"),
        )
        .filter(size("entries") >= similarity.min_collisions)
    )


def _explode_prefix(similarity: SimilarityConfig) -> Column:
    """Explode the prefix into one row per ``entry``. Unshared entries, already removed, count toward its length."""
    prefix_length = size("entries") - similarity.min_collisions + 1
    return explode(F.slice("entries", 1, prefix_length)).alias("entry")


def _group_by_hub(shingle_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Set each document's ``group`` to its hub's id if they are near duplicates, otherwise to its own id.

    The hub is the most central document in its prefix lists.
    """
    hub_sort_key = struct((-col("centrality")).alias("rank"), "doc_id")
    postings = shingle_sets.select(
        "doc_id", hub_sort_key.alias("standing"), _explode_prefix(similarity)
    )
    hubs = postings.groupBy("entry").agg(F.min("standing").alias("hub"))
    doc_hubs = (
        lookup(postings.drop("standing"), hubs, "entry", "inner")
        .groupBy("doc_id")
        .agg(nullif(F.min("hub")["doc_id"], col("doc_id")).alias("hub_id"))
    )
    hub_sets = shingle_sets.select(
        col("doc_id").alias("hub_id"),
        struct("size", "entries", "shingles").alias("hub"),
    )
    is_match = (
        size(array_intersect("entries", "hub.entries")) >= similarity.min_collisions
    )
    num_shared = size(array_intersect("shingles", "hub.shingles")).cast("long")
    is_linked = is_match & let(
        num_shared, lambda n: similarity.is_reached(n, col("size"), col("hub.size"))
    )
    shingles_to_compare = when(isnotnull("hub_id"), col("shingles"))
    doc_sets = doc_hubs.join(shingle_sets, "doc_id").withColumn(
        "shingles", shingles_to_compare
    )
    group = when(is_linked, col("hub_id")).otherwise(col("doc_id")).alias("group")
    return lookup(doc_sets, hub_sets, "hub_id").select(
        "doc_id", group, "size", "fingerprint", "entries"
    )


def _find_cross_group_links(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Find links between groups that still share a prefix posting list.

    Tiles are processed in two passes: first on signatures only, then on the full shingle sets of
    the members that matched. Each set is therefore shuffled to a few tiles rather than to every
    posting list in its prefix.
    """

    def match_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matched = [tile.matched_seats() for tile in read_tiles(batch, similarity)]
            yield batch.select(TILE_KEY).append_column(
                "matched", pa.array(matched, _TILE_MEMBERS_ARROW_TYPE)
            )

    def verify_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                link
                for tile in read_tiles(batch, similarity)
                for link in tile.confirmed_links()
            ]
            if links:
                yield pa.record_batch(
                    list(map(list, zip(*links))), names=["group", "other"]
                )

    def group_by_tile(df: DataFrame, *extra_fields: str) -> DataFrame:
        member = struct("size", "doc_id", "group", "block", "entries", *extra_fields)
        by_tile = df.repartition(*TILE_KEY).groupBy(*TILE_KEY)
        return by_tile.agg(sort_array(collect_list(member)).alias("members"))

    tile_members = lookup(
        _assign_tiles(members, shingle_sets, similarity, block_size),
        members,
        "doc_id",
        "inner",
    )
    matched = (
        group_by_tile(tile_members)
        .mapInArrow(match_signatures, _MATCHED_TILES_SCHEMA)
        .select(*TILE_KEY, inline("matched"))
    )
    with_shingles = matched.join(members, "doc_id").join(
        shingle_sets.select("doc_id", "shingles"), "doc_id"
    )
    return group_by_tile(with_shingles, "shingles").mapInArrow(
        verify_matches, "group long, other long"
    )


def _assign_tiles(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Split multi-group posting lists into tiles, returning one row per tile and ``doc_id`` with its ``block``.

    In a long list, the largest group gets dedicated blocks, which are never paired with each
    other. Every other pair of blocks forms a tile.
    """
    units = ceil(col("size") / _SHINGLES_PER_UNIT).alias("units")
    postings = members.select("doc_id", "group", units, _explode_prefix(similarity))
    postings = materialize_with_stats(
        lookup(postings, _find_multi_group_lists(postings), "entry", "inner")
    )
    is_long = col("list_units") > block_size
    long_postings = postings.filter(is_long).select("doc_id", "group", "units", "entry")
    if not long_postings.isEmpty():
        unmatchable = _find_unmatchable_documents(
            shingle_sets.join(long_postings, "doc_id", "left_semi"), similarity
        )
        matchable = long_postings.join(unmatchable, "doc_id", "left_anti")
        unresolved = lookup(
            matchable, _find_multi_group_lists(matchable), "entry", "inner"
        )
        postings = postings.filter(~is_long).unionByName(unresolved)

    dedicated_units = when(is_long, col("largest.units")).otherwise(0)
    dedicated_blocks = ceil(dedicated_units / block_size)
    mixed_blocks = ceil((col("list_units") - dedicated_units) / block_size)
    in_dedicated_block = is_long & (col("group") == col("largest.group"))
    doc_hash = xxhash64("doc_id")
    block = when(in_dedicated_block, mixed_blocks + pmod(doc_hash, dedicated_blocks))
    num_paired_blocks = when(in_dedicated_block, mixed_blocks).otherwise(
        mixed_blocks + dedicated_blocks
    )
    return postings.select(
        "entry",
        "doc_id",
        block.otherwise(pmod(doc_hash, mixed_blocks)).alias("block"),
        explode(sequence(lit(0), num_paired_blocks - 1)).alias("partner"),
    ).selectExpr(
        "entry",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
        "doc_id",
        "block",
    )


def _find_multi_group_lists(postings: DataFrame) -> DataFrame:
    """Return the posting lists that span multiple groups, with their ``list_units`` and ``largest`` group."""
    return (
        postings.groupBy("entry", "group")
        .agg(F.sum("units").alias("units"))
        .groupBy("entry")
        .agg(
            F.sum("units").alias("list_units"),
            F.max(struct("units", "group")).alias("largest"),
        )
        .filter("list_units > largest.units")
    )


def _find_unmatchable_documents(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents with too many unique shingles to match any other document in ``shingle_sets``.

    Pages that share a template produce long posting lists without being near duplicates. This
    prunes them in linear time, avoiding an all-pairs comparison in the tiles.
    """
    shingles = shingle_sets.select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )
    unique_counts = (
        shingles.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.min("size").alias("size"), count("*").alias("count"))
    )
    num_shared = col("size") - col("count")
    return unique_counts.filter(
        ~similarity.is_reached(num_shared, col("size"), num_shared)
    ).select("doc_id")
