"""Connected components and graph traversal over links between documents, orders and payouts."""

from __future__ import annotations

from contextlib import closing
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from settlebook.operators.documents import drop_unnumbered
from settlebook.operators.joins import lookup
from settlebook.operators.orders import get_distinct_order_ids
from settlebook.sources import filesystem
from settlebook.workspace import (
    run_concurrently,
    materialize,
    materialize_with_stats,
    new_work_folder,
)

# Number of steps that rank nodes by id before switching to random ranks. Merging into the lowest
# id resolves small and star-shaped components immediately, but is slow on long chains.
_STEPS_BY_ID = 2
# Number of salt buckets used to spread a single node's edges across partitions.
_NUM_SALTS = 16


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another in the edge list ``links_df``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each step, every node
    merges into the node with the lowest hash among itself and its neighbours. The graph shrinks by
    a constant factor on average, so even a long chain takes only O(log n) steps.
    """
    edges_df = _distinct_edges(links_df.toDF("low", "high"))
    mappings = []
    while not edges_df.isEmpty():
        step = len(mappings)
        neighbours_df = edges_df.selectExpr(
            "stack(2, low, high, high, low) AS (node, other)"
        )
        representative = F.min(
            least(_ranked_node("node", step), _ranked_node("other", step))
        )["id"]
        mapping_df = materialize(
            neighbours_df.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping_df)
        edges_df = _distinct_edges(
            _relabel(_relabel(edges_df, "low", mapping_df), "high", mapping_df)
        )

    components_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        components_df = _relabel(mapping_df, "component", components_df)
    return components_df


def document_order_clusters(erp_docs_df: DataFrame) -> DataFrame:
    """Cluster document numbers that are transitively connected through shared orders.

    Only a number exported with multiple orders can connect orders, so connected components runs
    on just those few edges. Every other number inherits the cluster of its order.
    """
    numbered_df = drop_unnumbered(erp_docs_df)
    doc_numbers_df = materialize(
        numbered_df.groupBy("doc_no").agg(
            F.min("seq").alias("first_seq"),
            F.min("order_id").alias("node"),
            (F.min("order_id") < F.max("order_id")).alias("has_several_orders"),
        )
    )
    multi_order_df = lookup(
        numbered_df, doc_numbers_df.filter("has_several_orders"), "doc_no", "inner"
    )
    components_df = materialize(
        connected_components(multi_order_df.select("node", "order_id"))
    )

    order_stats_df = (
        doc_numbers_df.filter(isnotnull("node"))
        .groupBy("node")
        .agg(
            F.min("first_seq").alias("cluster_id"), F.count("*").alias("document_count")
        )
    )
    cluster_aggs = (F.min("cluster_id"), F.sum("document_count"), F.count("*"))
    component_stats_df = (
        components_df.join(order_stats_df, "node", "left")
        .groupBy("component")
        .agg(_cluster_struct(*cluster_aggs))
    )
    # Isolated orders and document numbers without an order each form their own cluster.
    clusters_df = order_stats_df.join(
        lookup(components_df, component_stats_df, "component"), "node", "left"
    ).select(
        "node",
        coalesce(
            "cluster", _cluster_struct("cluster_id", "document_count", lit(1))
        ).alias("cluster"),
    )
    cluster = coalesce("cluster", _cluster_struct("first_seq", lit(1), lit(0)))
    return (
        lookup(doc_numbers_df, clusters_df, "node")
        .withColumn("cluster", cluster)
        .select("doc_no", "cluster.*")
    )


def discover_payouts(
    documents_df: DataFrame, lines_df: DataFrame, settlements_df: DataFrame
) -> DataFrame:
    """Return the payouts reachable from ``documents_df``, with the number of reports traversed to reach each.

    Runs a breadth-first search: orders reference payouts, whose reports reference further orders.
    The search goes through distinct orders, so an order in thousands of payouts never produces
    payout-to-payout pairs. Edges are partitioned once. Each round writes only newly reached nodes,
    and no edge is followed twice. Broadcast joins are avoided because ids that are small on disk
    can exhaust driver memory as hash tables.
    """
    edge_cols = ["order_id", "bank_order_id"]
    refunded_df = lines_df.filter("order_id IS NOT NULL AND bank_order_id IS NOT NULL")
    refunded_orders_df = get_distinct_order_ids(refunded_df).hint("merge")
    reported_df = lookup(
        settlements_df.select(*edge_cols).distinct(),
        refunded_orders_df,
        "order_id",
        "inner",
    )
    orders_to_payouts, payouts_to_orders = run_concurrently(
        lines_df.sparkSession,
        lambda: _LinkTraversal(
            refunded_df.select(*edge_cols).distinct(), "order_id", "bank_order_id"
        ),
        lambda: _LinkTraversal(reported_df, "bank_order_id", "order_id"),
    )
    with closing(orders_to_payouts), closing(payouts_to_orders):
        orders_df = get_distinct_order_ids(drop_unnumbered(documents_df)).join(
            refunded_orders_df, "order_id", "left_semi"
        )
        for round_no in count():
            new_payouts_df = orders_to_payouts.follow(orders_df, round_no)
            if new_payouts_df.isEmpty():
                break
            orders_df = payouts_to_orders.follow(new_payouts_df, round_no)

    transaction_counts_df = (
        settlements_df.groupBy("bank_order_id").count().hint("merge")
    )
    return (
        orders_to_payouts.reached()
        .join(transaction_counts_df, "bank_order_id", "left")
        .selectExpr("bank_order_id", "round_no", "zeroifnull(count) AS transactions")
    )


class _LinkTraversal:
    """Traverses edges from ``source_col`` to ``target_col`` and tracks the visited targets."""

    def __init__(self, links_df: DataFrame, source_col: str, target_col: str) -> None:
        self._spark = links_df.sparkSession
        self._source = source_col
        self._target = target_col
        salted_df = materialize_with_stats(links_df).withColumn(
            "salt", pmod(F.hash(target_col), lit(_NUM_SALTS))
        )
        # Caching preserves the partitioning. Lost partitions are recomputed from the materialized edges.
        self._links = (
            salted_df.repartition(source_col, "salt")
            .sortWithinPartitions(source_col, "salt")
            .persist()
        )
        self._folder = new_work_folder(self._spark, "reached")
        filesystem.make_folder(self._spark, self._folder)
        filesystem.remove_at_exit(self._spark, self._folder)

    def reached(self) -> DataFrame:
        """Return all visited targets with the ``round_no`` in which each was first reached."""
        return self._spark.read.schema(f"{self._target} bigint, round_no int").parquet(
            self._folder
        )

    def follow(self, sources_df: DataFrame, round_no: int) -> DataFrame:
        """Write and return the targets of ``sources_df`` that were not visited in an earlier round."""
        salted_df = sources_df.withColumn(
            "salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
        )
        targets_df = self._links.join(
            salted_df.hint("merge"), [self._source, "salt"], "left_semi"
        ).select(self._target)
        new_targets_df = targets_df.distinct().join(
            self.reached().hint("merge"), self._target, "left_anti"
        )
        path = f"{self._folder}/round_no={round_no}"
        new_targets_df.write.parquet(path)
        return self._spark.read.schema(new_targets_df.schema).parquet(path)

    def close(self) -> None:
        self._links.unpersist()


def _cluster_struct(*values: Column | str) -> Column:
    fields = "cluster_id: bigint, document_count: bigint, order_count: bigint"
    return struct(*values).cast(f"struct<{fields}>").alias("cluster")


def _ranked_node(node_col: str, step: int) -> Column:
    """Return a ``(rank, id)`` struct for this step. Hash ranks are pseudo-random but stable across retries."""
    rank = col(node_col) if step < _STEPS_BY_ID else xxhash64(node_col, lit(step))
    return struct(rank.alias("rank"), col(node_col).alias("id"))


def _relabel(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        col("node").alias(node_col), col("component").alias("merged_into")
    )
    relabelled_df = lookup(df, lookup_df, node_col).withColumn(
        node_col, coalesce("merged_into", node_col)
    )
    return relabelled_df.select(*df.columns)


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    normalized_df = edges_df.selectExpr(
        "least(low, high) AS low", "greatest(low, high) AS high"
    )
    return materialize_with_stats(normalized_df.filter("low < high").distinct())
