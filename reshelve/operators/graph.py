"""Graph algorithms over linked rows: connected components and pointer chain resolution.

Both algorithms need a number of iterations that is logarithmic in the longest path, and each iteration processes only
unresolved rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.functions.arrow import register_module_by_value
from reshelve.operators.joins import flag_matches, lookup_join
from reshelve.operators.shaping import union_all
from reshelve.storage.scratch import materialize, temporary_tables

# Approximate number of edges that a task contracts at a time.
EDGES_PER_CHUNK = 1_000_000
# Must be odd, so that multiplying by its powers permutes the 64-bit integers.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_CONTRACTION_SCHEMA = "node long, root long, rank long"


def min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each node in ``range(num_nodes)``, return the lowest node reachable via the edges (``left``, ``right``)."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], step: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a chunk of edges to the node with the lowest hashed rank reachable within that chunk."""
    multiplier, inverse_multiplier = (
        np.uint64(pow(_HASH_MULTIPLIER, power, 1 << 64))
        for power in (step + 1, -step - 1)
    )
    for chunk in _iter_chunks(batches, size):
        endpoints = np.concatenate([column.to_numpy() for column in chunk.columns])
        ranks, rank_indices = np.unique(
            (endpoints.view(np.uint64) * multiplier).view(np.int64), return_inverse=True
        )
        root = min_reachable_nodes(len(ranks), *np.split(rank_indices, 2))
        nodes = (ranks.view(np.uint64) * inverse_multiplier).view(np.int64)
        yield pa.record_batch(
            [nodes, nodes[root], ranks[root]], names=["node", "root", "rank"]
        )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, labels.toDF(column, "_label"), column, stored=True)
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _label_components(edges_df: DataFrame, step: int) -> DataFrame:
    edges_df = materialize(edges_df)
    contract = partial(_contract_chunks, step=step, size=EDGES_PER_CHUNK)
    if edges_df.count() <= EDGES_PER_CHUNK:
        return (
            edges_df.coalesce(1)
            .mapInArrow(contract, _CONTRACTION_SCHEMA)
            .select("node", F.col("root").alias("component"))
        )
    # Range partitioning colocates a node's edges but can still split a high-degree node across tasks.
    local_roots_df = edges_df.repartitionByRange("b", "a").mapInArrow(
        contract, _CONTRACTION_SCHEMA
    )
    merged_df = materialize(
        local_roots_df.groupBy("node").agg(F.min_by("root", "rank").alias("component"))
    )
    remaining_edges_df = (
        _relabel(_relabel(edges_df, "a", merged_df), "b", merged_df)
        .filter("a != b")
        .distinct()
    )
    with temporary_tables(edges_df.sparkSession) as persist_result:
        labels_df = persist_result(_label_components(remaining_edges_df, step + 1))
    return _relabel(merged_df, "component", labels_df)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each
    iteration merges every node into the lowest-ranked connected node visible to its task, shrinking the graph by at
    least a constant factor until it fits in one chunk. The labels are then propagated back through the iterations.
    """
    with temporary_tables(edges_df.sparkSession) as persist_result:
        return persist_result(
            _label_components(
                edges_df.select(F.col("a").cast("long"), F.col("b").cast("long")),
                step=0,
            )
        )


def cluster_by_shared_keys(
    nodes_df: DataFrame, holders: DataFrame, max_holders: int | None = None
) -> DataFrame:
    """Assign the same ``component`` to nodes connected through shared keys in ``holders`` (``node``, ``key``).

    Each node is linked only to the lowest node with the same key, so the edge count is linear in the nodes per key.
    If ``max_holders`` is set, keys shared by more nodes than that are treated as placeholders and ignored.
    """
    holders = holders.select("node", "key").distinct()
    shared_keys_df = (
        holders.groupBy("key")
        .agg(F.min("node").alias("b"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    if max_holders is not None:
        shared_keys_df = shared_keys_df.filter(F.col("n") <= max_holders)
    edges_df = (
        lookup_join(holders, shared_keys_df.drop("n"), "key", "inner")
        .select(F.col("node").alias("a"), "b")
        .filter("a != b")
    )
    labelled_df = nodes_df.join(connected_components(edges_df), "node", "left")
    return labelled_df.withColumn("component", F.coalesce("component", "node"))


def resolve_pointers(pointers_df: DataFrame) -> DataFrame:
    """Resolve ``node`` -> ``target`` pointers, one per node, to the terminal id of each chain.

    Returns the terminal id as ``target`` and the distance to it as ``hops``; both are null if the path enters a cycle.
    Pointer jumping doubles the distance covered per iteration. If an iteration resolves no path, only cycles remain.
    """
    nodes_df = pointers_df.select("node")
    current_df = materialize(
        flag_matches(pointers_df, "target", nodes_df, "open").withColumn(
            "hops", F.lit(1).cast("long")
        )
    )
    resolved_dfs = []
    while not current_df.filter("not open").isEmpty():
        successors_df = union_all([*resolved_dfs, current_df]).select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "open").alias("onward"),
        )
        resolved_dfs.append(current_df.filter("not open"))
        joined_df = lookup_join(
            current_df.filter("open"),
            successors_df,
            "target",
            "inner",
            spread_by="node",
            stored=True,
        )
        hops = F.col("hops") + F.col("onward.hops")
        current_df = materialize(
            joined_df.select("node", "onward.target", "onward.open", hops.alias("hops"))
        )
    cyclic_df = current_df.withColumns(
        {"target": F.lit(None).cast("long"), "hops": F.lit(None).cast("long")}
    )
    return union_all([*resolved_dfs, cyclic_df]).drop("open")


register_module_by_value(__name__)
