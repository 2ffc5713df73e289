"""Resolve chains and connected components in a number of iterations logarithmic in their length."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    count,
    min_by,
    posexplode,
)

from ledgerstar.operators.columns import union_all
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.scratch import checkpoint_eagerly, materialized

EDGES_PER_TASK = 500_000


def resolve_chains(nodes_df: DataFrame) -> DataFrame:
    """Resolve every node to the terminal node of its chain by pointer doubling.

    ``nodes_df`` has one row per ``node``. A terminal node has itself as ``ahead``, 0 ``hops`` and a non-null
    ``ending``; any other node has its successor, 1 and null. In the result, ``ahead``, ``hops`` and
    ``ending`` refer to the terminal node. All three are null if the node is in or leads into a cycle.
    """
    current_df = materialized(nodes_df)
    resolved_dfs = [current_df.filter("ending IS NOT NULL")]
    pending_df = current_df.filter("ending IS NULL")
    pending_count = pending_df.count()
    while pending_count:
        next_df = union_all([*resolved_dfs, pending_df]).selectExpr(
            "node AS ahead", "struct(ahead, hops, ending) AS next"
        )
        joined_df = lookup(pending_df, next_df, ["ahead"], "inner")
        current_df = materialized(
            joined_df.selectExpr(
                "node", "next.ahead", "hops + next.hops AS hops", "next.ending"
            )
        )
        resolved_dfs.append(current_df.filter("ending IS NOT NULL"))
        pending_df = current_df.filter("ending IS NULL")
        previous_count = pending_count
        pending_count = pending_df.count()
        # If any pending node can reach a terminal node, the nearest is resolved, so no progress means cycles.
        if pending_count == previous_count:
            break
    return union_all(resolved_dfs).unionByName(
        pending_df.select("node"), allowMissingColumns=True
    )


def _make_local_root_finder() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a ``mapInArrow`` function that maps each node to the root of its component within the partition.

    Nodes are ranked identically in every task and iteration, so roots converge quickly. The rank is a
    hash of the id; otherwise a long run of consecutive ids would shrink by just one node per iteration.
    The function is a closure so that it runs on workers that don't have this package installed.
    """

    def hash_ids(ids: np.ndarray) -> np.ndarray:
        ids = ids.view(np.uint64)
        for _ in range(3):
            ids = (ids ^ (ids >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return ids.view(np.int64)

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        ranks, first_indices, node_indices = np.unique(
            hash_ids(endpoints), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        parent = np.arange(len(first_indices))
        left, right = np.split(node_indices, 2)
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[parent], "rank": ranks[parent]}
        )

    return find_roots


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` of the bigint edges ``(src, dst)`` with a representative node of its ``component``.

    Each iteration range-partitions the edges, about ``edges_per_task`` per task regardless of node degree,
    and contracts each local component to a single root. Roots that share a node form the edges of the
    next, much smaller iteration. The final labels are then propagated back through the iterations.
    """
    layers: list[DataFrame] = []
    edges_df = checkpoint_eagerly(edges_df)
    while edge_count := edges_df.count():
        symmetric_df = edges_df.selectExpr(
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        partitioned_df = symmetric_df.repartitionByRange(
            math.ceil(2 * edge_count / edges_per_task), "src", "dst"
        )
        local_roots_df = partitioned_df.mapInArrow(
            _make_local_root_finder(), "node bigint, root bigint, rank bigint"
        )
        # A node gets one root from each task that saw it, so the number of tasks bounds this set.
        node_roots_df = checkpoint_eagerly(
            local_roots_df.groupBy("node").agg(
                min_by("root", "rank").alias("home"), collect_set("root").alias("roots")
            )
        )
        layers.append(node_roots_df.selectExpr("node", "home AS component"))
        root_edges_df = node_roots_df.selectExpr(
            "explode(roots) AS src", "home AS dst"
        ).filter("src != dst")
        edges_df = checkpoint_eagerly(root_edges_df.distinct())

    components_df = (
        layers.pop()
        if layers
        else edges_df.selectExpr("src AS node", "dst AS component")
    )
    for layer_df in reversed(layers):
        merged_df = lookup(
            layer_df,
            components_df.selectExpr("node AS component", "component AS wider"),
            ["component"],
        )
        components_df = checkpoint_eagerly(
            merged_df.selectExpr("node", "coalesce(wider, component) AS component")
        )
    return components_df


def with_components(
    df: DataFrame,
    id_column: str,
    link_columns: list[str],
    within: list[str] | None = None,
) -> DataFrame:
    """Add a ``component`` id that transitively groups rows sharing a non-null value in one of ``link_columns``.

    ``id_column`` is a unique bigint, and only rows with equal ``within`` columns are linked. Rows that share
    a value are each linked to the one with the lowest id instead of pairwise, so n rows need O(n) edges.
    ``df`` is read three times.
    """
    join_keys = [*(within or []), "link", "value"]
    cells_df = df.select(
        id_column,
        *(within or []),
        posexplode(array(*link_columns)).alias("link", "value"),
    )
    cells_df = cells_df.filter("value IS NOT NULL")
    min_ids_df = (
        cells_df.groupBy(*join_keys)
        .agg(F.min(id_column).alias("dst"), count("*").alias("sharing"))
        .filter("sharing > 1")
    )
    edges_df = (
        lookup(cells_df, min_ids_df, join_keys, "inner")
        .selectExpr(f"{id_column} AS src", "dst")
        .filter("src != dst")
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", id_column)
    return df.join(components_df, id_column, "left").withColumn(
        "component", coalesce("component", id_column)
    )
