"""Connect matching members of arbitrarily large groups, without materializing pairs or loading a group in one task.

A *tile* is a bounded set of members that one task compares in memory. The task skips pairs that are
already connected and emits one edge per merge, so n members produce at most n edges.

A small group fits in one tile. A large group is split into blocks, and each block is compared internally
and with the group's most central member, its *anchor*. This resolves a cluster of near-duplicates in linear
time. Members not connected to the anchor are then compared with every block, so no match is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from ledgerstar.llm.batches import (
    Columns,
    split_by_weight,
    first_occurrence_mask,
    map_batches,
    concat_ranges,
    factorize_rows,
)
from ledgerstar.llm.frames import prepare_join_side
from ledgerstar.sources.scratch import materialized

# Takes a batch of members and their tile ids, and returns a vectorized predicate over pairs of row indices.
Matcher = Callable[
    [pa.RecordBatch, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_TILE_KEYS = ("group", "low", "high")


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in _TILE_KEYS])
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], target_weight: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of about ``target_weight`` without splitting a tile."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = _tile_starts(rows)
        for first, last in split_by_weight(
            np.add.reduceat(rows["weight"].to_numpy(), starts)[:-1], target_weight
        ):
            yield rows.slice(starts[first], starts[last] - starts[first])
        pending = rows.slice(starts[-1])
    if pending is not None:
        yield pending


def _find_merges(batch: pa.RecordBatch, matcher: Matcher) -> Columns:
    """Find merges in all tiles at once. Step n compares each tile's n-th member with its remaining candidates."""
    starts = _tile_starts(batch)
    row_indices = np.arange(len(batch))
    ends = np.append(starts[1:], len(batch))
    tile_ids = np.repeat(np.arange(len(starts)), ends - starts)
    low_ends = starts + np.add.reduceat(
        batch["block"].to_numpy() == batch["low"].to_numpy(), starts, dtype=np.int64
    )
    is_match = matcher(batch, tile_ids)

    roots = batch["root"].to_numpy()
    root_codes = factorize_rows(tile_ids, *roots.view(np.int32).reshape(-1, 2).T)
    is_representative = first_occurrence_mask(root_codes)
    labels = np.flatnonzero(is_representative)[root_codes]

    probes = starts
    while len(probes):
        probe_tiles = tile_ids[probes]
        first = np.where(
            low_ends[probe_tiles] < ends[probe_tiles], low_ends[probe_tiles], probes + 1
        )
        left = np.repeat(probes, ends[probe_tiles] - first)
        right = concat_ranges(first, ends[probe_tiles] - first)
        disconnected = labels[left] != labels[right]
        left = left[disconnected]
        right = right[disconnected]
        probes = probes[probes + 1 < low_ends[probe_tiles]] + 1
        if len(left) and (matched := is_match(left, right)).any():
            matched_labels = np.concatenate(
                [labels[left[matched]], labels[right[matched]]]
            )
            min_labels = ends.copy()
            label_map = row_indices.copy()
            np.minimum.at(min_labels, tile_ids[matched_labels], matched_labels)
            label_map[matched_labels] = min_labels[tile_ids[matched_labels]]
            labels = label_map[labels]
            probes = probes[
                np.bincount(tile_ids[labels == row_indices])[tile_ids[probes]] > 1
            ]

    merged = is_representative & (labels != row_indices)
    return {
        "group": batch["group"].to_numpy()[merged],
        "node": roots[merged],
        "root": roots[labels[merged]],
    }


def _compare_tiles(tiled: DataFrame, matcher: Matcher, block_weight: int) -> DataFrame:
    """Return ``group``, ``node`` and ``root`` for each merge. An anchor sorts first in its tile, so it stays a root."""

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _find_merges(batch, matcher)
            for batch in _rebatch_by_tile(batches, block_weight)
        )

    ordered = tiled.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", desc("centrality"), desc("node")
    )
    return map_batches(
        ordered, compare_partition, "group bigint, node bigint, root bigint"
    )


def find_spanning_edges(
    members: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return ``src``/``dst`` edges with the same connected components as all matching pairs within each group.

    ``members`` must be materialized, with bigint columns ``group``, ``node``, ``weight`` and ``centrality``, plus
    the columns that ``matcher`` reads. The total weight a task holds in memory is a few times ``block_weight``.
    """

    def count_blocks(condition: str) -> Column:
        return ceil(
            F.sum(when(expr(condition), least("weight", lit(block_weight))))
            / block_weight
        )

    anchor = F.max(struct("centrality", "node"))["node"].alias("anchor")
    large_groups = prepare_join_side(
        members.groupBy("group")
        .agg(count_blocks("true").alias("blocks"), anchor)
        .filter("blocks > 1")
    )
    block_ids_expr = "IF(node <=> anchor, sequence(0, blocks - 1), array(pmod(xxhash64(node), coalesce(blocks, 1))))"
    tiled = members.join(large_groups, "group", "left").selectExpr(
        *members.columns, f"explode({block_ids_expr}) AS block"
    )
    tiled = tiled.withColumns(
        {"low": col("block"), "high": col("block"), "root": col("node")}
    )
    edges = materialized(_compare_tiles(tiled, matcher, block_weight))

    if not large_groups.isEmpty():
        large_group_edges = edges.join(large_groups, "group", "left_semi")
        with_roots = members.join(large_groups, "group").join(
            large_group_edges, ["group", "node"], "left"
        )
        with_roots = with_roots.withColumn("root", coalesce("root", "node"))
        block_counts = count_blocks("root != anchor").alias("loose"), count_blocks(
            "root = anchor"
        ).alias("anchored")
        unresolved_groups = prepare_join_side(
            with_roots.groupBy("group").agg(*block_counts).filter("loose > 0")
        )
        # Unanchored (loose) blocks are numbered first and paired with every block; anchored pairs are already connected.
        block_expr = "IF(root = anchor, loose + pmod(xxhash64(node), anchored), pmod(xxhash64(node), loose))"
        partners_expr = "sequence(0, loose + IF(root = anchor, 0, anchored) - 1)"
        block_pairs = (
            with_roots.join(unresolved_groups, "group")
            .selectExpr(
                *members.columns,
                "root",
                f"{block_expr} AS block",
                f"explode({partners_expr}) AS partner",
            )
            .withColumns(
                {"low": least("block", "partner"), "high": greatest("block", "partner")}
            )
        )
        edges = edges.union(_compare_tiles(block_pairs, matcher, block_weight))
    return edges.selectExpr("node AS src", "root AS dst").distinct()
