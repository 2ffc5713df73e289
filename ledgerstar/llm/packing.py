"""Bin-pack document pieces into as few training sequences as possible, and report lower bounds on the optimum.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. A partition is provably optimal if it meets a lower bound from dual-feasible functions.
Partitions above their bound reshuffle all partially filled sequences for repacking; optimal ones
contribute only their least-filled sequence, which holds the rounding remainder.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ledgerstar.llm.batches import Columns, map_groups
from ledgerstar.llm.tokens import SEQUENCE_TOKENS
from ledgerstar.operators.columns import union_all
from ledgerstar.sources.scratch import materialized

PIECES_PER_PARTITION = 25_000
MAX_EXCHANGES = 3
_ROUNDING_STEPS = 20

_PLACEMENT_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, exchanged boolean, "
    "partition bigint, sequences bigint, lower_bound bigint"
)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences in any packing.

    A dual-feasible function maps lengths so that pieces that fit together still fit, which makes the mapped
    total divided by the capacity a lower bound. Uses both families from Fekete and Schepers (2001): ignore
    the shortest pieces and count the longest as full sequences, or round down to multiples of 1/k.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    cumulative_tokens = np.cumsum(sizes * counts)
    cumulative_pieces = np.cumsum(counts)
    thresholds = np.arange(1, capacity // 2 + 1)
    midsize_tokens = (
        cumulative_tokens[capacity - thresholds] - cumulative_tokens[thresholds - 1]
    )
    totals = midsize_tokens + capacity * (
        len(lengths) - cumulative_pieces[capacity - thresholds]
    )
    bounds = [-(-totals.max(initial=cumulative_tokens[-1]) // capacity)]
    for k in range(1, _ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        bounds.append(
            -(
                -(np.where(remainder == 0, sizes * k, quotient * capacity) @ counts)
                // (k * capacity)
            )
        )
    return int(max(bounds))


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id (the index of the bin's first piece) and offset. Equal lengths keep input order."""
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r is set while some bin has exactly r tokens free, so the best fit is the next set bit.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        free_space, bin_id = capacity, piece
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[piece], offsets[piece] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def _pack_partition(pieces: pa.Table, capacity: int) -> Columns:
    pieces = pieces.sort_by("item")
    items = pieces["item"].to_numpy()
    lengths = pieces["length"].to_numpy()
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    sequence_ids = items[bin_ids]
    if (
        np.count_nonzero(offsets == 0)
        > pc.count_distinct(pieces["sequence_id"]).as_py()
    ):
        sequence_ids = pieces["sequence_id"].to_numpy()
        offsets = pieces["offset"].to_numpy()

    sequence_indices = np.unique(sequence_ids, return_inverse=True)[1]
    sequence_lengths = np.bincount(sequence_indices, lengths)
    bound = lower_bound(lengths, capacity)
    can_repack = (len(sequence_lengths) > bound) | (
        np.arange(len(sequence_lengths)) == sequence_lengths.argmin()
    )
    return {
        "item": items,
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": offsets,
        "exchanged": (can_repack & (sequence_lengths < capacity))[sequence_indices],
        "partition": pieces["partition"].to_numpy(),
        "sequences": np.full(len(items), len(sequence_lengths)),
        "lower_bound": np.full(len(items), bound),
    }


@dataclass(frozen=True)
class PackingResult:
    """The packed ``pieces``, plus the ``sequences`` count and ``lower_bound`` per ``exchange`` and ``partition``."""

    pieces: DataFrame
    certificates: DataFrame


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_exchanges: int = MAX_EXCHANGES,
) -> PackingResult:
    """Assign a ``sequence_id`` and contiguous, zero-based ``offset`` to each row with ``length`` 1 to ``capacity``.

    Each row, including duplicates, is packed exactly once and keeps its other columns, which may be null.
    Existing ``sequence_id`` and ``offset`` columns are overwritten. Only lengths are shuffled during packing.
    Sequences are never split across partitions and a worse repacking is discarded, so an exchange never
    adds a sequence. Rows with a null or out-of-range length are kept with null in both new columns.
    Empty input produces no sequences.
    """
    indexed = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("item"), struct("*").alias("row")
    )
    items = materialized(indexed)
    pending = items.selectExpr(
        "item",
        "CAST(row.length AS bigint) AS length",
        "item AS sequence_id",
        "0L AS offset",
    )
    pending = pending.filter(col("length").between(1, capacity))
    n_pieces = pending.count()
    finalized = []
    certificates = []
    for exchange in range(max_exchanges + 1):
        n_partitions = max(math.ceil(n_pieces / pieces_per_partition), 1)
        partitioned = pending.withColumn(
            "partition", pmod(xxhash64("sequence_id", lit(exchange)), lit(n_partitions))
        )
        packed = materialized(
            map_groups(
                partitioned,
                "partition",
                lambda rows: _pack_partition(rows, capacity),
                _PLACEMENT_SCHEMA,
            )
        )
        certificates.append(
            packed.select(
                lit(exchange).alias("exchange"), "partition", "sequences", "lower_bound"
            )
        )
        finalized.append(packed.filter("NOT exchanged").select(pending.columns))
        pending = packed.filter("exchanged").select(pending.columns)
        if n_partitions == 1:
            break
        n_pieces, n_sequences, n_tokens = pending.selectExpr(
            "count(*)", "count_if(offset = 0)", "sum(length)"
        ).first()
        if n_sequences <= math.ceil((n_tokens or 0) / capacity):
            break
    placements = union_all([*finalized, pending]).drop("length")
    packed_pieces = items.join(placements, "item", "left").select(
        "row.*", "sequence_id", "offset"
    )
    return PackingResult(packed_pieces, union_all(certificates).distinct())


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and piece ``lengths`` per ``sequence_id`` of packed ``tokenize_pieces`` output."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length")))
    return packed_pieces.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sorted_pieces["length"].alias("lengths"),
    )
