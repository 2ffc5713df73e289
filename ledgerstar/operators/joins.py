"""Joins for skewed data, where a single key may hold a third of all rows."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, when

from ledgerstar.functions.text import quoted
from ledgerstar.operators.ordering import with_running_max

# Spark compares its broadcast threshold with compressed file size; rows take several times as much memory.
MEMORY_PER_FILE_BYTE = 8
_BYTES_PER_ROW, _BYTES_PER_VALUE = 24, 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is small enough. Select the columns you need first.

    Spark estimates the size of a narrow projection from the total file size, and learns the actual size
    only after it has shuffled the other side too. One scan measures it up front. The limit is derived from
    ``spark.sql.autoBroadcastJoinThreshold``: 80 MB of rows by default, with no broadcast if that is disabled.
    """
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    max_bytes = MEMORY_PER_FILE_BYTE * int(number) * 1024 ** "bkmgtp".index(unit or "b")
    if max_bytes <= 0:
        return df
    string_sizes = (
        f"nvl(octet_length({quoted(column)}), 0)"
        for column, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes_sql = " + ".join(
        [f"{_BYTES_PER_ROW + _BYTES_PER_VALUE * len(df.columns)}L", *string_sizes]
    )
    (total_bytes,) = df.selectExpr(f"nvl(sum({row_bytes_sql}), 0)").first()
    return broadcast(df) if total_bytes <= max_bytes else df


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an equi-join that stays eligible for skew join optimization. Key types must match on both sides.

    Accounts and articles grow with the data, so no broadcast is forced: Spark broadcasts ``lookup_df``
    if it is small, and otherwise shuffles both sides and splits skewed partitions across tasks. It
    splits them only if both sides come directly from a shuffle, which isn't the case for a table just
    deduplicated on the join key. Also joining on the key's hash forces that shuffle, and the hash sorts
    faster than codes with a common prefix. The hash is not stored as a column, so it adds no shuffle
    data. ``how`` is ``inner`` or one of the left joins.
    """
    left_keys = list(map(quoted, on))
    right_keys = [f"_key{i}" for i in range(len(on))]
    key_exprs = (
        [f"xxhash64({', '.join(keys)})", *keys] for keys in (left_keys, right_keys)
    )
    condition = expr(
        " AND ".join(f"{left} = {right}" for left, right in zip(*key_exprs))
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(dict(zip(on, right_keys))), condition, how
    ).drop(*right_keys)
    # Move the join keys to the front. Select the rest with "*", since their names may be ambiguous.
    reordered_df = joined_df.selectExpr(
        *(f"{key} AS {alias}" for key, alias in zip(left_keys, right_keys)), "*"
    ).drop(*on)
    return reordered_df.withColumnsRenamed(dict(zip(right_keys, on)))


def as_of_join(
    df: DataFrame, events_df: DataFrame, by: str, time: str, since: str, row_id: str
) -> DataFrame:
    """Add to each row the attributes of the latest event for its key at or before its ``time``.

    ``events_df`` has one row per key and ``since``; a null ``since`` means effective from the beginning.
    Rows with a null key or time, or from before the first event, get nulls. To avoid comparing each row
    with all events for its key, both are unioned into one timeline and events are forward-filled.
    ``row_id`` is a tiebreaker that lets the timeline be partitioned even if a key's rows all share one time.
    """
    attributes = [column for column in events_df.columns if column not in (by, since)]
    changes_df = events_df.filter(col(by).isNotNull()).select(
        by, col(since).alias(time), struct(since, *attributes).alias("_event")
    )
    timeline_df = df.unionByName(changes_df, allowMissingColumns=True)
    is_left_row = col("_event").isNull()
    filled_df = with_running_max(
        timeline_df, [by], [time, is_left_row, row_id], _latest=col("_event")
    )
    effective_event = when(col(time).isNotNull(), col("_latest"))
    return filled_df.filter(is_left_row).select(
        *df.columns, *(effective_event[name].alias(name) for name in attributes)
    )


def with_suffixes(
    left_df: DataFrame, right_df: DataFrame, suffixes: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to the column names that both DataFrames share, to avoid ambiguity in a join."""
    common_columns = set(left_df.columns) & set(right_df.columns)
    left_suffix, right_suffix = suffixes
    return (
        left_df.withColumnsRenamed(
            {column: column + left_suffix for column in common_columns}
        ),
        right_df.withColumnsRenamed(
            {column: column + right_suffix for column in common_columns}
        ),
    )
