"""Compute row numbers and running aggregates without forcing a whole group or table into one task.

A plain window sorts each group in a single task. Here rows are range-partitioned on the group and order
columns together, which splits a skewed group across consecutive partitions of normal size. Each partition
(``_slice``) is processed independently, then combined with the carry-over from earlier partitions, held in
a table with at most one row per partition. The partitioned data is checkpointed because Spark samples the
range boundaries, and they must be the same for every consumer, even after an executor is lost.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from ledgerstar.sources.scratch import checkpoint_eagerly

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order: Order, output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers from ``start`` as ``output_column``. ``order`` must be unique."""
    partitioned_df = checkpoint_eagerly(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() & {_ROW_INDEX_MASK} AS _row_in_slice",
        )
    )
    row_counts = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _row_in_slice"
    )
    return partitioned_df.withColumn(output_column, row_number).drop(
        "_slice", "_row_in_slice"
    )


def _compute_partition_carry(
    partitioned_df: DataFrame,
    by: Sequence[str],
    exprs: Mapping[str, Column],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Compute the aggregates carried over from earlier partitions to partition ``_into``.

    Only a partition's first ``_group`` can have started in an earlier partition.
    """
    boundary_df = partitioned_df.withColumn("_group", struct(*by))
    if by:
        last_groups_df = boundary_df.groupBy("_slice").agg(
            F.max("_group").alias("_group")
        )
        boundary_df = boundary_df.join(broadcast(last_groups_df), "_group", "left_semi")
    partials_df = boundary_df.groupBy("_group", "_slice").agg(
        *(agg_func(expr).alias(name) for name, expr in exprs.items())
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return partials_df.select(
        col("_slice").alias("_into"),
        "_group",
        struct(
            *(agg_func(col(name)).over(preceding_window).alias(name) for name in exprs)
        ).alias("_carried"),
        F.row_number().over(group_window).alias("_part"),
    ).filter("_part > 1")


def _with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    exprs: Mapping[str, Column],
    agg_func: Callable[[Column], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned_df = checkpoint_eagerly(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    carry_df = _compute_partition_carry(partitioned_df, by, exprs, agg_func)

    # Hash partitioning could send several ranges of a skewed group to the same task.
    repartitioned_df = partitioned_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), "_slice"
    )
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carry = when(col("_group") == struct(*by), col("_carried"))
    return (
        repartitioned_df.withColumns(
            {name: agg_func(expr).over(running_window) for name, expr in exprs.items()}
        )
        .join(broadcast(carry_df), F.expr("_slice = _into"), "left")
        .withColumns({name: merge_func(col(name), carry[name]) for name in exprs})
        .drop("_slice", *carry_df.columns)
    )


def with_running_sums(
    df: DataFrame, by: Sequence[str], order: Order, **exprs: Column
) -> DataFrame:
    """Add a column per keyword argument with its running sum within the group, including the current row."""

    def add_ignoring_nulls(local_sum: Column, carry: Column) -> Column:
        return coalesce(local_sum + carry, local_sum, carry)

    return _with_running_aggregates(df, by, order, exprs, F.sum, add_ignoring_nulls)


def with_running_max(
    df: DataFrame, by: Sequence[str], order: Order, **exprs: Column
) -> DataFrame:
    """Add a column per keyword argument with its running maximum within the group, ignoring nulls."""
    return _with_running_aggregates(df, by, order, exprs, F.max, greatest)


def with_group_row_number(
    df: DataFrame, by: Sequence[str], order: Order, output_column: str
) -> DataFrame:
    """Add 1-based bigint row numbers within each group as ``output_column``. ``order`` must be unique."""
    return with_running_sums(df, by, order, **{output_column: lit(1)})
