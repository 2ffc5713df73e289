"""Deduplicate redelivered extract rows."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from ledgerstar.operators.dedupe import keep_first
from ledgerstar.sources.lake import Partitioning, Table

WEEK_START_EXPR = "date_sub(date(extracted_at), weekday(extracted_at))"

# A redelivered row is an exact duplicate, so it lands in the same week partition as the original.
BY_WEEK = Partitioning(WEEK_START_EXPR)


def get_new_rows(
    batch_df: DataFrame,
    table: Table,
    weeks: Collection[str],
    key: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Deduplicate ``batch_df`` by ``key`` and drop keys already in the given week partitions of ``table``."""
    deduplicated_df = keep_first(batch_df, key, order=key)
    return deduplicated_df.join(table.read(weeks), list(key), "left_anti").selectExpr(
        *batch_df.columns
    )


def append_new_rows(
    batch_df: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[str]:
    """Transform and append new rows to a table partitioned ``BY_WEEK``, and return the batch's week partitions."""
    if weeks := table.partitions_of(batch_df):
        table.append(transform(get_new_rows(batch_df, table, weeks)))
    return weeks
