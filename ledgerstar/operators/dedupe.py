"""Deduplicate rows by key using an explicit ordering.

These functions use aggregates instead of windows: with partial aggregation, even a hot key that holds
a third of the table shuffles only one row per task. The selected row is packed into a struct, which
prevents column pruning, so select the columns you need first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ledgerstar.functions.text import quoted

_RECENCY_SQL = "named_struct('extracted_at', extracted_at, 'place', ~row_no)"


def _deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], agg_func: str, rank: str
) -> DataFrame:
    """Return the row with the ``min`` or ``max`` ``rank`` per key. ``rank`` is a column name or SQL expression."""
    value_columns = [column for column in df.columns if column not in (*keys, rank)]
    aggregates = [
        f"{agg_func}_by(struct({', '.join(map(quoted, value_columns))}), {rank}) AS _row"
    ]
    if rank in df.columns and rank not in keys:
        aggregates.append(f"{agg_func}({rank}) AS {rank}")
    deduped_df = df.groupBy(*keys).agg(*map(expr, aggregates))
    return deduped_df.selectExpr(
        *(f"_row.{quoted(c)}" if c in value_columns else quoted(c) for c in df.columns)
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return the first row per key, sorted by ``order``. Null keys are grouped like any other value.

    The first order column must not be null; in the others nulls sort first.
    """
    return _deduplicate_by_rank(
        df, keys, "min", order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    )


def recency_key() -> Column:
    """Return a sort key that is greater for later extracts and, within an extract, for *earlier* rows.

    Rows of the base export have no ``extracted_at`` and are older than any later extract.
    """
    return expr(_RECENCY_SQL)


def keep_latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key, even if extracts arrived out of order or more than once."""
    return _deduplicate_by_rank(df, keys, "max", _RECENCY_SQL)
