"""Match rows one-to-one on equal values, pairing the n-th occurrence on each side.

This evaluates a candidate join without fan-out, even if a value has duplicates on both sides.
"""

from pyspark.sql import DataFrame

from ledgerstar.operators.ordering import with_group_row_number
from ledgerstar.operators.sieve import split_by_bloom_filter
from ledgerstar.sources.scratch import checkpoint_eagerly


def pair_cells(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Match every left column against every right column, pairing each value's rows in ``row_no`` order.

    Both sides have ``column_id``, ``value`` and ``row_no``. The result has one row per pair of rows:
    ``left_id``, ``right_id``, ``left_row_no`` and ``right_row_no``. Unmatched rows are dropped.
    """
    left_df = left_df.filter("value IS NOT NULL")
    right_df = right_df.filter("value IS NOT NULL")
    # The filter keeps all rows of a value or none, so row numbers stay correct; the join drops false positives.
    candidates_df, _ = split_by_bloom_filter(right_df, left_df, ["value"])
    union_df = left_df.selectExpr("*", "true AS is_left").unionByName(
        candidates_df.selectExpr("*", "false AS is_left")
    )
    ranked_df = with_group_row_number(
        checkpoint_eagerly(union_df),
        ["value", "is_left", "column_id"],
        ["row_no"],
        "turn",
    )

    def select_side(prefix: str, condition: str) -> DataFrame:
        return ranked_df.filter(condition).selectExpr(
            "value", "turn", f"column_id AS {prefix}_id", f"row_no AS {prefix}_row_no"
        )

    ranked_left_df = select_side("left", "is_left")
    ranked_right_df, _ = split_by_bloom_filter(
        select_side("right", "NOT is_left"), ranked_left_df, ["value", "turn"]
    )
    return ranked_left_df.join(ranked_right_df, ["value", "turn"]).drop("value", "turn")
