"""Exact quantiles per group, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from ledgerstar.operators.joins import lookup
from ledgerstar.operators.ordering import with_running_sums


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    few_values: bool = False,
) -> DataFrame:
    """Return the ``row_count`` and the named percentiles of each group's non-null values.

    With n values in ascending order, percentile p is the one at position ceil(n * p / 100). Value
    frequencies are counted first and accumulated across range partitions, so no task has to hold a whole
    group. Set ``few_values`` for columns with inherently low cardinality to use a plain window instead.
    """
    non_null_df = df.filter(col(value_column).isNotNull())
    counts_df = non_null_df.groupBy(struct(*by).alias("grp"), value_column).agg(
        expr("count(*) AS occurrences")
    )
    if few_values:
        ranked_df = counts_df.selectExpr(
            "*",
            f"sum(occurrences) OVER (PARTITION BY grp ORDER BY {value_column}) AS reached",
            "sum(occurrences) OVER (PARTITION BY grp) AS row_count",
        )
    else:
        cumsum_df = with_running_sums(
            counts_df, ["grp"], [value_column], reached=col("occurrences")
        )
        ranked_df = lookup(
            cumsum_df,
            cumsum_df.groupBy("grp").agg(F.sum("occurrences").alias("row_count")),
            ["grp"],
        )
    percentile_exprs = [
        expr(
            f"min(IF(reached * 100 >= row_count * {percentile}, {value_column}, NULL)) AS {name}"
        )
        for name, percentile in percentiles.items()
    ]
    percentiles_df = ranked_df.groupBy("grp", "row_count").agg(*percentile_exprs)
    return percentiles_df.select("grp.*", "row_count", *percentiles)
