"""Approximate profiling for routine runs. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    year,
)

from ledgerstar.functions.conversions import as_time
from ledgerstar.layouts import LINES, TABLE_PATTERN
from ledgerstar.operators.columns import ColumnSet
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.erp import ErpSource, compute_line_value
from ledgerstar.sources.scratch import checkpoint_eagerly, materialized

# 2^14 buckets per sketch give a standard error of 0.8%.
SKETCH_BITS = 14

# Sketches ignore empty strings, which count as values here, so hash each string first.
_TEXT_HASH_TEMPLATE = "IF({0} IS NULL, NULL, xxhash64(CAST({0} AS string)))"

PERCENTILES = (1, 25, 50, 75, 99)

# The rank error of an approximate quantile is at most row count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2500

JOIN_COLUMNS = ("do_piece", "ct_num", "ar_ref", "af_reffourniss")

# Tracking this many values keeps the count error within 0.1% of the row count. A 0.75% threshold
# therefore includes every value above 1% and none below 0.5%.
HOT_KEYS_TRACKED = 4000
HOT_KEY_MIN_SHARE = 0.0075


def estimate_distinct_counts(columns: ColumnSet) -> DataFrame:
    """Return exact row and non-null counts and a HyperLogLog distinct count estimate for each column."""
    sketches_df = columns.sketch(
        f"hll_sketch_agg({_TEXT_HASH_TEMPLATE}, {SKETCH_BITS})", "hll_union_agg({0})"
    )
    estimate_expr = (
        "least(hll_sketch_estimate(sketch), filled_count) AS distinct_estimate"
    )
    return sketches_df.selectExpr(
        "table_name", "column_name", "row_count", "filled_count", estimate_expr
    )


def approx_distinct_counts(
    spark: SparkSession, source_dir: str, tables: str | Sequence[str] = TABLE_PATTERN
) -> DataFrame:
    """Estimate the cardinality of every raw column, for tables too large for exact counts."""
    return estimate_distinct_counts(
        ColumnSet(ErpSource(spark, source_dir, tables).raw_tables())
    )


def estimate_overlaps(columns: ColumnSet) -> DataFrame:
    """Estimate intersection size and Jaccard similarity for all cross-table column pairs using theta sketches."""
    agg_template = f"theta_sketch_agg({_TEXT_HASH_TEMPLATE}, {SKETCH_BITS})"
    merge_template = f"theta_union_agg({{0}}, {SKETCH_BITS})"
    sketches_df = checkpoint_eagerly(columns.sketch(agg_template, merge_template))
    pairs_df = sketches_df.selectExpr(
        "column_id AS id_a",
        f"explode(sequence(column_id, {len(columns.ids) - 1})) AS id_b",
    )
    for side in "ab":
        aliased_df = sketches_df.selectExpr(
            f"column_id AS id_{side}",
            f"table_name AS table_{side}",
            f"column_name AS column_{side}",
            f"sketch AS {side}",
        )
        pairs_df = pairs_df.join(aliased_df, f"id_{side}")
    cardinalities_df = (
        pairs_df.filter("table_a != table_b")
        .selectExpr(
            "*",
            "theta_sketch_estimate(theta_intersection(a, b)) AS common_estimate",
            # A larger union sketch retains every hash from both inputs, so both estimates use the same sample.
            f"theta_sketch_estimate(theta_union(a, b, {SKETCH_BITS + 2})) AS either",
        )
        .fillna(0)
    )
    jaccard_expr = (
        "IF(either = 0, 0D, least(common_estimate / either, 1D)) AS jaccard_estimate"
    )
    return cardinalities_df.selectExpr(
        "table_a", "column_a", "table_b", "column_b", jaccard_expr, "common_estimate"
    )


def approx_join_key_overlap(
    spark: SparkSession, source_dir: str, tables: str | Sequence[str] = TABLE_PATTERN
) -> DataFrame:
    """Estimate the value overlap of all column pairs across the staged tables to find candidate join keys."""
    return estimate_overlaps(
        ColumnSet(ErpSource(spark, source_dir, tables).staged_tables())
    )


def estimate_amount_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of ``value`` per group. Each result is an amount that occurs in the group.

    The sketch uses doubles, and up to 15,625 large amounts can round to the same double. A second pass
    therefore counts the exact amounts that round to each estimate and selects the one at the target rank.
    """
    amounts_df = materialized(
        df.filter("value IS NOT NULL").select(
            struct(*group_columns).alias("grp"), "value"
        )
    )
    quantiles_expr = percentile_approx(
        expr("double(value)"), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    group_stats_df = materialized(
        amounts_df.groupBy("grp").agg(
            count("*").alias("line_count"), quantiles_expr.alias("estimate")
        )
    )
    exploded_estimates = inline(
        arrays_zip(lit(list(percentiles)).alias("percentile"), "estimate")
    )
    # Count all amounts below an estimate in a single bucket with a null amount.
    counts_df = (
        lookup(amounts_df, group_stats_df, ["grp"], "inner")
        .select(
            "grp",
            "line_count",
            "value",
            exploded_estimates.alias("percentile", "estimate"),
        )
        .filter("double(value) <= estimate")
        .groupBy(
            "grp",
            "percentile",
            "line_count",
            expr("IF(double(value) = estimate, value, NULL) AS amount"),
        )
        .count()
    )
    amount_window = Window.partitionBy("grp", "percentile").orderBy("amount")
    cumulative_df = counts_df.withColumn("reached", F.sum("count").over(amount_window))
    estimate_expr = "coalesce(min(IF(100 * reached >= line_count * percentile, amount, NULL)), max(amount)) AS value_estimate"
    quantiles_df = cumulative_df.groupBy("grp", "percentile", "line_count").agg(
        expr(estimate_expr)
    )
    return quantiles_df.select("grp.*", "percentile", "line_count", "value_estimate")


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate line amount quantiles per domain (sales or purchases) and year to set load validation thresholds."""
    lines_df = ErpSource(spark, source_dir).lines(
        annee=year(as_time("do_date")), value=compute_line_value()
    )
    return estimate_amount_quantiles(lines_df, ["do_domaine", "annee"])


def find_frequent_values(columns: ColumnSet) -> DataFrame:
    """Return values that occur in more than about 1% of a column's rows, using a frequent-items sketch."""
    sketches_df = columns.sketch(
        f"approx_top_k_accumulate(CAST({{0}} AS string), {HOT_KEYS_TRACKED})",
        f"approx_top_k_combine({{0}}, {HOT_KEYS_TRACKED})",
    )
    # At most 1 / HOT_KEY_MIN_SHARE values can exceed the threshold, so this k covers every hot key.
    top_k_expr = f"IF(row_count > 0, approx_top_k_estimate(sketch, {int(1 / HOT_KEY_MIN_SHARE) + 1}), NULL)"
    top_k_df = sketches_df.selectExpr(
        "column_name",
        "row_count AS total_rows",
        f"inline({top_k_expr}) AS (key_value, count_estimate)",
    )
    hot_keys_df = top_k_df.filter(
        f"key_value IS NOT NULL AND count_estimate > total_rows * {HOT_KEY_MIN_SHARE}"
    )
    return hot_keys_df.select(
        "column_name", "key_value", "count_estimate", "total_rows"
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hot keys in the document lines' join columns to detect skew before running a join."""
    lines_df = ErpSource(spark, source_dir).staged(LINES)
    return find_frequent_values(
        ColumnSet({LINES: lines_df}, [(LINES, column) for column in JOIN_COLUMNS])
    )
