"""Discover exact and approximate functional dependencies between columns, as a basis for normalizing a table.

Counting the value pairs of all column pairs would shuffle every row hundreds of times. Instead, a first
pass uses one counter per column to prune most pairs, which provably can't qualify. Violations are counted
only for the remaining candidates, and only in groups whose rows differ.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, inline, lit, xxhash64

from ledgerstar.functions.text import quoted
from ledgerstar.layouts import TABLE_PATTERN
from ledgerstar.operators.columns import data_columns, union_all
from ledgerstar.operators.sieve import split_possible_duplicates
from ledgerstar.parallel import run_concurrently
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.literals import create_literal_df
from ledgerstar.sources.scratch import materialized

MAX_VIOLATION_PERCENT = 5

# Number of columns whose groups a task keeps in memory; aggregating all columns at once would spill.
DETERMINANTS_PER_SCAN = 4

SCHEMA = """table_name string, determinant string, dependent string,
    row_count bigint, group_count bigint, conflict_groups bigint, odd_rows bigint"""


def _filter_by_violation_rate(
    counts_df: DataFrame, max_odd_percent: float
) -> DataFrame:
    return counts_df.filter(
        f"row_count > group_count AND 100 * odd_rows <= {max_odd_percent} * (row_count - group_count)"
    )


def _count_non_null_pairs(strings_df: DataFrame, num_columns: int) -> DataFrame:
    """Count the rows where both columns are non-null, as ``row_count`` per pair of column indices."""
    non_null_sql = ", ".join(f"nvl2(c{i}, {i}, NULL)" for i in range(num_columns))
    patterns_df = (
        strings_df.selectExpr(f"array({non_null_sql}) AS filled")
        .groupBy("filled")
        .count()
    )
    pairs_df = patterns_df.withColumn("determinant", explode("filled")).withColumn(
        "dependent", explode("filled")
    )
    return pairs_df.groupBy("determinant", "dependent").agg(
        expr("sum(count) AS row_count")
    )


def _find_candidate_pairs(
    strings_df: DataFrame, num_columns: int, max_odd_percent: float
) -> list[Row]:
    """Return the pairs of column indices that may qualify, with exact ``row_count`` and ``group_count``.

    There are no false negatives. A one-bit hash splits a group's dependent values into two buckets. The
    most frequent value falls in one of them, so the size of the smaller bucket is a lower bound on the
    violations: (group size - difference between the bucket sizes) / 2.
    """
    indices = range(num_columns)
    hashed_df = strings_df.selectExpr(
        "*", *(f"nvl2(c{i}, xxhash64(c{i}), NULL) AS h{i}" for i in indices)
    )

    def unpivot(determinants: range) -> DataFrame:
        structs_sql = ", ".join(
            f"named_struct('determinant', {i}, 'value', c{i})" for i in determinants
        )
        return hashed_df.selectExpr(
            f"inline(array({structs_sql}))", *(f"h{i}" for i in indices)
        )

    groups_df = (
        union_all(
            unpivot(indices[i : i + DETERMINANTS_PER_SCAN])
            for i in indices[::DETERMINANTS_PER_SCAN]
        )
        .filter("value IS NOT NULL")
        .withColumn("mask", xxhash64(lit(0), "value"))
        .groupBy("determinant", "value")
        .agg(
            *(
                expr(f"sum(bit_count(h{i} & mask) % 2 * 2 - 1) AS lead{i}")
                for i in indices
            )
        )
    )
    totals_sql = ", ".join(
        f"named_struct('dependent', {i}, 'group_count', count(lead{i}), 'leads', sum(abs(lead{i})))"
        for i in indices
    )
    totals_df = groups_df.groupBy("determinant").agg(
        expr(f"array({totals_sql}) AS totals")
    )
    pair_keys = ["determinant", "dependent"]
    pairs_df = totals_df.select("determinant", inline("totals")).join(
        _count_non_null_pairs(strings_df, num_columns), pair_keys
    )
    candidates_df = _filter_by_violation_rate(
        pairs_df.selectExpr("*", "(row_count - leads) DIV 2 AS odd_rows"),
        max_odd_percent,
    )
    return sorted(
        candidates_df.filter("determinant != dependent")
        .select(*pair_keys, "row_count", "group_count")
        .collect()
    )


def _count_conflicts(strings_df: DataFrame, pairs: Sequence[Row]) -> DataFrame:
    """Compute exact ``conflict_groups`` and ``odd_rows`` per ``pair``, an index into the sorted ``pairs``.

    Pairs missing from the result have no conflicts. A variant is a distinct combination of values for a
    determinant and all its dependents. Only groups with several variants can have a conflict, so only
    those are counted per dependent.
    """
    pair_indices = defaultdict(list)
    for index, pair in enumerate(pairs):
        pair_indices[pair.determinant].append(index)

    def unpivot(determinants: set[int]) -> DataFrame:
        structs_sql = ", ".join(
            f"named_struct('first_pair', {pair_indices[i][0]}, 'key', c{i}, "
            f"'variant', array({', '.join(f'c{pairs[index].dependent}' for index in pair_indices[i])}))"
            for i in sorted(determinants)
        )
        return strings_df.selectExpr(f"inline(array({structs_sql}))").filter(
            "key IS NOT NULL"
        )

    group_keys = ["first_pair", "key"]
    low_cardinality = {
        pair.determinant for pair in pairs if pair.row_count >= 2 * pair.group_count
    }
    cell_dfs = [unpivot(low_cardinality)] if low_cardinality else []
    if high_cardinality := pair_indices.keys() - low_cardinality:
        duplicates_df, _ = split_possible_duplicates(
            unpivot(high_cardinality), group_keys
        )
        cell_dfs.append(duplicates_df)
    variants_df, _ = split_possible_duplicates(
        materialized(union_all(cell_dfs).groupBy(*group_keys, "variant").count()),
        group_keys,
    )
    value_counts_df = (
        variants_df.selectExpr(
            *group_keys, "count", "posexplode(variant) AS (place, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy(expr("first_pair + place AS pair"), "key", "value")
        .agg(F.sum("count").alias("count"))
    )
    groups_df = value_counts_df.groupBy("pair", "key").agg(
        F.sum("count").alias("size"), F.max("count").alias("usual")
    )
    return groups_df.groupBy("pair").agg(
        expr("count_if(usual < size) AS conflict_groups"),
        expr("sum(size - usual) AS odd_rows"),
    )


def column_dependencies(
    name: str, rows: DataFrame, max_odd_percent: float = MAX_VIOLATION_PERCENT
) -> DataFrame:
    """Return the exact and approximate functional dependencies between one table's columns, with exact counts.

    Each pair is evaluated on the rows where both columns are non-null. A row is a violation (``odd_rows``)
    unless it has its group's most frequent dependent value. Violations may be at most ``max_odd_percent``
    of the rows beyond each group's first, so a column doesn't qualify just by being nearly unique.
    """
    columns = data_columns(rows)
    strings_df = rows.selectExpr(
        *(
            f"CAST({quoted(column)} AS string) AS c{i}"
            for i, column in enumerate(columns)
        )
    )
    strings_df = materialized(strings_df)
    if not (pairs := _find_candidate_pairs(strings_df, len(columns), max_odd_percent)):
        return create_literal_df(rows.sparkSession, [], SCHEMA)

    pairs_df = create_literal_df(
        rows.sparkSession,
        [
            (index, name, columns[a], columns[b], *counts)
            for index, (a, b, *counts) in enumerate(pairs)
        ],
        "pair int, table_name string, determinant string, dependent string, row_count bigint, group_count bigint",
    )
    return _filter_by_violation_rate(
        pairs_df.join(_count_conflicts(strings_df, pairs), "pair", "left").fillna(0),
        max_odd_percent,
    ).drop("pair")


def discover_column_dependencies(
    spark: SparkSession,
    source_dir: str,
    tables: str | Sequence[str] = TABLE_PATTERN,
    max_odd_percent: float = MAX_VIOLATION_PERCENT,
) -> DataFrame:
    """Discover exact and approximate functional dependencies within each staged table."""
    staged_tables = ErpSource(spark, source_dir, tables).staged_tables().items()
    return union_all(
        run_concurrently(
            spark,
            *(
                partial(column_dependencies, *table, max_odd_percent)
                for table in staged_tables
            ),
        )
    )
