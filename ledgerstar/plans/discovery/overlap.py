"""Compute exact value overlaps for all column pairs in a single job."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    desc,
    expr,
    lit,
    regexp_replace,
    row_number,
)

from ledgerstar.errors import MissingTableError
from ledgerstar.layouts import HEADERS, TABLE_PATTERN
from ledgerstar.operators.columns import ColumnSet, data_columns
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.literals import create_literal_df
from ledgerstar.sources.scratch import materialized

log = logging.getLogger(__name__)

HEADER_KEYS = ("ct_numpayeur", "do_piece", "do_ref")

# Status values written to the join candidates report.
STATUS_OVERLAP = "reussite"
STATUS_NO_OVERLAP = "sin_interseccion"
STATUS_EXPR = (
    f"IF(common_values > 0, '{STATUS_OVERLAP}', '{STATUS_NO_OVERLAP}') AS status"
)

# Hash a value's length and prefix into one of 65,536 buckets. Even high-cardinality keys occupy few buckets.
_VALUE_BUCKET_EXPR = "pmod(xxhash64(octet_length(value), left(value, 3)), 65536)"


def compute_column_overlaps(columns: ColumnSet) -> DataFrame:
    """Compute overlap metrics for each ordered column pair sharing a non-null value, including self-pairs.

    Returns ``common_values``, ``paired_rows`` (the row count of a one-to-one join) and ``matched_rows``
    (left rows whose value exists in the right column). Rows are pre-aggregated by value, so the list
    collected and exploded for each value is bounded by the column count rather than the row count.
    """
    value_counts = columns.value_counts().filter("value IS NOT NULL")
    columns_by_value = value_counts.groupBy("value").agg(
        expr("collect_list(struct(column_id, occurrences)) AS holders")
    )
    exploded_df = columns_by_value.selectExpr(
        "holders", "inline(holders) AS (left_id, left_rows)"
    )
    pairs = exploded_df.selectExpr(
        "left_id", "left_rows", "inline(holders) AS (right_id, right_rows)"
    )
    return pairs.groupBy("left_id", "right_id").agg(
        expr("count(*) AS common_values"),
        expr("sum(least(left_rows, right_rows)) AS paired_rows"),
        expr("sum(left_rows) AS matched_rows"),
    )


def compute_key_overlaps(
    key_cells: DataFrame, cells: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute ``common_values``, ``paired_rows`` and ``matched_rows`` (cells whose value exists in the
    key column) for each key column (``left_id``) and group of ``cells`` that share a value.

    ``key_cells`` are the cells of a ``ColumnSet``. Values whose hash bucket contains no key are filtered
    out during the scan, which avoids shuffling descriptions, dates and amounts.
    """
    key_counts = (
        key_cells.dropna()
        .groupBy(col("column_id").alias("left_id"), "value")
        .agg(count("*").alias("left_rows"))
    )
    key_counts = materialized(key_counts)
    key_buckets = broadcast(
        key_counts.selectExpr(f"{_VALUE_BUCKET_EXPR} AS shape").distinct()
    )
    candidate_cells = cells.join(
        key_buckets, expr(f"shape = {_VALUE_BUCKET_EXPR}"), "left_semi"
    )
    value_counts = candidate_cells.groupBy(*group_columns, "value").agg(
        count("*").alias("right_rows")
    )
    return (
        value_counts.join(key_counts, "value")
        .groupBy("left_id", *group_columns)
        .agg(
            expr("count(*) AS common_values"),
            expr("sum(least(left_rows, right_rows)) AS paired_rows"),
            expr("sum(right_rows) AS matched_rows"),
        )
    )


class JoinCandidates:
    """Candidate joins between a base table's key columns and every column of the other tables."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        base: str = HEADERS,
        keys: Sequence[str] = HEADER_KEYS,
    ):
        if base not in tables:
            raise MissingTableError(base, "the tables to compare")
        if missing_keys := [key for key in keys if key not in tables[base].columns]:
            log.warning(
                "%s has no %s; going on with its other keys",
                base,
                ", ".join(missing_keys),
            )
        self.tables = tables
        self.base = base
        self.base_columns = [(base, key) for key in keys if key not in missing_keys]
        self.targets = [name for name in tables if name != base]
        self.target_columns = [
            (name, column)
            for name in self.targets
            for column in data_columns(tables[name])
        ]
        self.columns = ColumnSet(tables, self.base_columns + self.target_columns)

    def pairs(self) -> DataFrame:
        """Return all candidate column pairs with their ids and names."""
        ids = self.columns.ids
        return create_literal_df(
            self.tables[self.base].sparkSession,
            [
                (ids[key], ids[target], key[1], *target)
                for key in self.base_columns
                for target in self.target_columns
            ],
            "left_id int, right_id int, base_column string, target_table string, target_column string",
        )

    def outcomes(self) -> DataFrame:
        """Return the status, common value count and paired row count of each candidate."""
        target_cells = self.columns.cells(of=self.targets).withColumnRenamed(
            "column_id", "right_id"
        )
        overlaps = compute_key_overlaps(
            self.columns.cells(of=[self.base]), target_cells, ["right_id"]
        )
        metrics_df = (
            self.pairs().join(overlaps, ["left_id", "right_id"], "left").fillna(0)
        )
        return metrics_df.selectExpr(
            "base_column",
            "target_table",
            "target_column",
            STATUS_EXPR,
            "common_values",
            "paired_rows",
        )

    def paired_width(self) -> Column:
        """Return the column count of the join with ``target_table``, counting the join key once."""
        column_counts = {
            name: len(data_columns(df)) for name, df in self.tables.items()
        }
        column_count_map = create_map(
            *(lit(part) for entry in column_counts.items() for part in entry)
        )
        return column_count_map[col("target_table")] + column_counts[self.base] - 1


def discover_join_keys(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    tables: str | Sequence[str] = TABLE_PATTERN,
) -> DataFrame:
    """Find columns in other tables that share values with the header keys, and write the report."""
    erp = ErpSource(spark, source_dir, tables)
    lake = Lake(spark, lake_dir)

    def write_report(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
        return lake.reports.write(
            "join_candidates", JoinCandidates(staged_tables).outcomes()
        )

    return erp.over_readable_tables(lake, write_report)


def _rank_candidates(candidates: JoinCandidates, top: int) -> DataFrame:
    sort_columns = [desc("paired_rows"), "target_table", "target_column", "base_column"]
    top_candidates = (
        candidates.outcomes()
        .filter("common_values > 0")
        .orderBy(*sort_columns)
        .limit(top)
    )
    return top_candidates.select(
        row_number().over(Window.orderBy(*sort_columns)).alias("rank_no"),
        regexp_replace("target_table", "^[fp]_", "").alias("table_label"),
        "target_column",
        "base_column",
        "paired_rows",
        candidates.paired_width().alias("column_count"),
    )


def top_join_results(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    top: int = 20,
    tables: str | Sequence[str] = TABLE_PATTERN,
) -> DataFrame:
    """Rank candidate joins with the headers by paired row count, and write the top results."""
    erp = ErpSource(spark, source_dir, tables)
    lake = Lake(spark, lake_dir)

    def write_ranking(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
        return lake.reports.write(
            "top_joins", _rank_candidates(JoinCandidates(staged_tables), top)
        )

    return erp.over_readable_tables(lake, write_ranking)


def find_foreign_key_candidates(
    columns: ColumnSet, min_matched_pct: int = 80, min_unique_pct: int = 90
) -> DataFrame:
    """Return column pairs where most child rows match a value in a nearly unique parent column."""
    # A column's self-overlap gives its row count and distinct count. Each window partition has one
    # row per column.
    overlaps = compute_column_overlaps(columns).selectExpr(
        "*",
        "max(IF(left_id = right_id, matched_rows, NULL)) OVER (PARTITION BY left_id) AS child_rows",
        "max(IF(left_id = right_id, matched_rows, NULL)) OVER (PARTITION BY right_id) AS parent_rows",
        "max(IF(left_id = right_id, common_values, NULL)) OVER (PARTITION BY right_id) AS parent_values",
    )
    candidates = overlaps.filter(f"""left_id != right_id
        AND matched_rows * 100 >= child_rows * {min_matched_pct}
        AND parent_values * 100 >= parent_rows * {min_unique_pct}""")
    return (
        candidates.join(
            columns.names("left_id", "child_table", "child_column"), "left_id"
        )
        .join(columns.names("right_id", "parent_table", "parent_column"), "right_id")
        .select(
            "child_table",
            "child_column",
            "parent_table",
            "parent_column",
            "child_rows",
            "matched_rows",
            "parent_rows",
            "parent_values",
        )
    )


def discover_foreign_keys(
    spark: SparkSession, source_dir: str, tables: str | Sequence[str] = TABLE_PATTERN
) -> DataFrame:
    """Search all column pairs of the staged tables for likely foreign keys."""
    return find_foreign_key_candidates(
        ColumnSet(ErpSource(spark, source_dir, tables).staged_tables())
    )
