"""Explore the ERP's hundreds of tables by column name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lower, sort_array

from ledgerstar.layouts import TABLE_PATTERN
from ledgerstar.operators.columns import ColumnSet
from ledgerstar.operators.csv_files import parse_files
from ledgerstar.plans.profiling.sizes import compute_table_sizes
from ledgerstar.plans.raw_files.inventory import build_column_catalogue, file_inventory
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.raw_files import read_raw_files
from ledgerstar.sources.scratch import checkpoint_eagerly


def list_source_columns(
    spark: SparkSession, source_dir: str, table_patterns: str | Sequence[str]
) -> DataFrame:
    """List the columns of all source tables and CSV files, with each table's size."""
    tables = ErpSource(spark, source_dir, table_patterns).raw_tables()
    inventory_df = checkpoint_eagerly(
        file_inventory(parse_files(read_raw_files(spark, source_dir)))
    )
    table_columns_df = (
        ColumnSet(tables)
        .names()
        .selectExpr("'table' AS origin", "table_name", "column_name")
    )
    file_columns_df = build_column_catalogue(inventory_df).selectExpr(
        "'files' AS origin", "table_name", "column_name"
    )
    return table_columns_df.unionByName(file_columns_df).join(
        compute_table_sizes(tables, inventory_df), ["origin", "table_name"]
    )


def search_columns(
    spark: SparkSession,
    source_dir: str,
    keyword: str = "ref",
    tables: str | Sequence[str] = TABLE_PATTERN,
) -> DataFrame:
    """Return columns whose name contains ``keyword`` (case-insensitive), with their table's size."""
    return list_source_columns(spark, source_dir, tables).filter(
        lower("column_name").contains(keyword.lower())
    )


def shared_column_names(
    spark: SparkSession,
    source_dir: str,
    min_rows: int = 101,
    tables: str | Sequence[str] = TABLE_PATTERN,
) -> DataFrame:
    """List candidate join keys: column names shared by multiple tables with at least ``min_rows`` rows."""
    columns_df = list_source_columns(spark, source_dir, tables).filter(
        col("row_count") >= min_rows
    )
    tables_by_column_df = columns_df.groupBy(
        lower("column_name").alias("column_name")
    ).agg(sort_array(collect_set(lower("table_name"))).alias("owners"))
    return tables_by_column_df.filter("size(owners) > 1").selectExpr(
        "column_name",
        "size(owners) AS table_count",
        "array_join(owners, ',') AS table_names",
    )
