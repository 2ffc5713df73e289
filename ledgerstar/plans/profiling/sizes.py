"""Row counts for all raw tables, used to identify the empty or tiny tables that make up most of an ERP."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ledgerstar.functions.money import percent
from ledgerstar.layouts import TABLE_PATTERN
from ledgerstar.operators.columns import union_all
from ledgerstar.operators.csv_files import parse_files
from ledgerstar.parallel import run_concurrently
from ledgerstar.plans.raw_files.inventory import file_inventory, write_inventory
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.raw_files import read_raw_files

SIZE_CLASS_EXPR = """CASE
    WHEN row_count = 0 THEN 'Vide'
    WHEN row_count <= 10 THEN '1–10 lignes'
    WHEN row_count <= 100 THEN '> 10 lignes'
    ELSE '> 100 lignes'
END"""

# Report name -> filter selecting the tables it lists. Unlike the size classes, these filters overlap.
TABLE_LIST_FILTERS = {
    "empty_tables": "row_count = 0",
    "non_empty_tables": "row_count > 0",
    "tables_over_10_rows": "row_count > 10",
    "tables_over_100_rows": "row_count > 100",
}


def compute_table_sizes(
    tables: Mapping[str, DataFrame], inventory_df: DataFrame
) -> DataFrame:
    """Return raw row counts and size classes for ``tables`` and all tables with a readable file in ``inventory_df``."""
    table_count_dfs = [
        df.select(
            lit("table").alias("origin"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
        )
        for name, df in tables.items()
    ]
    csv_counts_df = (
        inventory_df.filter("record_count IS NOT NULL")
        .groupBy(lit("files").alias("origin"), "table_name")
        .agg(F.sum("record_count").alias("row_count"))
    )
    return union_all([*table_count_dfs, csv_counts_df]).withColumn(
        "size_class", expr(SIZE_CLASS_EXPR)
    )


def profile_table_sizes(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    tables: str | Sequence[str] = TABLE_PATTERN,
) -> DataFrame:
    """Count the rows in every raw table, classify the tables by size, and write sorted lists of table names."""
    lake = Lake(spark, lake_dir)
    inventory_df = write_inventory(parse_files(read_raw_files(spark, source_dir)), lake)
    sizes_df = lake.reports.write(
        "table_sizes",
        compute_table_sizes(
            ErpSource(spark, source_dir, tables).raw_tables(), inventory_df
        ),
    )
    table_lists = {
        name: sizes_df.filter(condition).select("table_name").orderBy("table_name")
        for name, condition in TABLE_LIST_FILTERS.items()
    }
    run_concurrently(
        spark,
        *(partial(lake.reports.write, name, df) for name, df in table_lists.items())
    )
    return sizes_df


def profile_empty_table_share(
    spark: SparkSession, source_dir: str, tables: str | Sequence[str] = TABLE_PATTERN
) -> DataFrame:
    """Report the count and percentage of empty tables in the lake."""
    inventory_df = file_inventory(parse_files(read_raw_files(spark, source_dir)))
    sizes_df = compute_table_sizes(
        ErpSource(spark, source_dir, tables).raw_tables(), inventory_df
    )
    counts_df = sizes_df.selectExpr(
        "count(*) AS table_count", "count_if(row_count = 0) AS empty_count"
    )
    return counts_df.withColumn(
        "empty_pct", percent(col("empty_count"), col("table_count"))
    )
