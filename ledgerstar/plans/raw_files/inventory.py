"""Inventory of the raw CSV files: parse status, columns and inferred column types."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ledgerstar.functions.conversions import as_integer, as_number, as_time
from ledgerstar.functions.text import null_if_missing
from ledgerstar.operators.csv_files import UNREADABLE, parse_files
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.raw_files import read_raw_files

log = logging.getLogger(__name__)


def file_inventory(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status, header and record count."""
    return parsed_df.selectExpr(
        "file_id",
        "table_name",
        "file_name",
        "status",
        "header",
        "bigint(array_size(records)) AS record_count",
    )


def write_inventory(
    parsed_df: DataFrame, lake: Lake, report_name: str = "file_inventory"
) -> DataFrame:
    """Write the file inventory as a report and log a warning if any files are unreadable."""
    observation = Observation()
    inventory_df = file_inventory(parsed_df)
    table = lake.reports.table(report_name)
    stored_df = table.replace(
        inventory_df.observe(
            observation, expr(f"count_if(status = '{UNREADABLE}') AS files")
        )
    )
    if unreadable_count := observation.get["files"]:
        log.warning(
            "%d unreadable files were left out; they are listed in %s",
            unreadable_count,
            table.path,
        )
    return stored_df


def build_column_catalogue(inventory_df: DataFrame) -> DataFrame:
    """Return each table column's position in the first file that contains it, and how many files contain it."""
    header_columns_df = inventory_df.selectExpr(
        "table_name", "file_id", "posexplode(header) AS (place, column_name)"
    )
    column_stats_df = header_columns_df.groupBy("table_name", "column_name").agg(
        expr("min_by(place + 1, file_id) AS column_no"),
        expr("count(*) AS file_count"),
        expr("count_if(place = 0) AS files_led"),
    )
    # Each file has exactly one first column, so this counts files. The window has a row per column, not per file.
    table_file_count = F.sum("files_led").over(Window.partitionBy("table_name"))
    return column_stats_df.withColumn(
        "in_all_files", col("file_count") == table_file_count
    ).drop("files_led")


def extract_file_headers(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Catalogue the columns of every raw CSV table and report schema drift between its files."""
    lake = Lake(spark, lake_dir)
    catalogue_df = build_column_catalogue(
        write_inventory(parse_files(read_raw_files(spark, source_dir)), lake)
    )
    ordered_column_names = expr(
        "sort_array(collect_list(struct(column_no, column_name))).column_name AS column_names"
    )
    lake.reports.write(
        "header_lists", catalogue_df.groupBy("table_name").agg(ordered_column_names)
    )
    return catalogue_df


def column_types(parsed_df: DataFrame) -> DataFrame:
    """Count the values that parse as each type per table column, and infer the narrowest type that fits them all."""
    # explode_outer gives header-only files one null per column, so their columns still appear in the output.
    records_df = parsed_df.selectExpr(
        "table_name", "header", "explode_outer(records) AS fields"
    )
    fields_df = records_df.selectExpr(
        "table_name",
        "inline(arrays_zip(header, coalesce(fields, array()))) AS (column_name, field)",
    )
    counts_df = (
        fields_df.withColumn("value", null_if_missing("field"))
        .groupBy("table_name", "column_name")
        .agg(
            count("value").alias("filled_count"),
            count(as_integer("value")).alias("integer_count"),
            count(as_number("value")).alias("number_count"),
            count(as_time("value")).alias("time_count"),
            expr("coalesce(max(length(value)), 0) AS max_length"),
        )
    )
    inferred_type_expr = """CASE filled_count
        WHEN 0 THEN 'empty'
        WHEN integer_count THEN 'integer'
        WHEN number_count THEN 'number'
        WHEN time_count THEN 'time'
        ELSE 'text'
    END AS inferred_type"""
    return counts_df.selectExpr(
        "table_name",
        "column_name",
        inferred_type_expr,
        "* EXCEPT (table_name, column_name)",
    )


def infer_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the type of every column in the raw CSV tables from all of its values, without sampling."""
    return column_types(parse_files(read_raw_files(spark, source_dir)))
