"""Stage records from the raw CSV files, with or without a declared schema."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, try_element_at

from ledgerstar.errors import MissingTableError
from ledgerstar.functions.conversions import CONVERTERS, as_number_sql
from ledgerstar.functions.text import is_missing, is_missing_sql, null_if_missing_sql
from ledgerstar.operators.csv_files import file_records, parse_files
from ledgerstar.plans.raw_files.inventory import write_inventory
from ledgerstar.sources.lake import Lake, Partitioning
from ledgerstar.sources.literals import create_literal_df
from ledgerstar.sources.raw_files import SCHEMA as RAW_FILES_SCHEMA
from ledgerstar.sources.raw_files import read_raw_files
from ledgerstar.sources.scratch import cached, materialized

log = logging.getLogger(__name__)

BY_TABLE = Partitioning("table_name")

PAYMENTS = "F_DOCREGL"
PAYMENT_COLUMNS = {
    "dr_no": "integer",
    "do_piece": "text",
    "ct_numpayeur": "text",
    "dr_date": "time",
    "dr_montant": "amount",
    "dr_libelle": "text",
}


def clean_records(parsed_df: DataFrame) -> DataFrame:
    """Drop records that contain only missing values and zeros, and normalize missing values to null.

    With no declared schema, a column is numeric within a file if all its non-missing values parse as numbers.
    Zeros are treated as empty only in numeric columns.
    """
    field_expr = "get(fields, place)"
    numeric_columns_expr = f"""filter(header, (name, place) ->
        forall(records, fields -> {is_missing_sql(field_expr)} OR {as_number_sql(field_expr)} IS NOT NULL))"""
    records_df = file_records(
        parsed_df.withColumn("numeric_names", expr(numeric_columns_expr)),
        "numeric_names",
    )
    has_data = f"""exists(map_entries(record), cell -> NOT {is_missing_sql("cell.value")}
        AND NOT (array_contains(numeric_names, cell.key) AND {as_number_sql("cell.value")} = 0))"""
    cleaned_record = expr(
        f"transform_values(record, (name, text) -> {null_if_missing_sql('text')})"
    )
    return (
        records_df.filter(has_data)
        .withColumn("record", cleaned_record)
        .drop("numeric_names")
    )


def field_of(column: str) -> Column:
    """Return a record's string value for ``column``, or null if its file has no such column."""
    return try_element_at("record", lit(column))


def stage_file_records(
    source_dir: str,
    lake: Lake,
    report_name: str = "file_inventory",
    tables: Collection[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write and return the cleaned records of a directory's raw files and their inventory, named ``report_name``.

    By default, all records are written to the ``file_records`` staging table. If ``tables`` is given, only
    their records are materialized, in the scratch directory. A source directory with no raw files is allowed.
    """
    try:
        files_df = read_raw_files(lake.spark, source_dir)
    except MissingTableError as error:
        log.warning("%s", error)
        files_df = create_literal_df(lake.spark, [], RAW_FILES_SCHEMA)
    write_records = lake.staging.table("file_records", BY_TABLE).replace
    if tables is not None:
        files_df = files_df.filter(col("table_name").isin(list(tables)))
        write_records = materialized
    with cached(parse_files(files_df).drop("content")) as parsed_df:
        return write_records(clean_records(parsed_df)), write_inventory(
            parsed_df, lake, report_name
        )


def stage_raw_files(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage CSV exports with unknown schemas and return one row per staged record and column.

    Records are partitioned by table name, so ``table.read(["F_ARTSTOCK"])`` reads only that partition.
    """
    staged_df, _ = stage_file_records(source_dir, Lake(spark, lake_dir))
    fields_df = staged_df.selectExpr("*", "explode(record) AS (column_name, value)")
    return fields_df.select(
        "file_id", "record_no", "column_name", "table_name", "value"
    )


def select_declared_columns(
    records_df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Extract ``columns`` from each record by upper-case name and convert them to their declared types.

    Columns missing from a file are null. ``unreadable_fields`` counts the failed conversions in each record.
    """
    raw_columns = {name: f"_{name}_text" for name in columns}
    extracted_df = records_df.withColumns(
        {raw_column: field_of(name.upper()) for name, raw_column in raw_columns.items()}
    )
    typed_df = extracted_df.withColumns(
        {
            name: CONVERTERS[declared_type](raw_columns[name])
            for name, declared_type in columns.items()
        }
    )
    failure_count = sum(
        (~is_missing(raw_column) & col(name).isNull()).cast("int")
        for name, raw_column in raw_columns.items()
    )
    return typed_df.select(
        "file_id", "record_no", *columns, failure_count.alias("unreadable_fields")
    )


def read_csv_declared_schema(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    table: str = PAYMENTS,
    columns: Mapping[str, str] = PAYMENT_COLUMNS,
) -> DataFrame:
    """Read one table's CSV files with a declared schema and write it to staging. Defaults to the payment schedule."""
    lake = Lake(spark, lake_dir)
    files_df = read_raw_files(spark, source_dir).filter(col("table_name") == table)
    with cached(parse_files(files_df).drop("content")) as parsed_df:
        staged_df = lake.staging.write(
            table.lower(), select_declared_columns(file_records(parsed_df), columns)
        )
        write_inventory(parsed_df, lake, f"{table.lower()}_inventory")
    return staged_df
