"""Stage and profile typed tables and CSV files whose schemas are not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerstar.functions.text import null_if_missing_sql, quoted
from ledgerstar.layouts import RAW_FILES
from ledgerstar.operators.columns import ColumnSet, union_all
from ledgerstar.parallel import run_concurrently, map_collecting_errors
from ledgerstar.plans.profiling.columns import count_column_duplicates
from ledgerstar.plans.raw_files.inventory import build_column_catalogue
from ledgerstar.plans.raw_files.records import stage_file_records
from ledgerstar.sources.exports import ExportFolder
from ledgerstar.sources.lake import Lake, Zone
from ledgerstar.sources.literals import create_literal_df

# The order book tables and their event log, stored alongside the ERP tables.
OTHER_TABLES = (
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "nation",
    "region",
    "events",
)

_FLOAT_TYPES = (FloatType, DoubleType)
_PROFILE_COLUMNS = (
    "table_name",
    "column_name",
    "raw_rows",
    "staged_rows",
    "filled_count",
    "duplicate_count",
)


def _clean_column_expr(field: StructField) -> str:
    column = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return f"{null_if_missing_sql(column)} AS {column}"
    return (
        f"IF(isnan({column}), NULL, {column}) AS {column}"
        if isinstance(field.dataType, _FLOAT_TYPES)
        else column
    )


def _has_value_expr(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return f"{quoted(field.name)} != 0"
    return f"{quoted(field.name)} IS {'TRUE' if isinstance(field.dataType, BooleanType) else 'NOT NULL'}"


def clean_by_type(raw_df: DataFrame) -> DataFrame:
    """Convert missing strings and NaN to null, then drop rows where every value is null, false or numeric zero."""
    return raw_df.selectExpr(*map(_clean_column_expr, raw_df.schema)).filter(
        " OR ".join(map(_has_value_expr, raw_df.schema))
    )


def _canonical_value_expr(field: StructField) -> str:
    """Return SQL that normalises a column so string equality matches value equality (handles -0 and DST overlaps)."""
    column = quoted(field.name)
    if isinstance(field.dataType, _FLOAT_TYPES):
        return f"IF({column} = 0, 0, {column}) AS {column}"
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros({column}) AS {column}"
    is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
    return f"to_json({column}) AS {column}" if is_nested else column


def _write_staging_table(
    source: ExportFolder, name: str, staging: Zone
) -> tuple[DataFrame, int]:
    raw_df = source.read(name)
    staged_df = clean_by_type(raw_df)
    table = staging.table(name)
    return (
        table.clear(staged_df.schema)
        if staged_df.isEmpty()
        else table.replace(staged_df)
    ), raw_df.count()


def _profile_tables(
    spark: SparkSession, staged_tables: dict[str, tuple[DataFrame, int]]
) -> DataFrame:
    tables = {
        name: df.selectExpr(*map(_canonical_value_expr, df.schema))
        for name, (df, _) in staged_tables.items()
    }
    columns = ColumnSet(
        tables, [(name, column) for name, df in tables.items() for column in df.columns]
    )
    raw_counts = [(name, row_count) for name, (_, row_count) in staged_tables.items()]
    raw_counts = create_literal_df(
        spark, raw_counts, "table_name string, raw_rows bigint"
    )
    count_exprs = {
        "staged_rows": col("row_count"),
        "filled_count": expr("row_count - null_count"),
    }
    profiles_df = (
        count_column_duplicates(columns)
        .join(raw_counts, "table_name")
        .withColumns(count_exprs)
    )
    return profiles_df.selectExpr("'table' AS origin", *_PROFILE_COLUMNS)


def _profile_files(records_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    join_keys = ["table_name", "column_name"]
    cells_df = records_df.selectExpr(
        "table_name", "explode(record) AS (column_name, value)"
    )
    counts_df = cells_df.groupBy(*join_keys).agg(
        count("value").alias("filled_count"), count_distinct("value").alias("texts")
    )
    return (
        build_column_catalogue(inventory_df)
        .join(
            inventory_df.groupBy("table_name").agg(
                F.sum("record_count").alias("raw_rows")
            ),
            "table_name",
        )
        .join(
            records_df.groupBy("table_name").agg(count("*").alias("staged_rows")),
            "table_name",
            "left",
        )
        .join(counts_df, join_keys, "left")
        .fillna(0)
        .withColumn(
            "duplicate_count",
            expr("staged_rows - texts - int(filled_count < staged_rows)"),
        )
        .selectExpr("'files' AS origin", *_PROFILE_COLUMNS)
    )


def stage_and_profile_folder(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    tables: str | Sequence[str] = OTHER_TABLES,
) -> DataFrame:
    """Stage a folder's selected tables and all its raw files, and count non-null and duplicate values per column.

    ``tables`` accepts names or patterns. The ``folder_tables`` report lists which tables were staged,
    not selected or unreadable; unreadable files are listed in ``file_inventory``.
    """
    source = ExportFolder(spark, source_dir, tables)
    lake = Lake(spark, lake_dir)
    selected_tables = [name for name in source.names() if name != RAW_FILES]
    (staged_tables, errors), staged_files = run_concurrently(
        spark,
        lambda: map_collecting_errors(
            spark,
            lambda name: _write_staging_table(source, name, lake.staging),
            selected_tables,
        ),
        lambda: stage_file_records(source_dir, lake),
    )
    statuses = [
        *((name, "staged", None) for name in staged_tables),
        *((name, "unreadable", str(error)) for name, error in errors.items()),
        *((name, "not_chosen", None) for name in source.others() if name != RAW_FILES),
    ]
    lake.reports.write_rows(
        "folder_tables", statuses, "table_name string, status string, error string"
    )
    profiles = [
        _profile_files(*staged_files),
        *([_profile_tables(spark, staged_tables)] if staged_tables else []),
    ]
    return lake.reports.write("folder_profile", union_all(profiles))
