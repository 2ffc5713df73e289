"""Audit how numeric and date strings in the documents are converted and how often conversion fails."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgerstar.functions.conversions import as_integer, as_number, as_time
from ledgerstar.functions.text import is_missing
from ledgerstar.layouts import HEADERS, LINES, get_layout
from ledgerstar.operators.columns import ColumnSet
from ledgerstar.sources.erp import ErpSource


def audit_conversions(
    columns: ColumnSet, conversions: Mapping[str, Column]
) -> DataFrame:
    """Return the row count, converted values and first conversion's outcome per column and distinct ``raw_text``.

    Values are aggregated before conversion, so each distinct string in a column is converted only once.
    """
    value_counts_df = (
        columns.value_counts()
        .filter("value IS NOT NULL")
        .join(columns.names(), "column_id")
    )
    converted_df = value_counts_df.selectExpr(
        "table_name", "column_name", "value AS raw_text", "occurrences"
    ).withColumns(dict(conversions))
    conversion_failed = col(next(iter(conversions))).isNull()
    return converted_df.withColumn(
        "outcome",
        when(is_missing("raw_text"), "missing")
        .when(conversion_failed, "unreadable")
        .otherwise("ok"),
    )


def _get_document_columns(erp: ErpSource, data_types: Collection[str]) -> ColumnSet:
    tables = {table: erp.raw(table) for table in (LINES, HEADERS)}
    return ColumnSet(
        tables,
        [
            (table, column)
            for table, df in tables.items()
            for column in df.columns
            if get_layout(table).readings.get(column) in data_types
        ],
    )


def audit_number_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how each quantity and amount string in the raw documents converts to a number and to an integer."""
    columns = _get_document_columns(ErpSource(spark, source_dir), ("number", "integer"))
    return audit_conversions(
        columns,
        {"as_number": as_number("raw_text"), "as_integer": as_integer("raw_text")},
    )


def audit_date_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how each date string in the raw documents converts to a timestamp."""
    return audit_conversions(
        _get_document_columns(ErpSource(spark, source_dir), ("time",)),
        {"as_time": as_time("raw_text")},
    )
