"""Exact column profiles: completeness and duplicate counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ledgerstar.functions.money import percent
from ledgerstar.layouts import (
    ACCOUNTS,
    ARTICLES,
    CATALOGUE,
    FAMILIES,
    LINES,
    TABLE_PATTERN,
)
from ledgerstar.operators.columns import ColumnSet
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.literals import create_literal_df

_LINE_COLUMNS = (
    "dl_no",
    "ac_refclient",
    "ar_ref",
    "ct_num",
    "dl_datebl",
    "dl_design",
    "dl_qte",
    "dl_prixunitaire",
    "dl_montantht",
    "do_date",
)
_MASTER_COLUMNS = {
    FAMILIES: ("fa_codefamille", "fa_central", "fa_intitule"),
    ACCOUNTS: ("ct_num", "ct_intitule"),
    ARTICLES: ("ar_ref", "fa_codefamille"),
}

# The columns required by each warehouse schema, by source table.
KEY_COLUMNS = {
    "VENTES": {LINES: (*_LINE_COLUMNS, "dl_piecebl"), **_MASTER_COLUMNS},
    "ACHATS": {
        LINES: (*_LINE_COLUMNS, "af_reffourniss", "dl_piecebc"),
        CATALOGUE: ("af_reffourniss", "ar_ref"),
        **_MASTER_COLUMNS,
    },
}


def compute_completeness(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the row count and non-null count and percentage per (table, column). Missing columns count as all null."""
    padded_tables = {
        name: df.withColumns(
            {
                c: lit(None)
                for table, c in columns
                if table == name and c not in df.columns
            }
        )
        for name, df in tables.items()
    }
    counts_df = ColumnSet(padded_tables, columns).measure(
        row_count="count(*)", filled_count="count({0})"
    )
    filled_pct = percent(col("filled_count"), col("row_count"))
    return counts_df.select(
        "table_name",
        "column_name",
        "row_count",
        "filled_count",
        filled_pct.alias("filled_pct"),
    )


def profile_completeness(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report the post-staging completeness of the columns required for sales and purchases."""
    erp = ErpSource(spark, source_dir)
    required_columns = [
        (schema, table, column)
        for schema, tables in KEY_COLUMNS.items()
        for table, columns in tables.items()
        for column in columns
    ]
    typed_tables = {
        table: erp.typed(table)
        for table in sorted({table for _, table, _ in required_columns})
    }
    completeness_df = compute_completeness(
        typed_tables, [(table, column) for _, table, column in required_columns]
    )
    required_df = create_literal_df(
        spark,
        required_columns,
        "schema_name string, table_name string, column_name string",
    )
    report_df = required_df.join(completeness_df, ["table_name", "column_name"]).select(
        "schema_name", *completeness_df.columns
    )
    return Lake(spark, lake_dir).reports.write("completeness", report_df)


def count_column_duplicates(columns: ColumnSet) -> DataFrame:
    """Count rows, nulls, distinct values (including null) and duplicates (rows minus distinct values) per column."""
    counts_df = (
        columns.value_counts()
        .groupBy("column_id")
        .agg(
            expr("sum(occurrences) AS row_count"),
            expr("sum(IF(value IS NULL, occurrences, 0)) AS null_count"),
            expr("count(*) AS distinct_count"),
            expr("sum(occurrences - 1) AS duplicate_count"),
        )
    )
    return (
        columns.names().join(counts_df, "column_id", "left").drop("column_id").fillna(0)
    )


def profile_column_duplicates(
    spark: SparkSession, source_dir: str, tables: str | Sequence[str] = TABLE_PATTERN
) -> DataFrame:
    """Compute exact distinct and duplicate counts for every raw column to identify candidate keys."""
    return count_column_duplicates(
        ColumnSet(ErpSource(spark, source_dir, tables).raw_tables())
    )
