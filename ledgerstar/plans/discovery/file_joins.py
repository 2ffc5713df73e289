"""Discover join keys between the raw CSV tables and the document and master tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from ledgerstar.layouts import HEADERS
from ledgerstar.operators.columns import ColumnSet
from ledgerstar.plans.discovery.overlap import (
    HEADER_KEYS,
    STATUS_EXPR,
    compute_key_overlaps,
)
from ledgerstar.plans.raw_files.records import stage_file_records
from ledgerstar.relational_model import ERP_MODEL
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake

log = logging.getLogger(__name__)

KNOWN_KEYS = {
    HEADERS: HEADER_KEYS,
    **{name: table.key for name, table in ERP_MODEL.items()},
}

_TARGET_COLUMNS = ["target_table", "target_column"]


def compute_file_join_candidates(keys: ColumnSet, records_df: DataFrame) -> DataFrame:
    """Compute the value overlap of every key column with every staged column, including pairs with no overlap."""
    cells_df = records_df.selectExpr(
        "table_name AS target_table", "explode(record) AS (target_column, value)"
    )
    targets_df = cells_df.groupBy(*_TARGET_COLUMNS).agg(
        count("value").alias("target_rows")
    )
    pairs_df = targets_df.withColumn("left_id", explode(lit(list(keys.ids.values()))))
    overlaps_df = pairs_df.join(
        compute_key_overlaps(keys.cells(), cells_df, _TARGET_COLUMNS),
        ["left_id", *_TARGET_COLUMNS],
        "left",
    ).fillna(0)
    return overlaps_df.join(
        keys.names("left_id", "base_table", "base_column"), "left_id"
    ).selectExpr(
        "base_table",
        "base_column",
        *_TARGET_COLUMNS,
        STATUS_EXPR,
        "target_rows",
        "matched_rows",
        "common_values",
        "paired_rows",
    )


def discover_file_joins(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    keys: Mapping[str, Sequence[str]] = KNOWN_KEYS,
) -> DataFrame:
    """Find which columns of the raw CSV files share values with the known keys, and write a report of all pairs."""
    lake = Lake(spark, lake_dir)
    records_df, _ = stage_file_records(source_dir, lake)
    requested_keys = [
        (table, column) for table, columns in keys.items() for column in columns
    ]

    def write_report(tables: Mapping[str, DataFrame]) -> DataFrame:
        available_keys = [
            (table, column)
            for table, column in requested_keys
            if table in tables and column in tables[table].columns
        ]
        if missing_keys := [
            ".".join(key) for key in requested_keys if key not in available_keys
        ]:
            log.warning("going on without the keys %s", ", ".join(missing_keys))
        return lake.reports.write(
            "file_joins",
            compute_file_join_candidates(ColumnSet(tables, available_keys), records_df),
        )

    return ErpSource(spark, source_dir, list(keys)).over_readable_tables(
        lake, write_report
    )
