"""Publish the wide tables and star schemas as spreadsheet-compatible CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
)

from ledgerstar.functions.money import TOTAL_TYPE, double_to_amount, total
from ledgerstar.functions.text import quoted
from ledgerstar.operators.columns import union_all
from ledgerstar.parallel import run_concurrently
from ledgerstar.plans.warehouse.load import build_stars
from ledgerstar.plans.wide.purchases import PURCHASES, PURCHASES_ORDER
from ledgerstar.plans.wide.sales import SALES, SALES_ORDER
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.formats import MARKED_CSV
from ledgerstar.sources.lake import Lake


def compute_column_totals(df: DataFrame) -> DataFrame:
    """Compute each column's row count, non-null count, and sum (doubles) or character count (others) in one pass."""

    def build_metrics_struct(column_no: int, column: str, dtype: str):
        quoted_column = quoted(column)
        is_double = dtype == "double"
        char_count = coalesce(F.sum(length(col(quoted_column).cast("string"))), lit(0))
        return struct(
            lit(column).alias("column_name"),
            lit(column_no).alias("column_no"),
            count("*").alias("row_count"),
            count(quoted_column).alias("filled_count"),
            (lit(None).cast("bigint") if is_double else char_count).alias("char_count"),
            (
                total(double_to_amount(quoted_column))
                if is_double
                else lit(None).cast(TOTAL_TYPE)
            ).alias("total"),
        )

    metrics = array(
        *(
            build_metrics_struct(column_no, *field)
            for column_no, field in enumerate(df.dtypes, 1)
        )
    )
    return df.agg(metrics.alias("measures")).select(inline("measures"))


def publish_tables(lake: Lake) -> DataFrame:
    """Export the lake's wide tables and star schemas, and return column totals computed from the written files.

    Each export writes a new folder that replaces the previous one. The ``exports`` report lists the current folders.
    """
    zones = {
        "wide": lake.wide,
        SALES: lake.star(SALES),
        PURCHASES: lake.star(PURCHASES),
    }
    exports = {
        (zone, name): lake.exports(zone).table(name)
        for zone in zones
        for name in zones[zone].names()
    }

    def export(zone: str, name: str) -> DataFrame:
        df = zones[zone].read(name).drop(*SALES_ORDER, *PURCHASES_ORDER)
        totals = compute_column_totals(
            exports[zone, name].replace(df, file_format=MARKED_CSV)
        )
        return totals.select(
            lit(zone).alias("zone"), lit(name).alias("table_name"), "*"
        )

    totals = run_concurrently(
        lake.spark, *(partial(export, *table_key) for table_key in exports)
    )
    folders = [(*table_key, *table.folders()) for table_key, table in exports.items()]
    lake.reports.write_rows(
        "exports", folders, "zone string, table_name string, folder string"
    )
    return union_all(totals)


def publish_csv_tables(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build both wide tables and star schemas, export them as CSV with a byte order mark, and return control totals."""
    lake = Lake(spark, lake_dir)
    build_stars(ErpSource(spark, source_dir), lake)
    return publish_tables(lake)
