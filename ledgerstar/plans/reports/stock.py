"""Stock report: days of cover per article, based on recent sales."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, count, lit, max_by, struct, when

from ledgerstar.functions.conversions import as_amount, as_time
from ledgerstar.functions.money import safe_divide, total
from ledgerstar.plans.raw_files.records import field_of, stage_file_records
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake

STOCK = "F_ARTSTOCK"


def get_latest_stock(records: DataFrame) -> DataFrame:
    """Return the last modified ``stock_qty`` and ``stock_value`` per article and depot.

    Ties are resolved by keeping the first record read.
    """
    columns = ("AR_REF", "DE_NO", "CBMODIFICATION", "AS_QTESTO", "AS_MONTSTO")
    stock = records.withColumns(
        {column.lower(): field_of(column) for column in columns}
    ).filter("ar_ref IS NOT NULL")
    amounts = struct(
        as_amount("as_qtesto").alias("stock_qty"),
        as_amount("as_montsto").alias("stock_value"),
    )
    sort_key = struct(
        as_time("cbmodification"), bitwise_not("file_id"), bitwise_not("record_no")
    )
    return (
        stock.groupBy("ar_ref", "de_no")
        .agg(max_by(amounts, sort_key).alias("latest"))
        .select("ar_ref", "latest.*")
    )


def stock_cover_by_article(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    last_day: str = "2024-12-31",
    days: int = 90,
) -> DataFrame:
    """Report days of stock cover per article, based on sales in the ``days``-day window ending on ``last_day``."""
    records, _ = stage_file_records(
        source_dir, Lake(spark, lake_dir), "stock_files", [STOCK]
    )
    end_date = date.fromisoformat(last_day)
    erp = ErpSource(spark, source_dir)
    lines = erp.sales_lines(
        "ar_ref", day=as_time("do_date").cast("date"), sold_qty=as_amount("dl_qte")
    )
    recent_sales = lines.filter(
        col("day").between(end_date - timedelta(days=days - 1), end_date)
    ).filter("ar_ref IS NOT NULL")
    combined = (
        get_latest_stock(records)
        .withColumn("depot", lit(1))
        .unionByName(recent_sales, allowMissingColumns=True)
    )
    sum_exprs = (
        total(column).alias(column)
        for column in ("stock_qty", "stock_value", "sold_qty")
    )
    cover_days = when(
        col("sold_qty") > 0, safe_divide(days * col("stock_qty"), col("sold_qty"))
    )
    return (
        combined.groupBy("ar_ref")
        .agg(count("depot").alias("depot_count"), *sum_exprs)
        .withColumn("cover_days", cover_days)
    )
