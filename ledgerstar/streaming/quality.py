"""Weekly data quality metrics for incoming line extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull

from ledgerstar.functions.conversions import as_time
from ledgerstar.layouts import LINE_UPDATES
from ledgerstar.operators.cleaning import TableCleaner
from ledgerstar.operators.joins import lookup
from ledgerstar.plans.incremental.redelivery import (
    BY_WEEK,
    WEEK_START_EXPR,
    append_new_rows,
)
from ledgerstar.sources.erp import ErpSource, compute_line_value
from ledgerstar.sources.lake import Lake, Partitioning
from ledgerstar.sources.scratch import materialized
from ledgerstar.streaming.arrivals import (
    FILES_PER_BATCH,
    read_raw_stream,
    process_available,
)

QUALITY_FLAGS = ("dropped", "no_id", "no_date", "no_value", "unknown_account")

BY_WEEK_START = Partitioning("week_start")


def flag_line_issues(raw_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Compute ``QUALITY_FLAGS`` for each raw line. Lines rejected by staging are flagged only as ``dropped``."""
    cleaner = TableCleaner(LINE_UPDATES, raw_df.schema)
    lines_df = cleaner.with_nulls(raw_df.withColumn("kept", cleaner.is_kept()))
    is_staged = col("kept")
    return lookup(
        lines_df, accounts_df.selectExpr("ct_num", "true AS has_account"), ["ct_num"]
    ).select(
        "row_no",
        "extracted_at",
        (~is_staged).alias("dropped"),
        (is_staged & isnull("dl_no")).alias("no_id"),
        (is_staged & as_time("do_date").isNull()).alias("no_date"),
        (is_staged & compute_line_value().isNull()).alias("no_value"),
        (is_staged & expr("ct_num IS NOT NULL AND has_account IS NULL")).alias(
            "unknown_account"
        ),
    )


def count_weekly_issues(flags_df: DataFrame) -> DataFrame:
    return flags_df.groupBy(expr(f"{WEEK_START_EXPR} AS week_start")).agg(
        count("*").alias("row_count"),
        *(count_if(flag).alias(f"{flag}_rows") for flag in QUALITY_FLAGS),
    )


def stream_extract_quality(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain weekly counts of lines that are dropped, lack an ID, date or value, or have an unknown account."""
    lake = Lake(spark, lake_dir)
    accounts_df = materialized(ErpSource(spark, source_dir).accounts())
    lines_df = read_raw_stream(lake, source_dir, LINE_UPDATES, files_per_batch)
    flags_table = lake.state.table("line_faults", BY_WEEK).created(
        flag_line_issues(lines_df, accounts_df).schema
    )
    metrics_table = lake.reports.table("extract_quality", BY_WEEK_START).created(
        count_weekly_issues(flags_table.read()).schema
    )

    def update_metrics(batch_df: DataFrame, _: int) -> None:
        if weeks := append_new_rows(
            batch_df, flags_table, lambda new_df: flag_line_issues(new_df, accounts_df)
        ):
            metrics_table.replace(count_weekly_issues(flags_table.read(weeks)), weeks)

    process_available(lines_df, lake, "extract_quality", update_metrics)
    return metrics_table.read()
