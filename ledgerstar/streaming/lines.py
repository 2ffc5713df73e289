"""Stage incoming document lines and incrementally maintain their current state and daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerstar.functions.conversions import as_number, as_time
from ledgerstar.layouts import LINE_UPDATES, LINES, SALES_DOMAIN
from ledgerstar.operators.cleaning import TableCleaner
from ledgerstar.operators.joins import lookup
from ledgerstar.parallel import run_concurrently
from ledgerstar.plans.incremental.current import CurrentRows, CurrentTotals
from ledgerstar.plans.incremental.redelivery import BY_WEEK, append_new_rows
from ledgerstar.sources.erp import ErpSource, as_base_rows, compute_line_value
from ledgerstar.sources.lake import Lake, Partitioning
from ledgerstar.sources.literals import create_literal_df
from ledgerstar.sources.scratch import materialized
from ledgerstar.streaming.arrivals import (
    FILES_PER_BATCH,
    read_raw_stream,
    read_staged_stream,
    process_available,
)

BY_MONTH_OF_SALE = Partitioning("trunc(sale_day, 'month')", rebalance=True)


def stream_stage_lines(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean, cast and deduplicate incoming lines, and return the staging table."""
    lake = Lake(spark, lake_dir)
    lines_df = read_raw_stream(lake, source_dir, LINE_UPDATES, files_per_batch)
    cleaner = TableCleaner(LINE_UPDATES, lines_df.schema)

    def clean_and_cast(raw_df: DataFrame) -> DataFrame:
        return cleaner.typed(cleaner.staged(raw_df))

    staging_table = lake.staging.table(LINE_UPDATES, BY_WEEK).created(
        clean_and_cast(lines_df).schema
    )
    quarantine_table = lake.quarantine.table(LINE_UPDATES, BY_WEEK).created(
        cleaner.dropped(lines_df).schema
    )

    def stage_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            spark,
            lambda: append_new_rows(
                batch_df.filter(cleaner.is_kept()), staging_table, clean_and_cast
            ),
            lambda: append_new_rows(
                batch_df.filter(~cleaner.is_kept()), quarantine_table, cleaner.dropped
            ),
        )

    process_available(lines_df, lake, "stage_lines", stage_batch)
    return staging_table.read()


def select_line_state(staged_df: DataFrame) -> DataFrame:
    """Select and cast the columns that make up each line's current state."""
    return staged_df.select(
        "dl_no",
        "extracted_at",
        "do_domaine",
        "do_piece",
        as_time("do_date").alias("do_date"),
        "ct_num",
        "ar_ref",
        "dl_piecebl",
        as_number("dl_qte").alias("dl_qte"),
        as_number("dl_montantht").alias("dl_montantht"),
        "row_no",
    )


def stream_upsert_lines(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert line updates into a table seeded from the base export. Older extracts never overwrite newer ones."""
    lake = Lake(spark, lake_dir)
    current_lines = CurrentRows(lake.marts, "current_lines")
    if not current_lines.table.exists():
        current_lines.merge(
            select_line_state(as_base_rows(ErpSource(spark, source_dir).staged(LINES)))
        )
    updates_df = select_line_state(
        read_staged_stream(lake, source_dir, LINE_UPDATES, files_per_batch)
    )
    process_available(
        updates_df,
        lake,
        "upsert_lines",
        lambda batch_df, _: current_lines.merge(batch_df),
    )
    return current_lines.table.read().drop("row_no")


def stream_daily_sales(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally aggregate daily revenue per article family, retracting the old amounts of corrected lines."""
    lake = Lake(spark, lake_dir)
    totals = CurrentTotals(
        lake, "daily_sales", ["sale_day", "code_famille"], BY_MONTH_OF_SALE
    )
    families_df = materialized(
        ErpSource(spark, source_dir).articles(code_famille=col("fa_codefamille"))
    )
    lines_df = (
        read_staged_stream(lake, source_dir, LINE_UPDATES, files_per_batch)
        .select(
            "dl_no",
            "extracted_at",
            "row_no",
            "do_domaine",
            "ar_ref",
            "do_date",
            compute_line_value().alias("value"),
        )
        .withColumn("sale_day", as_time("do_date").cast("date"))
        .withColumn(
            "counts", expr(f"do_domaine = {SALES_DOMAIN} AND sale_day IS NOT NULL")
        )
    )

    def merge_batch(batch_df: DataFrame, _: int = 0) -> None:
        totals.merge(lookup(batch_df, families_df, ["ar_ref"]))

    process_available(lines_df, lake, "daily_sales", merge_batch)
    if not totals.table.exists():
        merge_batch(create_literal_df(spark, [], lines_df.schema))
    return totals.table.read()
