"""Monthly sales per customer, refreshed incrementally to avoid a full recompute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, year

from ledgerstar.functions.conversions import as_time
from ledgerstar.layouts import LINE_UPDATES, LINES, SALES_DOMAIN
from ledgerstar.plans.incremental.current import CurrentTotals
from ledgerstar.sources.erp import ErpSource, as_base_rows, compute_line_value
from ledgerstar.sources.lake import Lake, Partitioning

BY_MONTH = Partitioning("annee * 100 + mois", rebalance=True)


def compute_monthly_contributions(lines_df: DataFrame) -> DataFrame:
    dated_df = lines_df.withColumns(
        {"do_date": as_time("do_date"), "value": compute_line_value()}
    )
    return dated_df.withColumns(
        {
            "annee": year("do_date"),
            "mois": month("do_date"),
            "counts": col("do_domaine") == SALES_DOMAIN,
        }
    )


def refresh_monthly_sales(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update the stored monthly totals per customer with new and corrected lines.

    The first run initialises the totals from the base export. Only the affected month partitions
    are rewritten. Returns the stored totals.
    """
    erp = ErpSource(spark, source_dir)
    totals = CurrentTotals(
        Lake(spark, lake_dir), "monthly_sales", ["annee", "mois", "ct_num"], BY_MONTH
    )
    if not totals.table.exists():
        totals.merge(compute_monthly_contributions(as_base_rows(erp.staged(LINES))))
    totals.merge(compute_monthly_contributions(erp.staged(LINE_UPDATES)))
    return totals.table.read()
