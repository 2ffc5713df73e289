"""Supply reports: supplier spend, delivery lead times and on-time in-full (OTIF) performance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, struct, when, year

from ledgerstar.functions.conversions import as_amount, as_time
from ledgerstar.functions.documents import SENTINEL_YEAR, lead_time_days
from ledgerstar.functions.money import safe_divide, total
from ledgerstar.functions.text import trimmed
from ledgerstar.layouts import HEADERS
from ledgerstar.operators.dedupe import keep_first
from ledgerstar.operators.joins import lookup
from ledgerstar.operators.quantiles import exact_percentiles
from ledgerstar.plans.wide.purchases import get_first_purchase_headers
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.scratch import checkpoint_eagerly

# The do_type codes for deliveries and invoices: sales first, then purchases.
DELIVERY_DOCUMENT_TYPES = (3, 6, 7, 13, 16, 17)


def compute_quarterly_spend(documents: DataFrame) -> DataFrame:
    """Compute document count, totals, share of quarterly spend and most used shipping mode per payer and quarter."""
    quarter = struct(
        year("do_date").alias("annee"), F.quarter("do_date").alias("trimestre")
    ).alias("quarter")
    by_shipping_mode = documents.groupBy("ct_numpayeur", quarter, "int_expedit").agg(
        count("*").alias("documents"),
        F.sum("total_ht").alias("total_ht"),
        F.sum("total_ttc").alias("total_ttc"),
    )
    spend = checkpoint_eagerly(
        by_shipping_mode.groupBy("ct_numpayeur", "quarter").agg(
            F.sum("documents").alias("document_count"),
            total("total_ht").alias("total_ht"),
            total("total_ttc").alias("total_ttc"),
            expr(
                "min_by(int_expedit, struct(int_expedit IS NULL, -documents, int_expedit)) AS main_mode"
            ),
        )
    )
    # Years have four digits, so there are fewer than 40,000 quarters to broadcast.
    quarter_totals = broadcast(
        spend.groupBy("quarter").agg(F.sum("total_ht").alias("quarter_total"))
    )
    share = safe_divide(col("total_ht"), col("quarter_total")).alias("quarter_share")
    return spend.join(quarter_totals, "quarter").select(
        "ct_numpayeur",
        "quarter.*",
        "document_count",
        "total_ht",
        "total_ttc",
        share,
        "main_mode",
    )


def supplier_spend_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report spend per supplier and quarter, with the supplier's share and most used shipping mode."""
    documents = get_first_purchase_headers(
        ErpSource(spark, source_dir),
        "ct_numpayeur",
        "int_expedit",
        as_time("do_date").alias("do_date"),
        as_amount("fnt_totalhtnet").alias("total_ht"),
        as_amount("fnt_totalttc").alias("total_ttc"),
    )
    return compute_quarterly_spend(documents)


def compute_lead_time_percentiles(lines: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum lead time in days per domain and account."""
    lead_times = lines.withColumn(
        "days", lead_time_days("ordered", "delivered")
    ).filter("ct_num IS NOT NULL AND days >= 0")
    percentiles = {"median_days": 50, "p90_days": 90, "max_days": 100}
    # Lead times are whole days, so cardinality is low even for the largest account.
    stats = exact_percentiles(
        lead_times, ["do_domaine", "ct_num"], "days", percentiles, few_values=True
    )
    return stats.withColumnRenamed("row_count", "line_count")


def delivery_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the exact median and 90th percentile of days from order to delivery for each account."""
    lines = ErpSource(spark, source_dir).lines(
        "ct_num", ordered=as_time("dl_datebc"), delivered=as_time("dl_datebl")
    )
    return compute_lead_time_percentiles(lines)


def _nullify_placeholder_date(column: str) -> Column:
    parsed_date = as_time(column).cast("date")
    return when(year(parsed_date) > SENTINEL_YEAR, parsed_date)


def deliveries_on_time_in_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the lines delivered on time and in full (OTIF) per account and year.

    A line is rated only if its planned and actual delivery dates and its ordered and delivered
    quantities are all known.
    """
    erp = ErpSource(spark, source_dir)
    join_keys = ["do_domaine", "do_piece"]
    headers = erp.staged(HEADERS, keyed_by="do_piece").select(
        "row_no",
        "do_domaine",
        trimmed("do_piece").alias("do_piece"),
        _nullify_placeholder_date("do_datelivr").alias("planned"),
    )
    lines = erp.lines(
        "do_type",
        "ct_num",
        do_piece=trimmed("do_piece"),
        delivered=_nullify_placeholder_date("dl_datebl"),
        in_full=as_amount("dl_qte") >= as_amount("dl_qtebc"),
    ).filter(col("do_type").isin(*DELIVERY_DOCUMENT_TYPES))
    flagged = lookup(lines, keep_first(headers, join_keys), join_keys).withColumn(
        "on_time", expr("delivered <= planned")
    )
    counts = flagged.groupBy(
        "do_domaine", "ct_num", year("delivered").alias("annee")
    ).agg(
        expr("count(*) AS line_count"),
        expr("count(on_time, in_full) AS rated_lines"),
        expr("count_if(on_time AND in_full IS NOT NULL) AS on_time_lines"),
        expr("count_if(in_full AND on_time IS NOT NULL) AS in_full_lines"),
        expr("count_if(on_time AND in_full) AS perfect_lines"),
    )
    return counts.withColumn(
        "perfect_share", safe_divide(col("perfect_lines"), col("rated_lines"))
    )
