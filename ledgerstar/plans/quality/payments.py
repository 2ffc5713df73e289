"""Reconcile the payment schedule, which is still stored as CSV files, with the document headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, when

from ledgerstar.functions.conversions import as_amount
from ledgerstar.functions.money import total
from ledgerstar.functions.text import trimmed
from ledgerstar.layouts import HEADERS
from ledgerstar.operators.csv_files import file_records, parse_files
from ledgerstar.operators.dedupe import keep_first
from ledgerstar.operators.joins import lookup
from ledgerstar.plans.raw_files.records import (
    PAYMENT_COLUMNS,
    PAYMENTS,
    select_declared_columns,
)
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.raw_files import read_raw_files
from ledgerstar.sources.scratch import materialized

# A sale and a purchase can share a document number. Payments have no domain, so the payer disambiguates.
_DOCUMENT_KEY = ["do_piece", "ct_numpayeur"]


def compute_payment_differences(
    headers_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Return the payment total, latest due date and first header's ``total_ttc`` per document number and payer.

    Each payment is counted in exactly one row. A payment with no payer is matched on document number alone,
    or reported as ``no_payer`` if several documents match. A null document number gives ``no_document``.
    """
    documents_df = materialized(keep_first(headers_df, _DOCUMENT_KEY))
    payer_lookup_df = documents_df.groupBy("do_piece").agg(
        count("*").alias("payers"), F.min("ct_numpayeur").alias("payer")
    )
    resolved_payments_df = lookup(
        payments_df, payer_lookup_df, ["do_piece"]
    ).withColumn(
        "ct_numpayeur", expr("coalesce(ct_numpayeur, IF(payers = 1, payer, NULL))")
    )
    join_key = struct(*_DOCUMENT_KEY).alias("document")
    payment_totals_df = resolved_payments_df.groupBy(
        join_key, expr("ct_numpayeur IS NULL AND payers > 1 AS is_unclear")
    ).agg(
        count("*").alias("payment_count"),
        total("dr_montant").alias("total_due"),
        F.max("dr_date").alias("last_due"),
    )
    status_expr = """CASE
        WHEN document.do_piece IS NULL THEN 'no_document'
        WHEN is_unclear THEN 'no_payer'
        WHEN row_no IS NULL THEN 'no_header'
        WHEN total_ttc IS NULL THEN 'no_total'
        WHEN total_ttc = total_due THEN 'ok'
        ELSE 'mismatch'
    END AS status"""
    return payment_totals_df.join(
        documents_df.select(join_key, "row_no", "total_ttc"), "document", "left"
    ).selectExpr(
        "document.*",
        "payment_count",
        "total_due",
        "last_due",
        "IF(is_unclear, NULL, total_ttc) AS total_ttc",
        status_expr,
    )


def reconcile_payments_with_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the payments due on each document with its total including tax.

    Payments are deduplicated by ID. All payments with a null ID are kept.
    """
    files_df = read_raw_files(spark, source_dir).filter(col("table_name") == PAYMENTS)
    records_df = select_declared_columns(
        file_records(parse_files(files_df)), PAYMENT_COLUMNS
    )
    records_df = records_df.drop("dr_libelle", "unreadable_fields")
    records_df = records_df.withColumn(
        "unnumbered", when(isnull("dr_no"), struct("file_id", "record_no"))
    )
    payments_df = keep_first(
        records_df, ["dr_no", "unnumbered"], ["file_id", "record_no"]
    )
    headers_df = (
        ErpSource(spark, source_dir)
        .staged(HEADERS, keyed_by="do_piece")
        .select(
            "row_no",
            trimmed("do_piece").alias("do_piece"),
            "ct_numpayeur",
            as_amount("fnt_totalttc").alias("total_ttc"),
        )
    )
    return compute_payment_differences(
        headers_df, payments_df.withColumn("do_piece", trimmed("do_piece"))
    )
