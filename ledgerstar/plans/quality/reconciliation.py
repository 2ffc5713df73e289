"""Reconcile row counts and amounts across zones and between headers and lines, and detect duplicate invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, month, regexp_replace, upper, year

from ledgerstar.functions.conversions import as_amount, as_time
from ledgerstar.functions.money import TOTAL_TYPE, total
from ledgerstar.functions.text import trimmed
from ledgerstar.layouts import HEADERS, LINES, PURCHASE_DOMAIN, SALES_DOMAIN
from ledgerstar.operators.dedupe import keep_first
from ledgerstar.operators.joins import lookup
from ledgerstar.plans.wide.purchases import get_first_purchase_headers
from ledgerstar.plans.wide.sales import with_fanout_count
from ledgerstar.sources.erp import ErpSource, compute_line_value
from ledgerstar.sources.scratch import checkpoint_eagerly

ZONES = ("raw", "staged", "wide", "loaded")


def compute_zone_totals(lines_df: DataFrame, fanout_df: DataFrame) -> DataFrame:
    """Return monthly row counts and total amounts for each zone in ``ZONES``.

    ``lines_df`` contains all raw lines with ``annee``, ``mois``, ``value`` and ``is_staged``. ``fanout_df``
    contains the same lines plus ``copies``, their fan-out count in the wide table.
    """
    pre_load_df = fanout_df.selectExpr(
        "annee",
        "mois",
        "value",
        "1L AS raw",
        "bigint(is_staged) AS staged",
        "bigint(is_staged) * copies AS wide",
        "0L AS loaded",
    )
    keyed_df = lines_df.filter("is_staged AND dl_no IS NOT NULL").select(
        "dl_no", "row_no", "annee", "mois", "value"
    )
    loaded_df = keep_first(keyed_df, ["dl_no"]).selectExpr(
        "annee",
        "mois",
        "value",
        "0L AS raw",
        "0L AS staged",
        "0L AS wide",
        "1L AS loaded",
    )
    measures = [
        measure
        for zone in ZONES
        for measure in (
            F.sum(zone).alias(f"{zone}_rows"),
            total(expr(f"value * {zone}")).alias(f"{zone}_total"),
        )
    ]
    return pre_load_df.unionByName(loaded_df).groupBy("annee", "mois").agg(*measures)


def reconcile_zone_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile monthly line counts and amounts from raw to loaded to show where rows are dropped or duplicated."""
    erp = ErpSource(spark, source_dir)
    cleaner = erp.cleaner(LINES)
    flagged_df = cleaner.with_nulls(
        erp.raw(LINES).withColumn("is_staged", cleaner.is_kept())
    )
    typed_df = flagged_df.withColumns(
        {"do_date": as_time("do_date"), "value": compute_line_value()}
    )
    lines_df = typed_df.withColumns(
        {"annee": year("do_date"), "mois": month("do_date")}
    )
    return compute_zone_totals(lines_df, with_fanout_count(lines_df, erp))


def compute_header_differences(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compare ``header_total`` with the sum of the lines' ``value`` for each document in either input."""
    document_key = ["do_domaine", "do_piece"]
    line_totals_df = lines_df.groupBy(*document_key).agg(
        count("*").alias("line_count"), total("value").alias("line_total")
    )
    joined_df = (
        keep_first(headers_df, document_key)
        .join(line_totals_df, document_key, "full")
        .fillna(0, ["line_count", "line_total"])
    )
    return joined_df.selectExpr(
        *document_key,
        "header_total",
        "line_count",
        "line_total",
        f"CAST(header_total - line_total AS {TOTAL_TYPE}) AS difference",
        """CASE
            WHEN row_no IS NULL THEN 'no_header'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN header_total IS NULL THEN 'no_total'
            WHEN header_total = line_total THEN 'ok'
            ELSE 'mismatch'
        END AS status""",
    )


def reconcile_headers_with_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each document's header total with the sum of its lines, and flag missing headers or lines."""
    erp = ErpSource(spark, source_dir)
    headers_df = (
        erp.staged(HEADERS, keyed_by="do_piece")
        .filter(col("do_domaine").isin(SALES_DOMAIN, PURCHASE_DOMAIN))
        .select(
            "row_no",
            "do_domaine",
            trimmed("do_piece").alias("do_piece"),
            as_amount("fnt_totalht").alias("header_total"),
        )
    )
    lines_df = erp.lines(
        do_piece=trimmed("do_piece"), value=compute_line_value()
    ).filter("do_piece IS NOT NULL")
    return compute_header_differences(headers_df, lines_df)


def find_duplicate_invoices(documents_df: DataFrame) -> DataFrame:
    """Return documents that repeat an earlier one's payer, ``invoice_ref`` and total, paired with the original."""
    invoice_key = ["ct_numpayeur", "invoice_ref", "total_ttc"]
    keyed_df = checkpoint_eagerly(
        documents_df.dropna(subset=invoice_key).filter("invoice_ref != ''")
    )
    earliest_expr = "min_by(struct(bon_de_commande, do_date), struct(do_date IS NULL, do_date, row_no)) AS original"
    originals_df = (
        keyed_df.groupBy(*invoice_key)
        .agg(expr(earliest_expr), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates_df = lookup(keyed_df, originals_df, invoice_key, "inner").filter(
        "bon_de_commande != original.bon_de_commande"
    )
    return duplicates_df.selectExpr(
        "bon_de_commande",
        "original.bon_de_commande AS original_piece",
        *invoice_key,
        "datediff(do_date, original.do_date) AS days_after",
    )


def duplicate_supplier_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find supplier invoices entered more than once under different document numbers.

    Supplier invoice numbers are compared ignoring case, whitespace and punctuation.
    """
    documents_df = get_first_purchase_headers(
        ErpSource(spark, source_dir),
        "ct_numpayeur",
        upper(regexp_replace("do_ref", "[^A-Za-z0-9]+", "")).alias("invoice_ref"),
        as_amount("fnt_totalttc").alias("total_ttc"),
        as_time("do_date").alias("do_date"),
    )
    return find_duplicate_invoices(documents_df)
