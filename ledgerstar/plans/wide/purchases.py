"""The wide purchases table: one row per purchase document, with its supplier and its first line.

Totals come from the header; quantity and article describe only the document's first line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerstar.functions.documents import is_purchase_category
from ledgerstar.functions.text import trimmed
from ledgerstar.layouts import ACCOUNTS, ARTICLES, FAMILIES, HEADERS, LINES
from ledgerstar.operators.dedupe import keep_first
from ledgerstar.operators.joins import lookup
from ledgerstar.plans.wide.sales import read_master_data
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake

PURCHASES = "achats"

PURCHASES_INPUTS = (HEADERS, LINES, ARTICLES, FAMILIES, ACCOUNTS)

# Sort key that defines the table's row order, stored alongside the business columns.
PURCHASES_ORDER = ("header_row_no",)

PURCHASES_COLUMNS = (
    "do_ref",
    "code_fournisseur",
    "date_achat",
    "bon_de_commande",
    "qte_fact",
    "total_tva",
    "total_ht",
    "total_ttc",
    "net_a_payer",
    "mode_expedition",
    "raison_sociale",
    "contact",
    "adresse",
    "complement",
    "code_postal",
    "ville",
    "telephone",
    "fax",
    "code_article",
    "designation",
    "code_famille",
    "libelle_famille",
    "libelle_sous_famille",
    "annee",
    "mois",
)


def normalise_document_number() -> Column:
    """Trim the document number, the join key between headers and lines, because the ERP pads it inconsistently."""
    return trimmed("do_piece").alias("bon_de_commande")


def filter_purchase_headers(headers: DataFrame) -> DataFrame:
    """Filter staged headers to those booked as purchases and add ``bon_de_commande``."""
    return headers.filter(is_purchase_category("int_catcompta")).withColumn(
        "bon_de_commande", normalise_document_number()
    )


def get_first_purchase_headers(erp: ErpSource, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from the first purchase header per document number. Source numbers and dates are strings."""
    headers = filter_purchase_headers(erp.staged(HEADERS, keyed_by="do_piece"))
    return keep_first(
        headers.select("bon_de_commande", "row_no", *columns), ["bon_de_commande"]
    )


def select_header_columns(headers: DataFrame) -> DataFrame:
    """Select the wide table's header columns from the first typed purchase header per document number.

    Null document numbers are treated as a single key.
    """
    documents = filter_purchase_headers(headers).selectExpr(
        "row_no AS header_row_no",
        "do_ref",
        "ct_numpayeur AS code_fournisseur",
        "do_date AS date_achat",
        "bon_de_commande",
        "fnt_montanttotaltaxes AS total_tva",
        "fnt_totalhtnet AS total_ht",
        "fnt_totalttc AS total_ttc",
        "fnt_netapayer AS net_a_payer",
        "int_expedit AS mode_expedition",
    )
    deduplicated = keep_first(documents, ["bon_de_commande"], PURCHASES_ORDER)
    return deduplicated.selectExpr(
        "*", "year(date_achat) AS annee", "month(date_achat) AS mois"
    )


def with_suppliers(documents: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the supplier's name and address from the first account whose payer matches the document's payer."""
    suppliers = accounts.selectExpr(
        "row_no",
        "ct_numpayeur AS code_fournisseur",
        "ct_intitule AS raison_sociale",
        "ct_contact AS contact",
        "ct_adresse AS adresse",
        "ct_complement AS complement",
        "ct_codepostal AS code_postal",
        "ct_ville AS ville",
        "ct_telephone AS telephone",
        "ct_telecopie AS fax",
    )
    return lookup(
        documents,
        keep_first(suppliers, ["code_fournisseur"]).drop("row_no"),
        ["code_fournisseur"],
    )


def with_first_lines(
    documents: DataFrame,
    lines: DataFrame,
    articles: DataFrame,
    families: DataFrame,
    line_order: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Add the quantity, article and family from each document's first line, ordered by ``line_order``."""
    line_details = lines.select(
        *line_order,
        normalise_document_number(),
        col("dl_qte").alias("qte_fact"),
        col("ar_ref").alias("code_article"),
        col("dl_design").alias("designation"),
    )
    first_lines = keep_first(line_details, ["bon_de_commande"], line_order).drop(
        *line_order
    )
    article_codes = articles.selectExpr(
        "row_no", "ar_ref AS code_article", "fa_codefamille AS code_famille"
    )
    family_labels = families.selectExpr(
        "row_no",
        "fa_codefamille AS code_famille",
        "fa_central AS libelle_famille",
        "fa_intitule AS libelle_sous_famille",
    )
    article_families = lookup(
        keep_first(article_codes, ["code_article"]).drop("row_no"),
        keep_first(family_labels, ["code_famille"]).drop("row_no"),
        ["code_famille"],
    )
    return lookup(
        lookup(documents, first_lines, ["bon_de_commande"]),
        article_families,
        ["code_article"],
    )


def denormalise_purchases(
    headers: DataFrame,
    lines: DataFrame,
    articles: DataFrame,
    families: DataFrame,
    accounts: DataFrame,
    line_order: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Join the staged tables and select ``PURCHASES_COLUMNS`` and ``PURCHASES_ORDER``."""
    documents = with_first_lines(
        select_header_columns(headers), lines, articles, families, line_order
    )
    return with_suppliers(documents, accounts).selectExpr(
        *PURCHASES_COLUMNS, *PURCHASES_ORDER
    )


def read_categorised_headers(erp: ErpSource) -> DataFrame:
    """Read the typed staged headers that have an accounting category, since only these can be purchases."""
    return erp.typed(HEADERS, keyed_by="int_catcompta")


def read_accounts_with_payer(erp: ErpSource) -> DataFrame:
    """Read the staged accounts that have a payer, since only these can be joined to a document."""
    return erp.staged(ACCOUNTS, keyed_by="ct_numpayeur")


def build_purchases_from_source(erp: ErpSource) -> DataFrame:
    """Run ``denormalise_purchases`` on tables read directly from a source folder."""
    erp.open(PURCHASES_INPUTS)
    return denormalise_purchases(
        read_categorised_headers(erp),
        erp.typed(LINES),
        *read_master_data(erp),
        read_accounts_with_payer(erp),
    )


def wide_purchases(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build and write the 25-column purchases table: one row per document, with its supplier and first line."""
    return (
        Lake(spark, lake_dir)
        .wide.write(
            PURCHASES, build_purchases_from_source(ErpSource(spark, source_dir))
        )
        .drop(*PURCHASES_ORDER)
    )
