"""Denormalised sales table: document lines joined to their article, family and account.

The lookup tables are not deduplicated, so duplicate join keys in the ERP fan out the matching lines.
This is deliberate: the data quality checks report it, and the load deduplicates to one row per line.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from ledgerstar.functions.documents import infer_family
from ledgerstar.functions.text import trimmed
from ledgerstar.layouts import ACCOUNTS, ARTICLES, FAMILIES, LINES
from ledgerstar.operators.joins import broadcast_if_small, lookup
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake

SALES = "ventes"

SALES_INPUTS = (LINES, ARTICLES, FAMILIES, ACCOUNTS)

# Sort keys that define the table's row order, stored alongside the business columns.
SALES_ORDER = ("line_row_no", "article_row_no", "family_row_no", "account_row_no")

SALES_COLUMNS = (
    "dl_no",
    "famille_client",
    "code_client",
    "raison_sociale",
    "num_bl",
    "date_bl",
    "condition_livraison",
    "ref_cde_client",
    "code_article",
    "code_famille",
    "num_cde",
    "designation",
    "libelle_famille",
    "libelle_sous_famille",
    "qte_fact",
    "prix_unitaire",
    "tot_ht",
    "annee",
    "mois",
    "responsable_dossier",
    "representant",
    "num_facture",
    "date_facture",
    "date_demandee_client",
    "date_accusee",
    "numero_plan",
)

# Columns that reports expect but the ERP doesn't export, with their types.
_UNMAPPED_COLUMN_TYPES = {
    "condition_livraison": "string",
    "responsable_dossier": "string",
    "representant": "string",
    "num_facture": "string",
    "date_facture": "timestamp_ntz",
    "date_demandee_client": "timestamp_ntz",
    "date_accusee": "timestamp_ntz",
    "numero_plan": "string",
}


def with_families(df: DataFrame, families: DataFrame) -> DataFrame:
    """Join family labels on ``code_famille``, inferring a blank family label from the sub-family."""
    inferred_family = infer_family(trimmed("fa_intitule"))
    family_lookup = families.select(
        col("fa_codefamille").alias("code_famille"),
        col("row_no").alias("family_row_no"),
        coalesce(trimmed("fa_central"), inferred_family).alias("libelle_famille"),
        trimmed("fa_intitule").alias("libelle_sous_famille"),
        (col("fa_central").isNull() & inferred_family.isNotNull()).alias("was_filled"),
    )
    return lookup(df, family_lookup, ["code_famille"]).fillna({"was_filled": False})


def join_article_families(articles: DataFrame, families: DataFrame) -> DataFrame:
    """Join each article row to all matching family rows."""
    article_keys = articles.selectExpr(
        "row_no AS article_row_no", "ar_ref", "fa_codefamille AS code_famille"
    )
    return with_families(article_keys, families).select(
        "article_row_no",
        "family_row_no",
        "ar_ref",
        "code_famille",
        "libelle_famille",
        "libelle_sous_famille",
        "was_filled",
    )


def select_line_columns(lines: DataFrame) -> DataFrame:
    """Select the wide table columns that come directly from the typed staged lines."""
    return lines.selectExpr(
        "row_no AS line_row_no",
        "dl_no",
        "ct_num AS code_client",
        "dl_piecebl AS num_bl",
        "dl_datebl AS date_bl",
        "ac_refclient AS ref_cde_client",
        "ar_ref AS code_article",
        "do_piece AS num_cde",
        "dl_design AS designation",
        "dl_qte AS qte_fact",
        "dl_prixunitaire AS prix_unitaire",
        "dl_montantht AS tot_ht",
        "year(do_date) AS annee",
        "month(do_date) AS mois",
    )


def with_articles(df: DataFrame, articles: DataFrame, families: DataFrame) -> DataFrame:
    article_lookup = articles.selectExpr(
        "ar_ref AS code_article",
        "row_no AS article_row_no",
        "fa_codefamille AS code_famille",
    )
    return with_families(
        lookup(df, broadcast_if_small(article_lookup), ["code_article"]), families
    )


def with_customers(df: DataFrame, accounts: DataFrame) -> DataFrame:
    customer_lookup = accounts.selectExpr(
        "ct_num AS code_client",
        "row_no AS account_row_no",
        "ct_intitule AS raison_sociale",
    )
    return lookup(df, broadcast_if_small(customer_lookup), ["code_client"])


def denormalise_sales(
    lines: DataFrame, articles: DataFrame, families: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join the staged tables and return the ``SALES_COLUMNS``, ``SALES_ORDER`` and ``was_filled`` columns."""
    joined_df = with_customers(
        with_articles(select_line_columns(lines), articles, families), accounts
    )
    return joined_df.selectExpr(
        "*",
        # The ERP has no customer families; reports group customers by the article family they buy.
        "code_famille AS famille_client",
        *(
            f"CAST(NULL AS {data_type}) AS {column}"
            for column, data_type in _UNMAPPED_COLUMN_TYPES.items()
        ),
    ).selectExpr(*SALES_COLUMNS, *SALES_ORDER, "was_filled")


def read_master_data(erp: ErpSource) -> tuple[DataFrame, DataFrame]:
    """Return the staged articles and families that have a join key."""
    return erp.staged(ARTICLES, keyed_by="ar_ref"), erp.staged(
        FAMILIES, keyed_by="fa_codefamille"
    )


def build_sales_from_source(
    erp: ErpSource, lines: DataFrame | None = None
) -> DataFrame:
    """Run ``denormalise_sales`` on a source folder, optionally overriding its lines with typed ``lines``."""
    erp.open(SALES_INPUTS)
    lines = erp.typed(LINES) if lines is None else lines
    return denormalise_sales(
        lines, *read_master_data(erp), erp.staged(ACCOUNTS, keyed_by="ct_num")
    )


def with_fanout_count(lines: DataFrame, erp: ErpSource) -> DataFrame:
    """Add ``copies``, the number of wide table rows that each staged line fans out to.

    Aggregates over the wide table can use this as a weight instead of materialising the duplicates.
    """
    article_counts = (
        join_article_families(*read_master_data(erp))
        .groupBy("ar_ref")
        .agg(expr("count(*) AS _articles"))
    )
    account_counts = (
        erp.staged(ACCOUNTS, keyed_by="ct_num")
        .groupBy("ct_num")
        .agg(expr("count(*) AS _accounts"))
    )
    joined_df = lookup(
        lookup(lines, article_counts, ["ar_ref"]), account_counts, ["ct_num"]
    )
    return joined_df.selectExpr(
        *lines.columns, "coalesce(_articles, 1) * coalesce(_accounts, 1) AS copies"
    )


def write_wide_sales(sales_df: DataFrame, lake: Lake) -> DataFrame:
    observation = Observation()
    observed_df = sales_df.observe(
        observation, expr("count_if(was_filled) AS completed")
    )
    stored_df = lake.wide.write(SALES, observed_df.drop("was_filled"))
    lake.record_counts("wide.ventes", completed_families=observation.get["completed"])
    return stored_df


def wide_sales(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build and write the 26-column sales table: each line joined to its article, family and account."""
    return write_wide_sales(
        build_sales_from_source(ErpSource(spark, source_dir)), Lake(spark, lake_dir)
    ).drop(*SALES_ORDER)


def fill_missing_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return articles with their family labels, flagging families inferred from the sub-family."""
    erp = ErpSource(spark, source_dir)
    return join_article_families(
        erp.staged(ARTICLES), erp.staged(FAMILIES, keyed_by="fa_codefamille")
    )
