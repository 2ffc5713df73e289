"""Resolve each account's ultimate payer and detect duplicate accounts for the same company."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, min_by, regexp_replace, trim, upper, when

from ledgerstar.functions.text import extract_digits
from ledgerstar.operators.graphs import resolve_chains, with_components
from ledgerstar.operators.joins import lookup
from ledgerstar.operators.similarity import find_similar_pairs
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.scratch import checkpoint_eagerly

# The lengths of a French company's tax id (SIRET) and of a national phone number.
TAX_ID_DIGITS = 14
PHONE_DIGITS = 10


def resolve_final_payers(accounts: DataFrame) -> DataFrame:
    """Return the final payer in each account's payer chain, with status ``resolved``, ``dangling`` or ``loop``."""
    payers = lookup(
        accounts,
        accounts.selectExpr("ct_num AS ct_numpayeur", "true AS is_known"),
        ["ct_numpayeur"],
    )
    terminal_status_expr = """CASE
        WHEN ct_numpayeur IS NULL OR ct_numpayeur = ct_num THEN 'resolved'
        WHEN is_known IS NULL THEN 'dangling'
    END AS ending"""
    edges = payers.selectExpr("*", terminal_status_expr).selectExpr(
        "ct_num AS node",
        "IF(ending IS NULL, ct_numpayeur, ct_num) AS ahead",
        "bigint(ending IS NULL) AS hops",
        "ending",
    )
    return resolve_chains(edges).selectExpr(
        "node AS ct_num",
        "ahead AS ultimate_payer",
        "int(hops) AS hops",
        "coalesce(ending, 'loop') AS status",
    )


def ultimate_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traverse each account's payer chain to its ultimate payer, and flag cycles."""
    return resolve_final_payers(ErpSource(spark, source_dir).accounts("ct_numpayeur"))


def clean_identifier(column: str, length: int) -> Column:
    """Return the identifier's digits, or null if their count is not ``length`` or they are an all-zero placeholder."""
    return when(
        extract_digits(column).rlike(f"^(?!0+$)[0-9]{{{length}}}$"),
        extract_digits(column),
    )


def group_linked_accounts(accounts: DataFrame) -> DataFrame:
    """Group accounts that share a ``tax_id`` or a ``phone``, directly or transitively."""
    components_df = checkpoint_eagerly(
        with_components(checkpoint_eagerly(accounts), "row_no", ["tax_id", "phone"])
    )
    groups = components_df.groupBy("component").agg(
        min_by("ct_num", "row_no").alias("group_code"), count("*").alias("group_size")
    )
    return lookup(components_df, groups, ["component"]).select(
        "ct_num", "group_code", "group_size"
    )


def duplicate_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group duplicate accounts by tax id or phone number, labelling each group with its first account's code."""
    accounts = ErpSource(spark, source_dir).accounts(
        "row_no",
        tax_id=clean_identifier("ct_siret", TAX_ID_DIGITS),
        phone=clean_identifier("ct_telephone", PHONE_DIGITS),
    )
    return group_linked_accounts(accounts)


def normalise_name(column: str) -> Column:
    """Uppercase the name, collapse non-alphanumeric runs to single spaces and trim. Accents are preserved."""
    return trim(regexp_replace(upper(column), r"[^\p{L}\p{Nd}]+", " "))


def similar_account_names(
    spark: SparkSession, source_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Fuzzy-match account names to find candidate pairs for merging."""
    accounts = ErpSource(spark, source_dir).accounts(
        "row_no", text=normalise_name("ct_intitule")
    )
    pairs = find_similar_pairs(
        accounts.withColumnRenamed("ct_num", "member"), threshold
    )
    return pairs.withColumnsRenamed({"member_a": "ct_num_a", "member_b": "ct_num_b"})
