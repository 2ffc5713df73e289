"""Report issues that dimension builds hide: values dropped by deduplication and facts with no dimension member."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from ledgerstar.functions.money import (
    double_to_amount,
    zero_if_null,
    safe_divide,
    total,
)
from ledgerstar.layouts import ACCOUNTS, ARTICLES, LINES
from ledgerstar.operators.columns import union_all
from ledgerstar.plans.wide.purchases import build_purchases_from_source
from ledgerstar.plans.wide.sales import with_fanout_count
from ledgerstar.sources.erp import ErpSource

# (table, key, attribute): dimension attributes taken from the first row for each key.
FIRST_ROW_ATTRIBUTES = (
    (LINES, "ar_ref", "dl_design"),
    (ARTICLES, "ar_ref", "fa_codefamille"),
    (ACCOUNTS, "ct_num", "ct_intitule"),
    (ACCOUNTS, "ct_numpayeur", "ct_intitule"),
)

# For each fact table: foreign key -> natural key column used for the dimension lookup.
SALES_KEYS = {
    "dim_client_id": "ct_num",
    "dim_article_id": "ar_ref",
    "dim_temps_id": "dl_datebl",
}
PURCHASE_KEYS = {
    "date_id": "date_achat",
    "fournisseur_id": "code_fournisseur",
    "article_id": "code_article",
    "mode_id": "mode_expedition",
}


def find_conflicting_values(df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return keys with multiple distinct non-null ``attribute`` values, including the first and most frequent."""
    value_counts_df = df.groupBy(
        col(key).alias("key_value"), col(attribute).alias("variant")
    ).agg(count("*").alias("occurrences"), F.min("row_no").alias("first_row_no"))
    key_stats_df = value_counts_df.groupBy("key_value").agg(
        lit(attribute).alias("attribute"),
        expr("sum(occurrences) AS row_count"),
        expr("count(variant) AS variant_count"),
        expr("min_by(variant, first_row_no) AS first_value"),
        expr(
            "min_by(variant, struct(variant IS NULL, -occurrences, first_row_no)) AS commonest_value"
        ),
    )
    return key_stats_df.filter("variant_count > 1").select(
        lit(key).alias("key_column"), "*"
    )


def dimension_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report keys with conflicting attribute values that keep-first deduplication would silently resolve."""
    erp = ErpSource(spark, source_dir)

    def find_table_conflicts(table: str, key: str, attribute: str) -> DataFrame:
        conflicts_df = find_conflicting_values(
            erp.staged(table, keyed_by=key), key, attribute
        )
        return conflicts_df.select(lit(table).alias("table_name"), "*")

    return union_all(
        find_table_conflicts(*attribute_spec) for attribute_spec in FIRST_ROW_ATTRIBUTES
    )


def compute_unknown_member_shares(
    df: DataFrame, fact_table: str, key_mapping: Mapping[str, str]
) -> DataFrame:
    """Return the count, share and total amount of facts mapped to the unknown member, per foreign key.

    Each row of ``df`` represents ``copies`` facts with amount ``value``. A fact maps to the unknown member
    if and only if its natural key is null, so the dimensions do not need to be built.
    """
    measures = [
        struct(
            lit(fact_table).alias("fact_table"),
            lit(foreign_key).alias("key_column"),
            expr("coalesce(sum(copies), 0) AS fact_rows"),
            expr(
                f"coalesce(sum(IF({natural_key} IS NULL, copies, 0)), 0) AS unknown_rows"
            ),
            total(expr(f"IF({natural_key} IS NULL, value * copies, NULL)")).alias(
                "unknown_total"
            ),
        )
        for foreign_key, natural_key in key_mapping.items()
    ]
    counts_df = df.agg(array(*measures).alias("keys")).select(inline("keys"))
    return counts_df.withColumn(
        "unknown_share",
        zero_if_null(safe_divide(col("unknown_rows"), col("fact_rows"))),
    )


def unknown_member_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the fact count and total amount mapped to the unknown member of each dimension."""
    erp = ErpSource(spark, source_dir)
    sales_df = with_fanout_count(erp.typed(LINES), erp).withColumn(
        "value", double_to_amount("dl_montantht")
    )
    purchases_df = build_purchases_from_source(erp).withColumns(
        {"copies": lit(1), "value": double_to_amount("total_ht")}
    )
    return union_all(
        [
            compute_unknown_member_shares(sales_df, "fact_ventes", SALES_KEYS),
            compute_unknown_member_shares(purchases_df, "fact_achats", PURCHASE_KEYS),
        ]
    )
