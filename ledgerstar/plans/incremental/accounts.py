"""Apply account extracts, which contain only name and address, to the stored account data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from ledgerstar.functions.money import total
from ledgerstar.layouts import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    METADATA_COLUMNS,
    LINE_UPDATES,
    LINES,
)
from ledgerstar.operators.columns import data_columns
from ledgerstar.operators.dedupe import keep_latest, recency_key
from ledgerstar.operators.dimensions import UNKNOWN_CODE
from ledgerstar.operators.merge import upsert
from ledgerstar.plans.stars.sales import sales_dim_customer
from ledgerstar.plans.warehouse.load import Loader
from ledgerstar.plans.warehouse.store import LakeWarehouse
from ledgerstar.plans.warehouse.targets import CUSTOMERS
from ledgerstar.sources.erp import ErpSource, compute_line_value
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.scratch import materialized


def upsert_accounts_some_columns(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert each account's latest update into the accounts table, preserving columns absent from the extract.

    Returns the stored table; ``outcome`` indicates whether each row was inserted, updated or kept.
    """
    erp = ErpSource(spark, source_dir)
    table = Lake(spark, lake_dir).marts.table("accounts")
    if not table.exists():
        table.replace(
            erp.accounts(
                *(
                    column
                    for column in data_columns(erp.raw(ACCOUNTS))
                    if column != "ct_num"
                )
            )
        )
    latest_updates = keep_latest(
        erp.staged(ACCOUNT_UPDATES, keyed_by="ct_num"), ["ct_num"]
    ).drop(*METADATA_COLUMNS)
    return table.replace(
        upsert(
            table.read(), materialized(latest_updates), ["ct_num"], outcome="outcome"
        )
    )


def build_customer_updates(
    existing_df: DataFrame, line_updates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return existing customers and those in ``line_updates``, each with its latest account name.

    ``dim_client_id`` only orders new customers by their first line; the loader assigns the surrogate keys.
    """
    incoming_codes = line_updates.selectExpr("ct_num", "row_no AS dim_client_id")
    all_codes = incoming_codes.unionByName(
        existing_df.selectExpr("code_client AS ct_num", "dim_client_id")
    )
    customers = (
        all_codes.filter(col("ct_num") != UNKNOWN_CODE)
        .groupBy("ct_num")
        .agg(F.min("dim_client_id").alias("dim_client_id"))
    )
    latest_names = accounts.groupBy("ct_num").agg(
        max_by("ct_intitule", recency_key()).alias("raison_sociale")
    )
    return customers.join(latest_names, "ct_num", "left").withColumnRenamed(
        "ct_num", "code_client"
    )


def upsert_customer_dimension(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert new customers and name changes from the extracts, preserving existing surrogate keys.

    Returns the stored customer dimension; ``is_new`` flags the rows inserted by this run.
    """
    erp = ErpSource(spark, source_dir)
    lake = Lake(spark, lake_dir)
    warehouse = LakeWarehouse(lake)
    loader = Loader(lake)
    if not warehouse.holds(CUSTOMERS):
        loader.load_rows(CUSTOMERS, sales_dim_customer(spark, source_dir))
    existing_df = warehouse.read(CUSTOMERS)
    accounts = erp.staged_with_updates(ACCOUNTS, ACCOUNT_UPDATES, keyed_by="ct_num")
    loader.load_rows(
        CUSTOMERS,
        materialized(
            build_customer_updates(existing_df, erp.staged(LINE_UPDATES), accounts)
        ),
    )
    is_new = col("dim_client_id") > existing_df.select(F.max("dim_client_id")).scalar()
    return warehouse.read(CUSTOMERS).select(
        "dim_client_id", "code_client", "raison_sociale", is_new.alias("is_new")
    )


def find_late_arriving_accounts(
    lines: DataFrame, accounts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return account codes in ``lines`` but not in ``accounts``, and whether they later arrived in ``updates``."""
    line_totals = lines.groupBy("ct_num").agg(
        count("*").alias("line_count"), total(compute_line_value()).alias("total_ht")
    )
    arrivals = updates.groupBy("ct_num").agg(
        F.min("extracted_at").alias("arrived_at"),
        max_by("ct_intitule", recency_key()).alias("raison_sociale"),
    )
    return (
        line_totals.join(accounts, "ct_num", "left_anti")
        .join(arrivals, "ct_num", "left")
        .selectExpr(
            *line_totals.columns,
            "IF(arrived_at IS NULL, 'still_missing', 'arrived') AS status",
            "arrived_at",
            "raison_sociale"
        )
    )


def late_arriving_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List account codes referenced by lines before the account was exported, with the total amount affected."""
    erp = ErpSource(spark, source_dir)
    lines = erp.staged(LINES, keyed_by="ct_num")
    updates = erp.staged(ACCOUNT_UPDATES, keyed_by="ct_num")
    return find_late_arriving_accounts(lines, erp.accounts(), updates)
