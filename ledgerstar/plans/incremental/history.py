"""SCD Type 2 history of account names and addresses, which a plain upsert would overwrite."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from ledgerstar.functions.conversions import as_time
from ledgerstar.layouts import ACCOUNT_UPDATES, ACCOUNTS, LINE_UPDATES, LINES
from ledgerstar.operators.dedupe import keep_first, keep_latest
from ledgerstar.operators.joins import as_of_join
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake

TRACKED_COLUMNS = (
    "ct_intitule",
    "ct_adresse",
    "ct_codepostal",
    "ct_ville",
    "ct_telephone",
)


def build_account_versions(erp: ErpSource) -> DataFrame:
    """Collapse consecutive identical account snapshots into versions, each valid from its extract until the next version."""
    accounts_df = erp.staged_with_updates(ACCOUNTS, ACCOUNT_UPDATES, keyed_by="ct_num")
    # Deduplicate to one snapshot per account and extract, so the size of each window partition below
    # is bounded by the number of extracts, however many rows an account has.
    snapshots_df = keep_first(
        accounts_df.select("ct_num", "extracted_at", "row_no", *TRACKED_COLUMNS),
        ["ct_num", "extracted_at"],
    )
    account_window = Window.partitionBy("ct_num").orderBy("extracted_at")
    tracked_values = struct(*TRACKED_COLUMNS)
    changes_df = snapshots_df.withColumn(
        "repeats", tracked_values.eqNullSafe(lag(tracked_values).over(account_window))
    ).filter("NOT repeats")
    return changes_df.select(
        "ct_num",
        row_number().over(account_window).alias("version_no"),
        *TRACKED_COLUMNS,
        col("extracted_at").alias("valid_from"),
        lead("extracted_at").over(account_window).alias("valid_to"),
    ).withColumn("is_current", col("valid_to").isNull())


def account_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write every version of each account's name and address with its validity period."""
    return Lake(spark, lake_dir).marts.write(
        "account_history", build_account_versions(ErpSource(spark, source_dir))
    )


def lines_with_account_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the latest version of each line to the account name and town as of its document date."""
    erp = ErpSource(spark, source_dir)
    lines_df = erp.staged_with_updates(LINES, LINE_UPDATES).filter("dl_no IS NOT NULL")
    dated_df = lines_df.select(
        "dl_no", "ct_num", as_time("do_date").alias("do_date"), "extracted_at", "row_no"
    )
    latest_df = keep_latest(dated_df, ["dl_no"]).drop("extracted_at", "row_no")
    versions_df = build_account_versions(erp).select(
        "ct_num", "valid_from", "version_no", "ct_intitule", "ct_ville"
    )
    return as_of_join(
        latest_df,
        versions_df,
        by="ct_num",
        time="do_date",
        since="valid_from",
        row_id="dl_no",
    )
