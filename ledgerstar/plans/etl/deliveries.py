"""Incrementally load extract batches into an existing warehouse. Batches may arrive out of order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ledgerstar.errors import StageError
from ledgerstar.functions.money import double_to_amount, total
from ledgerstar.layouts import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    ARTICLES,
    FAMILIES,
    HEADER_UPDATES,
    LINE_UPDATES,
    LINES,
)
from ledgerstar.operators.columns import union_all
from ledgerstar.operators.dedupe import keep_latest
from ledgerstar.operators.dimensions import UNKNOWN_ID
from ledgerstar.operators.joins import lookup
from ledgerstar.parallel import run_concurrently, map_collecting_errors
from ledgerstar.plans.etl.run import EtlRun
from ledgerstar.plans.incremental.current import CurrentRows
from ledgerstar.plans.incremental.facts import (
    REPORT,
    build_purchases_increment,
    report_increment,
    build_sales_increment,
)
from ledgerstar.plans.incremental.redelivery import BY_WEEK, append_new_rows
from ledgerstar.plans.staging.tables import stage_table
from ledgerstar.plans.warehouse.store import LakeWarehouse
from ledgerstar.plans.warehouse.targets import (
    BASE_LOAD,
    CUSTOMERS,
    DELIVERY_DATES,
    PURCHASE_DATES,
    PURCHASE_FACTS,
    SALES_FACTS,
    SUPPLIERS,
)
from ledgerstar.sources.erp import as_base_rows
from ledgerstar.sources.exports import ExportFolder, TableSource, read_raw
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.scratch import materialized

EXTRACT_TABLES = (LINE_UPDATES, HEADER_UPDATES, ACCOUNT_UPDATES)

# The [start, end) extraction time range of each batch. The March-April batch arrives late.
DELIVERY_PERIODS = (
    (None, "2025-03-01"),
    ("2025-05-01", None),
    ("2025-03-01", "2025-05-01"),
)


@dataclass(frozen=True)
class PeriodSource:
    """A source's extract tables, filtered to ``start <= extracted_at < end``."""

    source: TableSource
    start: str | None
    end: str | None

    def names(self) -> list[str]:
        return list(EXTRACT_TABLES)

    def read(self, name: str) -> DataFrame:
        df = read_raw(self.source, name)
        if self.start:
            df = df.filter(col("extracted_at") >= lit(self.start).cast("timestamp_ntz"))
        if self.end:
            df = df.filter(col("extracted_at") < lit(self.end).cast("timestamp_ntz"))
        return df


def _update_customer_names(
    lake: Lake, lines: DataFrame, account_updates: DataFrame
) -> None:
    """Update each customer in the batch with the name from its latest account record across all batches."""
    name_columns = ["ct_num", "extracted_at", "row_no", "ct_intitule"]
    name_state = CurrentRows(lake.state, "account_names", "ct_num", partitioning=None)
    name_state.merge(account_updates.select(*name_columns))
    affected_codes = (
        lines.select("ct_num").union(account_updates.select("ct_num")).distinct()
    )
    accounts = (
        as_base_rows(lake.staging.read(ACCOUNTS))
        .select(*name_columns)
        .unionByName(name_state.table.read())
    )
    latest_names = keep_latest(
        lookup(accounts, affected_codes, ["ct_num"], "left_semi"), ["ct_num"]
    )

    warehouse = LakeWarehouse(lake)
    customers = warehouse.read(CUSTOMERS)
    renamed_customers = materialized(
        customers.join(latest_names, expr("code_client = ct_num"))
        .filter(f"dim_client_id != {UNKNOWN_ID} AND NOT raison_sociale <=> ct_intitule")
        .withColumn("raison_sociale", col("ct_intitule"))
        .select(*customers.columns)
    )
    if not renamed_customers.isEmpty():
        warehouse.amend(CUSTOMERS, renamed_customers)


def _get_next_load_no(lake: Lake) -> int:
    """Return the next load number. The report is written last, so retrying a failed run reuses its number."""
    report = lake.reports.table(REPORT)
    return 1 + (
        report.read().agg(F.max("load_no")).first()[0] if report.exists() else BASE_LOAD
    )


def load_delivery(
    lake: Lake, batch: TableSource, load_no: int | None = None
) -> DataFrame:
    """Apply the three extract tables in ``batch`` to a lake populated by a full run, and return the load report.

    Articles, accounts and earlier lines are read from the lake. Dimension rows are written before the
    facts that reference them and every step is idempotent, so a failed run can safely be retried.
    """
    spark = lake.spark
    staging = lake.side_lake("increment").staging
    master_data = [lake.staging.read(name) for name in (ARTICLES, FAMILIES, ACCOUNTS)]
    load_no = load_no or _get_next_load_no(lake)
    _, errors = map_collecting_errors(
        spark, lambda name: stage_table(batch, name, staging), EXTRACT_TABLES
    )
    if errors:
        raise StageError({f"staging.{name}": error for name, error in errors.items()})
    lines, headers, accounts = map(staging.read, EXTRACT_TABLES)

    def load_sales() -> dict:
        outcomes = build_sales_increment(lake, lines, *master_data).load(load_no)
        _update_customer_names(lake, lines, accounts)
        return outcomes

    def load_purchases() -> dict:
        line_updates_table = lake.staging.table(LINE_UPDATES, BY_WEEK).created(
            lines.schema
        )
        append_new_rows(lines, line_updates_table)
        all_lines = lake.staging.read(LINES).unionByName(
            line_updates_table.read(), allowMissingColumns=True
        )
        return build_purchases_increment(lake, headers, all_lines, *master_data).load(
            load_no
        )

    sales_outcomes, purchase_outcomes = run_concurrently(
        spark, load_sales, load_purchases
    )
    return report_increment(lake, load_no, sales_outcomes | purchase_outcomes)


def compute_totals_by_load(warehouse: LakeWarehouse) -> DataFrame:
    """Count and sum the stored facts by schema, the load that supplied their source row, account and month."""
    fact_specs = (
        (SALES_FACTS, CUSTOMERS, DELIVERY_DATES, col("raison_sociale"), "montant_ht"),
        (
            PURCHASE_FACTS,
            SUPPLIERS,
            PURCHASE_DATES,
            lit(None).cast("string"),
            "total_ht",
        ),
    )
    return union_all(
        warehouse.read_facts(
            facts, account_dim, date_dim, attributes=("raison_sociale", "annee", "mois")
        )
        .withColumns(
            {
                "schema_name": lit(facts.schema),
                "account_code": col(*account_dim.key),
                "customer_name": name_expr,
            }
        )
        .groupBy(
            "schema_name", "load_no", "account_code", "annee", "mois", "customer_name"
        )
        .agg(
            count("*").alias("fact_rows"),
            total(double_to_amount(amount_column)).alias("total_ht"),
        )
        for facts, account_dim, date_dim, name_expr, amount_column in fact_specs
    )


def etl_incremental_run(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    periods: Sequence[tuple[str | None, str | None]] = DELIVERY_PERIODS,
) -> DataFrame:
    """Load the base export, then one extract batch per period, and return control totals per load."""
    source = ExportFolder(spark, source_dir)
    lake = Lake(spark, lake_dir)
    EtlRun(lake).run(source)
    for start, end in periods:
        load_delivery(lake, PeriodSource(source, start, end))
    return compute_totals_by_load(LakeWarehouse(lake))
