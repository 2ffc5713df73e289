"""Incremental loads of the sales and purchase fact tables.

Extracts go through the same wide table and star schema transformations as the base export, in a
separate side lake. New dimension members are inserted first, then the facts are mapped to the stored
surrogate keys. Existing members are never updated, and each load writes only its incoming rows.
"""

from collections.abc import Mapping
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ledgerstar.layouts import ACCOUNTS, HEADER_UPDATES, LINE_UPDATES, LINES
from ledgerstar.operators.dedupe import keep_latest
from ledgerstar.operators.joins import lookup
from ledgerstar.parallel import run_concurrently
from ledgerstar.plans.stars.purchases import build_purchases_star
from ledgerstar.plans.stars.sales import build_sales_star
from ledgerstar.plans.warehouse.load import (
    Loader,
    load_purchases,
    load_sales,
    parents_first,
)
from ledgerstar.plans.warehouse.store import LakeWarehouse
from ledgerstar.plans.warehouse.targets import (
    BASE_LOAD,
    CUSTOMERS,
    DELIVERY_DATES,
    PURCHASE_DATES,
    PURCHASE_FACTS,
    SALES_FACTS,
    SOLD_ARTICLES,
    SUPPLIERS,
    TARGETS,
    Target,
)
from ledgerstar.plans.wide.purchases import (
    normalise_document_number,
    read_accounts_with_payer,
    filter_purchase_headers,
    denormalise_purchases,
)
from ledgerstar.plans.wide.sales import read_master_data, denormalise_sales
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.literals import create_literal_df
from ledgerstar.sources.scratch import materialized

REPORT = "increments"
REPORT_SCHEMA = """load_no int, schema_name string, table_name string, null_key_rows bigint, duplicate_rows bigint,
    inserted_rows bigint, replaced_rows bigint, rejected_rows bigint"""


@dataclass(frozen=True)
class IncrementOutcome:
    """Row counts for one table's incremental load. A row is rejected if the stored row with the same key is kept."""

    null_key_rows: int
    duplicate_rows: int
    inserted_rows: int
    replaced_rows: int
    rejected_rows: int


class Increment:
    """A star schema built from the latest row per ``key`` in typed extracts, ready to load into ``fact_target``."""

    def __init__(
        self, lake: Lake, fact_target: Target, extracts_df: DataFrame, key: str
    ):
        self.side = lake.side_lake("increment")
        self._warehouse = LakeWarehouse(lake)
        self._facts = fact_target
        self.newest, (self._source_rows, self._keyed_rows) = run_concurrently(
            lake.spark,
            lambda: materialized(keep_latest(extracts_df.dropna(subset=key), [key])),
            extracts_df.select(count("*"), count(key)).first,
        )

    def next_load_no(self) -> int:
        """Return the next load number. The first is reserved for the base export, even if that is empty."""
        return max(self._warehouse.last_load_no(self._facts), BASE_LOAD) + 1

    def load(self, load_no: int) -> dict[Target, IncrementOutcome]:
        star = self.side.star(self._facts.schema)
        loader = Loader(self.side, self._warehouse)

        def load_target(target: Target) -> IncrementOutcome:
            batch = loader.offer(target, star.read(target.name))
            df = batch.rows
            if target.versioned:
                df = df.join(
                    self.newest.select(*target.key, "extracted_at", "row_no"),
                    list(target.key),
                )
            df = materialized(
                df.withColumn("load_no", lit(load_no)) if target is self._facts else df
            )
            incoming_count, written_counts = run_concurrently(
                star.spark, df.count, lambda: self._warehouse.add(target, df, load_no)
            )
            dropped_counts = (
                batch.source_rows - batch.keyed_rows,
                batch.keyed_rows - incoming_count,
            )
            return IncrementOutcome(
                *dropped_counts, *written_counts, incoming_count - sum(written_counts)
            )

        star_tables = star.names()
        targets = [
            target
            for target in TARGETS
            if target.schema == self._facts.schema and target.name in star_tables
        ]
        outcomes = parents_first(star.spark, targets, load_target)
        # Fact rows with null or duplicate keys were dropped before the star schema was built.
        fact_outcome = outcomes[self._facts]
        incoming_count = (
            fact_outcome.inserted_rows
            + fact_outcome.replaced_rows
            + fact_outcome.rejected_rows
        )
        dropped_counts = {
            "null_key_rows": self._source_rows - self._keyed_rows,
            "duplicate_rows": self._keyed_rows - incoming_count,
        }
        return outcomes | {self._facts: replace(fact_outcome, **dropped_counts)}


def build_sales_increment(
    lake: Lake,
    lines_df: DataFrame,
    articles_df: DataFrame,
    families_df: DataFrame,
    accounts_df: DataFrame,
) -> Increment:
    """Build the sales star schema from the latest version of each extracted line in ``lines_df``."""
    increment = Increment(lake, SALES_FACTS, lines_df, "dl_no")
    build_sales_star(
        denormalise_sales(increment.newest, articles_df, families_df, accounts_df),
        increment.side,
    )
    return increment


def build_purchases_increment(
    lake: Lake,
    headers_df: DataFrame,
    lines_df: DataFrame,
    articles_df: DataFrame,
    families_df: DataFrame,
    accounts_df: DataFrame,
) -> Increment:
    """Build the purchases star schema from the latest version of each extracted document in ``headers_df``.

    ``lines_df`` holds both base export and extract lines; base lines take priority as a document's first line.
    """
    increment = Increment(
        lake, PURCHASE_FACTS, filter_purchase_headers(headers_df), "bon_de_commande"
    )
    # Extracts contain few documents, so filter to their lines with a semi join before sorting.
    lines_df = lookup(
        lines_df.select("*", normalise_document_number()),
        increment.newest,
        ["bon_de_commande"],
        "left_semi",
    )
    lines_df = lines_df.selectExpr("*", "extracted_at IS NOT NULL AS is_update")
    wide_df = denormalise_purchases(
        increment.newest,
        lines_df,
        articles_df,
        families_df,
        accounts_df,
        line_order=("is_update", "row_no"),
    )
    build_purchases_star(wide_df, increment.side)
    return increment


def report_increment(
    lake: Lake, load_no: int, outcomes: Mapping[Target, IncrementOutcome]
) -> DataFrame:
    """Append a run's outcomes to the increments report and return the appended rows."""
    rows = [
        (load_no, target.schema, target.name, *astuple(outcome))
        for target, outcome in outcomes.items()
    ]
    report_df = create_literal_df(lake.spark, rows, REPORT_SCHEMA)
    lake.reports.table(REPORT).append(report_df.coalesce(1))
    return report_df


def _load_and_report(lake: Lake, increment: Increment, load_no: int | None) -> None:
    load_no = load_no or increment.next_load_no()
    report_increment(lake, load_no, increment.load(load_no))


def upsert_sales(erp: ErpSource, lake: Lake, load_no: int | None = None) -> None:
    """Upsert a folder's line extracts into the sales facts, loading the base export first if no facts exist."""
    accounts_df = erp.staged(ACCOUNTS, keyed_by="ct_num")
    increment, _ = run_concurrently(
        lake.spark,
        lambda: build_sales_increment(
            lake, erp.typed(LINE_UPDATES), *read_master_data(erp), accounts_df
        ),
        lambda: LakeWarehouse(lake).holds(SALES_FACTS) or load_sales(erp, lake),
    )
    _load_and_report(lake, increment, load_no)


def append_purchases(erp: ErpSource, lake: Lake, load_no: int | None = None) -> None:
    """Append a folder's purchase extracts to the purchase facts, loading the base export first if no facts exist."""
    lines_df = erp.cleaner(LINES).typed(erp.staged_with_updates(LINES, LINE_UPDATES))
    increment, _ = run_concurrently(
        lake.spark,
        lambda: build_purchases_increment(
            lake,
            erp.typed(HEADER_UPDATES),
            lines_df,
            *read_master_data(erp),
            read_accounts_with_payer(erp)
        ),
        lambda: LakeWarehouse(lake).holds(PURCHASE_FACTS) or load_purchases(erp, lake),
    )
    _load_and_report(lake, increment, load_no)


def upsert_sales_fact(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    load_no: int | None = None,
) -> DataFrame:
    """Upsert line extracts into the sales fact table by line id, loading the base export first if needed.

    Each fact reflects its line's latest version, even when extracts arrive out of order. Returns the
    stored facts joined to the customer, article and date dimensions.
    """
    lake = Lake(spark, lake_dir)
    upsert_sales(ErpSource(spark, source_dir), lake, load_no)
    return (
        LakeWarehouse(lake)
        .read_facts(
            SALES_FACTS, CUSTOMERS, SOLD_ARTICLES, DELIVERY_DATES, attributes=()
        )
        .select(
            "dl_no",
            "num_cde",
            "date_bl",
            "num_bl",
            "qte_vendue",
            "prix_unitaire",
            "montant_ht",
            "code_client",
            "code_article",
            "date_cle",
        )
    )


def append_purchases_fact(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    load_no: int | None = None,
) -> DataFrame:
    """Append extracted purchase documents to the insert-only fact table, loading the base export first if needed.

    A document is rejected if its date and number already exist. Returns the stored facts joined to
    the date and supplier dimensions, with the number of the load that inserted each row.
    """
    lake = Lake(spark, lake_dir)
    append_purchases(ErpSource(spark, source_dir), lake, load_no)
    return (
        LakeWarehouse(lake)
        .read_facts(PURCHASE_FACTS, PURCHASE_DATES, SUPPLIERS)
        .select(
            "date_full",
            "bon_de_commande",
            "ct_numpayeur",
            "do_ref",
            "qte_fact",
            "total_tva",
            "total_ht",
            "total_ttc",
            "net_a_payer",
            "load_no",
        )
    )
