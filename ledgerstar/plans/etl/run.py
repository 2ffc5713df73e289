"""Orchestrate extraction, transformation and load. Each stage reads only the previous stage's output."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit

from ledgerstar.errors import MissingTableError, StageError
from ledgerstar.functions.money import double_to_amount, total
from ledgerstar.layouts import TABLE_PATTERN
from ledgerstar.operators.columns import union_all
from ledgerstar.parallel import map_collecting_errors
from ledgerstar.plans.etl.journal import Journal
from ledgerstar.plans.extraction.export import export_table
from ledgerstar.plans.staging.tables import stage_table
from ledgerstar.plans.stars.purchases import write_purchases_star
from ledgerstar.plans.stars.sales import write_sales_star
from ledgerstar.plans.warehouse.load import Loader, LoadOutcome, write_load_report
from ledgerstar.plans.warehouse.store import LakeWarehouse, Warehouse
from ledgerstar.plans.warehouse.targets import (
    DELIVERY_DATES,
    PURCHASE_DATES,
    PURCHASE_FACTS,
    SALES_FACTS,
    Target,
)
from ledgerstar.plans.wide.purchases import (
    PURCHASES,
    PURCHASES_INPUTS,
    denormalise_purchases,
)
from ledgerstar.plans.wide.sales import (
    SALES,
    SALES_INPUTS,
    denormalise_sales,
    write_wide_sales,
)
from ledgerstar.sources.exports import ExportFolder, TableSource
from ledgerstar.sources.lake import Lake

PHASES = ("extraction", "transformation", "load")


class EtlRun:
    """A single ETL run against a lake. A failed phase raises ``StageError`` listing the failed steps."""

    def __init__(self, lake: Lake, journal: Journal | None = None):
        self._lake = lake
        self._journal = journal or Journal(lake)

    def run(
        self,
        source: TableSource | None,
        phases: Collection[str] = PHASES,
        warehouse: Warehouse | None = None,
    ) -> None:
        """Run the selected phases (all by default). ``source`` is required only for extraction."""
        if unknown_phases := set(phases) - set(PHASES):
            raise ValueError(
                f"unknown phases {sorted(unknown_phases)}; choose from {PHASES}"
            )
        if "extraction" in phases:
            self.extract(source)
        if "transformation" in phases:
            self.transform(self._lake.raw)
        if "load" in phases:
            self.load(warehouse)

    def extract(self, source: TableSource) -> None:
        """Export every table of ``source`` to the raw zone."""

        def export(name: str) -> None:
            export_table(source, name, self._lake.raw)

        if not (names := source.names()):
            raise StageError(
                {"extraction": MissingTableError(TABLE_PATTERN, "the source")}
            )
        if failures := self._steps("extraction", export, names):
            raise StageError(failures)

    def transform(self, raw: TableSource) -> None:
        """Stage ``raw``, then build sales and purchases. A failure in one domain does not stop the other."""
        names = raw.names()
        failures = self._steps(
            "staging",
            lambda name: asdict(stage_table(raw, name, self._lake.staging)),
            names,
        )
        # Treat tables not staged in this run as missing, even if an older version exists.
        staged_names = [name for name in names if f"staging.{name}" not in failures]

        def build_domain(domain: str) -> dict[str, Exception]:
            wide_failures = self._steps(
                "wide", lambda name: self._widen(name, staged_names), [domain]
            )
            return wide_failures or self._steps("star", self._split_into_star, [domain])

        domain_failures, _ = map_collecting_errors(
            self._lake.spark, build_domain, (SALES, PURCHASES)
        )
        if failures := failures | domain_failures[SALES] | domain_failures[PURCHASES]:
            raise StageError(failures)

    def load(self, warehouse: Warehouse | None = None) -> None:
        """Load both star schemas into ``warehouse`` (the lake warehouse by default) and write the load report."""
        for facts in (SALES_FACTS, PURCHASE_FACTS):
            star = self._lake.star(facts.schema)
            if not star.table(facts.name).exists():
                raise StageError({"load": MissingTableError(facts.name, star.path)})
        loader = Loader(self._lake, warehouse)

        def load_once(target: Target) -> LoadOutcome:
            return LoadOutcome(
                **self._journal.once(
                    f"load.{target}", lambda: asdict(loader.load(target))
                )
            )

        write_load_report(self._lake, loader.load_all(load_one=load_once))

    def _steps(
        self, stage: str, action: Callable[[str], dict | None], names: Iterable[str]
    ) -> dict[str, Exception]:
        """Run the stage's pending steps concurrently and return the errors keyed by step."""
        _, errors = map_collecting_errors(
            self._lake.spark,
            lambda name: self._journal.once(f"{stage}.{name}", lambda: action(name)),
            names,
        )
        return {f"{stage}.{name}": error for name, error in errors.items()}

    def _widen(self, domain: str, staged_names: Collection[str]) -> None:
        def read_staged(name: str) -> DataFrame:
            if name not in staged_names:
                raise MissingTableError(name, "the tables staged by this run")
            return self._lake.staging.read(name)

        if domain == SALES:
            write_wide_sales(
                denormalise_sales(*map(read_staged, SALES_INPUTS)), self._lake
            )
        else:
            self._lake.wide.write(
                PURCHASES, denormalise_purchases(*map(read_staged, PURCHASES_INPUTS))
            )

    def _split_into_star(self, domain: str) -> None:
        write_star = write_sales_star if domain == SALES else write_purchases_star
        write_star(self._lake.wide.read(domain), self._lake)


def compute_monthly_control_totals(warehouse: LakeWarehouse) -> DataFrame:
    """Return the fact count, distinct account and article counts, and pre-tax total per schema and month."""
    fact_specs = (
        (SALES_FACTS, DELIVERY_DATES, "dim_client_id", "dim_article_id", "montant_ht"),
        (PURCHASE_FACTS, PURCHASE_DATES, "fournisseur_id", "article_id", "total_ht"),
    )
    return union_all(
        warehouse.read_facts(facts, date_dim)
        .groupBy(lit(facts.schema).alias("schema_name"), "annee", "mois")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct(account_key).alias("account_count"),
            count_distinct(article_key).alias("article_count"),
            total(double_to_amount(amount_column)).alias("total_ht"),
        )
        for facts, date_dim, account_key, article_key, amount_column in fact_specs
    )


def etl_full_run(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full ETL pipeline and return the warehouse's monthly control totals.

    Pass the ``run_id`` of an interrupted run to resume it.
    """
    lake = Lake(spark, lake_dir)
    EtlRun(lake, Journal(lake, run_id)).run(ExportFolder(spark, source_dir))
    return compute_monthly_control_totals(LakeWarehouse(lake))


def transform_run(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Transform raw tables into staging tables, wide tables and star schemas, and return each table's row count."""
    source = ExportFolder(spark, source_dir)
    lake = Lake(spark, lake_dir)
    EtlRun(lake).transform(source)
    zones = {
        "staging": lake.staging,
        "wide": lake.wide,
        SALES: lake.star(SALES),
        PURCHASES: lake.star(PURCHASES),
    }
    return union_all(
        zone.read(name).select(
            lit(label).alias("zone"),
            lit(name).alias("table_name"),
            expr("count(*) AS row_count"),
        )
        for label, zone in zones.items()
        for name in (source if zone is lake.staging else zone).names()
    )
